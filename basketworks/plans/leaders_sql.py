"""DuckDB SQL for the monthly top-performer reports."""

from basketworks.plans.inputs_sql import CLOSES, LISTED, average_rank_sql

MEMBER_RANKS = f"""
    theme_months AS (
        SELECT theme, max(trade_date) AS month_end,
               row_number() OVER (PARTITION BY theme ORDER BY max(trade_date)) AS month_no
        FROM listed JOIN closes USING (code) GROUP BY theme, date_trunc('month', trade_date)),
    member_months AS (
        SELECT theme, month_end, month_no, l.code, close,
               coalesce(close / lag(close) OVER (PARTITION BY theme, l.code ORDER BY month_end) - 1, 0) AS ret
        FROM theme_months JOIN listed l USING (theme)
        LEFT JOIN closes c ON c.code = l.code AND c.trade_date = month_end),
    member_ranks AS (
        SELECT *, {average_rank_sql("ret", "theme, month_end")} AS avg_rank, CAST(avg_rank <= 5 AS INT) AS selected,
               CAST(row_number() OVER (PARTITION BY theme, month_end ORDER BY ret DESC, code) AS INT) AS position
        FROM member_months WHERE month_no > 1)"""

CURATED_RANKS = f"{CLOSES}, {LISTED}, {MEMBER_RANKS}"

MONTHLY_TOP_PICKS = f"""
    WITH {CURATED_RANKS}
    SELECT theme, month_end, position, code, name, round_even(ret * 1000, 0) / 1000 AS ret
    FROM member_ranks JOIN listing USING (code) WHERE selected = 1"""

MEMBER_MONTHLY_RANKS = f"""
    WITH {CURATED_RANKS} SELECT theme, month_end, code, close, ret, avg_rank, selected FROM member_ranks"""

TOP_PICKS_FOLLOW_THROUGH = f"""
    WITH {CURATED_RANKS},
    followed AS (
        SELECT theme, month_end, count(*) FILTER (picked = 1) AS n_picks, sum(picked * ret) / 5 AS picks_ret,
               avg(ret) AS members_ret
        FROM (SELECT *, lag(selected) OVER (PARTITION BY theme, code ORDER BY month_end) AS picked FROM member_ranks)
        WHERE picked IS NOT NULL GROUP BY ALL)
    SELECT *, product(1 + picks_ret) OVER so_far - 1 AS picks_cum_ret,
           product(1 + members_ret) OVER so_far - 1 AS members_cum_ret
    FROM followed WINDOW so_far AS (PARTITION BY theme ORDER BY month_end)"""

BUFFERED_TOP_PICKS = f"""
    WITH RECURSIVE {CURATED_RANKS},
    buffered AS (
        SELECT theme, month_no, code, 1 AS months_held FROM member_ranks WHERE month_no = 2 AND position <= 5
        UNION ALL
        SELECT r.theme, r.month_no, r.code, coalesce(kept.months_held, 0) + 1
        FROM (SELECT DISTINCT theme, month_no FROM buffered) done
        JOIN member_ranks r ON r.theme = done.theme AND r.month_no = done.month_no + 1
        LEFT JOIN buffered kept ON kept.theme = r.theme AND kept.code = r.code
        QUALIFY row_number() OVER (
            PARTITION BY r.theme ORDER BY (kept.code IS NOT NULL AND r.position <= 10) DESC, r.position) <= 5)
    SELECT theme, month_end, code, position, ret, months_held
    FROM buffered JOIN member_ranks USING (theme, month_no, code)"""
