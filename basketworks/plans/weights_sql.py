"""DuckDB SQL queries for the reports on point-in-time holdings and market-cap weights."""

from basketworks.plans.inputs_sql import (
    CAP_SERIES,
    CLOSES,
    LISTS,
    STOCK_RETURNS,
    TRADING_MONTH_ENDS,
    WEIGHTS,
)

CAP_WEIGHTS = f"""
    WITH {WEIGHTS}
    SELECT theme, trade_date, code, close, market_cap, volume, traded_value, shares, weight FROM weights"""

CAP_WEIGHTED_SERIES = f"""
    WITH {CAP_SERIES}
    SELECT *, if(status = 'ok', product(1 + rtn) OVER (PARTITION BY theme ORDER BY trade_date) - 1, NULL) AS cum_ret
    FROM cap_series"""

WEIGHTING_COMPARISON = f"""
    WITH {CAP_SERIES}
    SELECT m.theme, m.trade_date, any_value(rtn) AS same_day_ret,
           sum(earlier.market_cap * ret) / sum(earlier.market_cap) AS prior_day_ret, avg(ret) AS equal_ret
    FROM weighted_moves m JOIN cap_series USING (theme, trade_date)
    LEFT JOIN reports earlier ON earlier.code = m.code AND earlier.trade_date = base_day AND earlier.market_cap > 0
    WHERE status = 'ok' GROUP BY ALL"""

MEMBER_CONTRIBUTION = f"""
    WITH {CAP_SERIES}
    SELECT theme, CAST(date_trunc('month', trade_date) AS DATE) AS month_start, code, count(*) AS n_days,
           avg(weight) AS avg_weight, sum(weight * ret) AS contribution
    FROM weighted_moves JOIN cap_series USING (theme, trade_date) WHERE status = 'ok' GROUP BY ALL"""

SECTOR_EXPOSURE = f"""
    WITH {WEIGHTS},
    tidied AS (
        SELECT theme, last_update, code, coalesce(nullif(sector, '0'), 'unknown') AS sector,
               coalesce(nullif(industry_group, '0'), 'unknown') AS industry_group
        FROM holdings),
    placed AS (
        SELECT * FROM weights JOIN tidied USING (theme, last_update, code) WHERE trade_date IN {TRADING_MONTH_ENDS}
        QUALIFY row_number() OVER (PARTITION BY theme, trade_date, code ORDER BY sector, industry_group) = 1)
    SELECT theme, trade_date, sector, industry_group, false AS is_subtotal, count(*) AS n_members, sum(weight) AS weight
    FROM placed GROUP BY ALL
    UNION ALL
    SELECT theme, trade_date, sector, '', true, count(*), sum(weight) FROM placed GROUP BY ALL"""

THEME_CONCENTRATION = f"""
    WITH {WEIGHTS}
    SELECT theme, trade_date, count(*) AS n_members, first(code ORDER BY market_cap DESC, code) AS top_code,
           max(weight) AS top_weight, list_sum(max(weight, 5)) AS top5_weight,
           1 / sum(weight * weight) AS effective_members
    FROM weights GROUP BY ALL"""

CEILING_WEIGHTS = f"""
    WITH RECURSIVE {WEIGHTS},
    spreading AS (
        SELECT theme, trade_date, code, weight AS raw_weight, weight, 0 AS pass,
               greatest(2.5e-1, 1 / count(*) OVER (PARTITION BY theme, trade_date)) AS cap
        FROM weights WHERE trade_date IN {TRADING_MONTH_ENDS}
        UNION ALL
        SELECT theme, trade_date, code, raw_weight,
               CASE WHEN weight >= cap THEN cap
                    ELSE raw_weight * (1 - cap * count(*) FILTER (weight >= cap) OVER basket)
                         / sum(raw_weight) FILTER (weight < cap) OVER basket END, pass + 1, cap
        FROM spreading WHERE pass < 6 WINDOW basket AS (PARTITION BY theme, trade_date))
    SELECT theme, trade_date, code, raw_weight, weight FROM spreading WHERE pass = 6"""

THEME_LIQUIDITY = f"""
    WITH {WEIGHTS},
    market AS (SELECT trade_date, sum(greatest(traded_value, 0)) AS market_value FROM reports GROUP BY ALL),
    traded AS (
        SELECT theme, trade_date, CAST(sum(greatest(traded_value, 0)) AS DOUBLE) AS theme_value, sum(market_cap) AS cap
        FROM weights GROUP BY ALL)
    SELECT theme, trade_date, theme_value, theme_value / cap AS turnover,
           theme_value / nullif(market_value, 0) AS market_share,
           CASE WHEN count(*) OVER past = 20 THEN theme_value / nullif(avg(theme_value) OVER past, 0) END AS surge
    FROM traded JOIN market USING (trade_date)
    WINDOW past AS (PARTITION BY theme ORDER BY trade_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)"""

HOLDINGS_TURNOVER = """
    WITH baskets AS (SELECT theme, last_update, list_distinct(list(code)) AS codes FROM holdings GROUP BY ALL),
    compared AS (
        SELECT *, lag(last_update) OVER w AS prev_update, lag(codes) OVER w AS prev_codes,
               len(list_intersect(codes, prev_codes)) AS n_kept
        FROM baskets WINDOW w AS (PARTITION BY theme ORDER BY last_update))
    SELECT theme, last_update, prev_update, len(codes) - n_kept AS n_added, len(prev_codes) - n_kept AS n_removed,
           n_kept, coalesce((n_added + n_removed) / nullif(len(codes) + len(prev_codes), 0), 0) AS turnover
    FROM compared WHERE prev_update IS NOT NULL"""

SURVIVORSHIP_BIAS = f"""
    WITH {CLOSES}, {STOCK_RETURNS}, {LISTS},
    readings AS (
        SELECT theme, trade_date, last_update, false AS latest FROM in_force
        UNION ALL
        SELECT theme, trade_date, (SELECT max(last_update) FROM reviews r WHERE r.theme = f.theme), true
        FROM in_force f),
    means AS (
        SELECT theme, trade_date, latest, avg(coalesce(ret, 0)) AS ret
        FROM readings LEFT JOIN lists USING (theme, last_update) LEFT JOIN stock_returns USING (code, trade_date)
        GROUP BY ALL)
    SELECT theme, count(*) FILTER (latest) AS n_days, product(1 + ret) FILTER (NOT latest) - 1 AS point_in_time_ret,
           product(1 + ret) FILTER (latest) - 1 AS latest_members_ret
    FROM means GROUP BY ALL"""

SECTOR_ATTRIBUTION = f"""
    WITH {CAP_SERIES},
    market_stocks AS (
        SELECT r.trade_date, coalesce(l.sector, 'unknown') AS sector, coalesce(today.close / base.close - 1, 0) AS ret,
               market_cap / sum(market_cap) OVER (PARTITION BY r.trade_date) AS weight
        FROM reports r
        JOIN (SELECT trade_date, lag(trade_date) OVER (ORDER BY trade_date) AS base_day FROM trading_days) d
            ON d.trade_date = r.trade_date
        JOIN closes base ON base.code = r.code AND base.trade_date = d.base_day
        LEFT JOIN closes today ON today.code = r.code AND today.trade_date = r.trade_date
        LEFT JOIN listing l ON l.code = r.code WHERE market_cap > 0),
    market AS (
        SELECT trade_date, sector, sum(weight) AS market_weight, sum(weight * ret) / sum(weight) AS sector_ret,
               sum(sum(weight * ret)) OVER (PARTITION BY trade_date) AS market_ret
        FROM market_stocks GROUP BY trade_date, sector),
    held AS (
        SELECT theme, trade_date, coalesce(sector, 'unknown') AS sector, sum(weight) AS held_weight,
               sum(weight * ret) / sum(weight) AS held_ret
        FROM weighted_moves LEFT JOIN listing USING (code) GROUP BY ALL)
    SELECT theme, CAST(date_trunc('month', trade_date) AS DATE) AS month_start, sector,
           sum((coalesce(held_weight, 0) - market_weight) * (sector_ret - market_ret)) AS allocation,
           coalesce(sum(held_weight * (held_ret - sector_ret)), 0) AS selection
    FROM cap_series JOIN market USING (trade_date) LEFT JOIN held USING (theme, trade_date, sector)
    WHERE status = 'ok' GROUP BY ALL"""

INCLUSION_EVENT_STUDY = f"""
    WITH {CLOSES}, {LISTS},
    steps AS (
        SELECT *, lag(last_update) OVER (PARTITION BY theme ORDER BY last_update) AS prev_update
        FROM reviews QUALIFY prev_update IS NOT NULL),
    later AS (SELECT theme, last_update, code FROM steps JOIN lists USING (theme, last_update)),
    earlier AS (
        SELECT s.theme, s.last_update, code
        FROM steps s JOIN lists l ON l.theme = s.theme AND l.last_update = prev_update),
    changes AS (
        SELECT *, 'added' AS change FROM (FROM later EXCEPT FROM earlier)
        UNION ALL SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM later)),
    days AS (
        SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS day_no,
               lag(trade_date) OVER (ORDER BY trade_date) AS base_day
        FROM trading_days),
    happenings AS (SELECT DISTINCT change, code, day_no FROM changes ASOF JOIN days ON trade_date >= last_update),
    ratios AS (
        SELECT c.code, day_no, c.close / b.close AS ratio
        FROM days JOIN closes c USING (trade_date) JOIN closes b ON b.code = c.code AND b.trade_date = base_day),
    offsets AS (
        SELECT change, CAST(r.day_no - h.day_no AS INT) AS day_offset, count(*) AS n_events,
               avg(r.ratio - m.ratio) AS mean_excess, stddev_samp(r.ratio - m.ratio) / sqrt(count(*)) AS std_error
        FROM happenings h JOIN ratios r ON r.code = h.code AND abs(r.day_no - h.day_no) <= 10
        JOIN ratios m ON m.code = '000000' AND m.day_no = r.day_no GROUP BY ALL)
    SELECT *, sum(mean_excess) OVER (PARTITION BY change ORDER BY day_offset) AS cum_excess FROM offsets"""
