"""DuckDB reference queries that independently compute each job's expected output for its default dates."""

from basketworks.plans.documents_sql import PAGE_CELLS, PAGE_MEMBERS
from basketworks.plans.inputs_sql import (
    CAP_SERIES,
    CLOSES,
    FETCH_DATE,
    CURATED_SERIES,
    LISTED,
    LISTS,
    PANEL,
    SERIES,
    STOCK_RETURNS,
    STUDY_CLOSES,
    clean_closes_cte,
)
from basketworks.plans.leaders_sql import MEMBER_RANKS
from basketworks.plans.rotation_sql import SINGLE_STRATEGY, ROTATION

LISTED_ON_PAGES = f"""{PAGE_MEMBERS},
    listed AS (SELECT DISTINCT theme, code FROM page_members WHERE code IN (SELECT code FROM listing))"""
BACKTEST_CLOSES = clean_closes_cte(
    "(FROM prices WHERE trade_date BETWEEN '2020-11-14' AND '2021-11-14')"
)
FIRST_LOAD = clean_closes_cte(
    "(FROM prices WHERE fetched_at < TIMESTAMPTZ '2021-11-24 00:00:00+00')",
    "first_load",
)

PRICE_SCAN = f"""
    WITH {CLOSES}
    SELECT * FROM closes JOIN (
        SELECT code, trade_date, count(*) AS n_rows,
               count(*) - count(*) FILTER (isfinite(close) AND close > 0) AS n_unusable
        FROM prices GROUP BY ALL) USING (code, trade_date)"""

SNAPSHOT_SCAN = """
    SELECT DISTINCT code, trade_date, close AS price_adj, market_cap AS marketcap, volume AS tqty,
           traded_value AS tamt, shares AS qty, coalesce(market_cap > 0, false) AS usable
    FROM market_snapshots"""

MEMBER_VALIDATION = f"""
    WITH {CLOSES}
    SELECT theme, m.code, n_rows,
           CASE WHEN m.code = '' THEN 'no_code' WHEN l.code IS NULL THEN 'unlisted'
                WHEN m.code NOT IN (SELECT code FROM closes) THEN 'unpriced' ELSE 'ok' END AS verdict, name
    FROM (SELECT theme, coalesce(code, '') AS code, count(*) AS n_rows FROM members GROUP BY ALL) m
    LEFT JOIN listing l ON l.code = m.code AND l.code <> ''"""

MEMBERSHIP_SPELLS = f"""
    WITH {LISTS},
    absences AS (
        SELECT theme, code, last_update FROM (SELECT DISTINCT theme, code FROM lists) JOIN reviews USING (theme)
        EXCEPT SELECT theme, code, last_update FROM lists)
    SELECT l.theme, l.code, min(l.last_update) AS valid_from, a.last_update AS valid_to, count(*) AS n_reviews
    FROM lists l ASOF LEFT JOIN absences a ON a.theme = l.theme AND a.code = l.code AND a.last_update > l.last_update
    GROUP BY ALL"""

THEME_SERIES = (
    f"WITH {STUDY_CLOSES}, {LISTED_ON_PAGES}, {PANEL}, {SERIES} SELECT * FROM series"
)

CONSTITUENT_PERFORMANCE = f"""
    WITH {STUDY_CLOSES}, {LISTED_ON_PAGES}, {PANEL}
    SELECT theme, code, trade_date, name, market, sector, cum_ret FROM panel JOIN listing USING (code)"""

MONTHLY_TOP_PICKS = f"""
    WITH {STUDY_CLOSES}, {LISTED_ON_PAGES}, {MEMBER_RANKS}
    SELECT theme, month_end, position, code, name, round_even(ret * 1000, 0) / 1000 AS ret
    FROM member_ranks JOIN listing USING (code) WHERE selected = 1"""

MATRIX_CELLS = ", ".join(
    f"max({field}) FILTER (strftime(month_end, '%Y%m') = '{month}') AS {field}_{month}"
    for field in ("name", "ret")
    for month in (202012, *range(202101, 202112))
)
RANK_MONTH_MATRIX = (
    f"SELECT theme, position, {MATRIX_CELLS} FROM ({MONTHLY_TOP_PICKS}) GROUP BY ALL"
)

MOMENTUM_BACKTEST = f"""
    WITH {BACKTEST_CLOSES}, {STOCK_RETURNS}, {LISTED_ON_PAGES}, {PANEL}, {SERIES}, {SINGLE_STRATEGY}, {ROTATION}
    SELECT trade_date, n_held, s.ret, s.cum_ret, b.cum_ret AS benchmark_cum_ret
    FROM strategy_days s FULL JOIN (FROM stock_returns WHERE code = '000000') b USING (trade_date)"""

BACKFILLED_RETURNS = f"""
    WITH {CAP_SERIES}
    SELECT *, false AS is_new FROM stored_returns
    UNION ALL
    SELECT trade_date, c.theme, c.rtn, true
    FROM cap_series c ANTI JOIN stored_returns s ON s.last_update = c.trade_date AND s.theme = c.theme
    WHERE status = 'ok'"""

UPSERTED_CLOSES = f"""
    WITH {CLOSES}, {FIRST_LOAD}
    SELECT c.*, CASE WHEN f.close IS NULL THEN 'inserted' WHEN f.close = c.close THEN 'unchanged' ELSE 'updated' END
               AS action, f.close AS old_close
    FROM closes c LEFT JOIN first_load f USING (code, trade_date)"""

EXTENDED_SERIES = f"""
    WITH {CURATED_SERIES}
    SELECT theme, trade_date, ret, cum_ret, if(trade_date <= '2021-11-14', 1, 2) AS run_no FROM series"""

PERCENT_SERIES = f"""
    WITH {CURATED_SERIES}, {STOCK_RETURNS}
    SELECT 'theme' AS kind, theme AS series, trade_date, theme AS label, cum_ret * 100 AS percent FROM series
    UNION ALL
    SELECT 'stock', code, trade_date, coalesce(name, code), cum_ret * 100
    FROM stock_returns JOIN listing USING (code) WHERE code IN (SELECT code FROM listed)"""

EVENTS = """
    notices AS (
        FROM corporate_actions
        QUALIFY row_number() OVER (PARTITION BY code, kind, ex_date ORDER BY announced_at DESC, notice_id DESC) = 1),
    splits AS (FROM notices WHERE cancelled IS NOT TRUE AND kind = 'split' AND isfinite(ratio) AND ratio > 0),
    dividends AS (FROM notices WHERE cancelled IS NOT TRUE AND kind = 'dividend' AND isfinite(cash) AND cash > 0)"""

TOTAL_RETURNS = f"""
    WITH {CURATED_SERIES}, {STOCK_RETURNS}, {EVENTS},
    credits AS (
        SELECT code, (SELECT min(trade_date) FROM closes WHERE code = d.code AND trade_date >= d.ex_date) AS trade_date,
               cash / coalesce((SELECT product(ratio) FROM splits WHERE code = d.code AND ex_date > d.ex_date), 1)
                   AS amount
        FROM dividends d),
    yields AS (
        SELECT theme, trade_date, sum(amount / prev_close) AS total
        FROM credits JOIN stock_returns USING (code, trade_date) JOIN listed USING (code) GROUP BY ALL)
    SELECT theme, trade_date, ret AS price_ret, ret + coalesce(total, 0) / n_members AS total_ret,
           cum_ret AS price_cum_ret,
           product(1 + total_ret) OVER (PARTITION BY theme ORDER BY trade_date) - 1 AS total_cum_ret
    FROM series LEFT JOIN yields USING (theme, trade_date)"""

ADJUSTED_CLOSES = f"""
    WITH {CLOSES}, {EVENTS},
    adjusted AS (
        SELECT m.code, trade_date, close AS exchange_close, count(ratio) AS n_splits,
               coalesce(product(ratio), 1) AS split_factor
        FROM (SELECT DISTINCT code, trade_date, close FROM market_snapshots WHERE isfinite(close) AND close > 0) m
        LEFT JOIN splits s ON s.code = m.code AND ex_date > trade_date GROUP BY ALL)
    SELECT a.*, exchange_close / split_factor AS adjusted_close, close AS feed_close,
           CASE WHEN close IS NULL THEN 'no_feed'
                WHEN abs(exchange_close - close * split_factor) > 0.5 THEN 'unexplained'
                WHEN n_splits > 0 THEN 'split' ELSE 'agrees' END AS verdict
    FROM adjusted a LEFT JOIN closes USING (code, trade_date)"""

SHEET_CELLS = ", ".join(
    f"max(value) FILTER (place % 20 = {n}) AS s{n + 1:02d}" for n in range(20)
)
SHEETS = f"""
    WITH cells AS (
        SELECT 'themes' AS kind, '' AS sheet, theme AS id, theme AS label, trade_date, ret AS value
        FROM ({THEME_SERIES})
        UNION ALL
        SELECT 'members', theme, code, name, trade_date, cum_ret FROM ({CONSTITUENT_PERFORMANCE})),
    placed AS (
        SELECT *, dense_rank() OVER (PARTITION BY kind, sheet ORDER BY id) - 1 AS place,
               CAST(place // 20 + 1 AS INT) AS panel
        FROM cells),
    headers AS (
        SELECT kind, sheet, panel, list(id ORDER BY id) AS series, list(label ORDER BY id) AS labels
        FROM (SELECT DISTINCT kind, sheet, panel, id, label FROM placed) GROUP BY ALL)
    SELECT kind, sheet AS theme, panel, trade_date, series, labels, {SHEET_CELLS}
    FROM placed JOIN headers USING (kind, sheet, panel) GROUP BY ALL"""

# The queries below read XLSX rows from `sheet_cells` because SQL cannot open the files directly.
EVENING_RETURNS = f"""{CLOSES},
    evening_members AS (
        SELECT DISTINCT theme, m.code, market_cap
        FROM themes JOIN sheet_cells ON path = 'landing/' || theme || '.xlsx'
        JOIN market_snapshots m ON m.code = split(col_c, 'A')[2] AND trade_date = '2021-11-24' AND market_cap > 0
        WHERE origin = 'workbook' AND row_no >= 8),
    evening AS (
        SELECT DATE '2021-11-24' AS last_update, theme,
               sum(market_cap * coalesce(today.close / base.close - 1, 0)) / sum(market_cap) AS rtn
        FROM evening_members m
        LEFT JOIN closes today ON today.code = m.code AND today.trade_date = '2021-11-24'
        LEFT JOIN closes base ON base.code = m.code
            AND base.trade_date = (SELECT max(trade_date) FROM trading_days WHERE trade_date < '2021-11-24')
        WHERE DATE '2021-11-24' IN (FROM trading_days)
          AND NOT EXISTS (FROM stored_returns s WHERE s.last_update >= '2021-11-24')
        GROUP BY theme HAVING count(base.close) = count(*) AND count(today.close) > 0)"""

STORED_THEME_MONTHS = f"""
    WITH {EVENING_RETURNS},
    stages AS (
        SELECT 1 AS stage, * FROM stored_returns UNION ALL SELECT 2, * FROM stored_returns
        UNION ALL SELECT 2, * FROM evening)
    SELECT stage, theme, CAST(date_trunc('month', last_update) AS DATE) AS month_start, count(*) AS n_days,
           max(last_update) AS latest_update, count(*) - count(*) FILTER (isfinite(rtn)) AS n_missing,
           product(1 + rtn) FILTER (isfinite(rtn)) - 1 AS month_rtn,
           max(max(last_update)) OVER (PARTITION BY stage) AS high_water
    FROM stages GROUP BY stage, theme, month_start"""

CONTESTED_RETURNS = f"""
    WITH offers AS (
        SELECT *, 'inherited' AS writer, 1 AS turn FROM stored_returns
        UNION ALL (WITH {EVENING_RETURNS} SELECT *, 'evening', 2 FROM evening)
        UNION ALL SELECT last_update, theme, rtn, 'backfill', 3 FROM ({BACKFILLED_RETURNS}) WHERE is_new)
    SELECT last_update, theme, first(rtn ORDER BY turn) AS rtn, first(writer ORDER BY turn) AS writer,
           count(*) > 1 AS contested
    FROM offers GROUP BY ALL"""

LOAD_OUTCOMES = f"""
    WITH {PAGE_CELLS},
    judged AS (
        SELECT 'prices' AS source, trade_date AS day,
               CASE WHEN NOT usable THEN 'unusable'
                    WHEN row_number() OVER (PARTITION BY code, trade_date, usable) > 1 THEN 'superseded' END AS fault
        FROM (SELECT *, coalesce(isfinite(close) AND close > 0, false) AS usable FROM prices)
        UNION ALL
        SELECT 'market_snapshots', trade_date,
               CASE WHEN coalesce(market_cap, 0) <= 0 THEN 'unusable'
                    WHEN row_number() OVER (PARTITION BY code, trade_date) > 1 THEN 'superseded' END
        FROM market_snapshots
        UNION ALL
        SELECT 'theme_pages', {FETCH_DATE},
               CASE WHEN status IS DISTINCT FROM 200 THEN 'bad_status' WHEN n_cells IS NULL THEN 'no_table'
                    WHEN n_cells <= 4 THEN 'no_members' END
        FROM theme_pages LEFT JOIN (SELECT fetch_id, count(*) AS n_cells FROM page_cells GROUP BY ALL) USING (fetch_id)
        UNION ALL
        SELECT 'workbook_downloads', {FETCH_DATE}, coalesce(any_value(error), if(max(row_no) < 8, 'no_members', NULL))
        FROM workbook_downloads JOIN sheet_cells USING (download_id) GROUP BY download_id, fetched_at)
    SELECT source, day, coalesce(fault, 'accepted') AS outcome, count(*) AS n_rows,
           CAST(sum(count(*)) OVER (PARTITION BY source, day) AS BIGINT) AS n_read
    FROM judged GROUP BY source, day, outcome"""


def _theme_months_sql(run_no: int, delay_predicate: str) -> str:
    """Build a query that fully recomputes monthly theme returns from the price rows matching `delay_predicate`."""
    prices_sql = f"(SELECT *, {FETCH_DATE} - trade_date AS delay FROM prices WHERE {delay_predicate})"
    return f"""(
        WITH {clean_closes_cte(prices_sql)}, {LISTED}, {PANEL}, {SERIES}
        SELECT {run_no} AS run_no, theme, CAST(date_trunc('month', trade_date) AS DATE) AS month_start,
               count(*) AS n_days, product(1 + ret) - 1 AS month_ret, last(cum_ret ORDER BY trade_date) AS cum_ret
        FROM series GROUP BY ALL)"""


CORRECTED_MONTHS = f"""
    WITH runs AS (
        {_theme_months_sql(1, "delay <= 0")} UNION ALL {_theme_months_sql(2, "delay <= 10")} UNION ALL {_theme_months_sql(3, "true")}),
    compared AS (
        SELECT *, n_days = lag(n_days) OVER run AND abs(month_ret - lag(month_ret) OVER run) <= 1e-9 AS is_same
        FROM runs WINDOW run AS (PARTITION BY theme, month_start ORDER BY run_no))
    SELECT theme, month_start, arg_max(n_days, run_no) AS n_days, arg_max(month_ret, run_no) AS month_ret,
           arg_max(cum_ret, run_no) AS cum_ret, max(month_ret) FILTER (run_no = 1) AS first_month_ret,
           max(run_no) FILTER (is_same IS NOT TRUE) AS changed_in
    FROM compared GROUP BY theme, month_start"""
