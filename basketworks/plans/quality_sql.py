"""DuckDB SQL for the data quality reports."""

from basketworks.plans.inputs_sql import (
    CLOSES,
    FETCH_DATE,
    CURATED_SERIES,
    LISTED,
    LISTS,
    PANEL,
    SERIES,
    TRADING_MONTH_ENDS,
    clean_closes_cte,
)

CLOSE_RECONCILIATION = f"""
    WITH {CLOSES},
    official AS (SELECT DISTINCT code, trade_date, close FROM market_snapshots WHERE isfinite(close) AND close > 0)
    SELECT code, trade_date,
           CASE WHEN o.close IS NULL THEN 'feed_only' WHEN c.close IS NULL THEN 'exchange_only' ELSE 'differs' END
               AS issue,
           c.close AS feed_close, o.close AS exchange_close, o.close / c.close AS ratio
    FROM closes c FULL JOIN official o USING (code, trade_date) WHERE c.close IS DISTINCT FROM o.close"""

PRICE_GAP_RUNS = f"""
    WITH {CLOSES},
    grid AS (
        SELECT code, trade_date, close, count(close) OVER (PARTITION BY code ORDER BY trade_date) AS n_so_far,
               count(close) OVER (PARTITION BY code) AS n_closes
        FROM (SELECT DISTINCT code FROM closes) CROSS JOIN trading_days LEFT JOIN closes USING (code, trade_date))
    SELECT code, min(trade_date) AS gap_start, max(trade_date) AS gap_end, count(*) AS n_days,
           n_so_far < n_closes AS resumed, count(*) FILTER (trade_date IN {TRADING_MONTH_ENDS}) AS n_month_ends
    FROM grid WHERE close IS NULL AND n_so_far > 0 GROUP BY code, n_so_far, n_closes"""

SHARE_COUNT_EVENTS = f"""
    WITH {LISTS},
    share_events AS (
        SELECT code, trade_date, lag(trade_date) OVER w AS prev_date, shares / lag(shares) OVER w AS share_ratio,
               if(market_cap > 0 AND lag(market_cap) OVER w > 0, market_cap / lag(market_cap) OVER w, NULL) AS cap_ratio
        FROM (SELECT DISTINCT * FROM market_snapshots WHERE shares > 0)
        WINDOW w AS (PARTITION BY code ORDER BY trade_date) QUALIFY shares <> lag(shares) OVER w)
    SELECT *, (SELECT count(*) FROM lists l WHERE l.code = e.code AND l.last_update = (
                   SELECT max(last_update) FROM reviews r WHERE r.theme = l.theme AND r.last_update <= e.trade_date))
              AS n_themes
    FROM share_events e"""

ON_TIME_CLOSES = clean_closes_cte(f"(FROM prices WHERE {FETCH_DATE} <= trade_date)")
LATE_PRICE_RESTATEMENT = f"""
    SELECT theme, trade_date, early.ret AS on_time_ret, late.ret AS final_ret,
           late.ret - coalesce(early.ret, 0) AS change
    FROM (WITH {CURATED_SERIES} FROM series) late
    LEFT JOIN (WITH {ON_TIME_CLOSES}, {LISTED}, {PANEL}, {SERIES} FROM series) early USING (theme, trade_date)
    WHERE early.ret IS NULL OR abs(late.ret - early.ret) > 1e-9"""

PENDING_DATES = """
    SELECT *, NOT would_run AND n_missing > 0 AS needs_backfill FROM (
        SELECT trade_date, high_water, coalesce(high_water < trade_date, true) AS would_run,
               (SELECT count(*) FROM stored_returns WHERE last_update = trade_date) AS n_stored,
               (SELECT count(DISTINCT theme) FROM holdings WHERE last_update <= trade_date) AS n_expected,
               (SELECT count(DISTINCT theme) FROM holdings WHERE last_update <= trade_date
                AND theme NOT IN (SELECT theme FROM stored_returns WHERE last_update = trade_date)) AS n_missing
        FROM trading_days, (SELECT max(last_update) AS high_water FROM stored_returns))"""

TRADING_DAY_LOOKUP = f"""
    SELECT *, coalesce(asof_day = run_date, false) AS is_trading_day FROM (
        SELECT *, strftime(run_date, '%Y%m%d') AS day_label, strftime(run_date, '%Y-%m') AS month_label,
               (SELECT max(trade_date) FROM trading_days WHERE trade_date BETWEEN run_date - 7 AND run_date)
                   AS asof_day,
               (SELECT max(trade_date) FROM trading_days WHERE trade_date BETWEEN run_date - 8 AND run_date - 1)
                   AS previous_day
        FROM (SELECT {FETCH_DATE} AS run_date, count(*) AS n_rows FROM prices GROUP BY ALL))"""
