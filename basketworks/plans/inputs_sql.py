"""Shared common table expressions (CTEs) for the SQL queries, written for readability rather than performance."""


def clean_closes_cte(source: str = "prices", cte_name: str = "closes") -> str:
    """Build a CTE that filters `source` to valid closes and keeps the latest fetch per code and trade date."""
    return f"""
    {cte_name} AS (
        SELECT code, trade_date, close, fetched_at FROM {source} WHERE isfinite(close) AND close > 0
        QUALIFY row_number() OVER (PARTITION BY code, trade_date ORDER BY fetched_at DESC, close DESC) = 1)"""


def average_rank_sql(value: str, partition_by: str) -> str:
    """Build a SQL expression that ranks by `value` descending, averaging ties. Null values get a null rank."""
    return f"""CASE WHEN {value} IS NOT NULL THEN rank() OVER (PARTITION BY {partition_by} ORDER BY {value} DESC NULLS LAST)
               + (count(*) OVER (PARTITION BY {partition_by}, {value}) - 1) / 2 END"""


CLOSES = clean_closes_cte()
STUDY_CLOSES = clean_closes_cte(
    "(FROM prices WHERE trade_date BETWEEN '2020-11-14' AND '2021-11-29')"
)
FETCH_DATE = "CAST(timezone('UTC', fetched_at) AS DATE)"

STOCK_RETURNS = """
    stock_returns AS (
        SELECT code, trade_date, close, lag(trade_date) OVER stock AS prev_date, lag(close) OVER stock AS prev_close,
               coalesce(close / lag(close) OVER stock - 1, 0) AS ret, close / first(close) OVER stock - 1 AS cum_ret
        FROM closes WINDOW stock AS (PARTITION BY code ORDER BY trade_date))"""

LISTED = """
    listed AS (SELECT DISTINCT theme, code FROM members WHERE code IN (SELECT code FROM listing))"""

PANEL = """
    filled AS (
        SELECT theme, code, trade_date, close, last(close IGNORE NULLS) OVER member AS filled_close,
               max(if(close IS NULL, NULL, trade_date)) OVER member AS filled_from,
               first(close IGNORE NULLS) OVER member AS first_close
        FROM listed
        JOIN (SELECT DISTINCT theme, trade_date FROM listed JOIN closes USING (code)) USING (theme)
        LEFT JOIN closes USING (code, trade_date)
        WINDOW member AS (PARTITION BY theme, code ORDER BY trade_date)),
    panel AS (
        SELECT *, filled_close / lag(filled_close) OVER (PARTITION BY theme, code ORDER BY trade_date) - 1 AS raw_ret,
               coalesce(raw_ret, 0) AS ret, coalesce(filled_close / first_close - 1, 0) AS cum_ret
        FROM filled)"""

# Aggregate over ordered lists so that identical baskets produce bit-identical floating-point results.
SERIES = """
    series AS (
        SELECT *, list_product(list(1 + ret) OVER (PARTITION BY theme ORDER BY trade_date)) - 1 AS cum_ret
        FROM (SELECT theme, trade_date, count(*) AS n_members, list_avg(list(ret ORDER BY code)) AS ret
              FROM panel GROUP BY ALL))"""

CURATED_SERIES = f"{CLOSES}, {LISTED}, {PANEL}, {SERIES}"

LISTS = """
    lists AS (SELECT DISTINCT theme, last_update, code FROM holdings WHERE code IS NOT NULL),
    reviews AS (SELECT DISTINCT theme, last_update FROM holdings),
    in_force AS (
        SELECT theme, trade_date, max(last_update) AS last_update
        FROM reviews JOIN trading_days ON last_update <= trade_date GROUP BY ALL)"""

WEIGHTS = f"""{LISTS},
    reports AS (SELECT DISTINCT * FROM market_snapshots),
    weights AS (
        SELECT *, market_cap / sum(market_cap) OVER (PARTITION BY theme, trade_date) AS weight
        FROM in_force JOIN lists USING (theme, last_update) JOIN reports USING (code, trade_date)
        WHERE market_cap > 0)"""

CAP_SERIES = f"""{CLOSES}, {WEIGHTS},
    weighted_moves AS (
        SELECT w.*, d.base_day, today.close AS feed_close, base.close AS base_close,
               coalesce(today.close / base.close - 1, 0) AS ret
        FROM weights w
        JOIN (SELECT trade_date, lag(trade_date) OVER (ORDER BY trade_date) AS base_day FROM trading_days) d
            ON d.trade_date = w.trade_date
        LEFT JOIN closes today ON today.code = w.code AND today.trade_date = w.trade_date
        LEFT JOIN closes base ON base.code = w.code AND base.trade_date = d.base_day),
    cap_series AS (
        SELECT theme, trade_date, count(*) AS n_members,
               CASE WHEN count(base_close) < count(*) THEN 'no_base'
                    WHEN count(feed_close) = 0 THEN 'no_close' ELSE 'ok' END AS status,
               CASE WHEN status = 'ok' THEN sum(weight * ret) END AS rtn
        FROM weighted_moves GROUP BY theme, trade_date)"""

TRADING_MONTH_ENDS = "(SELECT max(trade_date) FROM trading_days GROUP BY date_trunc('month', trade_date))"
