"""DuckDB reference queries for the series reports, computed on dense forward-filled panels."""

from basketworks.plans.inputs_sql import (
    CLOSES,
    CURATED_SERIES,
    LISTED,
    PANEL,
    STOCK_RETURNS,
    average_rank_sql,
)

PAIRED_WITH_BENCHMARK = f"""{CURATED_SERIES}, {STOCK_RETURNS},
    paired AS (
        SELECT s.theme, s.trade_date, s.ret, b.ret AS market
        FROM (FROM series QUALIFY trade_date > min(trade_date) OVER (PARTITION BY theme)) s
        LEFT JOIN stock_returns b ON b.code = '000000' AND b.prev_date IS NOT NULL AND b.trade_date = s.trade_date)"""

EQUAL_WEIGHTED_SERIES = f"WITH {CURATED_SERIES} SELECT * FROM series"

SCOPED_SERIES = EQUAL_WEIGHTED_SERIES

CONSTITUENT_PERFORMANCE = f"""
    WITH {CLOSES}, {LISTED}, {PANEL}
    SELECT theme, code, trade_date, name, cum_ret FROM panel JOIN listing USING (code)"""

STOCK_DAILY_RETURNS = f"""
    WITH {CLOSES}, {STOCK_RETURNS}
    SELECT code, trade_date, name, close, prev_date, ret, cum_ret FROM stock_returns LEFT JOIN listing USING (code)"""

ALIGNED_CLOSE_PANEL = f"""
    WITH {CLOSES}, {LISTED}, {PANEL}
    SELECT theme, code, trade_date, close, filled_close, filled_from, ret FROM panel"""

FIRST_COMPLETE_ROW = f"""
    WITH {CLOSES}, {LISTED}, {PANEL},
    dates AS (SELECT theme, trade_date, count(raw_ret) = count(*) AS complete, avg(ret) AS ret FROM panel GROUP BY ALL)
    SELECT theme, n_members, count(trade_date) AS n_dates, count(*) FILTER (complete) AS n_complete,
           min(trade_date) FILTER (complete) AS first_complete, arg_min(ret, trade_date) FILTER (complete) AS ret
    FROM (SELECT theme, count(*) AS n_members FROM listed GROUP BY ALL) LEFT JOIN dates USING (theme)
    GROUP BY ALL"""

THEME_BREADTH = f"""
    WITH {CLOSES}, {STOCK_RETURNS}, {LISTED},
    highs AS (
        SELECT *, max(prev_close) OVER (PARTITION BY code ORDER BY trade_date) AS earlier_high FROM stock_returns)
    SELECT theme, trade_date, count(*) AS n_active, count(*) FILTER (close > prev_close) AS n_up,
           count(*) FILTER (close < prev_close) AS n_down, count(*) FILTER (close > earlier_high) AS n_new_high,
           median(ret) AS median_ret
    FROM listed JOIN highs USING (code) WHERE prev_close IS NOT NULL GROUP BY ALL"""

PANEL_SLOTS = ", ".join(
    f"max(cum_ret) FILTER (place % 20 = {slot}) AS s{slot + 1:02d}"
    for slot in range(20)
)
WIDE_PANEL = f"""
    WITH {CURATED_SERIES},
    places AS (
        SELECT theme, row_number() OVER (ORDER BY theme) - 1 AS place, CAST(place // 20 + 1 AS INT) AS panel
        FROM (SELECT DISTINCT theme FROM series)),
    headers AS (SELECT panel, list(theme ORDER BY theme) AS theme_names FROM places GROUP BY ALL)
    SELECT panel, trade_date, theme_names, {PANEL_SLOTS}
    FROM series JOIN places USING (theme) JOIN headers USING (panel) GROUP BY ALL"""

THEME_SCORECARD = f"""
    WITH {PAIRED_WITH_BENCHMARK},
    paths AS (
        SELECT theme, arg_max(cum_ret, trade_date) AS total_ret, min((1 + cum_ret) / peak - 1) AS max_drawdown
        FROM (SELECT *, max(1 + cum_ret) OVER (PARTITION BY theme ORDER BY trade_date) AS peak FROM series)
        GROUP BY ALL)
    SELECT theme, count(ret) AS n_returns, total_ret, stddev_samp(ret) * sqrt(252) AS volatility,
           252 * avg(ret) / nullif(volatility, 0) AS sharpe, max_drawdown,
           CASE WHEN min(market) < max(market) THEN regr_slope(ret, market) END AS beta
    FROM paths LEFT JOIN paired USING (theme) GROUP BY theme, total_ret, max_drawdown"""

TRAILING_RETURNS = f"""
    WITH {CURATED_SERIES},
    targets AS (
        SELECT theme, last_cum_ret, unnest([1, 3, 6, 12]) AS n_months, (SELECT max(trade_date) FROM series) AS as_of
        FROM (SELECT theme, arg_max(cum_ret, trade_date) AS last_cum_ret FROM series GROUP BY ALL)),
    periods AS (
        SELECT t.theme, n_months, as_of, max(trade_date) AS base_date,
               (1 + any_value(last_cum_ret)) / (1 + arg_max(cum_ret, trade_date)) - 1 AS ret
        FROM targets t LEFT JOIN series s ON s.theme = t.theme AND trade_date <= as_of - to_months(n_months)
        GROUP BY t.theme, n_months, as_of)
    SELECT *, {average_rank_sql("round(ret, 10)", "n_months")} AS avg_rank FROM periods"""

DRAWDOWN_EPISODES = f"""
    WITH {CURATED_SERIES},
    levels AS (
        SELECT theme, trade_date, round(1 + cum_ret, 10) AS level, max(round(1 + cum_ret, 10)) OVER days AS peak
        FROM series WINDOW days AS (PARTITION BY theme ORDER BY trade_date)),
    numbered AS (
        SELECT *, count(*) FILTER (level = peak) OVER (PARTITION BY theme ORDER BY trade_date) AS peak_no FROM levels),
    episodes AS (
        SELECT theme, min(trade_date) AS peak_date, first(trade_date ORDER BY level, trade_date) AS trough_date,
               lead(min(trade_date)) OVER (PARTITION BY theme ORDER BY peak_no) AS recovery_date,
               count(*) - 1 AS n_days, min(level) / max(level) - 1 AS depth
        FROM numbered GROUP BY theme, peak_no)
    SELECT * FROM episodes WHERE n_days > 0"""

ROLLING_THEME_RISK = f"""
    WITH {PAIRED_WITH_BENCHMARK}
    SELECT theme, trade_date, stddev_samp(ret) OVER recent * sqrt(252) AS volatility,
           stddev_samp(ret - market) OVER recent * sqrt(252) AS tracking_error,
           CASE WHEN min(market) OVER recent < max(market) OVER recent
                THEN covar_samp(ret, market) OVER recent / var_samp(market) OVER recent END AS beta
    FROM paired WHERE market IS NOT NULL
    WINDOW recent AS (PARTITION BY theme ORDER BY trade_date ROWS 59 PRECEDING)
    QUALIFY count(*) OVER recent = 60"""
