"""DuckDB SQL for the momentum reports, computed over the cross join of strategies, months and themes."""

from basketworks.plans.inputs_sql import CURATED_SERIES, STOCK_RETURNS, average_rank_sql

SINGLE_STRATEGY = "strategies AS (SELECT 1 AS lookback, 2 AS top_n)"
STRATEGY_GRID = "strategies AS (FROM unnest([1, 2, 3, 6]) l(lookback), unnest([1, 2, 3, 5, 10]) t(top_n))"

ROTATION = f"""
    months AS (
        SELECT date_trunc('month', trade_date) AS month, max(trade_date) AS month_end FROM series GROUP BY ALL),
    scores AS (
        SELECT lookback, top_n, month, month_end, t.theme, row_number() OVER w AS month_no,
               cum_ret - coalesce(lag(cum_ret, lookback) OVER w, 0) AS score,
               (1 + lead(cum_ret) OVER w) / (1 + cum_ret) - 1 AS next_ret
        FROM strategies CROSS JOIN months CROSS JOIN (SELECT DISTINCT theme FROM series) t
        LEFT JOIN series s ON s.theme = t.theme AND s.trade_date = month_end
        WINDOW w AS (PARTITION BY lookback, top_n, t.theme ORDER BY month_end)),
    ranks AS (SELECT *, {average_rank_sql("round(score, 10)", "lookback, top_n, month_end")} AS avg_rank FROM scores),
    signal AS (
        SELECT *, CAST(coalesce(lag(avg_rank) OVER w <= top_n, false) AS INT) AS held FROM ranks
        WINDOW w AS (PARTITION BY lookback, top_n, theme ORDER BY month_end)),
    allocation AS (
        SELECT lookback, top_n, month_no, month_end, trade_date, theme, held, ret AS theme_ret,
               held * coalesce(ret, 0) / top_n AS contribution
        FROM (SELECT DISTINCT trade_date, date_trunc('month', trade_date) AS month FROM series)
        JOIN signal USING (month) LEFT JOIN series USING (theme, trade_date)),
    strategy_days AS (
        SELECT lookback, top_n, month_no, month_end, trade_date, CAST(sum(held) AS BIGINT) AS n_held,
               sum(contribution) AS ret,
               product(1 + sum(contribution)) OVER (PARTITION BY lookback, top_n ORDER BY trade_date) - 1 AS cum_ret
        FROM allocation GROUP BY lookback, top_n, month_no, month_end, trade_date),
    strategy_months AS (
        SELECT lookback, top_n, month_no, month_end, product(1 + ret) - 1 AS ret,
               arg_max(cum_ret, trade_date) AS cum_ret
        FROM strategy_days GROUP BY ALL)"""

CURATED_ROTATION = f"{CURATED_SERIES}, {SINGLE_STRATEGY}, {ROTATION}"

MOMENTUM_SIGNAL = f"WITH {CURATED_ROTATION} SELECT month_end, theme, score, avg_rank, held FROM signal"

MOMENTUM_RETURN = (
    f"WITH {CURATED_ROTATION} SELECT trade_date, n_held, ret FROM strategy_days"
)

STRATEGY_VS_BENCHMARK = f"""
    WITH {CURATED_ROTATION}, {STOCK_RETURNS}
    SELECT trade_date, s.cum_ret, b.cum_ret AS benchmark_cum_ret
    FROM strategy_days s FULL JOIN (FROM stock_returns WHERE code = '000000') b USING (trade_date)"""

ALLOCATION_HISTORY = f"""
    WITH {CURATED_ROTATION}
    SELECT trade_date, theme, held,
           CAST(sum(held) OVER (PARTITION BY trade_date ORDER BY theme) AS BIGINT) AS stack_top, contribution
    FROM allocation"""

MOMENTUM_NET_OF_COSTS = f"""
    WITH {CURATED_ROTATION},
    trades AS (
        SELECT month_end, count(*) FILTER (trade > 0) AS n_bought, count(*) FILTER (trade < 0) AS n_sold
        FROM (SELECT month_end, held - lag(held) OVER (PARTITION BY theme ORDER BY month_end) AS trade FROM signal)
        GROUP BY ALL),
    costed AS (
        SELECT month_end, n_bought, n_sold, ret AS gross_ret, 1.5e-3 * (n_bought + n_sold) AS cost,
               (1 + ret) * (1 - cost) - 1 AS net_ret
        FROM trades JOIN strategy_months USING (month_end))
    SELECT *, product(1 + net_ret) OVER (ORDER BY month_end) - 1 AS net_cum_ret FROM costed"""

MOMENTUM_STOCK_POSITIONS = f"""
    WITH {CURATED_ROTATION},
    positions AS (
        SELECT month_end, code, CAST(sum(held) AS BIGINT) AS n_themes, sum(held / (2 * n_members)) AS weight
        FROM signal JOIN (SELECT *, count(*) OVER (PARTITION BY theme) AS n_members FROM listed) USING (theme)
        GROUP BY ALL)
    SELECT month_end, code, name, n_themes, weight,
           lag(weight, 1, 0) OVER (PARTITION BY code ORDER BY month_end) AS prev_weight
    FROM positions JOIN listing USING (code) QUALIFY weight > 0 OR prev_weight > 0"""

MOMENTUM_PARAMETER_SWEEP = f"""
    WITH {CURATED_SERIES}, {STRATEGY_GRID}, {ROTATION}
    SELECT lookback, top_n, product(1 + ret) - 1 AS total_ret, stddev_samp(ret) * sqrt(252) AS volatility,
           min((1 + cum_ret) / peak - 1) AS max_drawdown, any_value(n_positions) AS n_positions
    FROM (SELECT *, max(1 + cum_ret) OVER (PARTITION BY lookback, top_n ORDER BY trade_date) AS peak FROM strategy_days)
    JOIN (SELECT lookback, top_n, count(*) FILTER (held = 1) AS n_positions FROM signal GROUP BY ALL)
        USING (lookback, top_n)
    GROUP BY ALL"""

WALK_FORWARD_MOMENTUM = f"""
    WITH {CURATED_SERIES}, {STRATEGY_GRID}, {ROTATION},
    records AS (
        SELECT *, lag(cum_ret) OVER (PARTITION BY lookback, top_n ORDER BY month_end) AS past_ret FROM strategy_months),
    chosen AS (
        SELECT month_end, lookback, top_n, past_ret, ret FROM records WHERE month_no >= 4
        QUALIFY row_number() OVER (PARTITION BY month_end ORDER BY round(past_ret, 10) DESC, lookback, top_n) = 1)
    SELECT *, product(1 + ret) OVER (ORDER BY month_end) - 1 AS cum_ret FROM chosen"""

MOMENTUM_QUINTILES = f"""
    WITH {CURATED_ROTATION},
    cases AS (
        SELECT *, CAST(1 + floor(5 * (avg_rank - 1) / count(*) OVER (PARTITION BY month_end)) AS INT) AS quintile
        FROM signal WHERE score IS NOT NULL AND month_end < (SELECT max(month_end) FROM months))
    SELECT month_end, quintile, count(*) AS n_themes, count(next_ret) AS n_followed, avg(score) AS mean_score,
           avg(next_ret) AS mean_next_ret
    FROM cases GROUP BY ALL"""
