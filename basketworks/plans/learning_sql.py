"""DuckDB SQL for the volatility model. The other models need linear algebra and are validated against NumPy."""

from basketworks.plans.inputs_sql import CLOSES, STOCK_RETURNS

VOLATILITY_FORECAST = f"""
    WITH RECURSIVE {CLOSES}, {STOCK_RETURNS},
    squares AS MATERIALIZED (
        SELECT code, ret * ret AS square, row_number() OVER (PARTITION BY code ORDER BY trade_date) AS n
        FROM stock_returns WHERE prev_date IS NOT NULL),
    fits AS (
        SELECT code, CAST(20 AS BIGINT) AS n, unnest(range(90, 100)) / 100 AS decay, 0e0 AS loss, variance
        FROM (SELECT code, avg(square) AS variance FROM squares WHERE n <= 20 GROUP BY ALL) WHERE variance > 0
        UNION ALL
        SELECT f.code, s.n, decay, loss + ln(variance) + square / variance, decay * variance + (1 - decay) * square
        FROM fits f JOIN squares s ON s.code = f.code AND s.n = f.n + 1)
    SELECT code, n AS n_returns, decay, loss, sqrt(variance) AS next_volatility FROM fits WHERE n >= 40
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY n DESC, loss, decay DESC) = 1"""
