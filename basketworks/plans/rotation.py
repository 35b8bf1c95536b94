"""Reports on the momentum rotation strategy over the curated themes."""

from pyspark.sql import DataFrame, SparkSession

from basketworks.models.luck import run_monte_carlo_test
from basketworks.operators.momentum import (
    COST_RATE,
    DEFAULT_STRATEGY,
    Backtest,
    Rotation,
    Strategy,
    compute_quintile_returns,
)
from basketworks.plans.inputs import DEFAULT_SCOPE, Inputs, Scope

LOOKBACK, TOP_N = DEFAULT_STRATEGY


def momentum_signal(
    spark: SparkSession,
    data_dir: str,
    lookback: int = LOOKBACK,
    top_n: int = TOP_N,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Return each theme's month-end momentum score and rank, and whether the rotation holds it that month."""
    return Rotation(
        Inputs(spark, data_dir, scope=scope).series_history, Strategy(lookback, top_n)
    ).signal()


def momentum_return(
    spark: SparkSession,
    data_dir: str,
    lookback: int = LOOKBACK,
    top_n: int = TOP_N,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Compute the rotation's daily return and the number of themes held."""
    returns = Rotation(
        Inputs(spark, data_dir, scope=scope).series_history, Strategy(lookback, top_n)
    ).daily_returns()
    return returns.select("trade_date", "n_held", "ret")


def strategy_vs_benchmark(
    spark: SparkSession,
    data_dir: str,
    lookback: int = LOOKBACK,
    top_n: int = TOP_N,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Compute the cumulative returns of the rotation and the benchmark fund for a line chart."""
    data = Inputs(spark, data_dir, scope=scope)
    comparison = Rotation(
        data.series_history, Strategy(lookback, top_n)
    ).against_benchmark(data.benchmark_closes)
    return comparison.select("trade_date", "cum_ret", "benchmark_cum_ret")


def allocation_history(
    spark: SparkSession,
    data_dir: str,
    lookback: int = LOOKBACK,
    top_n: int = TOP_N,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Expand the monthly signal to daily rows with each theme's return contribution, for a stacked allocation chart."""
    return Rotation(
        Inputs(spark, data_dir, scope=scope).series_history, Strategy(lookback, top_n)
    ).allocation()


def momentum_net_of_costs(
    spark: SparkSession,
    data_dir: str,
    lookback: int = LOOKBACK,
    top_n: int = TOP_N,
    cost_rate: float = COST_RATE,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Compute the rotation's monthly trade counts and returns net of transaction costs."""
    rotation = Rotation(
        Inputs(spark, data_dir, scope=scope).series_history, Strategy(lookback, top_n)
    )
    return rotation.net_of_costs(cost_rate)


def momentum_stock_positions(
    spark: SparkSession,
    data_dir: str,
    lookback: int = LOOKBACK,
    top_n: int = TOP_N,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Convert the held themes into monthly target weights per stock."""
    data = Inputs(spark, data_dir, scope=scope)
    positions = Rotation(
        data.series_history, Strategy(lookback, top_n)
    ).stock_positions(data.listed_members)
    return positions.join(data.listing, "code").select(
        "month_end", "code", "name", "n_themes", "weight", "prev_weight"
    )


def momentum_parameter_sweep(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Backtest the rotation over a grid of lookbacks and portfolio sizes in a single pass."""
    return Backtest(Inputs(spark, data_dir, scope=scope).series_history).summary()


def walk_forward_momentum(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute out-of-sample returns, selecting the rotation's parameters each month from past results only."""
    return Backtest(Inputs(spark, data_dir, scope=scope).series_history).walk_forward()


def momentum_quintiles(
    spark: SparkSession,
    data_dir: str,
    lookback: int = LOOKBACK,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Compute next-month theme returns by momentum score quintile to assess the score's predictive power."""
    return compute_quintile_returns(
        Inputs(spark, data_dir, scope=scope).series_history, lookback
    )


def rotation_luck_test(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Run a Monte Carlo test of the rotation's return against rotations that pick two themes at random."""
    return run_monte_carlo_test(Inputs(spark, data_dir, scope=scope).series_history)
