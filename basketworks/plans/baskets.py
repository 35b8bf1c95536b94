"""Reports on the curated themes' equal-weighted return series and constituents."""

from pyspark.sql import DataFrame, SparkSession

from basketworks.operators import (
    constituents,
    equal_weight,
    layouts,
    membership,
    performance,
    prices,
)
from basketworks.plans.inputs import DEFAULT_SCOPE, Inputs, Scope
from basketworks.workspace import materialize


def equal_weighted_series(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute each theme's daily and cumulative equal-weighted returns."""
    return Inputs(spark, data_dir, scope=scope).series


def scoped_series(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute daily and cumulative returns for the themes in scope, rebased to 0 on each one's first date in range."""
    return Inputs(spark, data_dir, scope=scope).series


def constituent_performance(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return each member's name and cumulative return."""
    inputs = Inputs(spark, data_dir, scope=scope)
    members = materialize(
        membership.with_listing(inputs.listed_members, inputs.listing, "name")
    )
    return constituents.build_aligned_panel(members, inputs.closes).select(
        "theme", "code", "trade_date", "name", "cum_ret"
    )


def stock_daily_returns(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute daily and cumulative returns for every security in the feed, including unlisted ones."""
    inputs = Inputs(spark, data_dir, scope=scope)
    returns_df = prices.daily_returns(inputs.closes).join(
        inputs.listing, "code", "left"
    )
    return returns_df.select(
        "code", "trade_date", "name", "close", "prev_date", "ret", "cum_ret"
    )


def aligned_close_panel(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Align each theme's members on common dates, forward-filling missing closes."""
    inputs = Inputs(spark, data_dir, scope=scope)
    return constituents.build_aligned_panel(inputs.listed_members, inputs.closes).drop(
        "cum_ret"
    )


def first_complete_row(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Find each theme's first date on which all members have a return: the earliest start without zero-filling."""
    inputs = Inputs(spark, data_dir, scope=scope)
    return equal_weight.find_first_complete_dates(inputs.listed_members, inputs.closes)


def theme_breadth(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute each theme's daily breadth: advancers, decliners, new highs and median member return."""
    inputs = Inputs(spark, data_dir, scope=scope)
    return constituents.compute_breadth(inputs.listed_members, inputs.closes)


def return_quantiles_approx(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute the approximate tail quantiles and median of each theme's daily member returns."""
    inputs = Inputs(spark, data_dir, scope=scope)
    return constituents.compute_return_quantiles(inputs.listed_members, inputs.closes)


def wide_panel(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Pivot cumulative returns into date-by-theme panels of twenty themes each."""
    return layouts.build_theme_panels(Inputs(spark, data_dir, scope=scope).series)


def theme_scorecard(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Summarize each theme's return, risk and benchmark beta in one row."""
    inputs = Inputs(spark, data_dir, scope=scope)
    return performance.build_scorecard(inputs.series, inputs.benchmark_closes)


def trailing_returns(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Rank all themes by their trailing 1, 3, 6 and 12-month returns."""
    return performance.compute_trailing_performance(
        Inputs(spark, data_dir, scope=scope).series
    )


def drawdown_episodes(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Find each theme's drawdowns, with their depth, trough date and recovery date."""
    return performance.find_drawdowns(Inputs(spark, data_dir, scope=scope).series)


def rolling_theme_risk(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute each theme's rolling 60-day volatility, beta and tracking error against the benchmark."""
    inputs = Inputs(spark, data_dir, scope=scope)
    return performance.compute_rolling_risk(inputs.series, inputs.benchmark_closes)
