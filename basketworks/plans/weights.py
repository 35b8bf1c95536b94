"""Reports on provider themes: point-in-time holdings, market-cap weights and cap-weighted returns."""

from pyspark.sql import DataFrame, SparkSession

from basketworks.operators import cap_weight, event_study, exposure, holdings
from basketworks.operators.trading_calendar import month_ends
from basketworks.plans.inputs import Inputs


def cap_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each theme's holdings with market data and market-cap weights for every trading day."""
    inputs = Inputs(spark, data_dir)
    return cap_weight.weights(
        inputs.spells, inputs.market_snapshots, inputs.trading_days
    )


def cap_weighted_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and cumulative cap-weighted returns per theme. `status` flags days that cannot be computed."""
    inputs = Inputs(spark, data_dir)
    return cap_weight.theme_series(inputs.spells, inputs.stock_moves)


def weighting_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare same-day cap, previous-day cap and equal weighting on the same members to show look-ahead bias."""
    inputs = Inputs(spark, data_dir)
    return cap_weight.compare_weightings(inputs.spells, inputs.stock_moves)


def member_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each theme's monthly cap-weighted performance to its members."""
    inputs = Inputs(spark, data_dir)
    return cap_weight.compute_monthly_contributions(inputs.spells, inputs.stock_moves)


def sector_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each theme's month-end cap weights by sector and industry group."""
    inputs = Inputs(spark, data_dir)
    return exposure.compute_sector_weights(
        inputs.holdings, inputs.market_snapshots, month_ends(inputs.trading_days)
    )


def sector_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each theme's monthly excess return over the market into sector allocation and stock selection."""
    inputs = Inputs(spark, data_dir)
    return exposure.compute_sector_attribution(
        inputs.spells, inputs.stock_moves, inputs.listing
    )


def theme_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily weight concentration metrics for each theme."""
    inputs = Inputs(spark, data_dir)
    return exposure.compute_concentration(
        inputs.spells, inputs.market_snapshots, inputs.trading_days
    )


def ceiling_weights(
    spark: SparkSession, data_dir: str, ceiling: float = exposure.MAX_WEIGHT
) -> DataFrame:
    """Cap each member's month-end weight at `ceiling` and redistribute the excess to the other members."""
    inputs = Inputs(spark, data_dir)
    return exposure.compute_capped_weights(
        inputs.spells, inputs.market_snapshots, month_ends(inputs.trading_days), ceiling
    )


def theme_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each theme's traded value with the market total and with its own trailing average."""
    inputs = Inputs(spark, data_dir)
    return exposure.compute_liquidity(
        inputs.spells, inputs.market_snapshots, inputs.trading_days
    )


def holdings_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the additions and removals at each review of a theme's holdings."""
    return holdings.turnover(Inputs(spark, data_dir).holdings)


def inclusion_event_study(
    spark: SparkSession, data_dir: str, n_days: int = event_study.WINDOW_DAYS
) -> DataFrame:
    """Compute excess returns over the benchmark around the dates stocks are added to or removed from a theme."""
    inputs = Inputs(spark, data_dir)
    events = event_study.extract_membership_events(inputs.holdings, inputs.open_days)
    return event_study.compute_event_excess_returns(
        events, inputs.closes, inputs.benchmark_closes, inputs.open_days, n_days
    )


def survivorship_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the bias in a theme's equal-weighted return from applying its latest members to its full history."""
    inputs = Inputs(spark, data_dir)
    return holdings.compare_member_histories(
        inputs.holdings, inputs.closes, inputs.trading_days
    )


def holdings_coverage_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct counts of stocks and themes per sector in the holdings archive."""
    return holdings.estimate_coverage(Inputs(spark, data_dir).holdings)
