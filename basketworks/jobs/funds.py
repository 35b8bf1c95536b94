"""Simulate a tracking fund for each cap-weighted theme."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from basketworks.operators import cap_weight, funds, holdings
from basketworks.operators.membership import filter_themes
from basketworks.operators.prices import clean_closes
from basketworks.operators.trading_calendar import month_ends
from basketworks.sinks.folders import publish
from basketworks.sources.tables import MarketData
from basketworks.workspace import materialize, new_scratch_path


def tracking_fund_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    starting_cash: float = funds.STARTING_CASH,
    themes: Sequence[str] | None = None,
) -> DataFrame:
    """Track each theme with whole shares, rebalancing monthly, and publish `positions`, `orders` and `fund_values`."""
    output_dir = output_dir or new_scratch_path(spark, "funds")
    data = MarketData(spark, data_dir)
    membership_intervals = materialize(
        holdings.spells(filter_themes(data.holdings, themes))
    )
    target_weights = cap_weight.weights(
        membership_intervals, data.market_snapshots, month_ends(data.trading_days)
    )
    tracking_funds = funds.TrackingFunds(
        target_weights, clean_closes(data.prices), data.open_days, starting_cash
    )
    positions = publish(tracking_funds.positions(), f"{output_dir}/positions")
    orders = publish(funds.compute_orders(positions), f"{output_dir}/orders")
    return publish(
        tracking_funds.daily_values(positions, orders), f"{output_dir}/fund_values"
    )
