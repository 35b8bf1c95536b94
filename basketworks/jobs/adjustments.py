"""Jobs that adjust closing prices and returns for corporate actions."""

from pyspark.sql import DataFrame, SparkSession

from basketworks.operators import corporate_actions
from basketworks.operators.membership import listed_members
from basketworks.operators.prices import clean_closes
from basketworks.sinks.folders import publish
from basketworks.sources.tables import MarketData
from basketworks.workspace import materialize, new_scratch_path


def publish_events(data: MarketData, output_dir: str) -> DataFrame:
    """Publish valid splits and dividends to `corporate_events`, and invalid notices to `notice_quarantine`."""
    latest_notices = materialize(
        corporate_actions.get_latest_notices(data.corporate_actions)
    )
    publish(
        latest_notices.filter("reason IS NOT NULL"), f"{output_dir}/notice_quarantine"
    )
    return publish(
        corporate_actions.filter_valid_events(latest_notices),
        f"{output_dir}/corporate_events",
    )


def total_return_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish `total_returns`: each curated theme's total return (dividends reinvested) and price return."""
    output_dir = output_dir or new_scratch_path(spark, "total-returns")
    data = MarketData(spark, data_dir)
    members = materialize(listed_members(data.members, data.listing))
    events = publish_events(data, output_dir)
    series = corporate_actions.compute_total_return_series(
        members, clean_closes(data.prices), events
    )
    return publish(series, f"{output_dir}/total_returns")


def split_adjustment_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish `adjusted_closes`: exchange closes adjusted for announced splits and reconciled with the price feed.

    Unexplained mismatches go to `unexplained_closes` for review. They suggest an unannounced split, or an announced
    split that never took effect.
    """
    output_dir = output_dir or new_scratch_path(spark, "splits")
    data = MarketData(spark, data_dir)
    events = publish_events(data, output_dir)
    closes = corporate_actions.adjust_for_splits(
        data.market_snapshots, clean_closes(data.prices), events
    )
    adjusted_closes = publish(closes, f"{output_dir}/adjusted_closes")
    publish(
        adjusted_closes.filter("verdict = 'unexplained'"),
        f"{output_dir}/unexplained_closes",
    )
    return adjusted_closes
