"""Data quality reports for the source feeds and the return store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from basketworks.functions.dates import day_label, month_label, utc_date
from basketworks.operators import equal_weight, quality
from basketworks.operators.trading_calendar import with_trading_days
from basketworks.plans.inputs import Inputs


def close_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closing price mismatches between the price feed and the exchange's market snapshots."""
    data = Inputs(spark, data_dir)
    return quality.reconcile_closes(data.closes, data.market_snapshots)


def price_gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive trading days on which a stock has no close, and count the month ends in each."""
    data = Inputs(spark, data_dir)
    return quality.find_price_gaps(data.prices, data.trading_days)


def share_count_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect splits and share issues in the market snapshots, and count the themes whose weights they affect."""
    data = Inputs(spark, data_dir)
    return quality.find_share_count_changes(data.market_snapshots, data.spells)


def late_price_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the daily theme returns that change when late-arriving and corrected prices are applied."""
    data = Inputs(spark, data_dir)
    return equal_weight.find_restatements(data.listed_members, data.prices)


def pending_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per trading day whether the daily load would run and how many themes the return store is missing."""
    data = Inputs(spark, data_dir)
    return quality.get_load_status(
        data.trading_days, data.stored_returns, data.holdings
    )


def trading_day_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each UTC date on which prices were fetched, with its as-of and previous trading days."""
    data = Inputs(spark, data_dir)
    daily_counts = data.prices.groupBy(utc_date("fetched_at").alias("run_date")).agg(
        count("*").alias("n_rows")
    )
    labelled = daily_counts.withColumns(
        {"day_label": day_label("run_date"), "month_label": month_label("run_date")}
    )
    return with_trading_days(labelled, data.trading_days, "run_date")
