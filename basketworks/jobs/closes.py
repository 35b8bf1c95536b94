"""Jobs that merge new, late-arriving and corrected price feed records into the closing price tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from basketworks.jobs.defaults import FIRST_PRICE_LOAD
from basketworks.operators import equal_weight
from basketworks.operators.membership import listed_members
from basketworks.operators.prices import clean_closes, unusable_prices
from basketworks.operators.trading_calendar import get_date_bounds
from basketworks.sinks.price_histories import PriceHistoryTable
from basketworks.sinks.tables import AppendTable, TableSpec, UpsertTable
from basketworks.sources.schemas import DATE, DOUBLE, PRICES, STRING, TIMESTAMP, columns
from basketworks.sources.tables import MarketData, read_table
from basketworks.workspace import materialize, new_scratch_path

CLOSES = TableSpec(
    "closes",
    columns(code=STRING, trade_date=DATE, close=DOUBLE, fetched_at=TIMESTAMP),
    key=("code", "trade_date"),
    day="trade_date",
)
REJECTED_DELIVERIES = TableSpec(
    "rejected_deliveries",
    columns(
        code=STRING, trade_date=DATE, close=DOUBLE, fetched_at=TIMESTAMP, reason=STRING
    ),
    key=("code", "trade_date", "fetched_at", "reason"),
    day="trade_date",
)


def merge_deliveries(batch_df: DataFrame, output_dir: str) -> DataFrame:
    """Upsert prices into `closes`, keeping the greatest `(fetched_at, close)` per key, and return the updated table.

    The merge reads only the batch's date range. Invalid rows go to `rejected_deliveries`.
    """
    spark = batch_df.sparkSession
    keys = list(CLOSES.key)
    rejected_df = (
        unusable_prices(batch_df)
        .groupBy(*REJECTED_DELIVERIES.key)
        .agg(F.max("close").alias("close"))
    )
    AppendTable(spark, output_dir, REJECTED_DELIVERIES).append_missing(
        materialize(rejected_df)
    )

    table = UpsertTable(spark, output_dir, CLOSES)
    updates = clean_closes(batch_df)
    if not table.is_empty():
        order_key = struct("fetched_at", "close")
        stored_df = table.read(*get_date_bounds(batch_df, "trade_date")).select(
            *keys, order_key.alias("stored")
        )
        updates = updates.join(stored_df, keys, "left").filter(
            col("stored").isNull() | (order_key > col("stored"))
        )
    table.upsert(updates)
    return table.read()


def price_upsert_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: datetime = FIRST_PRICE_LOAD,
) -> DataFrame:
    """Upsert rows fetched at or after `since` into `closes`, first loading the earlier rows if the table is empty.

    Returns the table with each key's merge `action` and `old_close`.
    """
    output_dir = output_dir or new_scratch_path(spark, "closes")
    raw_prices = MarketData(spark, data_dir).prices
    is_recent = col("fetched_at") >= since
    table = UpsertTable(spark, output_dir, CLOSES)
    before_df = (
        merge_deliveries(raw_prices.filter(~is_recent), output_dir)
        if table.is_empty()
        else table.read()
    )
    after_df = merge_deliveries(raw_prices.filter(is_recent), output_dir)

    old_close = col("old_close")
    action = (
        when(old_close.isNull(), "inserted")
        .when(old_close != col("close"), "updated")
        .otherwise("unchanged")
    )
    diff_df = after_df.join(
        before_df.select(*CLOSES.key, col("close").alias("old_close")),
        list(CLOSES.key),
        "left",
    )
    return diff_df.select(*CLOSES.schema.names, action.alias("action"), old_close)


def extend_price_histories(
    spark: SparkSession, history_dir: str, delivery: str, n_buckets: int | None = None
) -> None:
    """Add one price feed batch to the stored price histories, which studies read with `--history-dir`."""
    PriceHistoryTable(spark, history_dir, n_buckets).extend(
        read_table(spark, delivery, PRICES)
    )


def rebucket_price_histories(
    spark: SparkSession, history_dir: str, output_dir: str, n_buckets: int
) -> None:
    """Copy the stored price histories to a table with a different bucket count, to accommodate data growth.

    The old table stays available during the copy. Rerun this to catch up before switching writes to the new table.
    """
    PriceHistoryTable.existing(spark, history_dir).copy_to(output_dir, n_buckets)


def price_history_job(
    spark: SparkSession,
    data_dir: str,
    history_dir: str | None = None,
    since: datetime = FIRST_PRICE_LOAD,
    n_buckets: int | None = None,
) -> DataFrame:
    """Add rows fetched at or after `since` to the price history table, first loading the earlier rows if it is empty.

    Returns the curated themes' equal-weighted series, computed only from the stored histories.
    """
    data = MarketData(spark, data_dir)
    is_recent = col("fetched_at") >= since
    table = PriceHistoryTable(
        spark, history_dir or new_scratch_path(spark, "histories"), n_buckets
    )
    if table.is_empty():
        table.extend(data.prices.filter(~is_recent))
    table.extend(data.prices.filter(is_recent))
    return equal_weight.theme_series(
        materialize(listed_members(data.members, data.listing)), table.histories()
    )
