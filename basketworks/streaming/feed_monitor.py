"""Hourly data quality metrics for the price feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    floor,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
)

from basketworks.functions.dates import is_in_dates, utc_date
from basketworks.functions.returns import is_usable
from basketworks.operators.trading_calendar import collect_distinct_days
from basketworks.sinks.tables import AppendTable, TableSpec, UpsertTable
from basketworks.sources.schemas import (
    DATE,
    INT,
    LONG,
    PRICES,
    STRING,
    TIMESTAMP,
    columns,
)
from basketworks.sources.tables import MarketData
from basketworks.streaming.base import TableStream
from basketworks.workspace import materialize

SECONDS_PER_HOUR = 3600
DELIVERY_KEY = ("code", "trade_date", "fetched_at")
FEED_ARRIVALS = TableSpec(
    "feed_arrivals",
    columns(
        batch_id=LONG,
        code=STRING,
        trade_date=DATE,
        fetched_at=TIMESTAMP,
        n_rows=LONG,
        n_unusable=LONG,
        fetch_date=DATE,
    ),
    key=("batch_id", *DELIVERY_KEY),
    day="fetch_date",
    daily=True,
)
FEED_HOURS = TableSpec(
    "feed_hours",
    columns(
        hour_start=TIMESTAMP,
        n_rows=LONG,
        n_distinct=LONG,
        n_unusable=LONG,
        n_late=LONG,
        max_delay_days=INT,
    ),
    key=("hour_start",),
)


class FeedLatenessStream(TableStream):
    """Maintains `feed_hours`, which tracks duplicate, unusable and late rows per UTC hour of arrival.

    Per-batch counts are stored in `feed_arrivals` by fetch date, and each batch re-aggregates the dates it affects.
    Files are therefore counted no matter how late they arrive.
    """

    name = "feed_hours"
    input_schema = PRICES

    def __init__(self, data: MarketData, output_dir: str):
        super().__init__(data, output_dir)
        self.arrivals = AppendTable(self.spark, output_dir, FEED_ARRIVALS)
        self.table = UpsertTable(self.spark, output_dir, FEED_HOURS)

    def apply(self, batch: DataFrame) -> None:
        counts = batch.groupBy(*DELIVERY_KEY).agg(
            count("*").alias("n_rows"),
            count_if(~is_usable(col("close"))).alias("n_unusable"),
        )
        metadata_columns = {
            "batch_id": lit(self.batch_id).cast("long"),
            "fetch_date": utc_date("fetched_at"),
        }
        incoming = materialize(counts.withColumns(metadata_columns))
        self.arrivals.append_missing(incoming)

        affected = self.arrivals.read().filter(
            is_in_dates("fetch_date", collect_distinct_days(incoming, "fetch_date"))
        )
        hour_start = timestamp_seconds(
            floor(unix_seconds("fetched_at") / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
        )
        delay_days = datediff("fetch_date", "trade_date")
        self.table.upsert(
            affected.groupBy(hour_start.alias("hour_start")).agg(
                F.sum("n_rows").alias("n_rows"),
                count_distinct(*DELIVERY_KEY).alias("n_distinct"),
                F.sum("n_unusable").alias("n_unusable"),
                F.sum(when(delay_days > 0, col("n_rows")).otherwise(0)).alias("n_late"),
                F.max(delay_days).alias("max_delay_days"),
            )
        )

    def result(self) -> DataFrame:
        return self.table.read()
