"""Price inputs for studies, loaded from the raw feed or the price history table."""

from datetime import date
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession

from basketworks.operators.prices import clean_closes
from basketworks.sinks.price_histories import PriceHistoryTable


class StudyPrices(NamedTuple):
    """The same price data in the three representations that operators accept.

    `feed` may still need cleaning and `closes` has one row per stock and date. `packable` is for operators that first
    collect closes into per-stock arrays; stored histories are already in that form.
    """

    feed: DataFrame
    closes: DataFrame
    packable: DataFrame

    @classmethod
    def of_feed(cls, feed: DataFrame) -> Self:
        closes = clean_closes(feed)
        return cls(feed, closes, closes)

    @classmethod
    def stored(
        cls, spark: SparkSession, history_dir: str, start: date | None, end: date | None
    ) -> Self:
        table = PriceHistoryTable.existing(spark, history_dir)
        closes = table.closes(start, end)
        return cls(closes, closes, table.histories(start, end))
