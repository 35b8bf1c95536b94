"""Streaming job that updates the return store from the exchange's daily reports."""

from pyspark.sql import DataFrame

from basketworks.jobs.daily_returns import RETURN_STORE, accepted_returns, returns_on
from basketworks.operators import holdings
from basketworks.operators.trading_calendar import collect_distinct_days
from basketworks.sinks.tables import AppendTable
from basketworks.sources.schemas import MARKET_SNAPSHOTS
from basketworks.sources.tables import MarketData
from basketworks.streaming.base import TableStream
from basketworks.workspace import materialize


class DailyReturnStream(TableStream):
    """Appends the cap-weighted returns for each incoming date to `daily_returns` and logs rejected themes.

    Weights require a full day of data, so each batch must contain complete dates whose prices have already arrived. If
    that is not guaranteed, use `TwoFeedReturnStream`. Out-of-order and duplicate dates are supported. Holdings are read
    once at startup, so restart the stream after an index review.
    """

    name = "daily_returns"
    input_schema = MARKET_SNAPSHOTS

    def __init__(self, data: MarketData, output_dir: str):
        super().__init__(data, output_dir)
        self.spells = materialize(holdings.spells(data.holdings))
        self.store = AppendTable(self.spark, output_dir, RETURN_STORE)

    def apply(self, batch: DataFrame) -> None:
        # Reload for each batch to pick up prices and calendar dates added while the stream is running.
        data = MarketData(self.spark, self.data.folder)
        if trading_days := set(collect_distinct_days(batch)).intersection(
            data.open_days
        ):
            self.store.append_missing(
                accepted_returns(
                    returns_on(data, self.spells, batch, trading_days), self.output_dir
                )
            )

    def result(self) -> DataFrame:
        return self.store.read()
