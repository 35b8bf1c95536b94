"""Jobs that publish equal-weighted return series and chart data for manually curated themes."""

from datetime import date, timedelta
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by

from basketworks.functions.returns import by_date, cumulative, zero_if_null
from basketworks.jobs.defaults import BACKTEST_END
from basketworks.operators import equal_weight, layouts
from basketworks.operators.histories import pack_histories
from basketworks.operators.membership import listed_members
from basketworks.operators.prices import clean_closes, daily_returns, filter_prices
from basketworks.sinks.folders import publish, read_published
from basketworks.sinks.tables import AppendTable, TableSpec
from basketworks.sources.schemas import DATE, DOUBLE, INT, STRING, columns
from basketworks.sources.tables import MarketData, create_empty_df
from basketworks.workspace import materialize, new_scratch_path

SERIES = TableSpec(
    "equal_weighted_series",
    columns(theme=STRING, trade_date=DATE, ret=DOUBLE, cum_ret=DOUBLE, run_no=INT),
    key=("theme", "trade_date"),
    day="trade_date",
)
# One row per completed run, with its high-water mark (the last date it published).
SERIES_RUNS = TableSpec(
    "series_runs", columns(run_no=INT, reached=DATE), key=("run_no",)
)


class SeriesState(NamedTuple):
    """State persisted between incremental runs: the latest close per stock and cumulative return per theme."""

    closes: DataFrame
    levels: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, output_dir: str, run_no: int) -> Self:
        if run_no == 0:
            return cls(
                create_empty_df(
                    spark, columns(code=STRING, trade_date=DATE, close=DOUBLE)
                ),
                create_empty_df(
                    spark, columns(theme=STRING, trade_date=DATE, cum_ret=DOUBLE)
                ),
            )
        return cls(
            *(
                read_published(spark, f"{output_dir}/series_state/{run_no}/{name}")
                for name in cls._fields
            )
        )

    def save(self, output_dir: str, run_no: int) -> None:
        for name, df in self._asdict().items():
            publish(df, f"{output_dir}/series_state/{run_no}/{name}")

    def continued_series(self, members: DataFrame, closes: DataFrame) -> DataFrame:
        """Compute the series for the dates in `closes`, which must all be later than the saved state."""
        combined = closes.withColumn("is_new", lit(True)).unionByName(
            self.closes, allowMissingColumns=True
        )
        returns = equal_weight.theme_returns(
            members, pack_histories(daily_returns(combined).filter("is_new"), "ret")
        )
        returns = returns.join(
            self.levels.selectExpr("theme", "cum_ret AS earlier_ret"), "theme", "left"
        )
        cum_ret = (1 + zero_if_null("earlier_ret")) * (
            1 + cumulative(col("ret"), by_date("theme"))
        ) - 1
        return returns.select("theme", "trade_date", "ret", cum_ret.alias("cum_ret"))

    def after(self, closes: DataFrame, series: DataFrame) -> Self:
        return type(self)(_latest(self.closes, closes), _latest(self.levels, series))


def _latest(existing: DataFrame, updates: DataFrame) -> DataFrame:
    key_col, date_col, value_col = existing.columns
    grouped = existing.union(updates.select(key_col, date_col, value_col)).groupBy(
        key_col
    )
    return grouped.agg(
        F.max(date_col).alias(date_col), max_by(value_col, date_col).alias(value_col)
    )


def extend_series(
    spark: SparkSession, data_dir: str, output_dir: str, through: date | None = None
) -> DataFrame:
    """Append dates after the high-water mark to `equal_weighted_series`, up to `through` or the latest close.

    Earlier prices are not reread, so corrections to them are not applied. The run is recorded in `series_runs` last,
    so an interrupted run restarts from the same state and appends only the missing rows.
    """
    data = MarketData(spark, data_dir)
    series = AppendTable(spark, output_dir, SERIES)
    runs = AppendTable(spark, output_dir, SERIES_RUNS)
    n_runs, high_water_mark = runs.read().agg(count("*"), F.max("reached")).first()
    start = high_water_mark and high_water_mark + timedelta(days=1)
    closes = materialize(
        clean_closes(filter_prices(data.prices, start, through)).drop("fetched_at")
    )
    if n_runs and closes.isEmpty():
        return series.read()

    state = SeriesState.load(spark, output_dir, n_runs)
    run_no = n_runs + 1
    new_rows = materialize(
        state.continued_series(
            materialize(listed_members(data.members, data.listing)), closes
        )
    )
    series.append_missing(new_rows.withColumn("run_no", lit(run_no)))
    state.after(closes, new_rows).save(output_dir, run_no)
    runs.append_missing(
        materialize(
            closes.agg(
                lit(run_no).alias("run_no"), F.max("trade_date").alias("reached")
            )
        )
    )
    return series.read()


def series_extend_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_through: date = BACKTEST_END,
    through: date | None = None,
) -> DataFrame:
    """Publish the history up to `first_through`, then extend it incrementally from the saved state."""
    output_dir = output_dir or new_scratch_path(spark, "series")
    extend_series(spark, data_dir, output_dir, first_through)
    return extend_series(spark, data_dir, output_dir, through)


def percent_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish cumulative percentage returns per theme and member stock to `percent_series`, partitioned by kind."""
    output_dir = output_dir or new_scratch_path(spark, "charts")
    data = MarketData(spark, data_dir)
    members = materialize(listed_members(data.members, data.listing))
    closes = materialize(clean_closes(data.prices).drop("fetched_at"))
    names = data.listing.select("code", "name").join(
        members.select("code").distinct(), "code"
    )
    chart_data = layouts.build_return_chart_data(
        equal_weight.theme_series(members, closes),
        daily_returns(closes).join(names, "code"),
    )
    return publish(chart_data, f"{output_dir}/percent_series", partition_by=["kind"])
