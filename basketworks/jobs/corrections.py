"""Maintain a published equal-weighted return history, restating it for late or corrected prices of any age."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    datediff,
    expr,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType

from basketworks.functions.dates import is_in_date_range, is_in_dates, utc_date
from basketworks.operators import month_blocks
from basketworks.operators.equal_weight import RESTATEMENT_TOLERANCE
from basketworks.operators.membership import listed_members
from basketworks.operators.month_blocks import STOCK_MONTH, THEME_MONTH
from basketworks.operators.prices import DELIVERIES_SCHEMA, clean_closes
from basketworks.operators.trading_calendar import (
    get_date_bounds,
    collect_distinct_days,
)
from basketworks.sinks.folders import (
    VERSION_COLUMN,
    VersionedFolder,
    publish,
    get_published_path,
    read_published,
)
from basketworks.sinks.tables import TableSpec, UpsertTable
from basketworks.sources.schemas import DATE, DOUBLE, INT, LONG, PRICES, STRING, columns
from basketworks.sources.tables import MarketData, create_empty_df, read_table
from basketworks.workspace import new_scratch_path, materialize_table

STOCK_MONTHS = TableSpec(
    "stock_months",
    columns(code=STRING, month_start=DATE, days=DELIVERIES_SCHEMA, last_close=DOUBLE),
    key=tuple(STOCK_MONTH),
    day="month_start",
    gathered=False,
)
THEME_MONTHS = TableSpec(
    "theme_months",
    columns(
        theme=STRING,
        month_start=DATE,
        days=ArrayType(columns(trade_date=DATE, ret=DOUBLE, month_to_date=DOUBLE)),
        n_days=LONG,
        month_ret=DOUBLE,
        first_month_ret=DOUBLE,
        changed_in=INT,
    ),
    key=tuple(THEME_MONTH),
    day="month_start",
    gathered=False,
)
# Maximum delays in days for on-time and late prices. Anything beyond the last limit is very late.
DELAY_LIMITS = (0, 10)
# Sentinel version for uncommitted blocks, higher than any stored version.
UNCOMMITTED_RUN_NO = 2**31 - 1


class CorrectableSeries:
    """Maintains the curated themes' return series in `theme_months` and the underlying closes in `stock_months`.

    The first run freezes membership in `series_members`, since changing it would require restating every month.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark, self.output_dir = spark, output_dir
        self.stocks = UpsertTable(spark, output_dir, STOCK_MONTHS)
        self.themes = UpsertTable(spark, output_dir, THEME_MONTHS)
        self.runs = VersionedFolder(spark, f"{output_dir}/_correction_runs")

    def apply(
        self, data: MarketData, delivery: DataFrame, run_no: int | None = None
    ) -> None:
        """Merge a batch of raw prices as run `run_no` (default: the next run) and restate the affected theme months.

        Stock blocks are written after theme blocks, so retrying a run that failed between the writes detects the same
        changes, and replaying a completed batch detects none.
        """
        run_no = run_no or next(self.runs.versions(), 0) + 1
        members = self._members(data)
        changed_df = self._changed_blocks(delivery)
        if months := collect_distinct_days(changed_df.filter("moved"), "month_start"):
            self._restate(members, changed_df, months, run_no)
        if months or not changed_df.isEmpty():
            self.stocks.upsert(changed_df)
        self.runs.mark_version(run_no)

    def _changed_blocks(self, delivery: DataFrame) -> DataFrame:
        """Materialize and return the stock blocks that a batch inserts or updates, reading the batch only once.

        The incoming blocks determine which stored blocks to read, so they are materialized first unless the table
        is empty.
        """
        incoming_df = month_blocks.build_stock_blocks(clean_closes(delivery))
        stored_df = prior_df = create_empty_df(self.spark, STOCK_MONTHS.schema)
        if not self.stocks.is_empty():
            incoming_df = materialize_table(incoming_df)
            start_months = materialize_table(
                incoming_df.groupBy("code").agg(
                    F.min("month_start").alias("month_start")
                )
            )
            min_month, _ = get_date_bounds(start_months, "month_start")
            if min_month is not None:
                codes = start_months.select("code")
                stored_df = self.stocks.read(min_month, only=codes)
                prior_df = self.stocks.read(
                    end=min_month - timedelta(days=1), only=codes
                )
        dated_df = incoming_df.filter(col("month_start").isNotNull())
        return materialize_table(
            month_blocks.merge_stock_blocks(dated_df, stored_df, prior_df)
        )

    def _members(self, data: MarketData) -> DataFrame:
        path = f"{self.output_dir}/series_members"
        if get_published_path(self.spark, path) is None:
            return publish(listed_members(data.members, data.listing), path)
        return read_published(self.spark, path)

    def _stock_versions(
        self, changed_df: DataFrame, months: Sequence[date]
    ) -> DataFrame:
        """Union stored and changed blocks through the last of the sorted `months`. `days` is null in other months."""
        prior_df = self.stocks.read_versions(end=months[0] - timedelta(days=1)).drop(
            "days"
        )
        stored_df = self.stocks.read_versions(months[0], months[-1]).unionByName(
            prior_df, allowMissingColumns=True
        )
        uncommitted_df = changed_df.filter(
            is_in_date_range("month_start", None, months[-1])
        ).withColumn(VERSION_COLUMN, lit(UNCOMMITTED_RUN_NO))
        blocks = stored_df.unionByName(uncommitted_df.select(*stored_df.columns))
        return blocks.withColumn(
            "days", when(is_in_dates("month_start", months), col("days"))
        )

    def _restate(
        self,
        members: DataFrame,
        changed_df: DataFrame,
        months: Sequence[date],
        run_no: int,
    ) -> None:
        affected_keys = changed_df.filter("moved").select(*STOCK_MONTH)
        blocks = month_blocks.build_theme_blocks(
            members, affected_keys, self._stock_versions(changed_df, months)
        )
        # The new blocks are already partitioned by theme, so joining on theme alone avoids reshuffling them.
        summary = struct(
            "month_start",
            struct("n_days", "month_ret", "first_month_ret", "changed_in"),
        )
        stored_df = self.themes.read(months[0], months[-1]).filter(
            is_in_dates("month_start", months)
        )
        old_summaries = stored_df.groupBy("theme").agg(
            map_from_entries(collect_list(summary)).alias("old")
        )
        diff_df = blocks.join(old_summaries, "theme", "left").withColumn(
            "old", try_element_at("old", "month_start")
        )
        is_unchanged = expr(
            f"n_days = old.n_days AND abs(month_ret - old.month_ret) <= {RESTATEMENT_TOLERANCE}"
        )
        audit_cols = {
            "first_month_ret": col(
                "month_ret" if run_no == 1 else "old.first_month_ret"
            ),
            "changed_in": when(is_unchanged, col("old.changed_in")).otherwise(run_no),
        }
        self.themes.upsert(diff_df.withColumns(audit_cols))

    def monthly(self) -> DataFrame:
        """Return monthly and cumulative returns by theme, with each month's run 1 return and last run to change it."""
        monthly_df = month_blocks.build_monthly_series(self.themes.read())
        return monthly_df.select(
            *THEME_MONTH,
            "n_days",
            "month_ret",
            "cum_ret",
            "first_month_ret",
            "changed_in",
        )

    def daily(self, start: date | None = None, end: date | None = None) -> DataFrame:
        """Return daily and cumulative returns for a date range, compounded from the start of the full history."""
        blocks = self.themes.read(start and start.replace(day=1), end)
        return month_blocks.build_daily_series(
            blocks, self.themes.read(end=end)
        ).filter(is_in_date_range("trade_date", start, end))


def correct_series(
    spark: SparkSession, data_dir: str, output_dir: str, delivery: str
) -> DataFrame:
    """Apply one batch of new, late or corrected prices to the published series, and return the monthly series."""
    series = CorrectableSeries(spark, output_dir)
    series.apply(MarketData(spark, data_dir), read_table(spark, delivery, PRICES))
    return series.monthly()


def corrected_series(
    spark: SparkSession,
    output_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Read the daily and cumulative returns published by `correct_series`."""
    return CorrectableSeries(spark, output_dir).daily(start, end)


def series_correction_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delay_limits: Sequence[int] = DELAY_LIMITS,
) -> DataFrame:
    """Publish the series from on-time prices, apply late prices in order of delay, and return the monthly series.

    There is one run per delay limit, plus a final run for the remaining prices.
    """
    data = MarketData(spark, data_dir)
    series = CorrectableSeries(
        spark, output_dir or new_scratch_path(spark, "corrections")
    )
    delay_days = datediff(utc_date("fetched_at"), "trade_date")
    assigned_run_no = sum(
        ((delay_days > limit).cast("int") for limit in delay_limits), lit(1)
    )
    for run_no in range(1, len(delay_limits) + 2):
        series.apply(data, data.prices.filter(assigned_run_no == run_no), run_no)
    return series.monthly()
