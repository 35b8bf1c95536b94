"""Trading calendar tables and date lookups.

A table with one row per date stays small however large the market is: a century has 36,525 days. These are the only
tables that this library broadcasts in full or sorts in an unpartitioned window.
"""

from bisect import bisect_left
from collections.abc import Collection, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    date_add,
    date_sub,
    datediff,
    dense_rank,
    explode,
    expr,
    get,
    inline,
    lag,
    lit,
    row_number,
    sequence,
    struct,
)

from basketworks.functions.dates import month_start
from basketworks.functions.returns import by_date

ASOF_LOOKBACK_DAYS = 7


def build_calendar(days_df: DataFrame) -> DataFrame:
    """Build a calendar table from distinct `trade_date` values.

    `day_no` and `month_no` number the dates and their months from 1, `base_day` is the previous date and `month_end`
    is the last date of the same month.
    """
    month = month_start("trade_date")
    return days_df.select(
        "trade_date",
        row_number().over(by_date()).alias("day_no"),
        lag("trade_date").over(by_date()).alias("base_day"),
        dense_rank().over(Window.orderBy(month)).alias("month_no"),
        F.max("trade_date").over(Window.partitionBy(month)).alias("month_end"),
    )


def month_ends(days_df: DataFrame) -> DataFrame:
    """Return the last `trade_date` of each calendar month, including partial months."""
    return (
        days_df.groupBy(month_start("trade_date"))
        .agg(F.max("trade_date").alias("trade_date"))
        .select("trade_date")
    )


def filter_to_days(df: DataFrame, days_df: DataFrame) -> DataFrame:
    """Keep rows whose `trade_date` is one of the distinct dates in `days_df`."""
    return df.join(broadcast(days_df.select("trade_date")), "trade_date", "left_semi")


def cross_join_days(df: DataFrame, days_df: DataFrame) -> DataFrame:
    """Cross join `df` with a calendar table, which is sent to the tasks as one array through a scalar subquery."""
    calendar = days_df.agg(collect_list(struct(*days_df.columns))).scalar()
    return df.withColumn("_calendar", calendar).select(*df.columns, inline("_calendar"))


def with_asof_day(
    df: DataFrame,
    days_df: DataFrame,
    date_col: Column,
    output_col: str,
    lookback_days: int = ASOF_LOOKBACK_DAYS,
) -> DataFrame:
    """Add the latest trading day on or up to `lookback_days` before `date_col`, or null if there is none."""
    date_range = sequence("trade_date", date_add("trade_date", lookback_days))
    lookup_df = (
        days_df.withColumn("_day", explode(date_range))
        .groupBy("_day")
        .agg(F.max("trade_date").alias(output_col))
    )
    return (
        df.withColumn("_day", date_col)
        .join(broadcast(lookup_df), "_day", "left")
        .drop("_day")
    )


def with_trading_days(df: DataFrame, days_df: DataFrame, date_col: str) -> DataFrame:
    """Add `asof_day`, `previous_day` (the same lookup for the day before) and `is_trading_day`."""
    asof_df = with_asof_day(df, days_df, col(date_col), "asof_day")
    asof_df = with_asof_day(asof_df, days_df, date_sub(date_col, 1), "previous_day")
    return asof_df.withColumn(
        "is_trading_day", col("asof_day").eqNullSafe(col(date_col))
    )


def include_base_days(days: Collection[date], open_days: Sequence[date]) -> list[date]:
    """Return `days` plus the latest date before each in the sorted `open_days`, with no lookback limit."""
    indices = {bisect_left(open_days, day) for day in days}
    return sorted({*days, *(open_days[index - 1] for index in indices if index > 0)})


def day_index(date_col: str, days: Sequence[date]) -> Column:
    """Return a date's 0-based index in the sorted `days`, or null if absent. Uses an array lookup to avoid a join."""
    if not days:
        return lit(None).cast("int")
    index_by_offset = {(day - days[0]).days: index for index, day in enumerate(days)}
    index_literals = ", ".join(
        str(index_by_offset.get(offset, "NULL"))
        for offset in range(max(index_by_offset) + 1)
    )
    return get(expr(f"array({index_literals})"), datediff(date_col, lit(days[0])))


def day_array(days: Sequence[date]) -> Column:
    """Return the dates as an array literal."""
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in days)
    return expr(f"CAST(array({date_literals}) AS array<date>)")


def previous_day(date_col: str, days: Sequence[date]) -> Column:
    """Return the date preceding `date_col` in the sorted `days`, or null if it is the first or is not in `days`."""
    return get(day_array(days), day_index(date_col, days) - 1)


def days_between(start_col: str, end_col: str, days: Sequence[date]) -> Column:
    """Slice the sorted `days` from `start_col` (inclusive) to `end_col` (exclusive).

    Both bounds must be in `days`, except that a null `end_col` is open-ended.
    """
    start = day_index(start_col, days)
    return F.slice(
        day_array(days),
        start + 1,
        coalesce(day_index(end_col, days), lit(len(days))) - start,
    )


def create_day_table(spark: SparkSession, days: Sequence[date]) -> DataFrame:
    """Create a calendar table with the given sorted dates as `trade_date`."""
    return spark.createDataFrame(pa.table({"trade_date": pa.array(days, pa.date32())}))


def collect_distinct_days(df: DataFrame, date_col: str = "trade_date") -> list[date]:
    """Collect the sorted distinct values of a date column, for pruning downstream scans."""
    return sorted(day for (day,) in df.select(date_col).distinct().collect())


def get_date_bounds(df: DataFrame, date_col: str) -> tuple[date | None, date | None]:
    """Return the min and max of a date column, for pruning downstream scans. Both are None if `df` is empty."""
    return tuple(df.agg(F.min(date_col), F.max(date_col)).first())
