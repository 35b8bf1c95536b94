"""Exact row numbers and ranks for groups of any size, such as all themes in a month or a market-wide theme."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    desc,
    desc_nulls_last,
    explode,
    lit,
    rank,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from basketworks.functions.returns import before, zero_if_null
from basketworks.workspace import materialize


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with their row number as `position`.

    Spark also applies the limit before the shuffle, so each task shuffles at most `n` rows per group. This holds
    for `n` up to `spark.sql.optimizer.windowGroupLimitThreshold`, which is 1,000 by default.
    """
    position = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)


def get_top_rank_candidates(
    df: DataFrame, group_by: Sequence[str], rank_by: str, tiebreaker: str, k: int
) -> DataFrame:
    """Return each group's first 2k rows by descending `rank_by`, with `position` and an `avg_rank` exact up to `k`.

    A tie that reaches position 2k has an average rank above `k` regardless of its size, so later rows can be skipped.
    """
    if k < 1:
        raise ValueError("at least one row must be selected")
    top_df = top_n_per_group(
        df.filter(col(rank_by).isNotNull()),
        group_by,
        [desc(rank_by), tiebreaker],
        2 * k,
    )
    return top_df.withColumn(
        "avg_rank", avg("position").over(Window.partitionBy(*group_by, rank_by))
    )


def filter_top_ranked(
    df: DataFrame, group_by: Sequence[str], rank_by: str, tiebreaker: str, k: int
) -> DataFrame:
    """Keep rows whose average rank is at most `k`. With ties, a group can return from 0 to 2k - 1 rows."""
    return get_top_rank_candidates(df, group_by, rank_by, tiebreaker, k).filter(
        col("avg_rank") <= k
    )


def selection_flag(avg_rank: Column, k: int) -> Column:
    """Return 1 if the rank is at most `k`, or 0 if it is greater or null."""
    return when(avg_rank <= k, 1).otherwise(0)


def with_position(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's 1-based `position` within its group, and `group_size`. `order_by` must not produce ties."""
    partitioned_df = _partition_by_range(df, [*group_by, *order_by])
    local_window = Window.partitionBy(*group_by, "_range")
    return _with_cross_partition_counts(
        partitioned_df, {"_group": struct(*group_by)}
    ).select(
        *df.columns,
        (
            col("_group_before") + row_number().over(local_window.orderBy(*order_by))
        ).alias("position"),
        (col("_group_elsewhere") + count("*").over(local_window)).alias("group_size"),
    )


def with_average_rank(
    df: DataFrame, group_by: Sequence[str], rank_by: Column, spread_by: str
) -> DataFrame:
    """Add `avg_rank` by descending `rank_by`, and `group_size`.

    Ties share their average rank and nulls get a null rank. `spread_by` lets a large tie span several partitions.
    """
    descending = desc_nulls_last("_value")
    partitioned_df = _partition_by_range(
        df.withColumn("_value", rank_by), [*group_by, descending, spread_by]
    )
    tie_key = struct(*group_by, lit(True).alias("_is_tie"), "_value")
    null_value = lit(None).cast(partitioned_df.schema["_value"].dataType)
    group_key = struct(
        *group_by, lit(False).alias("_is_tie"), null_value.alias("_value")
    )
    counted_df = _with_cross_partition_counts(
        partitioned_df, {"_group": group_key, "_tie": tie_key}
    )
    window = Window.partitionBy(*group_by, "_range").orderBy(descending)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    min_rank = col("_group_before") - col("_tie_before") + rank().over(window)
    n_tied = col("_tie_elsewhere") + count("*").over(
        window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    return counted_df.select(
        *df.columns,
        when(col("_value").isNotNull(), min_rank + (n_tied - 1) / 2).alias("avg_rank"),
        (col("_group_elsewhere") + count("*").over(unbounded_window)).alias(
            "group_size"
        ),
    )


def _partition_by_range(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition `df` and add the partition ID as `_range`. Materialized because the bounds are sampled."""
    return materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )


def _with_cross_partition_counts(df: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """Add each named key's row count in earlier range partitions (`_before`) and in all other ones (`_elsewhere`).

    The keys must have the same type and disjoint values, so one pass counts them all. Only a partition's first and
    last values can span its boundaries, so the broadcast has at most two rows per key and partition.
    """
    counts_df = (
        df.select(explode(array(*keys.values())).alias("_key"), "_range")
        .groupBy("_key", "_range")
        .count()
    )
    key_window = Window.partitionBy("_key")
    totals = {
        "_before": F.sum("count").over(before(key_window.orderBy("_range"))),
        "_elsewhere": F.sum("count").over(key_window) - col("count"),
    }
    boundary_counts_df = broadcast(
        counts_df.withColumns(totals).drop("count").filter("_elsewhere > 0")
    )
    for prefix, key in keys.items():
        joined_df = df.withColumn("_key", key).join(
            boundary_counts_df, ["_key", "_range"], "left"
        )
        df = joined_df.withColumns(
            {prefix + suffix: zero_if_null(suffix) for suffix in totals}
        ).drop("_key", *totals)
    return df
