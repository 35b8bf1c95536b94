"""Join theme members to daily stock data packed into arrays.

Members x dates is by far the largest table in this library, so each stock's rows are first packed into a *history*:
one row with an array per column, each bounded by the calendar length. Joins and shuffles operate on histories, which
are exploded only in the task that aggregates or writes them.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    collect_set,
    desc,
    get,
    inline,
    isnull,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from basketworks.operators.skew import is_bucketed, salted_join, sliced_join, spread
from basketworks.workspace import materialize


def pack_histories(rows: DataFrame, *values: str, key: str = "code") -> DataFrame:
    """Return one history per `key`, with `trade_date` and `values` as arrays sorted by date.

    Expects at most one row per key and date. Input that is already packed is not packed again.
    """
    fields = ["trade_date", *values]
    rows = rows.select(key, *fields)
    if isinstance(rows.schema["trade_date"].dataType, ArrayType):
        return rows
    # Partial aggregation before the shuffle would add a sort without reducing the data.
    grouped = (rows if is_bucketed(rows, key) else rows.repartition(key)).groupBy(key)
    collected = grouped.agg(sort_array(collect_list(struct(*fields))).alias("days"))
    return collected.select(key, *[f"days.{name}" for name in fields])


def pack_deduplicated(rows: DataFrame, *values: str) -> DataFrame:
    """Deduplicate by stock and date and pack into histories in one shuffle, keeping the greatest row on conflict.

    Exact duplicates are dropped map-side, so even a heavily duplicated stock shuffles only its distinct rows.
    """
    fields = ["trade_date", *values]
    collected = rows.groupBy("code").agg(
        sort_array(collect_set(struct(*fields))).alias("days")
    )
    last_per_date = F.filter(
        "days",
        lambda day, i: ~day["trade_date"].eqNullSafe(get("days", i + 1)["trade_date"]),
    )
    return collected.withColumn("days", last_per_date).select(
        "code", *[f"days.{name}" for name in fields]
    )


def pack_latest_versions(rows: DataFrame, *values: str, version: str) -> DataFrame:
    """Pack the highest `version` of each stock and date into histories, using one shuffle and one sort."""
    fields = ["trade_date", *values]

    def pack_table(table: pa.Table) -> pa.RecordBatch:
        codes, *arrays = (column.combine_chunks() for column in table.columns)
        is_new_stock, is_new_day = (
            np.append(True, pc.not_equal(arr[1:], arr[:-1]))
            for arr in (codes, arrays[0])
        )
        is_latest = is_new_stock | is_new_day
        offsets = np.flatnonzero(np.append(is_new_stock[is_latest], True)).astype(
            np.int32
        )
        histories = [
            pa.ListArray.from_arrays(offsets, array.filter(is_latest))
            for array in arrays
        ]
        return pa.record_batch(
            [codes.filter(is_new_stock), *histories], names=table.column_names
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Buffer each batch's last stock, since its rows may continue in the next batch.
        pending = []
        for batch in filter(len, batches):
            table = pa.Table.from_batches([*pending, batch])
            if n_complete_rows := pc.index(table["code"], table["code"][-1]).as_py():
                yield pack_table(table[:n_complete_rows])
            pending = table[n_complete_rows:].to_batches()
        if pending:
            yield pack_table(pa.Table.from_batches(pending))

    rows_with_code = rows.filter(col("code").isNotNull())
    sorted_rows = rows_with_code.repartition("code").sortWithinPartitions(
        "code", "trade_date", desc(version)
    )
    schema = rows.select("code", *[F.array(name).alias(name) for name in fields]).schema
    return sorted_rows.select("code", *fields).mapInArrow(pack_partition, schema)


def materialize_unless_bucketed(df: DataFrame) -> DataFrame:
    """Materialize `df` unless it is bucketed by code: stored buckets are cheap to rescan and keep their partitioning."""
    return df if is_bucketed(df, "code") else materialize(df)


def _explode_history_arrays(joined: DataFrame, histories: DataFrame) -> DataFrame:
    array_cols = [name for name in histories.columns if name != "code"]
    passthrough_cols = [name for name in joined.columns if name not in array_cols]
    return joined.select(*passthrough_cols, inline(arrays_zip(*array_cols)))


def unpack_histories(histories: DataFrame) -> DataFrame:
    """Explode histories to one row per code and date. Inverse of `pack_histories`."""
    return _explode_history_arrays(histories, histories)


def _clip_to_spells(joined: DataFrame, histories: DataFrame) -> DataFrame:
    """Slice each history to its member's validity interval, `valid_from` (inclusive) to `valid_to` (exclusive)."""
    n_before = size(F.filter("trade_date", lambda day: day < col("valid_from")))
    n_after = size(F.filter("trade_date", lambda day: day >= col("valid_to")))
    counted = joined.withColumns(
        {"_before": n_before, "_after": when(isnull("valid_to"), 0).otherwise(n_after)}
    )
    start = col("_before") + 1
    length = size("trade_date") - col("_before") - col("_after")
    sliced_cols = {
        name: F.slice(name, start, length)
        for name in histories.columns
        if name != "code"
    }
    return counted.withColumns(sliced_cols).drop(
        "_before", "_after", "valid_from", "valid_to"
    )


def join_spell_histories(spells: DataFrame, histories: DataFrame) -> DataFrame:
    """Join each membership spell to its stock's history, clipped to the validity interval. The arrays may be empty."""
    return _clip_to_spells(
        salted_join(spells, histories, ["code"], spread_by="theme", expands=True),
        histories,
    )


def member_histories(
    members: DataFrame, histories: DataFrame, as_spells: bool = False
) -> DataFrame:
    """Join each member to its stock's history, if one exists, and repartition by (theme, slice).

    Members are sorted by code, so sums are independent of input order and identical baskets give identical results.
    With `as_spells`, each history is clipped to its member's validity interval before repartitioning.
    """
    if "slice" in members.columns:
        joined = salted_join(members, histories, ["code"], spread_by="theme")
    else:
        joined = sliced_join(members, histories, key="code", group="theme")
    if as_spells:
        joined = _clip_to_spells(joined, histories)
    return spread(joined, "theme", "slice").sortWithinPartitions(
        "theme", "slice", "code"
    )


def explode_members_by_theme(
    members: DataFrame, histories: DataFrame, as_spells: bool = False
) -> DataFrame:
    """Return one row per member and history date, partitioned for aggregation by theme.

    A theme's rows are generated in one task, or one per slice, so an aggregation by theme and date is done almost
    entirely map-side.
    """
    return _explode_history_arrays(
        member_histories(members, histories, as_spells), histories
    )


def explode_member_histories(
    members: DataFrame, histories: DataFrame, as_spells: bool = False
) -> DataFrame:
    """Like `explode_members_by_theme`, but without repartitioning by theme, for member-level results."""
    joined = salted_join(members, histories, ["code"], spread_by="theme", expands=True)
    return _explode_history_arrays(
        _clip_to_spells(joined, histories) if as_spells else joined, histories
    )
