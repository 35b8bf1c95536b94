"""Skew-resistant joins, for themes with very many members and stocks that belong to very many themes.

A hot key has more rows than `spark.basketworks.sliceRows` and is salted into slices of about that size. Salting only
redistributes rows across tasks and does not change exact results.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    concat,
    count,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
)

from basketworks.workspace import materialize, get_shuffle_partitions

SLICE_ROWS_SETTING = "spark.basketworks.sliceRows"
DEFAULT_SLICE_ROWS = 2_000
# Large keys are hashed into HOT_LANES groups, and a key is hot if it exceeds HOT_SHARE of its group's rows. So fewer
# than HOT_LANES / HOT_SHARE keys are broadcast, and a large key left unsalted holds less than HOT_SHARE of the table.
HOT_LANES = 8
HOT_SHARE = 1 / 20_000
NARROW_SLICES = 16
BROADCAST_BYTES_SETTING = "spark.basketworks.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 16 << 20
_BUCKETED = "basketworks.bucketed"


def get_max_slice_rows(spark: SparkSession) -> int:
    """Return the row count above which a key may be split into slices."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


def _keys_not_null(keys: Sequence[str]) -> Column:
    return expr(" AND ".join(f"{key} IS NOT NULL" for key in keys))


def _explode_salts() -> Column:
    return expr("explode(sequence(0, _parts - 1))")


def _find_hot_keys(
    rows: DataFrame, keys: Sequence[str], size: int | None = None
) -> DataFrame:
    """Return the keys that need more than one slice, with their slice count as `_parts`."""
    size = size or get_max_slice_rows(rows.sparkSession)
    counts_df = (
        rows.filter(_keys_not_null(keys)).groupBy(*keys).agg(count("*").alias("_rows"))
    )
    hash_group_total = F.sum("_rows").over(
        Window.partitionBy(pmod(F.hash(*keys), lit(HOT_LANES)))
    )
    large_keys = counts_df.filter(col("_rows") > size).withColumn(
        "_share", col("_rows") / hash_group_total
    )
    hot_keys = large_keys.filter(col("_share") > HOT_SHARE)
    return broadcast(
        hot_keys.select(*keys, ceil(col("_rows") / size).cast("int").alias("_parts"))
    )


def _with_salt_counts(
    rows: DataFrame, hot_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return rows.join(hot_keys, list(keys), "left").fillna({"_parts": 1})


def mark_bucketed(rows: DataFrame, key: str) -> DataFrame:
    """Record in the column metadata that `rows` is bucketed by `key`, so that joins avoid shuffling it."""
    return rows.withMetadata(key, {_BUCKETED: True})


def is_bucketed(rows: DataFrame, *keys: str) -> bool:
    """Return whether `keys` is a single column that still has the metadata set by `mark_bucketed`."""
    return len(keys) == 1 and _BUCKETED in rows.schema[keys[0]].metadata


def _bucket_join(
    many: DataFrame, one: DataFrame, keys: Sequence[str], spread_by: str, how: str
) -> DataFrame:
    """Join by shuffling `many` to the buckets of `one`. Only hot-key rows of `one` are shuffled, once per salt."""
    hot_keys = broadcast(materialize(_find_hot_keys(many, keys)))
    if hot_keys.isEmpty():
        return many.join(one.hint("merge"), list(keys), how)
    unsalted_df = many.join(hot_keys, list(keys), "left_anti").join(
        one.hint("merge"), list(keys), how
    )
    return unsalted_df.unionByName(
        _join_on_salt(
            many.join(hot_keys, list(keys)),
            one.join(hot_keys, list(keys)),
            keys,
            spread_by,
            how,
        )
    )


def salted_join(
    many: DataFrame,
    one: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    expands: bool = False,
) -> DataFrame:
    """Run an inner, left, semi or anti join where `many` may be arbitrarily skewed and `one` has few rows per key.

    Hot keys are salted with the hash of `spread_by`, and their matches in `one` are replicated for every salt. Rows
    with a null key never match, so their salt is unbounded. Set `expands` if the result is about to be exploded.
    """
    if is_bucketed(one, *keys):
        return _bucket_join(many, one, keys, spread_by, how)
    hot_keys = _find_hot_keys(many, keys)
    return _join_on_salt(
        _with_salt_counts(many, hot_keys, keys),
        _with_salt_counts(one, hot_keys, keys),
        keys,
        spread_by,
        how,
        expands,
    )


def sliced_join(pairs: DataFrame, one: DataFrame, key: str, group: str) -> DataFrame:
    """Combine `salted_join` on `key` with `with_slices` on `group`, finding the hot keys of both in one pass."""

    def tag_key(col_name: str) -> Column:
        return concat(lit(f"{col_name}="), col(col_name).cast("string"))

    def add_salt_counts(rows: DataFrame, col_name: str) -> DataFrame:
        return _with_salt_counts(
            rows.withColumn("_tagged", tag_key(col_name)), hot_keys, ["_tagged"]
        ).drop("_tagged")

    if is_bucketed(one, key):
        return _bucket_join(
            with_slices(pairs, [group], key), one, [key], group, "inner"
        )
    hot_keys = _find_hot_keys(
        pairs.select(explode(array(tag_key(key), tag_key(group))).alias("_tagged")),
        ["_tagged"],
    )
    sliced_df = _assign_slices(add_salt_counts(pairs, group), key)
    return _join_on_salt(
        add_salt_counts(sliced_df, key), add_salt_counts(one, key), [key], group
    )


def _join_on_salt(
    many: DataFrame,
    one: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    expands: bool = False,
) -> DataFrame:
    salt = when(_keys_not_null(keys), pmod(F.hash(spread_by), "_parts")).otherwise(
        F.hash(spread_by)
    )
    salted_df = many.withColumn("_salt", salt).drop("_parts")
    replicated_df = one.withColumn("_salt", _explode_salts()).drop("_parts")
    if expands:
        salted_df = spread(salted_df, *keys, "_salt")
        replicated_df = spread(replicated_df, *keys, "_salt")
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` across all shuffle partitions.

    Use this before a large fan-out: Spark would otherwise coalesce the partitions based on their current size.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_id: str, right_id: str
) -> DataFrame:
    """Run a many-to-many inner join, salting both sides so that a hot key has one tile per pair of slices."""
    hot_keys = {
        "_row": _find_hot_keys(left, keys),
        "_column": _find_hot_keys(right, keys),
    }

    def assign_tiles(
        rows: DataFrame, axis: str, other_axis: str, spread_by: str
    ) -> DataFrame:
        salted_df = (
            _with_salt_counts(rows, hot_keys[axis], keys)
            .withColumn(axis, pmod(F.hash(spread_by), "_parts"))
            .drop("_parts")
        )
        replicated_df = (
            _with_salt_counts(salted_df, hot_keys[other_axis], keys)
            .withColumn(other_axis, _explode_salts())
            .drop("_parts")
        )
        return spread(replicated_df, *keys, *hot_keys)

    left_tiles = assign_tiles(left, "_row", "_column", left_id)
    right_tiles = assign_tiles(right, "_column", "_row", right_id)
    return left_tiles.join(right_tiles, [*keys, *hot_keys]).drop(*hot_keys)


def replicated_join(
    many: DataFrame,
    one: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run a salted join with a fixed salt count, for a `one` narrow enough to replicate in full for every salt.

    This skips hot-key detection. With more shuffle partitions than `NARROW_SLICES`, so few salts would leave tasks
    idle, so it falls back to `salted_join`, which salts hot keys by size and does not replicate the other keys.
    """
    if get_shuffle_partitions(many.sparkSession) > NARROW_SLICES:
        return salted_join(many, one, keys, spread_by, how)
    salted_df = many.withColumn("_salt", pmod(F.hash(spread_by), lit(NARROW_SLICES)))
    replicated_df = one.withColumn(
        "_salt", explode(sequence(lit(0), lit(NARROW_SLICES - 1)))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def filter_join(
    many: DataFrame,
    reference_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str,
) -> DataFrame:
    """Filter `many` with a semi or anti `replicated_join` against the keys of `reference_df`."""
    return replicated_join(
        many, reference_df.select(*keys), keys, spread_by, how
    ).select(*many.columns)


def lookup_join(
    many: DataFrame,
    one: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Broadcast-join `one` if it is small, to avoid an expensive shuffle of `many`; otherwise use `salted_join`.

    Small means at most `spark.basketworks.broadcastBytes` as JSON. `one` is read twice, so materialize it first.
    """
    max_bytes = int(
        one.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    [(size_bytes,)] = one.agg(F.sum(octet_length(to_json(struct("*"))))).collect()
    if (size_bytes or 0) <= max_bytes:
        return many.join(broadcast(one), list(keys), how)
    return salted_join(many, one, keys, spread_by, how)


def with_slices(
    rows: DataFrame, keys: Sequence[str], spread_by: str, size: int | None = None
) -> DataFrame:
    """Add `n_slices`, which is 1 unless the row's key is hot, and the row's 0-based `slice`."""
    return _assign_slices(
        _with_salt_counts(rows, _find_hot_keys(rows, keys, size), keys), spread_by
    )


def _assign_slices(rows: DataFrame, spread_by: str) -> DataFrame:
    return rows.withColumnRenamed("_parts", "n_slices").withColumn(
        "slice", pmod(F.hash(spread_by), "n_slices")
    )
