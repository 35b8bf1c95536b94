"""Exact top-k inner product search over norm-sorted vectors (based on LEMP and FEXIPRO).

Candidates are range-partitioned into bands by descending norm; queries are hash-partitioned into blocks. Each task
searches one (block, band) tile. The highest-norm band is searched first to set a score threshold for each query. The
Cauchy-Schwarz inequality then prunes the bands, and the vectors within them, whose norms are too small to reach it.

Within a band, an SVD rotation concentrates most of the vectors' energy in the leading coordinates. The partial inner
product over those, plus the product of the two residual norms, is an upper bound on the score. Exact integer scores are
computed only for pairs whose bound reaches the query's k-th best score. Nothing is broadcast without a size check, and
bands stay balanced regardless of duplicate vectors.

Each band is shuffled once per block, so vectors are cast to the narrowest lossless type and blocks are as large as that
type allows.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    spark_partition_id,
    sqrt,
    transform,
    when,
)

from basketworks.llm.arrays import flatten_list_array
from basketworks.operators.skew import lookup_join
from basketworks.workspace import materialize_table

# Fraction of a band's total squared norm captured by the leading rotated coordinates.
LEADING_ENERGY = 0.8
# Bounds are widened by this fraction of |query| * |candidate|, well above their rounding error.
BOUND_TOLERANCE = 1e-9
_FIRST_STEP = 64
_LARGEST_STEP = 2048
_QUERIES_PER_PASS = 512
_VALUES_PER_PASS = 1 << 20
_INT64_INFO = np.iinfo(np.int64)
_HIT_SCHEMA = "query_id long, vec_id long, score long"
# Spark types used to shuffle vector components, keyed by size in bytes.
_COMPONENT_TYPES = {1: "tinyint", 2: "smallint", 4: "int", 8: "double"}


def quantize(vector: Column, scale: int = 256) -> Column:
    """Quantize each component to floor(scale * x), stored as a double to avoid integer overflow."""
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    return transform(
        scaled, lambda x: when(F.abs(x) < 2.0**53, floor(x).cast("double")).otherwise(x)
    )


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int = 5, tile_values: int = 1 << 21
) -> DataFrame:
    """Return the `k` highest inner products per query as query_id, rank (1-based), vec_id and score.

    Both inputs have columns (vec_id, vector) with integer-valued components. Ties go to the lower vec_id, and candidates
    with the query's own id are excluded. Rows with a null id, a null vector, or a null or non-finite component are
    dropped. Shorter vectors are zero-padded, and scores are clamped to the int64 range. Duplicate candidates are kept;
    queries are deduplicated by id, keeping the greatest vector. Each task holds about `tile_values` candidate
    components as doubles, plus the same number of bytes of queries.
    """
    queries = materialize_table(
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )
    query_vecs = _Vectors.measure(queries)
    candidate_vecs = _Vectors.measure(_filter_valid_vectors(candidates))
    partitioned = candidate_vecs.rows.repartitionByRange(
        candidate_vecs.n_parts(tile_values), desc("norm"), "vec_id"
    )
    banded = materialize_table(partitioned.withColumn("band", spark_partition_id()))
    band_max_norms = materialize_table(
        banded.groupBy("band").agg(F.max("norm").alias("longest"))
    )
    [(last_band,)] = band_max_norms.agg(F.max("band")).collect()
    n_blocks = query_vecs.n_parts(
        tile_values * max(_COMPONENT_TYPES) // query_vecs.component_bytes
    )
    query_blocks = query_vecs.rows.withColumn(
        "block", pmod(F.hash("vec_id"), lit(n_blocks))
    )

    def search_bands(probes: DataFrame, bands: DataFrame) -> DataFrame:
        replicated_bands = bands.withColumn(
            "block", explode(sequence(lit(0), lit(n_blocks - 1)))
        )
        tiles = probes.groupBy("block", "band").cogroup(
            replicated_bands.groupBy("block", "band")
        )
        return tiles.applyInArrow(
            lambda block, band: _search_tile(block, band, k), _HIT_SCHEMA
        )

    first_probes = query_blocks.withColumns({"band": lit(0), "to_beat": lit(-math.inf)})
    first_hits = materialize_table(
        search_bands(first_probes, banded.filter("band = 0"))
    )
    thresholds = first_hits.groupBy(col("query_id").alias("vec_id")).agg(
        when(
            (count("*") == k) & (F.min("score") > int(_INT64_INFO.min)),
            F.min("score").cast("double"),
        ).alias("to_beat")
    )
    later_bands = explode(sequence(lit(1), lit(max(last_band or 0, 1))))
    probes = (
        query_blocks.join(thresholds, "vec_id", "left")
        .fillna({"to_beat": -math.inf})
        .withColumn("band", later_bands)
    )
    probes = lookup_join(probes, band_max_norms, ["band"], spread_by="vec_id")
    eligible_probes = probes.filter(
        col("norm") * col("longest") * (1 + BOUND_TOLERANCE) >= col("to_beat")
    )
    hits = first_hits.unionByName(
        search_bands(eligible_probes, banded.filter("band > 0"))
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(
        col("vec_id").cast("long"), col("vector").cast("array<double>")
    )
    return typed_df.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: F.abs(x) < math.inf)
    )


class _Vectors(NamedTuple):
    """Rows of (vec_id, vector, norm) in the narrowest lossless type, with their total component count after padding."""

    rows: DataFrame
    n_values: int
    component_bytes: int

    @classmethod
    def measure(cls, df: DataFrame) -> "_Vectors":
        magnitude = greatest(array_max("vector"), -1 - array_min("vector"))
        [(n_rows, n_dims, max_magnitude)] = df.agg(
            count("*"), F.max(size("vector")), F.max(magnitude)
        ).collect()
        n_bytes = next(
            (n for n in _COMPONENT_TYPES if (max_magnitude or 0) < 2 ** (8 * n - 1)),
            max(_COMPONENT_TYPES),
        )
        norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + x * x))
        downcast = df.select(
            "vec_id",
            col("vector").cast(f"array<{_COMPONENT_TYPES[n_bytes]}>"),
            norm.alias("norm"),
        )
        return cls(downcast, n_rows * (n_dims or 1), n_bytes)

    def n_parts(self, values_per_partition: int) -> int:
        """Return enough partitions for each to fit in a tile and for the tile grid to use all cores."""
        n_cores = self.rows.sparkSession.sparkContext.defaultParallelism
        return max(
            math.ceil(self.n_values / values_per_partition), math.isqrt(n_cores) + 1
        )


def _to_matrix(table: pa.Table, n_dims: int) -> np.ndarray:
    values, offsets = flatten_list_array(table["vector"].combine_chunks())
    matrix = np.zeros((len(offsets) - 1, n_dims))
    matrix[np.arange(n_dims) < np.diff(offsets)[:, None]] = values
    return matrix


def _search_tile(block: pa.Table, band: pa.Table, k: int) -> pa.Table:
    hits = [np.empty((3, 0), np.int64)]
    if len(block) and len(band):
        band = band.sort_by([("norm", "descending"), ("vec_id", "ascending")])
        n_dims = max(
            1,
            *(
                pc.max(pc.list_value_length(table["vector"])).as_py()
                for table in (block, band)
            ),
        )
        with np.errstate(over="ignore", invalid="ignore"):
            candidate_band = _CandidateBand(
                band["vec_id"].to_numpy(), _to_matrix(band, n_dims)
            )
            for start in range(0, len(block), _QUERIES_PER_PASS):
                batch = block.slice(start, _QUERIES_PER_PASS)
                ids, thresholds = (
                    batch["vec_id"].to_numpy(),
                    batch["to_beat"].to_numpy().copy(),
                )
                hits.append(
                    candidate_band.best(ids, _to_matrix(batch, n_dims), thresholds, k)
                )
    return pa.table(list(np.concatenate(hits, axis=1)), ["query_id", "vec_id", "score"])


class _CandidateBand:
    """Candidates sorted by descending norm, with their SVD rotation. Bound checks never prune on overflow."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids = ids
        self.vectors = vectors
        self.norms = np.linalg.norm(vectors, axis=1)
        scaled = vectors / max(1.0, np.abs(vectors).max())
        self.rotation, energy, _ = np.linalg.svd(scaled.T @ scaled)
        self.n_leading = 1 + np.searchsorted(
            np.cumsum(energy), LEADING_ENERGY * energy.sum()
        )
        self.sketches = self._sketch(vectors)

    def _sketch(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leading rotated coordinates and residual norm. Sketch inner products upper-bound the scores."""
        rotated = vectors @ self.rotation
        return np.column_stack(
            [
                rotated[:, : self.n_leading],
                np.linalg.norm(rotated[:, self.n_leading :], axis=1),
            ]
        )

    def best(
        self, ids: np.ndarray, queries: np.ndarray, thresholds: np.ndarray, k: int
    ) -> np.ndarray:
        """Return query id, candidate id and score for each query's top `k` hits at or above its threshold."""
        sketches = self._sketch(queries)
        norms = np.linalg.norm(queries, axis=1)
        hits = np.empty((3, 0), np.int64)
        active = np.arange(len(ids))
        start = 0
        step = _FIRST_STEP
        while start < len(self.ids):
            norm_bounds = norms * self.norms[start]
            active = active[
                ~(norm_bounds[active] * (1 + BOUND_TOLERANCE) < thresholds[active])
            ]
            if not len(active):
                break
            sketch_bounds = sketches[active] @ self.sketches[start : start + step].T
            rows, columns = np.nonzero(
                ~(
                    sketch_bounds
                    < (thresholds - BOUND_TOLERANCE * norm_bounds)[active, None]
                )
            )
            rows, columns = active[rows], start + columns
            scores = self._scores(
                queries, rows, columns, fits_long=norm_bounds[active].max() < 2.0**62
            )
            is_eligible = (scores >= thresholds[rows]) & (
                ids[rows] != self.ids[columns]
            )
            hits = np.concatenate(
                [hits, np.stack([rows, self.ids[columns], scores])[:, is_eligible]],
                axis=1,
            )
            hits = hits[:, np.lexsort((hits[1], ~hits[2], hits[0]))]
            rank = 1 + np.arange(hits.shape[1]) - np.searchsorted(hits[0], hits[0])
            is_kth = (rank == k) & (hits[2] > _INT64_INFO.min)
            thresholds[hits[0, is_kth]] = hits[2, is_kth]
            hits = hits[:, rank <= k]
            start = start + step
            step = min(2 * step, _LARGEST_STEP)
        return np.stack([ids[hits[0]], hits[1], hits[2]])

    def _scores(
        self,
        queries: np.ndarray,
        rows: np.ndarray,
        columns: np.ndarray,
        fits_long: bool,
    ) -> np.ndarray:
        scores = np.empty(len(rows), np.int64)
        batch_size = max(1, _VALUES_PER_PASS // queries.shape[1])
        to_int = (
            (lambda matrix: matrix.astype(np.int64))
            if fits_long
            else np.frompyfunc(int, 1, 1)
        )
        for start in range(0, len(rows), batch_size):
            batch = slice(start, start + batch_size)
            products = to_int(queries[rows[batch]]) * to_int(
                self.vectors[columns[batch]]
            )
            scores[batch] = np.clip(
                products.sum(axis=1), _INT64_INFO.min, _INT64_INFO.max
            )
        return scores
