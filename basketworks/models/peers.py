"""Find each theme's most correlated peers using nearest-neighbor search over return vectors.

Themes are clustered into about sqrt(n) cells. Each theme probes its own cell first, which gives a search radius: an
upper bound on the distance to its farthest peer. A cell whose boundary is outside that radius cannot contain a peer, so
probing all remaining cells gives exact results.

A small fraction of the radius is enough when the market is well clustered, but not when it is diffuse. An exact search
on a sample of themes therefore calibrates the fraction needed for the target recall. Correlations are always exact.

The number of probes per theme grows with the number of cells. To limit shuffle volume, the cells are concatenated and
split into a few shards, and a theme's vector is sent once to each shard it probes, along with its list of cells.
"""

import math
from collections.abc import Iterator
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    flatten,
    floor,
    inline,
    lit,
    percentile,
    pmod,
    sequence,
    sqrt,
    transform,
    when,
    xxhash64,
)

from basketworks.functions.returns import COMPARISON_DECIMALS, round_for_comparison
from basketworks.models.vectors import to_matrix, fit_balanced_centers, nearest_centers
from basketworks.operators.ranking import top_n_per_group
from basketworks.operators.skew import get_max_slice_rows
from basketworks.workspace import materialize

N_PEERS = 5
TARGET_RECALL = 0.97
# Number of themes searched exactly to calibrate the radius fraction for the rest.
CALIBRATION_THEMES = 200
# Minimum average cell size, as a multiple of the number of peers requested.
THEMES_PER_CELL_FACTOR = 8
KMEANS_ITERATIONS = 5
# Approximate slices per task on each side (probes and candidates): by default 70 MB per side for a year of daily data.
TILE_SLICES = 16
MIN_SHARDS = 4
PAIRS_PER_BATCH = 2**22
# Maximum difference in distance between peers whose correlations round to the same value.
TIE_DISTANCE = math.sqrt(2 * 10**-COMPARISON_DECIMALS)
MATCH_SCHEMA = "theme string, peer string, correlation double"


def find_correlated_peers(
    vectors: DataFrame, n_peers: int = N_PEERS, recall: float = TARGET_RECALL
) -> DataFrame:
    """Return `n_peers` rows of (theme, position, peer, correlation) per theme, or fewer if there are too few themes.

    `recall` is the approximate fraction of true peers returned. A value of 1 makes the search exact.
    """
    if not 0 < recall <= 1:
        raise ValueError("the recall must lie above 0 and not above 1")
    if vectors.isEmpty():
        return vectors.selectExpr(
            "theme", "0 AS position", "theme AS peer", "0D AS correlation"
        )
    return PeerSearch(vectors, n_peers, recall).peers()


class PeerSearch:
    """A cell index over a non-empty DataFrame of vectors. Searches each theme's own cell, then nearby cells."""

    def __init__(
        self, vectors: DataFrame, n_peers: int = N_PEERS, recall: float = TARGET_RECALL
    ):
        self.spark = vectors.sparkSession
        self.n_peers = n_peers
        self.recall = recall
        vectors = vectors.select("theme", "vector")
        # Ties are broken by ascending name, so only the first n_peers + 1 themes with identical vectors can be peers.
        candidates = materialize(
            top_n_per_group(vectors, ["vector"], ["theme"], n_peers + 1).drop(
                "position"
            )
        )
        n_candidates = candidates.count()
        n_cells = max(
            1,
            min(
                math.isqrt(n_candidates),
                n_candidates // (THEMES_PER_CELL_FACTOR * n_peers),
            ),
        )
        self.centers = fit_balanced_centers(
            candidates, "theme", n_cells, KMEANS_ITERATIONS
        )
        cell = nearest_centers(self.spark, self.centers)[0]
        self.themes, self.candidates = (
            materialize(df.withColumn("cell", cell)) for df in (vectors, candidates)
        )
        cell_sizes = dict(self.candidates.groupBy("cell").count().collect())
        self._cell_starts = [
            0,
            *accumulate(
                cell_sizes.get(cell_id, 0) for cell_id in range(len(self.centers))
            ),
        ]
        local_matches = self._search_cells(
            self.themes.withColumn("cells", array("cell"))
        )
        self.at_home = materialize(_best(local_matches, n_peers))

    @cached_property
    def visits(self) -> DataFrame:
        """Each theme's vector and the additional `cells` it must probe."""
        return self._visits(
            self.themes, 1.0 if self.recall == 1 else self._calibrated_reach()
        ).drop("reaches")

    def _calibrated_reach(self) -> float:
        """Estimate the fraction of the search radius needed for the target recall, using an exact search on a sample."""
        sample = materialize(
            self.candidates.orderBy(xxhash64(lit("sample"), "theme")).limit(
                CALIBRATION_THEMES
            )
        )
        probes = self._visits(sample, 1.0)
        local_matches = self.at_home.join(sample, "theme", "left_semi").drop("position")
        exact_peers = _best(
            local_matches.unionByName(self._search_cells(probes)), self.n_peers
        )
        peer_cells = exact_peers.join(
            self.candidates.select(col("theme").alias("peer"), "cell"), "peer"
        )
        cell_distances = probes.select(
            "theme", inline(arrays_zip("cells", "reaches")).alias("cell", "reach")
        )
        required_fractions = peer_cells.join(
            cell_distances, ["theme", "cell"], "left"
        ).fillna({"reach": 0.0})
        return (
            required_fractions.agg(percentile("reach", self.recall)).first()[0] or 0.0
        )

    def _visits(self, themes: DataFrame, radius_fraction: float) -> DataFrame:
        """Find the other `cells` whose boundary is within `radius_fraction` of each theme's search radius.

        The `reaches` column holds the distance to each cell's boundary as a fraction of that radius.
        """
        kth_distance = when(
            count("*") == self.n_peers, sqrt(2 - 2 * F.min("correlation"))
        )
        radii = self.at_home.groupBy("theme").agg(kth_distance.alias("radius"))
        with_radius = themes.join(radii, "theme", "left").fillna({"radius": math.inf})
        with_cells = materialize(
            with_radius.withColumn("cells", self._cells_within(radius_fraction))
        )
        return with_cells.select("theme", "vector", "cells.*").toDF(
            "theme", "vector", "cells", "reaches"
        )

    def _cells_within(self, radius_fraction: float) -> Column:
        broadcast_centers = self.spark.sparkContext.broadcast(self.centers)

        @arrow_udf("cell array<int>, reach array<double>")
        def find_nearby_cells(
            vectors: pa.Array, cells: pa.Array, radii: pa.Array
        ) -> pa.Array:
            centers, results = broadcast_centers.value, []
            sq_norms = (centers * centers).sum(axis=1)
            for vector, cell, radius in zip(
                to_matrix(vectors), cells.to_numpy(), radii.to_numpy(), strict=True
            ):
                distance_scores = sq_norms / 2 - centers @ vector
                center_distances = np.sqrt(
                    np.maximum(
                        sq_norms + sq_norms[cell] - 2 * centers @ centers[cell], 1e-18
                    )
                )
                fractions = (
                    (distance_scores - distance_scores[cell])
                    / center_distances
                    / (radius + TIE_DISTANCE)
                )
                fractions[cell] = math.inf
                results.append(
                    (
                        np.flatnonzero(fractions <= radius_fraction).astype(np.int32),
                        fractions[fractions <= radius_fraction],
                    )
                )
            return pa.array(
                results,
                pa.struct(
                    {"cell": pa.list_(pa.int32()), "reach": pa.list_(pa.float64())}
                ),
            )

        return find_nearby_cells("vector", "cell", "radius")

    def _search_cells(self, probes: DataFrame) -> DataFrame:
        """Match probes with the candidates in their `cells`, cogrouped by shard and salt (the `lane` column)."""
        n_peers = self.n_peers
        tile_rows = TILE_SLICES * get_max_slice_rows(self.spark)
        shard_rows = min(tile_rows, math.ceil(self._cell_starts[-1] / MIN_SHARDS))
        cell_offsets = expr(f"array({', '.join(map(str, self._cell_starts))})")

        def offset_to_shard(offset: Column) -> Column:
            return floor(offset / shard_rows)

        def cell_to_shards(cell: Column) -> Column:
            return sequence(
                offset_to_shard(cell_offsets[cell]),
                offset_to_shard(cell_offsets[cell + 1] - 1),
            )

        start = cell_offsets[col("cell")]
        stop = cell_offsets[col("cell") + 1]
        sharded_candidates = self.candidates.withColumn(
            "shard", offset_to_shard(start + pmod(F.hash("theme"), stop - start))
        )
        sharded_probes = probes.withColumn(
            "shard",
            explode(array_distinct(flatten(transform("cells", cell_to_shards)))),
        )
        salt_counts = broadcast(
            sharded_probes.groupBy("shard").agg(
                ceil(count("*") / tile_rows).alias("n_lanes")
            )
        )

        def group_by_tile(df: DataFrame, salt: Column, cell_col: str) -> GroupedData:
            salted = df.join(salt_counts, "shard").withColumn("lane", salt)
            names = ["shard", "lane", "theme", "vector", cell_col]
            return salted.select(*[col(name).alias(name) for name in names]).groupBy(
                "shard", "lane"
            )

        probe_salt = pmod(F.hash("theme"), "n_lanes")
        all_salts = expr("explode(sequence(0, n_lanes - 1))")
        tiles = group_by_tile(sharded_probes, probe_salt, "cells").cogroup(
            group_by_tile(sharded_candidates, all_salts, "cell")
        )
        return tiles.applyInArrow(
            lambda left, right: _find_best_matches(left, right, n_peers), MATCH_SCHEMA
        )

    def peers(self) -> DataFrame:
        """Return each theme's top matches across its own cell and the additional cells it probes."""
        matches = self.at_home.drop("position").unionByName(
            self._search_cells(self.visits)
        )
        return _best(matches, self.n_peers).select(
            "theme", "position", "peer", "correlation"
        )

    def compared_share(self) -> float:
        """Return the fraction of all theme pairs whose correlation is computed, excluding the calibration search."""
        probed_cells = self.themes.select("cell").union(
            self.visits.select(explode("cells"))
        )
        probe_counts = probed_cells.groupBy("cell").agg(count("*").alias("n_searches"))
        n_pairs = probe_counts.join(
            self.candidates.groupBy("cell").count(), "cell"
        ).agg(expr("sum(n_searches * count)"))
        return n_pairs.first()[0] / self.themes.count() ** 2


def _best(matches: DataFrame, n_peers: int) -> DataFrame:
    return top_n_per_group(
        matches,
        ["theme"],
        [round_for_comparison("correlation").desc(), "peer"],
        n_peers,
    )


def _iter_cell_batches(
    probes: pa.Table, candidates: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each cell's probe and candidate row indices in batches of about `PAIRS_PER_BATCH` pairs."""
    cell_lists = probes["cells"].combine_chunks()
    candidate_cells = candidates["cell"].to_numpy()
    probe_cells = cell_lists.flatten().to_numpy()
    probe_idx = cell_lists.value_parent_indices().to_numpy()
    for cell in np.intersect1d(probe_cells, candidate_cells):
        rows = probe_idx[probe_cells == cell]
        columns = np.flatnonzero(candidate_cells == cell)
        batch_size = max(1, PAIRS_PER_BATCH // len(columns))
        for start in range(0, len(rows), batch_size):
            yield rows[start : start + batch_size], columns


def _top_n_per_row(correlations: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of each row's top `n` entries. Ties go to the lowest index; -inf means missing."""
    remaining_scores = correlations.round(COMPARISON_DECIMALS)
    rows = np.arange(len(correlations))
    indices, values = [], []
    for _ in range(n):
        best_idx = remaining_scores.argmax(axis=1)
        indices.append(best_idx)
        values.append(
            np.where(
                np.isfinite(remaining_scores[rows, best_idx]),
                correlations[rows, best_idx],
                -np.inf,
            )
        )
        remaining_scores[rows, best_idx] = -np.inf
    return np.stack(indices, axis=1), np.stack(values, axis=1)


def _find_best_matches(
    probes: pa.Table, candidates: pa.Table, n_peers: int
) -> pa.Table:
    """Return each probe's top `n_peers` matches among the candidates in its cells, excluding self-matches."""
    top_peers = np.zeros((len(probes), n_peers), int)
    top_scores = np.full((len(probes), n_peers), -np.inf)
    if len(probes) and len(candidates):
        candidates = candidates.sort_by("theme")
        probe_matrix = to_matrix(probes["vector"])
        candidate_matrix = to_matrix(candidates["vector"])
        self_idx = (
            pc.index_in(probes["theme"], candidates["theme"].combine_chunks())
            .fill_null(-1)
            .to_numpy()
        )
        for rows, columns in _iter_cell_batches(probes, candidates):
            correlations = np.clip(
                probe_matrix[rows] @ candidate_matrix[columns].T, -1, 1
            )
            correlations[self_idx[rows, None] == columns] = -np.inf
            indices, scores = _top_n_per_row(correlations, n_peers)
            peers, scores = np.hstack([top_peers[rows], columns[indices]]), np.hstack(
                [top_scores[rows], scores]
            )
            order = np.lexsort((peers, -scores.round(COMPARISON_DECIMALS)))[:, :n_peers]
            top_peers[rows], top_scores[rows] = (
                np.take_along_axis(arr, order, axis=1) for arr in (peers, scores)
            )
    is_match = np.isfinite(top_scores)
    matches = [
        probes["theme"].take(is_match.nonzero()[0]),
        candidates["theme"].take(top_peers[is_match]),
        top_scores[is_match],
    ]
    return pa.table(matches, names=["theme", "peer", "correlation"])
