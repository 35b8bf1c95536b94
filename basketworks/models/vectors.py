"""Calendar-aligned return vectors and the vector operations shared by the models."""

from collections.abc import Iterator, Sequence
from datetime import date
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, lit, size, xxhash64

from basketworks.operators.prices import build_return_histories
from basketworks.workspace import materialize

# Maximum number of values across a model's centers: 512 MB, or 240,000 centers over a year of trading days.
MAX_CENTER_VALUES = 2**26
SEED = 7


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length arrays to a matrix with one row per array."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_padded_matrix(arrays: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow column of arrays to a NaN-padded matrix with one column per array."""
    lengths = arrays.value_lengths().to_numpy()
    padded = np.full((lengths.max(), len(arrays)), np.nan)
    padded.T[np.arange(len(padded)) < lengths[:, None]] = arrays.flatten().to_numpy()
    return padded


def build_return_vectors(
    histories: DataFrame, key: str, trading_days: Sequence[date]
) -> DataFrame:
    """Materialize one row per return history with its `volatility` and `vector`, excluding constant series.

    The vector holds `ret` for every trading day (0 where missing), centered and normalized to unit length, so the dot
    product of two vectors is their correlation.
    """
    calendar = pa.array(trading_days, pa.date32())
    n_days = len(trading_days)

    def standardize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Returns on non-trading days are written to an extra column, which is then dropped.
            day_idx = (
                pc.index_in(batch["trade_date"].flatten(), calendar)
                .fill_null(n_days)
                .to_numpy()
            )
            series = np.zeros((len(batch), n_days + 1))
            series[batch["ret"].value_parent_indices().to_numpy(), day_idx] = (
                batch["ret"].flatten().to_numpy()
            )
            series = series[:, :n_days]
            non_constant = (series != series[:, :1]).any(axis=1)
            if non_constant.any():
                centered = series[non_constant] - series[non_constant].mean(
                    axis=1, keepdims=True
                )
                norms = np.linalg.norm(centered, axis=1)
                volatility = norms / np.sqrt(n_days - 1)
                vectors = to_list_array(centered / norms[:, None])
                yield pa.record_batch(
                    {
                        key: batch[key].filter(non_constant),
                        "volatility": volatility,
                        "vector": vectors,
                    }
                )

    return materialize(
        histories.mapInArrow(
            standardize, f"{key} string, volatility double, vector array<double>"
        )
    )


def build_stock_vectors(
    closes: DataFrame, listing: DataFrame, trading_days: Sequence[date]
) -> DataFrame:
    """Apply `build_return_vectors` to the listed stocks."""
    return build_return_vectors(
        build_return_histories(closes).join(listing.select("code"), "code"),
        "code",
        trading_days,
    )


def vector_sum(vector_col: str) -> Column:
    """Return an aggregate expression for the element-wise sum of an array column, with map-side partial aggregation."""
    return vector_to_array(Summarizer.sum(array_to_vector(col(vector_col))))


class VectorGroups(NamedTuple):
    """Groups of vectors in label order, with their sizes and mean vectors."""

    labels: list
    sizes: np.ndarray
    means: np.ndarray


def compute_group_means(vectors: DataFrame, label_col: str) -> VectorGroups:
    """Compute the mean vector per label. Raise ValueError if the result would exceed `MAX_CENTER_VALUES` values."""
    groups = vectors.groupBy(label_col).agg(
        count("*").alias("size"), vector_sum("vector").alias("total")
    )
    groups = materialize(groups)
    n_values = groups.agg(F.sum(size("total"))).first()[0]
    if not n_values:
        return VectorGroups([], np.zeros(0, int), np.zeros((0, 0)))
    _check_center_size(n_values)
    table = groups.toArrow().sort_by(label_col)
    sizes = table["size"].to_numpy()
    return VectorGroups(
        table[label_col].to_pylist(), sizes, to_matrix(table["total"]) / sizes[:, None]
    )


def fit_centers(vectors: DataFrame, k: int, iterations: int) -> np.ndarray:
    """Fit up to `k` k-means centers to a non-empty DataFrame of vectors."""
    first_vector = np.array([vectors.select("vector").first()[0]])
    _check_center_size(k * first_vector.size)
    if k == 1:
        return first_vector
    features = vectors.select(array_to_vector(col("vector")).alias("features"))
    return np.array(
        KMeans(k=k, maxIter=iterations, seed=SEED).fit(features).clusterCenters()
    )


def fit_balanced_centers(
    vectors: DataFrame, key: str, k: int, iterations: int
) -> np.ndarray:
    """Fit up to `k` centers with roughly balanced clusters, initialized from rows sampled by the hash of `key`.

    In standard k-means, one center drifts toward the global mean and absorbs all poorly matched points. These centers
    are constrained to the unit sphere around the global mean, so points are clustered by their direction from it.
    """
    [global_mean] = compute_group_means(
        vectors.withColumn("cell", lit(0)), "cell"
    ).means
    _check_center_size(k * len(global_mean))

    def project_to_sphere(points: np.ndarray) -> np.ndarray:
        return global_mean + (points - global_mean) / np.linalg.norm(
            points - global_mean, axis=1, keepdims=True
        ).clip(1e-12)

    centers = project_to_sphere(
        to_matrix(vectors.orderBy(xxhash64(key)).limit(k).toArrow()["vector"])
    )
    for _ in range(iterations if k > 1 else 0):
        assigned = vectors.withColumn(
            "cell", nearest_centers(vectors.sparkSession, centers)[0]
        )
        centers = project_to_sphere(compute_group_means(assigned, "cell").means)
    return centers


def _check_center_size(n_values: int) -> None:
    if n_values > MAX_CENTER_VALUES:
        raise ValueError(
            f"the model's centers would hold {n_values} numbers; at most {MAX_CENTER_VALUES} fit a task"
        )


def rank_nearest_centers(matrix: np.ndarray, centers: np.ndarray, n: int) -> np.ndarray:
    """Return the indices of each row's `n` nearest centers, nearest first."""
    half_squared_norms = (centers * centers).sum(axis=1) / 2
    rankings = []
    for chunk in np.array_split(matrix, 1 + len(matrix) * len(centers) // 2**22):
        distance_scores = half_squared_norms - chunk @ centers.T
        order = (
            distance_scores.argmin(axis=1, keepdims=True)
            if n == 1
            else distance_scores.argsort(axis=1, kind="stable")
        )
        rankings.append(order[:, :n].astype(np.int32))
    return np.concatenate(rankings)


def nearest_centers(spark: SparkSession, centers: np.ndarray, n: int = 1) -> Column:
    """Return an array column that applies `rank_nearest_centers` to the `vector` column."""
    broadcast_centers: Broadcast = spark.sparkContext.broadcast(centers)

    @arrow_udf("array<int>")
    def find_nearest(vectors: pa.Array) -> pa.Array:
        return to_list_array(
            rank_nearest_centers(to_matrix(vectors), broadcast_centers.value, n)
        )

    return find_nearest("vector")
