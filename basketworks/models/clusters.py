"""Cluster stocks into candidate themes, or classify them into known sectors, based on their returns."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, get, lit, right, when

from basketworks.models.vectors import (
    VectorGroups,
    to_matrix,
    rank_nearest_centers,
    fit_centers,
    compute_group_means,
    nearest_centers,
)
from basketworks.workspace import materialize

KMEANS_ITERATIONS = 10
# Clustering stops when at most this fraction of stocks is closer to another cluster's centroid than to its own.
MAX_MISPLACED = 0.03
# Stocks whose code ends in one of these digits are held out to evaluate the sector model.
TEST_CODE_SUFFIXES = ("0", "5")


def cluster_stocks(vectors: DataFrame) -> DataFrame:
    """Group n stocks into about sqrt(n) clusters. Return code, cluster, cluster_size and distance to the centroid."""
    spark = vectors.sparkSession
    n_stocks = vectors.count()
    if n_stocks == 0:
        return vectors.selectExpr(
            "code", "0 AS cluster", "0L AS cluster_size", "0D AS distance"
        )
    centers = fit_centers(vectors, math.isqrt(n_stocks - 1) + 1, KMEANS_ITERATIONS)
    while True:
        assigned = vectors.withColumn("cluster", nearest_centers(spark, centers)[0])
        clusters = compute_group_means(assigned, "cluster")
        scored = materialize(
            assigned.select(
                "code", "cluster", _assign_clusters(spark, clusters).alias("placement")
            )
        )
        if scored.filter("placement.misplaced").count() <= MAX_MISPLACED * n_stocks:
            return scored.select(
                "code", "cluster", "placement.cluster_size", "placement.distance"
            )
        centers = clusters.means


def _assign_clusters(spark: SparkSession, clusters: VectorGroups) -> Column:
    broadcast_clusters = spark.sparkContext.broadcast(tuple(clusters))

    @arrow_udf("cluster_size long, distance double, misplaced boolean")
    def score_assignments(vectors: pa.Array, cluster: pa.Array) -> pa.Array:
        labels, sizes, means = broadcast_clusters.value
        matrix = to_matrix(vectors)
        cluster_idx = np.searchsorted(labels, cluster.to_numpy())
        distance = np.linalg.norm(matrix - means[cluster_idx], axis=1)
        min_distance = np.linalg.norm(
            matrix - means[rank_nearest_centers(matrix, means, 1)[:, 0]], axis=1
        )
        fields = [sizes[cluster_idx], distance, min_distance < distance - 1e-12]
        return pa.StructArray.from_arrays(
            fields, names=["cluster_size", "distance", "misplaced"]
        )

    return score_assignments("vector", "cluster")


def predict_sectors(vectors: DataFrame, listing: DataFrame) -> DataFrame:
    """Predict each stock's sector with a nearest-centroid classifier fitted on the training stocks only.

    `role` is "unlabeled" if the stock has no listed sector, otherwise "test" or "train" based on its code's last digit.
    """
    is_test = right("code", lit(1)).isin(*TEST_CODE_SUFFIXES)
    role = (
        when(col("sector").isNull(), "unlabeled")
        .when(is_test, "test")
        .otherwise("train")
    )
    stocks = vectors.join(listing.select("code", role.alias("role"), "sector"), "code")
    sectors = compute_group_means(stocks.filter(col("role") == "train"), "sector")
    predicted = lit(None).cast("string")
    if sectors.labels:
        predicted = get(
            lit(sectors.labels), nearest_centers(vectors.sparkSession, sectors.means)[0]
        )
    return stocks.select("code", "role", "sector", predicted.alias("predicted_sector"))
