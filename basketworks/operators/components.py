"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations grows
logarithmically with path length, and the number of edges never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, greatest, least, posexplode

from basketworks.operators.skew import salted_join
from basketworks.workspace import IterationCheckpointer


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to `root`, the minimum node of its component. Roots have no row."""
    endpoint_cols = edges.columns
    directed_edges = edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    ).filter("node != root")
    checkpointer = IterationCheckpointer(edges.sparkSession)
    directed_edges = checkpointer.save(directed_edges.distinct())
    while not _is_star_forest(directed_edges):
        directed_edges = checkpointer.save(
            _small_star(checkpointer.save(_large_star(directed_edges)))
        )
    return directed_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    min_neighbors = edges.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    joined = salted_join(edges, min_neighbors, ["root"], spread_by="node", how="left")
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    min_neighbors = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    neighbor_edges = salted_join(
        edges, min_neighbors, ["node"], spread_by="root"
    ).select("root", "lowest")
    return (
        min_neighbors.union(neighbor_edges)
        .toDF("node", "root")
        .filter("node != root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge, pointing directly to a root."""
    endpoints = edges.select(
        posexplode(array("root", "node")).alias("is_child", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("is_child").alias("n_up"), count("*").alias("n_links")
    )
    return degrees.filter("n_up > 0 AND n_links > 1").isEmpty()
