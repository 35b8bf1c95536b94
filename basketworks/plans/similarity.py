"""Reports on theme similarity by membership overlap or return correlation."""

from pyspark.sql import DataFrame, SparkSession

from basketworks.models import peers, suggestions
from basketworks.models.vectors import build_return_vectors
from basketworks.operators import holdings, membership, overlap
from basketworks.operators.histories import pack_histories
from basketworks.plans.inputs import Inputs


def theme_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of themes that share most of their members, so that a rotation can avoid duplicate exposure."""
    return overlap.find_overlapping_themes(Inputs(spark, data_dir).listed_members)


def theme_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group themes into families, the connected components of the graph of heavily overlapping themes."""
    return overlap.assign_theme_families(Inputs(spark, data_dir).listed_members)


def similar_themes_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match curated themes to provider themes with similar membership, with no false negatives."""
    data = Inputs(spark, data_dir)
    provider_members = membership.listed_members(
        holdings.get_latest_members(data.holdings), data.listing
    )
    return overlap.match_themes_across_catalogs(data.listed_members, provider_members)


def correlated_peers_approx(
    spark: SparkSession,
    data_dir: str,
    n_peers: int = peers.N_PEERS,
    recall: float = peers.TARGET_RECALL,
) -> DataFrame:
    """Find each theme's approximate nearest neighbors by daily return correlation. Exact when `recall` is 1."""
    data = Inputs(spark, data_dir)
    vectors = build_return_vectors(
        pack_histories(data.series, "ret", key="theme"), "theme", data.open_days
    )
    return peers.find_correlated_peers(vectors, n_peers, recall)


def member_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest stocks that are likely missing from each theme, holding out one member per theme for validation."""
    return suggestions.suggest_with_holdout(Inputs(spark, data_dir).listed_members)
