"""Recommend stocks that a theme is probably missing, based on themes with similar member sets.

This is collaborative filtering by MinHash clustering (Das et al., "Google News Personalization", 2007). For each of
several hash functions, a set is assigned to a locality-sensitive hashing (LSH) group by its minimum member hash, so two
sets collide with a probability equal to their Jaccard similarity. Bands of two hashes form more selective groups,
which separate near-duplicates from sets that only share popular stocks. Each group is aggregated once into a ranking
of its stocks, which avoids pairwise comparisons.

A stock's score is its maximum over the set's groups. Any stock that outranks it in its best group also outranks it
overall, so a set's top n candidates are among the first n non-members of its groups' rankings. Reading only those
is exact, and the cost is linear in the input regardless of the rankings' length or number of ties.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    xxhash64,
)

from basketworks.operators.overlap import MemberSets
from basketworks.operators.ranking import top_n_per_group, with_position
from basketworks.operators.skew import salted_join, get_max_slice_rows, spread
from basketworks.workspace import materialize, materialize_table

N_SUGGESTIONS = 10
MIN_MEMBERS_TO_HIDE = 5
N_HASHES = 24


class LshGroups(NamedTuple):
    """`seats` maps sets to groups with a similarity (`fit`). `charts` ranks a group's stocks by `n_holders`, then code."""

    seats: DataFrame
    charts: DataFrame


def flag_holdout_members(members: DataFrame) -> DataFrame:
    """Add the holdout flag `is_hidden`: true for the middle member, in code order, of each sufficiently large theme."""
    ordered = with_position(members, ["theme"], ["code"])
    size = col("group_size")
    is_hidden = (size >= MIN_MEMBERS_TO_HIDE) & (col("position") == ceil(size / 2))
    return ordered.select("theme", "code", is_hidden.alias("is_hidden"))


def suggest_members(members: DataFrame, n: int = N_SUGGESTIONS) -> DataFrame:
    """Return each theme's top `n` candidates among the members of other themes: theme, position, code and score.

    A stock's score, between 0 and 1, is the maximum of similarity times support over the theme's groups (see
    `build_lsh_groups`). Ties are broken by ascending code. Identical member sets are deduplicated.
    """
    sets = MemberSets(members)
    scores = (
        generate_candidates(sets, n)
        .groupBy("set_id", "code")
        .agg(F.max("score").alias("score"))
    )
    candidates = scores.join(sets.elements, ["set_id", "code"], "left_anti")
    top_candidates = top_n_per_group(candidates, ["set_id"], [desc("score"), "code"], n)
    return salted_join(
        sets.themes, top_candidates, ["set_id"], spread_by="theme"
    ).select("theme", "position", "code", "score")


def build_lsh_groups(sets: MemberSets) -> LshGroups:
    """Build the LSH groups that contain at least two sets, and rank the `n_stocks` stocks in each.

    A stock's support is the fraction of the group's sets that contain it, smoothed by adding 1 to the denominator.
    `fit` is a pooled Jaccard similarity: intersection size over union size, each summed over the group's other sets.
    Adding 1 to both sums keeps it positive, so a set with no similar sets falls back to the most popular stocks.
    """
    assignments = materialize_table(_assign_lsh_groups(sets))
    set_groups = assignments.select("set_id", "group_id")
    group_members = salted_join(
        sets.elements.drop("size"),
        set_groups,
        ["set_id"],
        spread_by="code",
        expands=True,
    )
    counts = materialize_table(
        group_members.groupBy("group_id", "code").agg(count("*").alias("n_holders"))
    )
    ranked = with_position(counts, ["group_id"], [desc("n_holders"), "code"])
    rankings = materialize_table(ranked.withColumnRenamed("group_size", "n_stocks"))

    ranked_members = salted_join(
        group_members, rankings, ["group_id", "code"], spread_by="set_id"
    )
    overlaps = ranked_members.groupBy("set_id", "group_id", "n_stocks").agg(
        F.sum(col("n_holders") - 1).alias("n_shared")
    )
    union_size = col("n_entries") + (col("n_lists") - 2) * col("size") - col("n_shared")
    similarity = (col("n_shared") + 1) / (union_size + 1)
    scored = assignments.join(overlaps, ["set_id", "group_id"]).withColumn(
        "fit", similarity
    )
    return LshGroups(
        materialize_table(scored.drop("n_entries", "n_shared")),
        rankings.drop("n_stocks"),
    )


def _assign_lsh_groups(sets: MemberSets) -> DataFrame:
    """Assign each set to one group per MinHash, one per two-hash band, and a global group that scores every stock.

    `n_lists` counts a group's sets and `n_entries` sums their sizes. Singleton groups yield no candidates and are dropped.
    """
    min_hashes = [F.min(xxhash64(lit(seed), "code")) for seed in range(N_HASHES)]
    band_hashes = [
        xxhash64(*band) for band in zip(min_hashes[::2], min_hashes[1::2], strict=True)
    ]
    signatures = sets.elements.groupBy("set_id", "size").agg(
        array(*min_hashes, *band_hashes, lit(0)).alias("groups")
    )
    assignments = materialize(signatures).select(
        "set_id", "size", explode("groups").alias("group_id")
    )
    totals = assignments.groupBy("group_id").agg(
        count("*").alias("n_lists"), F.sum("size").alias("n_entries")
    )
    return salted_join(
        assignments, totals.filter("n_lists > 1"), ["group_id"], spread_by="set_id"
    )


def generate_candidates(sets: MemberSets, n: int) -> DataFrame:
    """Return the top (set size + `n`) stocks from each of a set's groups, with their `score` in that group."""
    assignments, rankings = build_lsh_groups(sets)
    block_size = get_max_slice_rows(assignments.sparkSession)
    depths = assignments.withColumn("depth", least(col("size") + n, "n_stocks"))
    blocks = depths.withColumn(
        "first", expr(f"explode(sequence(1L, depth, {block_size}L))")
    )
    position = expr(f"explode(sequence(first, least(first + {block_size - 1}, depth)))")
    positions = spread(blocks, "set_id", "group_id", "first").withColumn(
        "position", position
    )
    candidates = salted_join(
        positions, rankings, ["group_id", "position"], spread_by="set_id"
    )
    support = col("n_holders") / (col("n_lists") + 1)
    return candidates.select("set_id", "code", (col("fit") * support).alias("score"))


def suggest_with_holdout(members: DataFrame, n: int = N_SUGGESTIONS) -> DataFrame:
    """Run `suggest_members` with one member held out per eligible theme; `is_hidden` flags the recovered members."""
    split = materialize(flag_holdout_members(members))
    suggestions = suggest_members(split.filter("NOT is_hidden").drop("is_hidden"), n)
    flagged = suggestions.join(
        split.filter("is_hidden"), ["theme", "code"], "left"
    ).fillna({"is_hidden": False})
    return flagged.select(*suggestions.columns, "is_hidden")
