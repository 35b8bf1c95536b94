"""Themes with largely the same members, found exactly and without comparing all pairs.

Copies are merged into one set first. The members of each set are then ordered from rare to common, and two sets can
only be similar if they share one of their first few members (prefix and position filters: Xiao et al., "Efficient
Similarity Joins for Near Duplicate Detection", 2008). A stock that is in very many themes comes last everywhere and
so proposes no pairs, but it still counts when a proposed pair is measured.
"""

from collections.abc import Sequence
from fractions import Fraction
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from basketworks.operators.components import connected_components
from basketworks.operators.ranking import with_position
from basketworks.operators.skew import salted_join, tiled_join
from basketworks.workspace import materialize

OVERLAP_THRESHOLD = Fraction(1, 2)
MATCH_THRESHOLD = Fraction(2, 5)
# From this many sets on one member, families link them through a leader first. That saves pairs and changes no family.
CROWD_SIZE = 100
PAIR = ["set_id_a", "size_a", "set_id_b", "size_b"]


def _reaches(
    n_shared: Column, size_a: Column, size_b: Column, threshold: Fraction
) -> Column:
    """Whether shared / combined members is at least `threshold`, in whole numbers."""
    return (
        n_shared * threshold.denominator
        >= (size_a + size_b - n_shared) * threshold.numerator
    )


def _suffixed(rows: DataFrame, side: str, *names: str) -> DataFrame:
    return rows.withColumnsRenamed({name: f"{name}_{side}" for name in names})


def jaccard() -> Column:
    """Shared over combined members, for rows with `n_shared`, `size_a` and `size_b`."""
    return col("n_shared") / (col("size_a") + col("size_b") - col("n_shared"))


class MemberSets:
    """The distinct member sets behind distinct (theme, code) pairs.

    `themes` maps each theme to its `size` and `set_id`, a 128-bit hash of its members. `elements` lists the codes of
    each set once. `members` are read several times, so materialize them if they are costly.
    """

    def __init__(self, members: DataFrame):
        hashes = [F.hex(bit_xor(xxhash64(lit(seed), "code"))) for seed in (1, 2)]
        themes = members.groupBy("theme").agg(
            concat_ws("-", *hashes).alias("set_id"), count("*").alias("size")
        )
        self.themes = materialize(themes)
        examples = self.themes.groupBy("set_id", "size").agg(
            F.min("theme").alias("theme")
        )
        self.elements = materialize(
            salted_join(members, examples, ["theme"], spread_by="code").drop("theme")
        )

    @cached_property
    def rarest_first(self) -> DataFrame:
        """`elements` with `rest`: how many of the set's members are left from this one on, rarest first."""
        frequencies = self.elements.groupBy("code").agg(count("*").alias("n_sets"))
        counted = salted_join(self.elements, frequencies, ["code"], spread_by="set_id")
        ordered = with_position(counted, ["set_id"], ["n_sets", "code"])
        rest = col("size") - col("position") + 1
        return materialize(ordered.select(*self.elements.columns, rest.alias("rest")))

    def similar_pairs(
        self, threshold: Fraction, between: tuple[DataFrame, DataFrame] | None = None
    ) -> DataFrame:
        """Each pair of different sets at or above `threshold`, once: set_id and size of a and b, and `n_shared`.

        With `between`, two tables with a `set_id`, a pair must have one set from each.
        """
        ordered = self.rarest_first
        if between is None:
            proposed = _propose(ordered, ordered, threshold)
        else:
            left, right = (
                salted_join(
                    ordered, ids.select("set_id").distinct(), ["set_id"], "code"
                )
                for ids in between
            )
            proposed = _propose(left, right, threshold).union(
                _propose(right, left, threshold)
            )
        return self._measure(proposed, threshold)

    def crowd_links(self, threshold: Fraction) -> DataFrame:
        """The `similar_pairs` between the leader (a) of a crowd and the other sets (b) in it.

        Near copies all meet at the same few members, and listing their pairs would be quadratic. The sets that meet
        at one member are a crowd if there are many, and the smallest of them leads it.
        """
        prefixes = _prefix_as_larger(self.rarest_first, threshold)
        leader = F.min(struct("size", "set_id"))
        crowds = prefixes.groupBy("code").agg(
            leader.alias("leader"), count("*").alias("n_sets")
        )
        led = salted_join(
            prefixes,
            crowds.filter(col("n_sets") > CROWD_SIZE),
            ["code"],
            spread_by="set_id",
        )
        proposed = led.filter("set_id != leader.set_id").select(
            "leader.set_id", "leader.size", "set_id", "size"
        )
        return materialize(self._measure(proposed.toDF(*PAIR), threshold))

    def family_links(self, threshold: Fraction) -> DataFrame:
        """Enough of `similar_pairs` to connect the same families: sets that `crowd_links` connect are not paired."""
        prefixes = _prefix_as_larger(self.rarest_first, threshold)
        first_links = self.crowd_links(threshold)
        if first_links.isEmpty():
            return self.similar_pairs(threshold)
        rooted = _with_roots(prefixes, first_links, spread_by="code")
        present = rooted.select("code", col("root").alias("other")).distinct()
        outward = salted_join(rooted, present, ["code"], spread_by="set_id").filter(
            "root != other"
        )
        apart = _propose(
            outward,
            rooted.withColumnRenamed("root", "other"),
            threshold,
            on=["code", "other"],
        )
        return first_links.unionByName(self._measure(apart, threshold))

    def _measure(self, proposed: DataFrame, threshold: Fraction) -> DataFrame:
        """Count the shared members of the proposed pairs, walking the smaller set a, and keep the similar ones."""
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must lie above 0 and at most at 1")
        codes = self.elements.select("set_id", "code")
        asked = salted_join(
            _suffixed(codes, "a", "set_id"),
            proposed.distinct(),
            ["set_id_a"],
            spread_by="code",
        )
        shared = asked.join(
            _suffixed(codes, "b", "set_id"), ["set_id_b", "code"], "left_semi"
        )
        counted = shared.groupBy(*PAIR).agg(count("*").alias("n_shared"))
        return counted.filter(
            _reaches(col("n_shared"), col("size_a"), col("size_b"), threshold)
        )


def _prefix_as_smaller(ordered: DataFrame, threshold: Fraction) -> DataFrame:
    """The members among which a set must share one with any similar set that is at least as large."""
    return ordered.filter(_reaches(col("rest"), col("size"), col("size"), threshold))


def _prefix_as_larger(ordered: DataFrame, threshold: Fraction) -> DataFrame:
    """The members among which a set must share one with any similar set at all."""
    return ordered.filter(_reaches(col("rest"), col("rest"), col("size"), threshold))


def _propose(
    smaller: DataFrame,
    larger: DataFrame,
    threshold: Fraction,
    on: Sequence[str] = ("code",),
) -> DataFrame:
    """Pairs that share a member early enough to be similar if all members after it were shared too."""
    a = _suffixed(_prefix_as_smaller(smaller, threshold), "a", "set_id", "size", "rest")
    b = _suffixed(_prefix_as_larger(larger, threshold), "b", "set_id", "size", "rest")
    in_order = expr("size_a < size_b OR (size_a = size_b AND set_id_a < set_id_b)")
    possible = _reaches(
        least("rest_a", "rest_b"), col("size_a"), col("size_b"), threshold
    )
    return (
        tiled_join(a, b, on, "set_id_a", "set_id_b")
        .filter(in_order & possible)
        .select(*PAIR)
    )


def _with_roots(rows: DataFrame, links: DataFrame, spread_by: str) -> DataFrame:
    """Add `root`, which is the same for all sets that `links` connect."""
    roots = connected_components(links.select("set_id_a", "set_id_b")).toDF(
        "set_id", "root"
    )
    rooted = salted_join(rows, roots, ["set_id"], spread_by, how="left")
    return materialize(rooted.withColumn("root", coalesce("root", "set_id")))


def both_ways(pairs: DataFrame) -> DataFrame:
    """Each of `similar_pairs` as (a, b) and as (b, a)."""
    swapped = [
        col(name).alias(other)
        for name, other in zip(PAIR[2:] + PAIR[:2], PAIR, strict=True)
    ]
    return pairs.select(inline(array(struct(*PAIR), struct(*swapped))), "n_shared")


def _theme_pairs(set_pairs: DataFrame, left: DataFrame, right: DataFrame) -> DataFrame:
    """Each `theme_a` of `left` with each `theme_b` of `right` whose set is the same or is paired with its own."""
    identical = (
        left.select("set_id", "size", "set_id", "size", "size")
        .toDF(*PAIR, "n_shared")
        .distinct()
    )
    paired = set_pairs.unionByName(identical)
    for side, themes in (("a", left), ("b", right)):
        named = _suffixed(themes.select("theme", "set_id"), side, "theme", "set_id")
        paired = salted_join(
            named, paired, [f"set_id_{side}"], spread_by=f"theme_{side}"
        )
    return paired


def overlapping_themes(
    members: DataFrame, threshold: Fraction = OVERLAP_THRESHOLD
) -> DataFrame:
    """Every pair of themes whose shared members make up at least `threshold` of their combined members."""
    sets = MemberSets(members)
    pairs = _theme_pairs(sets.similar_pairs(threshold), sets.themes, sets.themes)
    in_order = col("theme_a") < col("theme_b")
    return pairs.filter(in_order | (col("set_id_a") != col("set_id_b"))).select(
        least("theme_a", "theme_b").alias("theme_a"),
        greatest("theme_a", "theme_b").alias("theme_b"),
        when(in_order, col("size_a")).otherwise(col("size_b")).alias("n_a"),
        when(in_order, col("size_b")).otherwise(col("size_a")).alias("n_b"),
        "n_shared",
        jaccard().alias("jaccard"),
    )


def matching_themes(
    members: DataFrame,
    provider_members: DataFrame,
    threshold: Fraction = MATCH_THRESHOLD,
) -> DataFrame:
    """The overlapping pairs with one theme from each of two catalogs, whose names may coincide."""

    def tagged(rows: DataFrame, provided: bool) -> DataFrame:
        return rows.select(
            struct(lit(provided).alias("provided"), "theme").alias("theme"), "code"
        )

    sets = MemberSets(
        materialize(tagged(members, False).union(tagged(provider_members, True)))
    )
    catalogs = sets.themes.filter("NOT theme.provided"), sets.themes.filter(
        "theme.provided"
    )
    pairs = _theme_pairs(
        both_ways(sets.similar_pairs(threshold, between=catalogs)), *catalogs
    )
    return pairs.select(
        "theme_a.theme",
        col("theme_b.theme").alias("provider_theme"),
        "n_shared",
        jaccard().alias("jaccard"),
    )


def families(members: DataFrame, threshold: Fraction = OVERLAP_THRESHOLD) -> DataFrame:
    """Each theme's `family`, the least name among all themes that chains of overlaps connect it to, and its size."""
    sets = MemberSets(members)
    rooted = _with_roots(
        sets.themes, sets.family_links(threshold), spread_by="theme"
    ).select("theme", "root")
    named = rooted.groupBy("root").agg(
        F.min("theme").alias("family"), count("*").alias("family_size")
    )
    return salted_join(rooted, named, ["root"], spread_by="theme").drop("root")
