"""Tests for set similarity, theme families and member suggestions against brute-force references."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, islice, pairwise
from unittest import mock

import pytest
from pyspark.sql.functions import array, lit, xxhash64

from basketworks.models import suggestions
from basketworks.operators import overlap
from basketworks.operators.components import connected_components
from basketworks.operators.skew import salted_join
from basketworks.plans.similarity import member_suggestions
from basketworks.sources import schemas
from tests.builders import make_df
from tests.compare import assert_rows


def make_random_baskets() -> dict[str, frozenset[str]]:
    """Build small overlapping baskets, half sharing a hot key, plus duplicates and one basket of nearly all stocks."""
    rng = random.Random(5)
    baskets = {"all": frozenset(map(str, range(45)))}
    for i in range(90):
        start = rng.randrange(40)
        codes = rng.sample(range(start, start + 8), rng.randrange(1, 8))
        baskets[f"t{i}"] = frozenset(map(str, codes)) | ({"giant"} if i % 2 else set())
    return baskets | {f"copy{i}": baskets["t1"] for i in range(8)}


def make_members_df(spark, baskets):
    return make_df(
        spark,
        schemas.MEMBERS,
        [(theme, code) for theme, codes in baskets.items() for code in codes],
    )


def jaccard_similarity(a, b) -> Fraction:
    return Fraction(len(a & b), len(a | b))


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize(
    "threshold", [Fraction(1, 5), Fraction(1, 2), Fraction(1)], ids=str
)
def test_finds_all_pairs_meeting_jaccard_threshold(spark, threshold):
    baskets = make_random_baskets()
    expected = [
        (name_a, name_b, len(a), len(b), len(a & b), float(jaccard_similarity(a, b)))
        for (name_a, a), (name_b, b) in combinations(sorted(baskets.items()), 2)
        if jaccard_similarity(a, b) >= threshold
    ]
    assert_rows(
        overlap.find_overlapping_themes(make_members_df(spark, baskets), threshold),
        expected,
    )


@pytest.mark.usefixtures("tiny_slices")
def test_families_include_transitive_overlaps(spark, monkeypatch):
    monkeypatch.setattr(overlap, "CROWD_SIZE", 4)
    baskets = make_random_baskets()
    families = {name: {name} for name in baskets}
    for a, b in combinations(baskets, 2):
        if jaccard_similarity(baskets[a], baskets[b]) >= overlap.OVERLAP_THRESHOLD:
            families |= dict.fromkeys(
                families[a] | families[b], families[a] | families[b]
            )
    expected = [(name, min(family), len(family)) for name, family in families.items()]
    assert_rows(
        overlap.assign_theme_families(make_members_df(spark, baskets)), expected
    )


NEAR_DUPLICATES = {f"t{i}": {*"abcdefgh", f"own{i}"} for i in range(300)}


def test_near_duplicates_need_only_one_edge_each(spark):
    edges_df = overlap.MemberSets(make_members_df(spark, NEAR_DUPLICATES)).family_links(
        overlap.OVERLAP_THRESHOLD
    )
    assert edges_df.count() == len(NEAR_DUPLICATES) - 1


def test_scores_are_stable_when_a_near_duplicate_is_added(spark):
    def get_outsider_scores(n_duplicates: int) -> dict[str, float]:
        baskets = dict(islice(NEAR_DUPLICATES.items(), n_duplicates)) | {
            "outsider": set("efghuvwxyz")
        }
        suggestions_df = suggestions.suggest_members(
            make_members_df(spark, baskets), n=4
        ).where("theme = 'outsider'")
        return dict(suggestions_df.select("code", "score").collect())

    baseline_scores = get_outsider_scores(100)
    assert set(baseline_scores) == set("abcd")
    assert get_outsider_scores(101) == pytest.approx(baseline_scores, rel=0.01)


def make_baskets_with_two_hot_keys(n_themes: int) -> dict[str, set[str]]:
    """Build baskets that yield long, mostly tied bucket rankings and a near-unique bucket combination per theme."""
    return {f"t{i}": {"x", "y", f"a{i}", f"b{i}", f"c{i}"} for i in range(n_themes)}


def test_join_output_scales_linearly_with_two_hot_keys(spark):
    def count_joined_rows(n_themes: int) -> int:
        row_counts = []

        def salted_join_spy(*args, **kwargs):
            joined_df = salted_join(*args, **kwargs)
            row_counts.append(joined_df.count())
            return joined_df

        with mock.patch.object(suggestions, "salted_join", salted_join_spy):
            suggestions.suggest_members(
                make_members_df(spark, make_baskets_with_two_hot_keys(n_themes))
            )
        assert max(row_counts) <= n_themes * (suggestions.N_HASHES + 1) * (5 + 10)
        return sum(row_counts)

    assert count_joined_rows(800) < 4.2 * count_joined_rows(200)


def test_long_chain_is_one_connected_component(spark):
    chain = [*range(20_000), *random.Random(1).sample(range(20_000, 20_200), 200)]
    edges = [*pairwise(chain), (30_000, 30_001), (30_001, 30_000), (40_000, 40_000)]
    expected = [(node, 0) for node in chain[1:]] + [(30_001, 30_000)]
    assert_rows(connected_components(make_df(spark, "a int, b int", edges)), expected)


def reference_top_matches(spark, baskets, n=10) -> list[tuple]:
    hash_cols = [xxhash64(lit(seed), "code") for seed in range(suggestions.N_HASHES)]
    hashes = dict(
        make_members_df(spark, baskets).select("code", array(*hash_cols)).collect()
    )
    minhashes = {
        codes: list(map(min, zip(*map(hashes.get, codes))))
        for codes in map(frozenset, baskets.values())
    }
    buckets = {
        codes: {"all", *sig, *zip(sig[::2], sig[1::2])}
        for codes, sig in minhashes.items()
    }
    expected = []
    for theme, members in baskets.items():
        scores = Counter()
        for bucket in buckets[frozenset(members)]:
            neighbors = [
                codes
                for codes in buckets
                if bucket in buckets[codes] and codes != members
            ]
            similarity = (sum(len(codes & members) for codes in neighbors) + 1) / (
                sum(len(codes | members) for codes in neighbors) + 1
            )
            code_counts = Counter(code for codes in neighbors for code in codes)
            scores |= {
                code: similarity * (count / (len(neighbors) + 2))
                for code, count in code_counts.items()
            }
        top_matches = sorted(
            (-score, code) for code, score in scores.items() if code not in members
        )[:n]
        assert len(top_matches) == min(n, len(hashes) - len(members))
        expected += [
            (theme, rank, code, -neg_score)
            for rank, (neg_score, code) in enumerate(top_matches, 1)
        ]
    return expected


@pytest.mark.usefixtures("tiny_slices")
def test_suggestions_match_brute_force_ranking(spark):
    baskets = make_random_baskets()
    assert_rows(
        suggestions.suggest_members(make_members_df(spark, baskets)),
        reference_top_matches(spark, baskets),
    )


def test_one_near_duplicate_outweighs_many_unrelated_baskets(spark):
    members = {f"m{i}" for i in range(6)}
    baskets = {
        f"{code}-{i}": {code, f"a-{code}-{i}"} for code in members for i in range(40)
    }
    baskets |= {"theme": members, "near copy": members | {"x"}}
    suggestions_df = suggestions.suggest_members(make_members_df(spark, baskets))
    assert_rows(
        suggestions_df.where("theme = 'theme' AND position = 1").select("code"),
        [("x",)],
    )
    assert_rows(suggestions_df, reference_top_matches(spark, baskets))


@pytest.mark.parametrize(
    "baskets",
    [
        {f"t{i}": {f"a{i}", f"b{i}"} for i in range(100)},
        make_baskets_with_two_hot_keys(200),
    ],
    ids=["nothing shared", "two popular stocks"],
)
def test_tie_breaking_matches_brute_force_with_many_tied_candidates(spark, baskets):
    assert_rows(
        suggestions.suggest_members(make_members_df(spark, baskets)),
        reference_top_matches(spark, baskets),
    )


def test_identical_baskets_have_no_suggestions(spark):
    assert suggestions.suggest_members(
        make_members_df(spark, {"list": "abc", "copy": "abc"})
    ).isEmpty()


def test_suggests_missing_members_from_overlapping_basket(spark):
    similarity = (2 + 1) / (4 + 1)
    frequency = 1 / (2 + 1)
    suggestions_df = suggestions.suggest_members(
        make_members_df(spark, {"one": "abc", "other": "abd"})
    )
    assert_rows(
        suggestions_df,
        [
            ("one", 1, "d", similarity * frequency),
            ("other", 1, "c", similarity * frequency),
        ],
    )


def test_holds_out_middle_member_of_themes_with_at_least_five_members(spark):
    members_df = make_members_df(
        spark, {"four": "abcd", "five": "edcba", "six": "abcdef", "seven": "abcdefg"}
    )
    holdout_df = (
        suggestions.flag_holdout_members(members_df)
        .where("is_hidden")
        .select("theme", "code")
    )
    assert_rows(holdout_df, [("five", "c"), ("six", "c"), ("seven", "d")])


def test_suggestions_meet_minimum_holdout_hit_rate(spark, large_sample_dir):
    by_theme = member_suggestions(spark, large_sample_dir).toPandas().groupby("theme")
    assert (by_theme["code"].nunique() == 10).all()
    assert by_theme["is_hidden"].any().mean() > 0.4
