"""Check the skew-handling operators against plain Spark and pandas equivalents."""

import random
from collections import Counter
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from basketworks.operators import histories, ranking, skew, timelines
from basketworks.operators.equal_weight import theme_series
from tests.builders import day, make_df
from tests.compare import assert_rows, assert_same_table
from tests.conftest import TINY_SLICE_SETTINGS

pytestmark = pytest.mark.usefixtures("tiny_slices")


@pytest.fixture
def scores(spark):
    """Skewed scores: one group has most of the rows, and a third of those tie on the same value."""
    rng = random.Random(3)
    values = [0.0, -0.0, 0.0, None, 1.5]
    rows = [
        (rng.choice("aaaaaabcd"), f"{i:03d}", rng.choice([*values, *[rng.gauss()] * 4]))
        for i in range(300)
    ]
    return make_df(
        spark,
        "grp string, id string, value double",
        [*rows, ("lone", "x", 1.0), ("blank", "y", None)],
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("hot_share", [0.5, 0.01])
def test_salted_join_matches_plain_join(spark, scores, monkeypatch, how, hot_share):
    monkeypatch.setattr(skew, "HOT_SHARE", hot_share)
    fact_df = scores.replace("d", None, "grp")
    dim_df = make_df(
        spark,
        "grp string, label int",
        [("a", 1), ("a", 2), ("b", 3), ("unused", 4), (None, 5)],
    )
    assert_same_table(
        skew.salted_join(fact_df, dim_df, ["grp"], "id", how),
        fact_df.join(dim_df, "grp", how),
    )


def test_only_large_themes_are_split_across_partitions(spark):
    pairs = [("wide", str(i)) for i in range(60)] + [
        ("narrow", str(i)) for i in range(3)
    ]
    members = make_df(spark, "theme string, code string", pairs)
    stock_rows = [
        (str(i), day(f"2021-01-1{n}"), n or None) for i in range(50) for n in range(3)
    ]
    stocks = make_df(spark, "code string, trade_date date, x double", stock_rows)
    exploded = histories.explode_members_by_theme(
        members, histories.pack_histories(stocks, "x")
    )

    assert_same_table(
        exploded.select("code", "theme", "trade_date", "x"),
        members.join(stocks, "code"),
    )
    n_partitions = dict(
        exploded.select("theme", spark_partition_id())
        .distinct()
        .groupBy("theme")
        .count()
        .collect()
    )
    assert n_partitions["narrow"] == 1
    assert n_partitions["wide"] > 4


def test_positions_are_consecutive_across_partitions(scores):
    expected = scores.select("grp", "id").toPandas().sort_values("id", ascending=False)
    expected["position"] = expected.groupby("grp").cumcount() + 1
    expected["group_size"] = expected.groupby("grp")["id"].transform("size")
    actual = ranking.with_position(scores.select("grp", "id"), ["grp"], [desc("id")])
    assert_same_table(actual, pa.Table.from_pandas(expected, preserve_index=False))


def test_ties_get_average_rank_across_partitions(scores):
    expected = scores.toPandas()
    expected["avg_rank"] = expected.groupby("grp")["value"].rank(ascending=False)
    expected["group_size"] = expected.groupby("grp")["id"].transform("size")
    assert_same_table(
        ranking.with_average_rank(scores, ["grp"], col("value"), "id"),
        pa.table(expected),
    )


@pytest.mark.parametrize("k", [1, 2, 5])
def test_top_k_matches_filtered_full_ranking(spark, k):
    rng = random.Random(k)
    rows = [
        (group, i, rng.choice([0, 1, 2, 3, None]))
        for group in range(200)
        for i in range(rng.randrange(1, 8 * k))
    ]
    scores = make_df(spark, "grp int, id int, value double", rows)
    expected = scores.toPandas()
    expected["avg_rank"] = expected.groupby("grp")["value"].rank(ascending=False)
    actual = ranking.filter_top_ranked(scores, ["grp"], "value", "id", k).drop(
        "position"
    )
    assert_same_table(
        actual,
        pa.Table.from_pandas(expected[expected["avg_rank"] <= k], preserve_index=False),
    )


def test_timeline_lookups_before_between_and_after_entries(spark):
    entries = [("a", day("2021-01-05"), 2), ("a", day("2021-01-02"), 1)]
    df = make_df(spark, "key string, trade_date date, value int", entries)
    packed = timelines.pack_timelines(df, "key", "value").join(
        timelines.pack_dense_series(df, "key", "value"), "key"
    )
    lookups = make_df(
        spark,
        "key string, asked date",
        [("a", day(f"2021-01-0{n}")) for n in (1, 2, 4, 5, 9)],
    )
    actual = lookups.join(packed, "key").select(
        F.day("asked"),
        timelines.value_at(timelines.asof_slot("asked")),
        timelines.dense_series_value("asked"),
    )
    assert_rows(
        actual, [(1, None, None), (2, 1, 1), (4, 1, None), (5, 2, 2), (9, 2, None)]
    )


def test_dense_series_slice_contains_exactly_the_values_in_range(spark):
    values = {3: 30, 4: None, 6: 60, 7: 70}
    day_numbers = range(1, 10)
    dates = {None: None} | {n: day(f"2021-01-0{n}") for n in day_numbers}
    df = make_df(
        spark,
        "key string, trade_date date, value int",
        [("a", dates[n], values[n]) for n in values],
    )
    cases = list(product(dates, dates, day_numbers))
    lookups = make_df(
        spark,
        "key string, first date, until date, asked date",
        [("a", *map(dates.get, c)) for c in cases],
    )
    dense_series = lookups.join(timelines.pack_dense_series(df, "key", "value"), "key")
    sliced = dense_series.withColumn(
        "strip", timelines.slice_dense_series("first", "until")
    )
    expected = [
        (
            dates[start],
            dates[end],
            dates[n],
            values.get(n) if (start or 0) <= n < (end or 99) else None,
        )
        for start, end, n in cases
    ]
    assert_rows(
        sliced.select(
            "first",
            "until",
            "asked",
            timelines.dense_series_value("asked").alias("value"),
        ),
        expected,
    )


def test_packing_deduplicates_rows_by_date(spark):
    monday = day("2021-01-04")
    tuesday = day("2021-01-05")
    rows = [("a", tuesday, None)] * 50 + [
        ("a", monday, 1),
        ("a", monday, 2),
        ("a", monday, 1),
        ("b", monday, 3),
    ]
    packed = histories.pack_deduplicated(
        make_df(spark, "code string, trade_date date, x int", rows).repartition(4), "x"
    )
    assert sorted(map(tuple, packed.collect())) == [
        ("a", [monday, tuesday], [2, None]),
        ("b", [monday], [3]),
    ]


def test_identical_baskets_produce_identical_series_with_extreme_prices(spark):
    rng = random.Random(8)
    pairs = [(str(theme), code) for theme in range(30) for code in "abc"]
    members = make_df(spark, "theme string, code string", rng.sample(pairs, len(pairs)))
    price_rows = [
        (code, day(f"2021-01-{n}"), rng.lognormvariate(0, 3))
        for code in "abc"
        for n in range(10, 30)
    ]
    series = theme_series(
        members,
        make_df(spark, "code string, trade_date date, close double", price_rows),
    )
    assert series.drop("theme").distinct().count() == 20


@pytest.mark.parametrize("key", ["hot", None])
def test_salted_shuffle_join_distributes_hot_or_null_key(spark, key):
    fact_df = make_df(spark, "grp string, id int", [(key, i) for i in range(400)])
    dim_df = make_df(spark, "grp string, label int", [("hot", 1)])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = skew.salted_join(fact_df, dim_df, ["grp"], "id", "left")
        partition_sizes = Counter(
            pid for _, pid in joined.select("label", spark_partition_id()).collect()
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert partition_sizes.total() == 400
    assert max(partition_sizes.values()) < 100


@pytest.fixture
def large_session(spark):
    """Create a session with a small cluster's shuffle partition count and automatic broadcast joins disabled."""
    session = spark.newSession()
    cluster_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in (TINY_SLICE_SETTINGS | cluster_conf).items():
        session.conf.set(name, value)
    return session


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("session_name", ["spark", "large_session"])
def test_replicated_join_matches_plain_join(request, session_name, how):
    session = request.getfixturevalue(session_name)
    fact_df = make_df(
        session,
        "id int, grp string",
        list(enumerate([*"aaaaaaab", *"cccccd", None, None])),
    )
    dim_df = make_df(
        session,
        "grp string, label int",
        [("a", 1), ("a", 2), ("b", 3), ("unused", 4), (None, 5)],
    )
    assert_same_table(
        skew.replicated_join(fact_df, dim_df, ["grp"], "id", how),
        fact_df.join(dim_df, "grp", how),
    )


def test_replicated_join_distributes_hot_key_across_partitions_in_large_session(
    large_session,
):
    fact_df = large_session.range(6_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id) AS grp"
    )
    joined = skew.replicated_join(
        fact_df, large_session.range(-1, 6_000).toDF("grp"), ["grp"], "id"
    )
    hot_key_counts = Counter(
        pid
        for key, pid in joined.select("grp", spark_partition_id()).collect()
        if key == -1
    )
    assert hot_key_counts.total() == 2_000
    assert len(hot_key_counts) > 3 * skew.NARROW_SLICES
    assert max(hot_key_counts.values()) < 2_000 / skew.NARROW_SLICES
