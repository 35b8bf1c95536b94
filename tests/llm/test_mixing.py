import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from basketworks.llm import queries, queries_sql
from basketworks.llm.mixing import (
    MixtureConfig,
    assign_round_robin_weights,
    mix_sources,
    compute_sampling_rates,
)
from tests.compare import assert_rows, assert_same_table, run_sql
from tests.llm.samples import (
    NO_BROADCAST_SETTINGS,
    EDGE_CASE_TEXTS,
    documents,
    settings,
)

TOKEN_COUNTS_SCHEMA = "doc_id long, source string, n_tokens long"
WEIGHTS_SCHEMA = "source string, weight double"


def reference_budget_allocation(
    sizes: dict, weights: dict, mixture: MixtureConfig
) -> dict:
    """Allocate the budget by weight, repeatedly capping sources at max_epochs and redistributing the remainder."""
    targets = {}
    budget = mixture.budget_share * sum(sizes.values())
    while remaining := sizes.keys() - targets.keys():
        budget_per_weight = (budget - sum(targets.values())) / sum(
            weights[source] for source in remaining
        )
        capped = {
            source
            for source in remaining
            if budget_per_weight * weights[source] > mixture.max_epochs * sizes[source]
        }
        if not capped:
            return targets | {
                source: budget_per_weight * weights[source] for source in remaining
            }
        targets |= {source: mixture.max_epochs * sizes[source] for source in capped}
    return targets


def test_targets_match_hand_computed_values(spark):
    docs_df = documents(
        spark,
        [
            (1, "B", 850),
            (2, "a", 110),
            (3, "é", 10),
            (4, None, 30),
            (5, "\U0001f600", 0),
        ],
        TOKEN_COUNTS_SCHEMA,
    )
    rates_df = compute_sampling_rates(
        docs_df, assign_round_robin_weights(docs_df, (1, 2, 3)), col("n_tokens")
    )
    expected = [
        ("a", 110, 2.0, 330.0),
        ("é", 10, 3.0, 30.0),
        ("\U0001f600", 0, 1.0, 0.0),
        (None, 30, 2.0, 90.0),
    ]
    assert_rows(rates_df.drop("rate"), [("B", 850, 1.0, 550.0), *expected])


@pytest.mark.parametrize(
    "mixture",
    [
        MixtureConfig(),
        MixtureConfig(budget_share=1.4, max_epochs=1.5),
        MixtureConfig(budget_share=9),
    ],
)
def test_targets_match_reference_for_skewed_sources(spark, mixture):
    rng = random.Random(1)
    sizes = {f"s{n}": int(rng.lognormvariate(5, 3)) for n in range(300)}
    weights = {source: rng.uniform(0.1, 5) for source in sizes}
    docs_df = documents(
        spark,
        [(0, source, size) for source, size in sizes.items()],
        TOKEN_COUNTS_SCHEMA,
    )
    rates_df = compute_sampling_rates(
        docs_df,
        documents(spark, list(weights.items()), WEIGHTS_SCHEMA),
        col("n_tokens"),
        mixture,
    )
    assert {row.source: row.target for row in rates_df.collect()} == pytest.approx(
        reference_budget_allocation(sizes, weights, mixture)
    )


def test_copy_counts_match_sampling_rate_and_are_independent_of_partitioning(spark):
    rows = [
        (n, "large" if n % 10 < 7 else "small" if n % 10 < 9 else None, 5 + n % 7)
        for n in range(20_000)
    ]
    docs_df = documents(spark, rows, TOKEN_COUNTS_SCHEMA)
    weights_df = documents(
        spark, [("large", 3.0), ("small", 5.0), (None, 1.5)], WEIGHTS_SCHEMA
    )

    def collect_mixture(df, seed=1):
        return mix_sources(
            df,
            weights_df,
            col("n_tokens"),
            MixtureConfig(seed=seed),
            keep=["doc_id", "source"],
        ).collect()

    copies = collect_mixture(docs_df)
    copy_counts = Counter(row.doc_id for row in copies)
    for source, rate, target in {(row.source, row.rate, row.target) for row in copies}:
        assert {copy_counts[row[0]] for row in rows if row[1] == source} == {
            math.floor(rate),
            math.ceil(rate),
        }
        assert sum(row.size for row in copies if row.source == source) == pytest.approx(
            target, rel=0.03
        )
    assert all(1 <= row.copy <= copy_counts[row.doc_id] for row in copies)
    with settings(spark, NO_BROADCAST_SETTINGS):
        assert (
            Counter(row.doc_id for row in collect_mixture(docs_df.repartition(5)))
            == copy_counts
        )
    assert (
        Counter(row.doc_id for row in collect_mixture(docs_df, seed=2)) != copy_counts
    )


def test_handles_edge_case_rows_and_weights(spark):
    texts = [*EDGE_CASE_TEXTS, "word " * 200_000]
    rows = [(None, "kept", text) for text in texts] + [(1, None, "twice")] * 2
    rows += [
        (2, source, "left out") for source in ("unlisted", "null", "negative", "nan")
    ]
    weights = [
        ("kept", 1.0),
        (None, 0.5),
        (None, 0.5),
        ("null", None),
        ("negative", -1.0),
        ("nan", math.nan),
    ]
    docs_df = documents(spark, rows, "doc_id long, source string, text string")
    mixture = MixtureConfig(budget_share=5, max_epochs=2)
    result_df = mix_sources(
        docs_df,
        documents(spark, [*weights, ("absent", 9.0)], WEIGHTS_SCHEMA),
        None,
        mixture,
        with_unused=True,
    )
    expected = [
        (*row, copy, len((row[2] or "").encode().split()))
        for row in rows[:-4]
        for copy in (1, 2)
    ]
    assert_rows(
        result_df.drop("source_size", "target", "rate"),
        expected + [(*row, None, 2) for row in rows[-4:]],
    )


def test_sample_targets_match_sql_and_word_counts_match_mixture(spark, sample_dir):
    word_counts_df = queries.words_taken(spark, sample_dir)
    assert_same_table(
        word_counts_df.drop("taken"), run_sql(queries_sql.SOURCE_TARGETS, sample_dir)
    )
    mixed_df = (
        queries.mixed_documents(spark, sample_dir)
        .groupBy("doc_id")
        .agg(F.sum("size").alias("taken"))
    )
    assert_same_table(
        word_counts_df.select("doc_id", "taken").filter("taken > 0"),
        mixed_df.filter("taken > 0"),
    )
    assert word_counts_df.filter("taken > 3 * size").isEmpty()


def test_handles_empty_input(spark):
    docs_df = documents(spark, [], "doc_id long, source string, text string")
    assert (
        mix_sources(docs_df, assign_round_robin_weights(docs_df, (1, 2))).collect()
        == []
    )
