import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from basketworks.llm import queries, queries_sql, top_k
from tests.compare import assert_same_table, run_sql
from tests.llm.samples import documents

SCHEMA = "vec_id long, vector array<double>"


def brute_force_top_k(rows: list[tuple], query_stride: int, k: int) -> list[tuple]:
    hits = []
    for query_id, query in dict(
        row for row in rows if row[0] % query_stride == 0
    ).items():
        inner_products = [
            (sum(int(a) * int(b) for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        top_matches = sorted(
            (-max(min(score, 2**63 - 1), -(2**63)), vec_id)
            for score, vec_id in inner_products
        )[:k]
        hits += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_matches, 1)
        ]
    return sorted(hits)


def search(spark, rows: list[tuple], query_stride: int, **options) -> list[tuple]:
    vectors_df = documents(spark, rows, SCHEMA)
    hits_df = top_k.top_inner_products(
        vectors_df.filter(f"vec_id % {query_stride} = 0"), vectors_df, **options
    )
    return sorted(map(tuple, hits_df.collect()))


def make_skewed_vectors(n_rows: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    return np.floor(
        rng.normal(size=(n_rows, 12))
        * np.geomspace(30, 1, 12)
        * rng.lognormal(0, 1, (n_rows, 1))
    )


def test_nearest_embeddings_match_reference_sql(spark, large_sample_dir):
    expected = run_sql(queries_sql.NEAREST_EMBEDDINGS, large_sample_dir)
    assert_same_table(queries.nearest_embeddings(spark, large_sample_dir), expected)


@pytest.mark.parametrize("tile_values", [600, 1 << 21])
def test_matches_brute_force_with_skewed_norms_and_ties(spark, tile_values):
    vectors = make_skewed_vectors(900)
    vectors[::3], vectors[10:50:10] = vectors[1] * 9, 0
    rows = list(enumerate(vectors.tolist()))
    assert search(spark, rows, 10, tile_values=tile_values) == brute_force_top_k(
        rows, 10, 5
    )


def test_bounds_prune_most_inner_products(monkeypatch):
    vectors = make_skewed_vectors(20_000)
    product_counts = []
    original_scores = top_k._CandidateBand._scores
    vectors = vectors[np.argsort(-np.linalg.norm(vectors, axis=1))]
    monkeypatch.setattr(
        top_k._CandidateBand,
        "_scores",
        lambda *args, **kwargs: product_counts.append(len(args[2]))
        or original_scores(*args, **kwargs),
    )
    top_k._CandidateBand(np.arange(20_000), vectors).best(
        np.arange(0, 20_000, 200), vectors[::200], np.full(100, -math.inf), 5
    )
    assert sum(product_counts) < 0.01 * 100 * 20_000


def test_handles_edge_case_vectors_and_skips_invalid_rows(spark):
    valid_rows = [(0, [1.0, 2.0]), (1, [-3.0]), (1, [-3.0]), (2, [])]
    valid_rows += [(4, [1e200, -1.0]), (6, [3e9, 1.0, 5.0]), (8, [-1e200])]
    invalid_rows = [
        (10, None),
        (12, [1.0, None]),
        (14, [math.nan]),
        (16, [math.inf]),
        (None, [9.0]),
    ]
    assert search(spark, valid_rows + invalid_rows, 2, k=9) == brute_force_top_k(
        valid_rows, 2, 9
    )
    assert search(spark, valid_rows + invalid_rows, 2, k=1) == brute_force_top_k(
        valid_rows, 2, 1
    )


@pytest.mark.parametrize("edge", [127, 128, 32_768, 2**31])
def test_scores_are_exact_at_integer_type_boundaries(spark, edge):
    rows = list(
        enumerate(
            [[1.0, -2.0], [float(edge), 3.0], [-1.0 - edge, float(edge)], [2.0, 2.0]]
        )
    )
    assert search(spark, rows, 3) == brute_force_top_k(rows, 3, 5)


def test_quantize_rounds_down(spark):
    vectors_df = spark.createDataFrame(
        [([0.5, -0.001, 0.999, 2.0**100, None],)], "x array<float>"
    )
    assert vectors_df.select(top_k.quantize(col("x"))).first()[0] == [
        128,
        -1,
        255,
        2.0**108,
        None,
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_hits_without_candidates(spark, rows):
    assert search(spark, rows, 1) == []
