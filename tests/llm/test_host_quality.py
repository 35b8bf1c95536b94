import numpy as np
import pytest

from basketworks.llm import queries, queries_sql
from basketworks.llm.host_quality import (
    SIGNALS,
    drop_low_quality,
    fit_prior,
    evaluate_quality_by_host,
)
from tests.compare import assert_same_table, run_sql
from tests.llm.samples import (
    NO_BROADCAST_SETTINGS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    settings,
)

SCHEMA = "doc_id long, text string, source string"


def test_sample_signals_match_reference_sql(spark, sample_dir):
    result = queries.quality_verdicts(spark, sample_dir)
    expected = run_sql(queries_sql.QUALITY_SIGNALS, sample_dir)
    assert_same_table(result.select("doc_id", *SIGNALS, "base_failed"), expected)
    assert result.filter("kept = base_failed").isEmpty()


def test_computes_signals_for_edge_case_and_long_texts(spark, tmp_path):
    docs = documents(
        spark,
        [
            (n, text, None)
            for n, text in enumerate([*EDGE_CASE_TEXTS, prose(1, 100_000)])
        ],
        SCHEMA,
    )
    result = evaluate_quality_by_host(docs)
    expected = run_sql(
        queries_sql.QUALITY_SIGNALS, str(tmp_path), documents=docs.toArrow()
    )
    assert_same_table(result.select("doc_id", *SIGNALS, "base_failed"), expected)
    rows = collect_by_id(result)
    assert rows[0][1:8] == (0, 0, 0, 0, 0, True, False)
    assert rows[8][1:6] == (12, 25, 8, 1, 9)
    assert (rows[10].kept, rows[10].host_rate) == (True, None)


@pytest.mark.parametrize("join_settings", [{}, NO_BROADCAST_SETTINGS])
def test_drops_good_pages_only_from_large_low_quality_hosts(
    spark, tiny_slices, join_settings
):
    good_text, bad_text = prose(1, 60), prose(2, 60).replace(" ", "## ")
    host_counts = {
        "spam": (36, 4),
        "small": (2, 1),
        None: (9, 1),
        **{f"site{n}": (1 + n % 2, 14) for n in range(6)},
    }
    rows = [
        (None, text, host)
        for host, (n_bad, n_good) in host_counts.items()
        for text in [bad_text] * n_bad + [good_text] * n_good
    ]
    with settings(spark, join_settings):
        result = evaluate_quality_by_host(
            documents(spark, rows, SCHEMA), keep=["source", "kept", "a.b"]
        ).collect()
        assert drop_low_quality(documents(spark, rows, SCHEMA)).count() == sum(
            row.kept for row in result
        )
    assert len(result) == len(rows)
    assert {(row.source, row.kept) for row in result} == {
        (host, host != "spam") for host in host_counts
    }
    rates = {row.source: row.host_rate for row in result}
    assert 1 / 15 < rates["site0"] < rates["small"] < 2 / 3 < rates["spam"] < 0.9


def test_fit_prior_recovers_parameters_from_simulated_hosts(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 200, 4000)
    counts = zip(
        sizes.tolist(), rng.binomial(sizes, rng.beta(4, 16, len(sizes))).tolist()
    )
    mean, strength = fit_prior(
        spark.createDataFrame(counts, "n_docs long, n_failed long")
    )
    assert (mean, strength) == (
        pytest.approx(0.2, abs=0.01),
        pytest.approx(20, rel=0.15),
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality_by_host(documents(spark, [], SCHEMA)).collect() == []


def test_rates_and_filter_decisions_match_reference_beta_binomial_model(spark):
    rng = np.random.default_rng(4)
    sizes = rng.integers(1, 60, 40)
    failures = rng.binomial(sizes, rng.beta(0.6, 1.0, 40))
    rows = [
        (0, prose(n, 9 if n < failures[host] else 60), str(host))
        for host in range(40)
        for n in range(sizes[host])
    ]

    mean = np.mean(failures / sizes)
    mean_inverse_size = np.mean(1 / sizes)
    between_host_var = (
        np.var(failures / sizes, ddof=1) - mean * (1 - mean) * mean_inverse_size
    ) / (1 - mean_inverse_size)
    strength = max(mean * (1 - mean) / between_host_var - 1, 2)
    alpha = failures + mean * strength
    beta = sizes - failures + (1 - mean) * strength
    rates = alpha / (alpha + beta)
    rejected = rates - 2 * np.sqrt(
        alpha * beta / (alpha + beta) ** 2 / (alpha + beta + 1)
    ) > max(0.5, mean)

    actual = evaluate_quality_by_host(
        documents(spark, rows, SCHEMA), keep=["source"]
    ).collect()
    assert 0 < rejected.sum() < 20 and len(actual) == len(rows)
    for row in actual:
        assert row.host_rate == pytest.approx(rates[int(row.source)])
        assert row.kept == (row.n_words == 60 and not rejected[int(row.source)])
