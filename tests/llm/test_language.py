import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from basketworks.llm import queries
from basketworks.llm.language import (
    MAX_WEIGHTS,
    TEMPERATURES,
    Training,
    fit_language_model,
    identify_language,
)
from tests.llm.samples import collect_by_id, documents, prose

SCHEMA = "doc_id long, text string, lang string"
# Three synthetic languages.
SYLLABLES = {"aa": "ba de ki lo mu", "bb": "sch ung ei ch lo", "cc": "да не то ры ми"}
SMALL_TRAINING_CONFIG = Training(
    feature_bits=14, texts_per_language=30, texts_per_shard=40
)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (n, prose(n, 30, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(50)
    ]
    invalid_rows = [(None, None, "dd"), (1, "123", "ee"), (2, "no label", None)]
    return documents(spark, rows + [rows[0]] * 80 + invalid_rows, SCHEMA)


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, SMALL_TRAINING_CONFIG)


def test_held_out_predictions_are_accurate_and_calibrated(spark, large_sample_dir):
    labels_df = queries.read_corpus_table(spark, large_sample_dir, "documents").select(
        "doc_id", "lang"
    )
    rows = (
        queries.document_languages(spark, large_sample_dir)
        .join(labels_df, "doc_id")
        .filter("held_out")
        .collect()
    )
    accuracy = np.mean([row.lang_pred == row.lang for row in rows])
    assert len(rows) == pytest.approx(labels_df.count() / 3, rel=0.05)
    assert accuracy > 0.98
    assert np.mean([row.score for row in rows]) == pytest.approx(accuracy, abs=0.01)


def test_handles_edge_case_and_long_texts(spark, model):
    texts = [
        None,
        "",
        " 12 !? 😀",
        prose(99, 4, SYLLABLES["cc"]).upper(),
        prose(98, 100_000, SYLLABLES["bb"]),
        "x",
    ]
    rows = collect_by_id(identify_language(documents(spark, texts), model))
    assert [tuple(rows[n])[1:] for n in range(3)] == [("und", 0.0)] * 3
    assert [rows[n].lang_pred for n in (3, 4)] == ["cc", "bb"]
    assert 1 / 3 <= rows[5].score < 0.6 < rows[4].score <= 1


def test_fit_skips_invalid_rows_and_is_independent_of_partitioning(labelled, model):
    assert model.languages == sorted(SYLLABLES)
    np.testing.assert_allclose(
        fit_language_model(labelled.repartition(5), SMALL_TRAINING_CONFIG).weights,
        model.weights,
        atol=1e-5,
    )


def test_l1_penalty_produces_sparse_weights(labelled):
    dense, sparse = (
        fit_language_model(labelled, Training(feature_bits=14, epochs=1, l1=l1))
        for l1 in (0.0, 0.5)
    )
    assert 0 < np.count_nonzero(sparse.weights) < np.count_nonzero(dense.weights) / 2


def test_fit_matches_reference_ftrl_implementation(spark):
    config = Training(feature_bits=10, epochs=2)
    rows = [
        (n, prose(n, 3, f"{syllables} x y z"), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(10)
    ]
    docs_df = documents(spark, rows, SCHEMA)
    hashed_rows = sorted(docs_df.selectExpr("lang", "xxhash64(text)", "text").collect())
    ranked_rows = sorted(
        (index % 10 + 1, lang, text)
        for index, (lang, _, text) in enumerate(hashed_rows)
    )
    counts = {text: dict(zip(*config.ngrams(text))) for _, text, _ in rows}
    doc_freq = Counter(feature for text in counts for feature in counts[text])
    linear_acc = defaultdict(float)
    squared_grad_acc = defaultdict(float)

    def compute_tfidf(text: str) -> dict:
        idf = {
            feature: 1 + math.log((1 + len(rows)) / (1 + doc_freq[feature]))
            for feature in counts[text]
        }
        raw = {
            feature: (1 + math.log(count)) * idf[feature]
            for feature, count in counts[text].items()
        }
        return {
            feature: value / math.hypot(*raw.values()) for feature, value in raw.items()
        }

    def compute_weight(key: tuple) -> float:
        denominator = (
            config.rate_smoothing + math.sqrt(squared_grad_acc[key])
        ) / config.learning_rate + config.l2
        return (
            0.0
            if abs(linear_acc[key]) <= config.l1
            else -(linear_acc[key] - math.copysign(config.l1, linear_acc[key]))
            / denominator
        )

    def predict_proba(text: str, temperature: float = 1.0) -> dict:
        logits = {
            lang: sum(
                x * compute_weight((feature, lang))
                for feature, x in compute_tfidf(text).items()
            )
            for lang in SYLLABLES
        }
        exp_logits = {
            lang: math.exp((logit - max(logits.values())) / temperature)
            for lang, logit in logits.items()
        }
        return {
            lang: value / sum(exp_logits.values()) for lang, value in exp_logits.items()
        }

    for _, label, text in [row for row in ranked_rows if row[0] % 5] * config.epochs:
        for lang, prob in predict_proba(text).items():
            for feature, x in compute_tfidf(text).items():
                key, gradient = (feature, lang), (prob - (lang == label)) * x
                sigma = (
                    math.sqrt(squared_grad_acc[key] + gradient**2)
                    - math.sqrt(squared_grad_acc[key])
                ) / config.learning_rate
                linear_acc[key] += gradient - sigma * compute_weight(key)
                squared_grad_acc[key] += gradient**2

    def compute_smoothed_log_likelihood(temperature: float) -> float:
        held_out = [
            (label, predict_proba(text, temperature))
            for rank, label, text in ranked_rows
            if rank % 5 == 0
        ]
        return sum(
            (1 + len(held_out) * (lang == label)) * math.log(probs[lang])
            for label, probs in held_out
            for lang in probs
        )

    model = fit_language_model(docs_df, config)
    expected = [
        [compute_weight((feature, lang)) for lang in SYLLABLES]
        for feature in range(1 << config.feature_bits)
    ]
    np.testing.assert_allclose(model.weights[model.rows], expected, atol=1e-4)
    assert model.temperature == max(TEMPERATURES, key=compute_smoothed_log_likelihood)


def test_breaks_ties_alphabetically_and_preserves_duplicate_rows(spark, model):
    zero_weight_model = model.with_weights(np.zeros_like(model.weights))
    actual = identify_language(
        documents(spark, [(1, "words")] * 2), zero_weight_model
    ).collect()
    assert list(map(tuple, actual)) == [(1, "aa", pytest.approx(1 / 3))] * 2


def test_sparse_model_keeps_all_feature_bits_with_100_languages(spark):
    # Synthetic languages with disjoint six-character alphabets.
    alphabets = {
        f"l{n}": " ".join(chr(0x4E00 + 6 * n + offset) for offset in range(6))
        for n in range(100)
    }
    rows = [
        (n, prose(n, 20, letters), lang)
        for lang, letters in alphabets.items()
        for n in range(5)
    ]
    model = fit_language_model(documents(spark, rows, SCHEMA), Training(epochs=1))
    held_out_df = documents(
        spark,
        [(0, prose(9, 20, letters), lang) for lang, letters in alphabets.items()],
        SCHEMA,
    )
    assert model.weights.size <= MAX_WEIGHTS and model.weights[1:].any(axis=1).all()
    assert len(model.rows) == 1 << Training().feature_bits
    assert (
        identify_language(held_out_df, model, keep=["lang"])
        .filter("lang = lang_pred")
        .count()
        == 100
    )


def test_predicts_undetermined_without_training_labels(spark):
    empty_df = documents(spark, [], SCHEMA)
    model = fit_language_model(empty_df, SMALL_TRAINING_CONFIG)
    assert identify_language(empty_df, model).collect() == []
    assert tuple(identify_language(documents(spark, ["words"]), model).first()) == (
        0,
        "und",
        0.0,
    )
