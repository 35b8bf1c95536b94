"""Tests for data mixing recipes. All texts here are synthetic."""

import json
from collections import Counter

import pytest
from tokenizers import Tokenizer

from basketworks.llm import queries
from basketworks.llm.vocabulary import resolve_tokenizer_path
from tests.compare import assert_rows
from tests.llm.samples import documents, prose

SCHEMA = "doc_id long, source string, text string"


@pytest.fixture
def mix(spark, tmp_path):
    """Return a helper that runs a mixing query on the given documents with a recipe file."""

    def run_query(query, rows: list[tuple], **recipe):
        documents(spark, rows, SCHEMA).write.parquet(
            f"{tmp_path}/documents.parquet", mode="ignore"
        )
        (tmp_path / "recipe.json").write_text(json.dumps(recipe, indent=2))
        return query(spark, str(tmp_path), recipe=f"{tmp_path}/recipe.json")

    return run_query


def test_recipe_report_matches_hand_computed_values(mix):
    rows = [
        (1, "books", "a b"),
        (2, "books", None),
        (3, "spam", "a b c d e f g h"),
        (4, None, "a b c d"),
    ]
    report_df = mix(
        queries.mixed_sources, rows, weights={"books": 9, "spam": 0}, other_weight=1
    )
    expected = [
        ("books", 2, 6.0, 3.0, 2, 0, 3, 6, 0.0),
        ("spam", 8, 0.0, 0.0, 1, 1, 0, 0, None),
        (None, 4, 8.0, 2.0, 1, 0, 2, 8, 0.0),
    ]
    assert_rows(report_df, expected)


def test_sampled_token_counts_match_budget_and_report(mix):
    rows = [
        (n, "ab"[n % 4 == 0], prose(n, 8) + " 한국어" * (n % 4 == 0))
        for n in range(1_200)
    ]
    recipe = {
        "weights": {"a": 1, "b": 1},
        "budget_share": 0.8,
        "vocabulary": queries.ENGLISH_VOCABULARY,
    }
    tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(queries.ENGLISH_VOCABULARY))
    )
    n_tokens = {text: len(tokenizer.encode(text).ids) for *_, text in rows}
    tokens_by_source = Counter()
    for row in mix(queries.mixed_documents, rows, **recipe).collect():
        tokens_by_source[row.source] += n_tokens[row.text]
    target_per_source = 0.4 * sum(n_tokens[text] for *_, text in rows)
    assert dict(tokens_by_source) == pytest.approx(
        {"a": target_per_source, "b": target_per_source}, rel=0.1
    )
    assert_rows(
        mix(queries.mixed_sources, rows, **recipe).select("source", "taken"),
        list(tokens_by_source.items()),
    )


@pytest.mark.parametrize(
    ("recipe", "complaint"),
    [
        ({"weights": {"boks": 1}}, "no document has"),
        ({"weights": {"books": -1}}, "not negative"),
        ({"weights": {"books": 1}, "epochs": 2}, "unknown settings"),
        ({"max_epochs": 2}, "needs weights"),
    ],
)
def test_rejects_invalid_recipe(mix, recipe, complaint):
    with pytest.raises(ValueError, match=complaint):
        mix(queries.mixed_documents, [(1, "books", "a")], **recipe)


def test_empty_input_returns_empty_report(spark, tmp_path):
    documents(spark, [], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.mixed_sources(spark, str(tmp_path)).collect() == []
