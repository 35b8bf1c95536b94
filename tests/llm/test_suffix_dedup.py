import random

import pytest

from basketworks.llm import queries
from basketworks.llm.suffix_dedup import remove_repeated_passages
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    TINY_BATCH_SETTINGS,
    collect_by_id,
    documents,
    prose,
    settings,
)


def reference_deduplicate_words(
    texts: list[str | None], min_words: int
) -> list[list[bytes]]:
    seen, results = set(), []
    for text in texts:
        words, removed_indices = (text or "").encode().split(), set()
        for start in range(len(words) - min_words + 1):
            window = tuple(words[start : start + min_words])
            if window in seen:
                removed_indices.update(range(start, start + min_words))
            seen.add(window)
        results.append(
            [word for index, word in enumerate(words) if index not in removed_indices]
        )
    return results


def assert_matches_brute_force(
    result_df, texts: list[str | None], min_words: int
) -> None:
    rows = collect_by_id(result_df)
    assert len(rows) == len(texts)
    for doc_id, expected in enumerate(reference_deduplicate_words(texts, min_words)):
        row, text = rows[doc_id], texts[doc_id] or ""
        assert (row.text or "").encode().split() == expected
        assert row.n_removed_words == len(text.encode().split()) - len(expected)
        for start, stop in reversed(row.removed_spans):
            text = text[:start] + text[stop:]
        assert text == (row.text or "")


def test_removes_repeats_of_at_least_50_words_and_keeps_first_occurrence(spark):
    at_threshold = prose(1, 50)
    below_threshold = prose(2, 49)
    double_spaced = at_threshold.replace(" ", "  ")
    texts = [
        f"{at_threshold} and {below_threshold}",
        f"é start\n{double_spaced}\nend",
        f"x {below_threshold} y",
        at_threshold,
        f"z {at_threshold}\n",
    ]
    rows = collect_by_id(remove_repeated_passages(documents(spark, texts)))
    assert [rows[doc_id].text for doc_id in range(5)] == [
        texts[0],
        "é start\nend",
        texts[2],
        "",
        "z",
    ]
    assert [rows[doc_id].n_removed_words for doc_id in range(5)] == [0, 50, 0, 50, 50]


@pytest.mark.parametrize(
    ("head_words", "batches"),
    [(1, {}), (4, {}), (4, TINY_BATCH_SETTINGS), (9, TINY_BATCH_SETTINGS)],
)
def test_overlapping_repeats_match_brute_force_regardless_of_sampling_and_batching(
    spark, tiny_slices, head_words, batches
):
    rng = random.Random(head_words)
    texts = [
        " ".join(rng.choices(["a", "ab", "a\x01"], [5, 4, 1], k=rng.randint(5, 60)))
        for _ in range(30)
    ]
    with settings(spark, batches):
        assert_matches_brute_force(
            remove_repeated_passages(documents(spark, texts), 9, head_words), texts, 9
        )


def test_handles_edge_case_long_and_periodic_texts(spark):
    long_text = prose(3, 120_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        f"{prose(4, 70)} {long_text[-900:]}",
        "la " * 3000,
    ]
    result_df = remove_repeated_passages(documents(spark, texts))
    assert_matches_brute_force(result_df, texts, 50)
    assert collect_by_id(result_df)[0].text is None


def test_null_ids_sort_last_and_duplicate_rows_count_as_one_document(spark):
    text, other_text = prose(5, 60), prose(6, 60)
    docs_df = documents(
        spark, [(None, text), (7, text), (7, text), (7, other_text), (8, other_text)]
    )
    actual = sorted(
        (row.doc_id or -1, row.n_removed_words)
        for row in remove_repeated_passages(docs_df).collect()
    )
    assert actual == [(-1, 60), (7, 0), (7, 0), (7, 0), (8, 60)]


def test_handles_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_sample_matches_brute_force(spark, sample_dir):
    texts = [
        row.text
        for row in queries.read_corpus_table(spark, sample_dir, "documents")
        .orderBy("doc_id")
        .collect()
    ]
    assert_matches_brute_force(queries.repeated_passages(spark, sample_dir), texts, 50)
