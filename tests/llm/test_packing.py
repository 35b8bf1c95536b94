import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from basketworks.llm import packing, queries
from basketworks.llm.vocabulary import read_vocabulary, resolve_tokenizer_path
from tests.llm.samples import (
    NO_BROADCAST_SETTINGS,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    settings,
)


def expected_pieces(rows: list[tuple]) -> Counter:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.ENGLISH_VOCABULARY))
    chunks = Counter()
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        end_offsets = sorted(range(len(token_ids), 0, -1024))
        for chunk_index, (start, stop) in enumerate(
            zip([0, *end_offsets], end_offsets)
        ):
            chunks[
                doc_id,
                chunk_index,
                start,
                stop - start,
                zlib.crc32(token_ids[start:stop]),
            ] += 1
    return chunks


def get_sequence_lengths(rows: list, capacity: int) -> list[int]:
    """Return sorted token counts per sequence, asserting that each sequence's chunks are contiguous from offset 0."""
    lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    assert (
        sorted(lengths) == list(range(len(lengths)))
        and max(lengths.values()) <= capacity
    )
    return sorted(lengths.values())


def pack_sequentially(lengths: list[int], capacity: int) -> list[int]:
    large_lengths = sorted(n for n in lengths if 3 * n > capacity)
    sequences = []
    while large_lengths:
        sequences.append(large_lengths.pop())
        if paired_length := max(
            (n for n in large_lengths if sequences[-1] + n <= capacity), default=0
        ):
            large_lengths.remove(paired_length)
            sequences[-1] += paired_length
    for length in sorted((n for n in lengths if 3 * n <= capacity), reverse=True):
        if best_fit := max(
            (used for used in sequences if used + length <= capacity), default=0
        ):
            sequences.remove(best_fit)
        sequences.append(best_fit + length)
    return sorted(sequences)


@given(st.lists(st.integers(1, 24), max_size=80))
def test_histogram_plan_matches_sequential_packing(lengths):
    layouts = packing.plan_sequences(Counter(lengths), 24)
    assert sorted(
        layout.used for layout in layouts for _ in range(layout.count)
    ) == pack_sequentially(lengths, 24)
    assert len(layouts) <= 3 * len(set(lengths))


@pytest.mark.parametrize("join_settings", [{}, NO_BROADCAST_SETTINGS])
def test_packs_all_duplicate_rows_with_skewed_lengths(
    spark, tiny_slices, join_settings
):
    lengths = [5] * 100 + list(range(1, 25)) * 3
    chunks_df = spark.createDataFrame(
        [(n, 7, "extra") for n in lengths], "length long, offset int, number string"
    )
    with settings(spark, join_settings):
        packed_df = packing.pack_sequences(chunks_df, 24)
        assert packed_df.columns == ["length", "number", "sequence_id", "offset"]
        assert get_sequence_lengths(packed_df.collect(), 24) == pack_sequentially(
            lengths, 24
        )


def test_handles_edge_case_texts_and_capacity_boundaries(spark):
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(" a" * n for n in (1022, 1023, 1024, 2047)),
                prose(1, 50_000),
            ]
        )
    )
    rows += [rows[4], (None, "no id")]
    actual = queries.build_packing_manifest(documents(spark, rows)).collect()
    assert Counter(row[:5] for row in actual) == expected_pieces(rows)
    get_sequence_lengths(actual, 1024)


def test_assembled_sequences_preserve_chunk_order(spark):
    vocabulary = read_vocabulary(resolve_tokenizer_path(queries.ENGLISH_VOCABULARY))
    chunks_df = packing.tokenize_and_chunk(
        documents(spark, ["a", " a a a", None]), vocabulary, end_id=2, capacity=8
    )
    [sequence] = packing.assemble_sequences(
        packing.pack_sequences(chunks_df, 8)
    ).collect()
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [257, 257, 257, 2, 64, 2, 2]
    assert list(map(tuple, sequence.pieces)) == [(0, 4, 1), (4, 2, 0), (6, 1, 2)]


def test_rejects_chunk_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="between 1 and 8"):
        packing.pack_sequences(spark.createDataFrame([(9,)], "length long"), 8)


def test_handles_empty_input(spark):
    assert queries.build_packing_manifest(documents(spark, [])).collect() == []


def test_sample_packs_within_one_percent_of_lower_bound(spark, sample_dir):
    actual = queries.packed_documents(spark, sample_dir).collect()
    docs = (
        queries.read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert Counter(row[:5] for row in actual) == expected_pieces(docs)
    sequence_lengths = get_sequence_lengths(actual, 1024)
    assert len(sequence_lengths) <= 1.01 * sum(sequence_lengths) / 1024
