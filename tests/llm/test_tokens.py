"""Test encoding, decoding and prefix token counts against the reference tokenizer libraries."""

import hashlib
import random

import pyarrow as pa
import pytest
import regex
import tiktoken
import zstandard
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from basketworks.llm import bpe, queries, token_counts
from basketworks.llm.pretokens import SPLIT_PATTERN
from basketworks.llm.vocabulary import read_vocabulary, resolve_tokenizer_path
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    TINY_BATCH_SETTINGS,
    collect_by_id,
    documents,
    prose,
    settings,
)

FRAGMENTS = [*"'''   \n\t  strevmldaaé한😀1!=", "<|endoftext|>", " the", "ing", "'ll"]
LONG_TEXTS = [prose(1, 60_000), "a" * 30_000, "ab=" * 3000 + " " * 9000 + "end"]


def make_fuzz_texts(count: int) -> list[str]:
    rng = random.Random(0)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 30))) for _ in range(count)]


@pytest.fixture(scope="module")
def multilingual():
    return read_vocabulary(resolve_tokenizer_path(queries.MULTILINGUAL_VOCABULARY))


@pytest.fixture(scope="module")
def english():
    return read_vocabulary(resolve_tokenizer_path(queries.ENGLISH_VOCABULARY))


@pytest.fixture(scope="module")
def library_ids(multilingual):
    encoding = tiktoken.Encoding(
        "plain",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=multilingual.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def library_count():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.ENGLISH_VOCABULARY))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=5
    )
)
def test_splitter_matches_regex_pattern(multilingual, texts):
    split = multilingual.splitter.split(pa.array(texts, pa.string()))
    words = split.words.take(split.slots).cast(pa.string()).to_pylist()
    actual = [
        words[start:stop]
        for start, stop in zip(split.text_bounds, split.text_bounds[1:])
    ]
    assert actual == [regex.findall(SPLIT_PATTERN, text) for text in texts]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_vocabulary(resolve_tokenizer_path("word_bpe_49k.json"))


@pytest.mark.parametrize(
    ("block_bytes", "batches"), [(bpe.BLOCK_BYTES, {}), (40, TINY_BATCH_SETTINGS)]
)
def test_encoding_matches_tiktoken_and_round_trips(
    spark, multilingual, library_ids, block_bytes, batches
):
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *make_fuzz_texts(60), *([] if batches else LONG_TEXTS)]
        )
    )
    rows += [(None, "no id"), rows[5], (5, "same id")]
    with settings(spark, batches):
        encoded_df = bpe.encode(documents(spark, rows), multilingual, block_bytes)
        actual = bpe.decode(encoded_df, multilingual, keep=["doc_id", "ids"]).collect()
    expected = [
        (doc_id, library_ids(text), (text or "").encode()) for doc_id, text in rows
    ]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_null_and_unknown_ids_decode_to_replacement_character(spark, multilingual):
    token_id = multilingual.ranks[b"a"]
    encoded_df = documents(
        spark,
        [(1, None), (2, []), (3, [token_id, None, 10**6, token_id])],
        "doc_id long, list array<int>",
    )
    actual = dict(
        bpe.decode(encoded_df.withColumn("ids", col("list")), multilingual).collect()
    )
    assert actual == {1: b"", 2: b"", 3: "a��a".encode()}


def test_replaces_invalid_utf8_bytes(spark, multilingual):
    # The text is deliberately invalid UTF-8.
    docs_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS string) AS text")
    assert (
        bpe.decode(bpe.encode(docs_df, multilingual), multilingual).first().decoded
        == "a�b".encode()
    )


def test_prefix_token_counts_match_reference_tokenizer(spark, english, library_count):
    texts = [*EDGE_CASE_TEXTS, *make_fuzz_texts(400), prose(2, 80), "a" * 70, "=" * 200]
    rows = collect_by_id(
        token_counts.prefix_token_counts(
            documents(spark, texts), english, block_bytes=500
        )
    )
    for doc_id, text in enumerate(text or "" for text in texts):
        assert rows[doc_id].prefix_tokens == [
            library_count(text[:end]) for end in range(1, len(text) + 1)
        ], text
        assert rows[doc_id].n_bytes == len(text.encode())


def test_token_count_and_truncate_use_prefix_counts(spark, english, library_count):
    texts = [None, "😀", "Internationalization matters", "short", "short", *LONG_TEXTS]
    docs_df = documents(spark, [(None, text) for text in texts])
    prefix_counts_df = token_counts.prefix_token_counts(docs_df, english, keep=["text"])
    prefix_col = col("prefix_tokens")
    count_cols = [
        token_counts.token_count(prefix_col),
        token_counts.token_count(prefix_col, lit(9)),
    ]
    rows = prefix_counts_df.select(
        "text", *count_cols, token_counts.truncate(col("text"), prefix_col, 1)
    ).collect()
    assert len(rows) == len(texts)
    for text, total_count, prefix_count, _ in rows:
        assert (total_count, prefix_count) == (
            library_count(text),
            library_count((text or "")[:9]),
        )
    truncated_by_text = {row[0]: row[3] for row in rows}
    assert [truncated_by_text[text] for text in texts[:4]] == [
        None,
        "",
        "International",
        "short",
    ]


def test_empty_input_returns_no_rows(spark, english):
    empty_df = documents(spark, [])
    assert bpe.decode(bpe.encode(empty_df, english), english).collect() == []
    assert token_counts.prefix_token_counts(empty_df, english).collect() == []


def test_token_queries_match_reference_tokenizers_on_sample_data(
    spark, sample_dir, library_ids, library_count
):
    round_trips = collect_by_id(queries.token_round_trip(spark, sample_dir))
    counts = collect_by_id(queries.document_token_counts(spark, sample_dir))
    for doc_id, text in (
        queries.read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    ):
        ids, n_tokens = library_ids(text), library_count(text)
        digests = [
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        ]
        assert tuple(round_trips[doc_id]) == (doc_id, len(ids), *digests)
        assert counts[doc_id][:4] == (
            doc_id,
            len(text.encode()),
            n_tokens,
            n_tokens > 512,
        )
        assert library_count(text[: counts[doc_id].chars_within_limit]) <= 512


def test_distinct_words_with_common_prefix_are_sharded_evenly():
    timestamp_batch = pa.record_batch(
        {"doc_id": [1], "text": [" ".join(f"2021112{n:07}" for n in range(20_000))]}
    )
    vocabulary = read_vocabulary(resolve_tokenizer_path(queries.ENGLISH_VOCABULARY))
    [block] = bpe._build_shard_requests(
        [timestamp_batch], vocabulary, 64, bpe.BLOCK_BYTES
    )
    shard_sizes = [
        len(zstandard.decompress(request["words"]))
        for request in block["requests"][0].as_py()
    ]
    assert len(shard_sizes) == 64 and max(shard_sizes) < 1.5 * min(shard_sizes)
