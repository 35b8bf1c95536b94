"""Deduplicate passages with a word-level sparse suffix array.

A word is removed if it falls in a window of `min_words` words that also occurs earlier in the corpus, ordered by
`doc_id` and position. Words are delimited by ASCII whitespace and compared exactly.

1. **Sample.** A suffix's *head* is its first `head_words` words. Each window selects its minimiser, the position with
   the smallest head hash. Identical windows select the same offset, so only those suffixes are kept: about one in 16.
2. **Prune.** A suffix with a unique head cannot match any other, so it is never built.
3. **Sort** the rest by head and text. Range partitions are balanced, so a very frequent passage spans many tasks.
4. **Compare and extend.** The common prefix of adjacent suffixes extends a match to the right, and the preceding words
   extend it to the left, one at a time. If it reaches `min_words`, all but the earliest occurrence are duplicates.
5. **Resolve cross-block matches.** Where a block boundary splits a run of equal heads, the earliest occurrences from
   each block are compared again, keyed by a 128-bit digest of their words.

Pairs are never enumerated, and no step holds more than one block of suffixes or one document. A heavily duplicated row
(same id and text) is salted across several slices; its suffixes are sorted once and its ranges are replicated to each.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    inline,
    make_valid_utf8,
    rank,
    size,
    when,
)

from basketworks.llm.columns import (
    DOCUMENT_KEY,
    carried,
    document_key,
    origin,
    apply_document_udf,
    sanitize_text,
    select_with_passthrough,
)
from basketworks.operators.skew import spread, with_slices
from basketworks.workspace import (
    materialize_bucketed,
    materialize_table,
    get_shuffle_partitions,
)

_SUFFIX_SCHEMA = """suffixes array<struct<head: long, position: int, suffix: binary, before: binary>>,
               settled array<struct<start: long, stop: long>>"""
# Duplicate word ranges. Rows with a digest are candidates that still need cross-block resolution.
_MATCH_SCHEMA = "doc_order long, text_hash long, start long, stop long, digest binary"
_SLICE_KEY = [*DOCUMENT_KEY, "slice"]
_POSITION_MASK = np.uint64(0xFFFFFFFF)


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    head_words: int | None = None,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the deduplicated `text`, `n_removed_words` and `removed_spans` for each row of `docs` (doc_id, text).

    Spans are (start, stop) code point offsets into the original text. They include a passage's trailing whitespace, or
    its leading whitespace if it ends the text. Null texts and texts without duplicates are returned unchanged; a later
    copy of an entire text becomes empty. A null `doc_id` sorts last, and texts sharing an id sort deterministically.
    Rows with the same id and text count as one document and get the same result. `head_words` trades off the number of
    sampled suffixes against the number of match candidates and does not affect the result.
    """
    sampler = _SuffixSampler(min_words, head_words or max(1, min_words * 2 // 5))
    if not 1 <= sampler.head_words <= min_words:
        raise ValueError("head_words must lie between 1 and min_words")
    texts = docs.select(
        carried(keep), *document_key(), origin(), make_valid_utf8("text").alias("text")
    )
    # Shuffle the texts only once: store them bucketed with their suffixes for the later join with the ranges to remove.
    bucketed_docs = materialize_bucketed(
        _with_suffixes(texts, sampler),
        _SLICE_KEY,
        get_shuffle_partitions(docs.sparkSession),
    )
    suffixes = _explode_with_document_key(bucketed_docs, "suffixes")
    intra_doc_ranges = _explode_with_document_key(bucketed_docs, "settled")
    sorted_suffixes = suffixes.repartitionByRange(
        "head", *DOCUMENT_KEY, "position"
    ).sortWithinPartitions("head", "suffix")
    matches = materialize_table(
        sorted_suffixes.mapInArrow(
            lambda blocks: _find_matches(blocks, sampler), _MATCH_SCHEMA
        )
    )
    duplicates = _replicate_to_slices(
        _resolve_cross_block_matches(matches)
        .drop("digest")
        .unionByName(intra_doc_ranges),
        bucketed_docs,
    )
    ranges = duplicates.groupBy(*_SLICE_KEY).agg(
        collect_set(array("start", "stop")).alias("ranges")
    )

    bucketed_docs = bucketed_docs.join(ranges.hint("shuffle_hash"), _SLICE_KEY, "left")
    return_schema = (
        "text string, n_words long, spans array<struct<start: int, stop: int>>"
    )
    removal_result = apply_document_udf(
        _remove_word_ranges,
        return_schema,
        when(col("ranges").isNotNull(), col("text")),
        col("ranges"),
    )
    results = bucketed_docs.withColumn("cut", removal_result).selectExpr(
        "carried",
        "coalesce(cut.text, text) AS text",
        "cut.n_words AS n_removed_words",
        "cut.spans AS removed_spans",
    )
    return select_with_passthrough(results, "text", "n_removed_words", "removed_spans")


@dataclass(frozen=True)
class _SuffixSampler:
    """Samples the suffixes of a text at its minimiser positions."""

    min_words: int
    head_words: int

    @property
    def n_shifts(self) -> int:
        """The number of possible minimiser offsets within a window."""
        return self.min_words - self.head_words + 1

    def _minimisers(self, words: list[bytes]) -> Iterator[tuple[int, int, int, int]]:
        """Return each minimiser's head hash and position, the first window that selects it, and its window count."""
        if len(words) < self.min_words:
            return iter(())
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        weights = np.cumprod(np.full(self.head_words, 0x9E3779B97F4A7C15, np.uint64))
        head_hashes = sliding_window_view(word_hashes, self.head_words) @ weights
        window_min = head_hashes & ~_POSITION_MASK | np.arange(
            len(head_hashes), dtype=np.uint64
        )
        width = 1
        while step := min(width, self.n_shifts - width):
            window_min = np.minimum(window_min[:-step], window_min[step:])
            width = width + step
        positions, first_windows, counts = np.unique(
            window_min & _POSITION_MASK, return_index=True, return_counts=True
        )
        return zip(
            head_hashes.view(np.int64)[positions].tolist(),
            positions.tolist(),
            first_windows.tolist(),
            counts.tolist(),
        )

    def heads(self, text: str) -> list[tuple[int, int]]:
        return [
            (head, position)
            for head, position, _, _ in self._minimisers(text.encode().split())
        ]

    def suffixes(
        self, text: str, skip_positions: list[int] | None
    ) -> tuple[list[tuple], list[tuple[int, int]]]:
        """Return the sampled suffixes and the word ranges of duplicates found within the text itself.

        Each suffix extends to the end of its last window and comes with its preceding words in reverse order. Every
        word ends in a space. A suffix that repeats an earlier one with the same preceding words, as most do in a
        periodic text, is resolved here and returned as a word range instead.
        """
        words = text.encode().split()
        skip_set = set(skip_positions or ())
        suffix_by_context = {}
        intra_doc_ranges = []
        for head, position, start, n_windows in self._minimisers(words):
            if position in skip_set:
                continue
            stop = start + n_windows - 1 + self.min_words
            context = b" ".join([*words[position:stop], b""]), b" ".join(
                [*reversed(words[start:position]), b""]
            )
            if context not in suffix_by_context:
                suffix_by_context[context] = (head, position, *context)
            else:
                intra_doc_ranges.append(
                    (
                        (
                            intra_doc_ranges.pop()[0]
                            if intra_doc_ranges and intra_doc_ranges[-1][1] >= start
                            else start
                        ),
                        stop,
                    )
                )
        return list(suffix_by_context.values()), intra_doc_ranges


def _with_suffixes(texts: DataFrame, sampler: _SuffixSampler) -> DataFrame:
    """Add each document's sampled `suffixes` with non-unique heads and its intra-document duplicate ranges (`settled`).

    Unique heads are found by aggregation and joined back by document, which avoids a skewed join on frequent heads.
    """
    heads = apply_document_udf(
        sampler.heads, "array<struct<head: long, position: int>>", sanitize_text()
    )
    sampled_heads = texts.withColumn("heads", heads).select(
        *DOCUMENT_KEY, size("heads").alias("n_heads"), inline("heads")
    )
    location_aggs = [
        F.max(col_name).alias(col_name)
        for col_name in (*DOCUMENT_KEY, "n_heads", "position")
    ]
    unique_heads = (
        sampled_heads.groupBy("head")
        .agg(count("*").alias("n"), *location_aggs)
        .where("n = 1")
    )
    unique_heads_by_doc = unique_heads.groupBy(*DOCUMENT_KEY).agg(
        collect_list("position").alias("unique"),
        (count("*") == F.max("n_heads")).alias("all_unique"),
    )
    sliced_docs = with_slices(texts, DOCUMENT_KEY, spread_by="origin").drop("origin")
    # A document with a unique head has no duplicate rows, so it is in slice 0. A literal 0 would be constant-folded out
    # of the join keys, causing a second shuffle of the texts.
    unique_head_lookup = unique_heads_by_doc.withColumn(
        "slice", expr("explode(array(0))")
    ).hint("shuffle_hash")
    joined = spread(sliced_docs, *_SLICE_KEY).join(
        unique_head_lookup, _SLICE_KEY, "left"
    )
    candidate_text = when(expr("all_unique IS NOT TRUE"), sanitize_text()).otherwise("")
    suffix_result = apply_document_udf(
        sampler.suffixes,
        _SUFFIX_SCHEMA,
        candidate_text,
        when(~col("all_unique"), col("unique")),
    )
    return joined.withColumn("found", suffix_result).select(
        *sliced_docs.columns, "found.*"
    )


def _explode_with_document_key(docs: DataFrame, col_name: str) -> DataFrame:
    """Explode an array column alongside the document key, deduplicating the elements of multi-slice documents."""
    unsliced, sliced = (
        docs.where(f"n_slices {op} 1").select(*DOCUMENT_KEY, inline(col_name))
        for op in "=>"
    )
    return unsliced.union(sliced.distinct())


def _replicate_to_slices(duplicates: DataFrame, docs: DataFrame) -> DataFrame:
    """Replicate ranges to every `slice` of their document. `with_slices` bounds the sliced documents to broadcast."""
    slice_counts = (
        docs.where("n_slices > 1").select(*DOCUMENT_KEY, "n_slices").distinct()
    )
    joined = duplicates.join(broadcast(slice_counts), list(DOCUMENT_KEY), "left")
    return joined.withColumn(
        "slice", expr("explode(sequence(0, coalesce(n_slices, 1) - 1))")
    )


def _build_word_matrix(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-padded matrix of word ids with one row per text, and the word count of each row."""
    words = pc.list_slice(pc.split_pattern(texts, " "), 0, width + 1)
    lengths = pc.list_value_length(words).to_numpy()
    matrix = np.zeros((len(words), width + 1), np.int32)
    matrix[np.arange(width + 1) < lengths[:, None]] = (
        words.flatten().dictionary_encode().indices.to_numpy() + 1
    )
    return matrix[:, :width], lengths - 1


def _refine_classes(classes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return pd.factorize(classes << 32 | keys)[0]


def _extend_matches_left(
    block: pa.RecordBatch, sampler: _SuffixSampler
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks indexed by (suffix, left shift): windows that selected the suffix, and duplicate windows."""
    n_rows = len(block)
    right_words, n_right = _build_word_matrix(block["suffix"], sampler.min_words)
    left_words, n_left = _build_word_matrix(block["before"], sampler.n_shifts)
    common_prefix = np.r_[
        0,
        np.logical_and.accumulate(right_words[1:] == right_words[:-1], axis=1).sum(
            axis=1
        ),
    ]
    locations = np.column_stack(
        [block[col_name].to_numpy() for col_name in (*DOCUMENT_KEY, "position")]
    )
    corpus_rank = np.unique(locations, axis=0, return_inverse=True)[1].ravel()

    shifts = np.arange(sampler.n_shifts)
    is_selected = (shifts <= n_left[:, None]) & (
        sampler.min_words - shifts <= n_right[:, None]
    )
    is_duplicate = np.zeros_like(is_selected)
    left_classes = np.zeros(n_rows, np.int64)
    for shift in shifts:
        right_classes = np.cumsum(common_prefix < sampler.min_words - shift)
        rows = np.flatnonzero(is_selected[:, shift])
        window_classes = _refine_classes(left_classes[rows], right_classes[rows])
        min_rank = np.full(n_rows, n_rows)
        np.minimum.at(min_rank, window_classes, corpus_rank[rows])
        is_duplicate[rows, shift] = corpus_rank[rows] > min_rank[window_classes]
        left_classes = _refine_classes(left_classes, left_words[:, shift])
    return is_selected, is_duplicate


def _find_matches(
    blocks: Iterator[pa.RecordBatch], sampler: _SuffixSampler
) -> Iterator[pa.RecordBatch]:
    def build_match_batch(
        block: pa.RecordBatch,
        rows: np.ndarray,
        start: np.ndarray,
        stop: np.ndarray,
        digests: list,
    ):
        columns = [
            *block.select(DOCUMENT_KEY).take(rows).columns,
            start,
            stop,
            pa.array(digests, pa.binary()),
        ]
        return pa.record_batch(columns, [*DOCUMENT_KEY, "start", "stop", "digest"])

    for block in filter(len, blocks):
        is_selected, is_duplicate = _extend_matches_left(block, sampler)
        head = block["head"].to_numpy()
        position = block["position"].to_numpy()
        # All windows of a suffix contain its head, so they merge into one contiguous range.
        rows = np.flatnonzero(is_duplicate.any(axis=1))
        min_shift = is_duplicate[rows].argmax(axis=1)
        max_shift = sampler.n_shifts - 1 - is_duplicate[rows, ::-1].argmax(axis=1)
        start, stop = (
            position[rows] - max_shift,
            position[rows] - min_shift + sampler.min_words,
        )
        yield build_match_batch(block, rows, start, stop, [None] * len(rows))

        is_unresolved = (
            is_selected & ~is_duplicate & np.isin(head, head[[0, -1]])[:, None]
        )
        rows, shifts = np.nonzero(is_unresolved)
        start = position[rows] - shifts
        yield build_match_batch(
            block,
            rows,
            start,
            start + sampler.min_words,
            _hash_windows(block, is_unresolved, sampler.min_words),
        )


def _hash_windows(
    block: pa.RecordBatch, window_mask: np.ndarray, min_words: int
) -> list[bytes]:
    digests = []
    for row in np.flatnonzero(window_mask.any(axis=1)):
        left_words = block["before"][row].as_py().split()[::-1]
        words = left_words + block["suffix"][row].as_py().split()
        starts = len(left_words) - np.flatnonzero(window_mask[row])
        digests += [
            xxhash.xxh3_128_digest(b" ".join(words[start : start + min_words]))
            for start in starts
        ]
    return digests


def _resolve_cross_block_matches(matches: DataFrame) -> DataFrame:
    """Return the duplicate ranges within and across blocks. A digest occurs once per block that contains its window."""
    digest_window = Window.partitionBy("digest").orderBy(*DOCUMENT_KEY, "start")
    boundary_candidates = matches.where("digest IS NOT NULL").withColumn(
        "place", rank().over(digest_window)
    )
    return matches.where("digest IS NULL").unionByName(
        boundary_candidates.where("place > 1").drop("place")
    )


def _remove_word_ranges(
    text: str | None, ranges: list[list[int]] | None
) -> tuple[str | None, int, list[tuple[int, int]]]:
    """Remove possibly overlapping word ranges and return the remaining text, removed word count and removed spans."""
    if not ranges:
        return None, 0, []
    word_spans = np.fromiter(
        (word.span() for word in re.finditer(r"\S+", text, re.ASCII)), (np.int64, 2)
    )
    is_removed = np.zeros(len(word_spans), bool)
    for start, stop in ranges:
        is_removed[start:stop] = True
    spans = []
    for start, stop in np.flatnonzero(
        np.diff(is_removed, prepend=False, append=False)
    ).reshape(-1, 2):
        if stop < len(word_spans):
            spans.append((int(word_spans[start, 0]), int(word_spans[stop, 0])))
        else:
            spans.append((int(word_spans[start - 1, 1]) if start else 0, len(text)))
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    return (
        "".join(text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])),
        int(is_removed.sum()),
        spans,
    )
