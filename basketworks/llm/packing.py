"""Bin-pack tokenized documents into as few training sequences as possible.

A sequence fits at most two chunks longer than a third of its capacity, so those are paired first: the longest remaining
chunk with the longest one that still fits. The shorter chunks are then packed using best-fit decreasing.

Chunks of equal length are interchangeable, so one plan is computed for the whole corpus from the length histogram,
whose size depends only on the capacity. Spark numbers the chunks of each length and joins them to the planned slots.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    row_number,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from basketworks.llm.arrays import (
    build_binary_array,
    lengths_to_offsets,
    iter_text_blocks,
)
from basketworks.llm.columns import (
    carried,
    origin,
    sanitize_text,
    select_with_passthrough,
)
from basketworks.llm.vocabulary import Vocabulary
from basketworks.operators.skew import lookup_join
from basketworks.workspace import materialize_table, get_shuffle_partitions

MAX_SEQUENCE_LENGTH = 1024
BLOCK_BYTES = 8 << 20
_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SLOT_COLUMNS = (
    "length",
    "first_number",
    "n_seats",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def tokenize_and_chunk(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize `docs` (doc_id, text), append `end_id`, and return (doc_id, piece, start, length, ids) for each chunk.

    Only documents longer than `capacity` are split, and only their first chunk may be shorter than that. `ids` holds
    little-endian uint32 values. Null or empty text yields just `end_id`. Null and duplicate doc IDs are passed through.
    """
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)
    texts_df = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    return texts_df.mapInArrow(
        lambda batches: _chunk_batches(
            batches, broadcast_vocabulary.value, end_id, capacity
        ),
        _CHUNK_SCHEMA,
    )


def pack_sequences(
    chunks_df: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Assign each row of `chunks_df` (length, plus any other columns) a `sequence_id` and an `offset` in that sequence.

    Sequences are numbered from 0 and filled contiguously from offset 0. Duplicate rows each get their own slot, and the
    result is independent of row order. Raises ValueError if a length is null or outside the range 1 to `capacity`.
    """
    spark = chunks_df.sparkSession
    input_df = chunks_df.select(
        carried(chunks_df.columns), col("length").cast("long"), origin()
    )
    input_df = materialize_table(
        input_df.withColumn("draw", xxhash64(col("carried").cast("string")))
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(input_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"every piece must have between 1 and {capacity} tokens")
    slots_df = spark.createDataFrame(
        _build_slot_table(plan_sequences(histogram, capacity))
    )

    slot_index = col("number") - col("first_number")
    joined_df = lookup_join(
        _number_rows_by_length(input_df), slots_df, ["length"], spread_by="number"
    )
    joined_df = joined_df.withColumn("seat", slot_index).filter(
        "seat >= 0 AND seat < n_seats"
    )
    packed_df = joined_df.selectExpr(
        "carried",
        "first_sequence + seat DIV per_sequence AS sequence_id",
        "first_offset + seat % per_sequence * length AS offset",
    )
    return select_with_passthrough(packed_df, "sequence_id", "offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed chunks into each sequence's `ids`, with `pieces` (offset, length, doc_id) for attention masks."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "length", "doc_id", "ids"))
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("members"))
        .select(
            "sequence_id",
            aggregate(
                "members", lit(b""), lambda acc, chunk: concat(acc, chunk["ids"])
            ).alias("ids"),
            transform("members", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
        )
    )


@dataclass(frozen=True)
class SequenceLayout:
    """A layout shared by `count` sequences, with `runs` given as (chunk length, number of chunks) pairs."""

    count: int
    runs: tuple[tuple[int, int], ...] = ()

    @property
    def used(self) -> int:
        """The number of tokens in each sequence with this layout."""
        return sum(length * n_chunks for length, n_chunks in self.runs)


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[SequenceLayout]:
    """Compute sequence layouts from a histogram of chunk lengths. Each distinct length adds at most three layouts."""
    layouts_by_gap: dict[int, list[SequenceLayout]] = defaultdict(list)
    for layout in _pair_large_chunks(
        {length: n for length, n in histogram.items() if 3 * length > capacity},
        capacity,
    ):
        layouts_by_gap[capacity - layout.used].append(layout)
    for length in sorted(
        (length for length in histogram if 3 * length <= capacity), reverse=True
    ):
        remaining = histogram[length]
        while remaining:
            gap = next(
                (gap for gap in range(length, capacity) if layouts_by_gap.get(gap)),
                capacity,
            )
            # Adding a chunk makes a sequence the best fit for the next one too, so add as many as fit.
            per_sequence = min(gap // length, remaining)
            best_fit = (
                layouts_by_gap[gap].pop()
                if gap < capacity
                else SequenceLayout(remaining // per_sequence)
            )
            n_filled = min(best_fit.count, remaining // per_sequence)
            if n_filled < best_fit.count:
                layouts_by_gap[gap].append(
                    SequenceLayout(best_fit.count - n_filled, best_fit.runs)
                )
            layouts_by_gap[gap - per_sequence * length].append(
                SequenceLayout(n_filled, (*best_fit.runs, (length, per_sequence)))
            )
            remaining -= n_filled * per_sequence
    return [layout for gap in sorted(layouts_by_gap) for layout in layouts_by_gap[gap]]


def _pair_large_chunks(
    remaining: dict[int, int], capacity: int
) -> Iterator[SequenceLayout]:
    lengths = sorted(remaining)
    while lengths:
        longest = lengths.pop()
        if 2 * longest <= capacity and remaining[longest] > 1:
            n_pairs, remaining[longest] = divmod(remaining[longest], 2)
            yield SequenceLayout(n_pairs, ((longest, 2),))
        while remaining[longest] and (
            n_candidates := bisect_right(lengths, capacity - longest)
        ):
            paired_length = lengths[n_candidates - 1]
            n_pairs = min(remaining[longest], remaining[paired_length])
            yield SequenceLayout(n_pairs, ((longest, 1), (paired_length, 1)))
            remaining[longest] -= n_pairs
            remaining[paired_length] -= n_pairs
            if not remaining[paired_length]:
                del lengths[n_candidates - 1]
        if remaining[longest]:
            yield SequenceLayout(remaining[longest], ((longest, 1),))


def _build_slot_table(layouts: list[SequenceLayout]) -> pa.Table:
    """Build a lookup table (`_SLOT_COLUMNS`) mapping each length's row number ranges to sequences and offsets."""
    rows = []
    assigned_counts = defaultdict(int)
    sequence_id = 0
    for layout in layouts:
        offset = 0
        for length, per_sequence in layout.runs:
            rows.append(
                (
                    length,
                    assigned_counts[length],
                    layout.count * per_sequence,
                    per_sequence,
                    sequence_id,
                    offset,
                )
            )
            assigned_counts[length] += layout.count * per_sequence
            offset += length * per_sequence
        sequence_id += layout.count
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T), _SLOT_COLUMNS
    )


def _number_rows_by_length(df: DataFrame) -> DataFrame:
    """Assign zero-based row numbers within each length, ordered by `draw`.

    The data may be skewed toward one length, so rows are counted in shards. It may also be skewed toward one duplicated
    row. Its copies are interchangeable, so they are numbered in groups, one per `origin`.
    """

    def add_start_offsets(
        counts_df: DataFrame,
        partition_cols: list[str],
        order_cols: list[str],
        output_col: str,
    ) -> DataFrame:
        preceding_count = F.sum("count").over(
            Window.partitionBy(*partition_cols).orderBy(*order_cols)
        ) - col("count")
        return counts_df.withColumn(output_col, preceding_count).drop("count")

    shard_bits = max(1, get_shuffle_partitions(df.sparkSession).bit_length())
    shard = shiftright("draw", 64 - shard_bits).alias("shard")
    group_keys = ["length", "draw", "origin"]
    shards_df = add_start_offsets(
        df.groupBy("length", shard).count(), ["length"], ["shard"], "shard_start"
    )
    groups_df = add_start_offsets(
        df.groupBy(*group_keys).count().select("*", shard),
        ["length", "shard"],
        ["draw", "origin"],
        "lot_start",
    )
    offsets_df = groups_df.join(shards_df, ["length", "shard"]).selectExpr(
        *group_keys, "shard_start + lot_start AS base"
    )
    group_row_number = row_number().over(
        Window.partitionBy(*group_keys).orderBy("draw")
    )
    return df.join(offsets_df, group_keys).withColumn(
        "number", col("base") + group_row_number - 1
    )


def _chunk_batches(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int,
) -> Iterator[pa.RecordBatch]:
    # The match-all pattern makes tiktoken apply only BPE merges, which run once per distinct word in a block.
    encoder = tiktoken.Encoding(
        "words", pat_str=r"[\s\S]+", mergeable_ranks=vocabulary.ranks, special_tokens={}
    )
    special_tokens = {
        word.decode(): [token] for word, token in vocabulary.specials.items()
    }
    for block in iter_text_blocks(batches, BLOCK_BYTES):
        pretokens = vocabulary.splitter.split(block["text"])
        words = pretokens.words.cast(pa.large_string()).to_numpy(zero_copy_only=False)
        encoded_words = (
            special_tokens.get(word) or encoder.encode_ordinary(word) for word in words
        )
        ids, offsets = pretokens.spread(
            pa.array(encoded_words, pa.list_(pa.uint32()), size=len(words))
        )
        text_offsets = offsets[pretokens.text_bounds]
        ids = np.insert(ids, text_offsets[1:], end_id)
        n_tokens = np.diff(text_offsets) + 1

        n_chunks = -(-n_tokens // capacity)
        doc_index = np.repeat(np.arange(len(block)), n_chunks)
        chunk_index = (
            np.arange(len(doc_index)) - lengths_to_offsets(n_chunks)[doc_index]
        )
        stop = n_tokens[doc_index] - (n_chunks[doc_index] - 1 - chunk_index) * capacity
        start = np.maximum(stop - capacity, 0)
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"].take(doc_index),
                "piece": chunk_index.astype(np.int32),
                "start": start,
                "length": stop - start,
                "ids": build_binary_array(
                    ids.astype("<u4").view(np.uint8),
                    4 * lengths_to_offsets(stop - start),
                ).cast(pa.binary()),
            }
        )
