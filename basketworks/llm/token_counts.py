"""Compute exact token counts for every prefix of a text using dynamic programming.

Every prefix of a BPE encoding is itself the encoding of its bytes, and a token sequence is a valid encoding if and only
if every adjacent pair is. A word prefix therefore ends in the unique token compatible with the last token of the
preceding prefix, and its count is that prefix's count plus one. Words are deduplicated and sorted so that results for
common prefixes can be reused.

Accumulating across words gives one lookup table per text, which answers any prefix length or token budget query.
"""

from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    get,
    least,
    lit,
    pmod,
    reverse,
    transform,
    when,
)
from pyspark.sql.types import StructType

from basketworks.llm.arrays import (
    lengths_to_offsets,
    flatten_binary_array,
    build_list_array,
    iter_text_blocks,
)
from basketworks.llm.columns import carried, sanitize_text, select_with_passthrough
from basketworks.llm.pretokens import Pretokens
from basketworks.llm.vocabulary import Vocabulary

BLOCK_BYTES = 4 << 20
_PAIR_CACHE_SIZE = 1 << 18


def prefix_token_counts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    keep: Sequence[str] = ("doc_id",),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return `n_bytes` and `prefix_tokens` (the token count of each character prefix) for each `text` in `docs`.

    Each count matches tokenizing that prefix on its own, so counts can decrease when a word is completed. Special
    tokens count as one token. Null and empty texts produce an empty array. Rows are processed independently.
    """
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)
    texts = docs.select(carried(keep), sanitize_text().alias("text"))
    schema = StructType(
        [
            texts.schema["carried"],
            *StructType.fromDDL("n_bytes long, prefix_tokens array<int>"),
        ]
    )

    def count_prefix_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counter = _PrefixCounter(broadcast_vocabulary.value)
        for block in iter_text_blocks(batches, block_bytes):
            n_bytes = pc.binary_length(block["text"]).cast(pa.int64())
            yield pa.record_batch(
                [block["carried"], n_bytes, counter.tables(block["text"])], schema.names
            )

    return select_with_passthrough(
        texts.mapInArrow(count_prefix_tokens, schema), "n_bytes", "prefix_tokens"
    )


def token_count(prefix_tokens: Column, n_chars: Column | None = None) -> Column:
    """Return the token count of the first `n_chars` characters, or of the whole text by default."""
    size = array_size(prefix_tokens)
    length = size if n_chars is None else least(size, n_chars).cast("int")
    return coalesce(get(prefix_tokens, length - 1), lit(0)).cast("long")


def longest_prefix_within(prefix_tokens: Column, budget: Column | int) -> Column:
    """Return the length in characters of the longest prefix with at most `budget` tokens."""
    size = array_size(prefix_tokens)
    from_end = array_position(
        reverse(transform(prefix_tokens, lambda count: count <= budget)), True
    )
    prefix_length = pmod(size + 1 - from_end, size + 1)
    return (
        when(token_count(prefix_tokens) <= budget, size)
        .otherwise(prefix_length)
        .cast("long")
    )


def truncate(text: Column, prefix_tokens: Column, budget: Column | int) -> Column:
    """Truncate the text to its longest prefix with at most `budget` tokens."""
    return F.left(text, longest_prefix_within(prefix_tokens, budget).cast("int"))


class _PrefixCounter:
    """Computes prefix token counts for the text blocks of a single task."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        token_bytes = {token: word for word, token in vocabulary.ranks.items()}

        @lru_cache(_PAIR_CACHE_SIZE)
        def is_valid_pair(left: int, right: int) -> bool:
            return vocabulary.merge(token_bytes[left] + token_bytes[right]) == [
                left,
                right,
            ]

        self.fit = is_valid_pair

    def tables(self, texts: pa.Array) -> pa.Array:
        """Return the token count of every character prefix of each text."""
        pretokens = self.vocabulary.splitter.split(texts)
        counts = self._after_each_byte(pretokens)
        self._recount_unstable(pretokens, counts)
        is_char_end = np.append(pretokens.data[1:] & 0xC0 != 0x80, True)[: len(counts)]
        return build_list_array(
            counts[is_char_end], lengths_to_offsets(pc.utf8_length(texts).to_numpy())
        )

    def _within_words(self, words: pa.Array) -> pa.Array:
        """Return the token count of every byte prefix of each word in the sorted `words`."""
        get_id = self.vocabulary.ranks.get
        is_valid_pair = self.fit
        specials = self.vocabulary.specials
        flat_counts = array("i")
        prev_word = b""
        last_ids = [-1]
        counts = array("i", [0])
        for word in words.to_numpy(zero_copy_only=False):
            if word in specials:
                flat_counts.extend([1] * len(word))
                continue
            n_common = min(len(word), len(prev_word))
            n_common -= (
                (
                    int.from_bytes(word[:n_common])
                    ^ int.from_bytes(prev_word[:n_common])
                ).bit_length()
                + 7
            ) // 8
            del last_ids[n_common + 1 :], counts[n_common + 1 :]
            for end in range(n_common + 1, len(word) + 1):
                start = end - 1
                while (token := get_id(word[start:end])) is None or (
                    start and not is_valid_pair(last_ids[start], token)
                ):
                    if not start:
                        raise ValueError(
                            "the vocabulary holds a token that its own merges do not produce"
                        )
                    start -= 1
                last_ids.append(token)
                counts.append(counts[start] + 1)
            flat_counts += counts[1:]
            prev_word = word
        return build_list_array(
            np.array(flat_counts, np.int32), flatten_binary_array(words)[1]
        )

    def _after_each_byte(self, pretokens: Pretokens) -> np.ndarray:
        """Return the token count at each byte: the count within its word plus the total of the text's earlier words."""
        word_prefix_counts, offsets = pretokens.spread(
            self._within_words(pretokens.words)
        )
        cum_counts = lengths_to_offsets(word_prefix_counts[offsets[1:] - 1])
        cum_counts = cum_counts[:-1] - np.repeat(
            cum_counts[pretokens.text_bounds[:-1]], np.diff(pretokens.text_bounds)
        )
        counts = np.repeat(cum_counts.astype(np.int32), np.diff(offsets))
        counts += word_prefix_counts
        return counts

    def _recount_unstable(self, pretokens: Pretokens, counts: np.ndarray) -> None:
        """Correct `counts` in place where truncation changes how the last two words split, e.g. "we'r" and "a  "."""
        ends = pretokens.unstable
        offsets = pretokens.bounds
        word_idx = np.searchsorted(offsets, ends) - 1
        first_word_idx = pretokens.text_bounds[
            np.searchsorted(pretokens.text_bounds, word_idx, side="right") - 1
        ]
        restart_word_idx = np.maximum(word_idx - 1, first_word_idx)
        starts = offsets[restart_word_idx]
        tails = pa.array(
            [pretokens.data[start:end].tobytes() for start, end in zip(starts, ends)],
            pa.large_binary(),
        )
        tail_counts = self._after_each_byte(self.vocabulary.splitter.split(tails))[
            np.cumsum(ends - starts) - 1
        ]
        counts[ends - 1] = (
            np.where(restart_word_idx > first_word_idx, counts[starts - 1], 0)
            + tail_counts
        )
