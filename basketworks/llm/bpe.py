"""Byte-level BPE encoding via a global shuffle of distinct words, and decoding via a join.

1. **Explode** each block of texts into pre-tokens and immediately dictionary-encode them as distinct words plus an
   index (slot) per position. Even a very frequent word is therefore shuffled only once per block.
2. **Shuffle** the words by hash to colocate all blocks' requests for a word, and **encode** each word once.
3. **Join** the token ids back to each block. Its positions stay in a bucketed table and are not shuffled.
4. **Reassemble** the documents by position.

One row per word or position would take several times the size of the corpus, so the data is shuffled as one
compressed list per block and shard instead. A task holds one block, or the distinct words of one shard; the shard
count scales with the corpus size.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    inline,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
)
from pyspark.sql.types import BinaryType, StructType

from basketworks.llm.arrays import (
    build_binary_array,
    lengths_to_offsets,
    flatten_binary_array,
    flatten_list_array,
    build_list_array,
    split_batch,
    iter_text_blocks,
)
from basketworks.llm.columns import carried, sanitize_text, select_with_passthrough
from basketworks.llm.vocabulary import Vocabulary
from basketworks.workspace import materialize_bucketed, get_shuffle_partitions

BLOCK_BYTES = 8 << 20
SHARD_BYTES = 64 << 20
_IDS_PER_JOIN = 1 << 19
# This byte never occurs in valid UTF-8.
_WORD_SEPARATOR = b"\xff"
_BLOCK_SCHEMA = "doc_ids array<long>, text_bounds binary, slots binary, requests array<struct<shard: int, words: binary>>"
_REQUEST_TYPE = pa.struct([("shard", pa.int32()), ("words", pa.binary())])
_REPLY_SCHEMA = pa.schema(
    [
        ("block", pa.int64()),
        ("shard", pa.int32()),
        ("ids", pa.binary()),
        ("lengths", pa.binary()),
    ]
)


def encode(
    docs: DataFrame, vocabulary: Vocabulary, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Tokenize each row of `docs` (doc_id, text), returning `doc_id` and its token `ids`.

    Null and empty texts produce no tokens. Rows are identified by position, so null and duplicate `doc_id`s are safe.
    """
    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)
    n_shards = _estimate_shard_count(texts)
    exploded = texts.mapInArrow(
        lambda batches: _build_shard_requests(
            batches, broadcast_vocab.value, n_shards, block_bytes
        ),
        _BLOCK_SCHEMA,
    )
    blocks = materialize_bucketed(
        exploded.withColumn("block", monotonically_increasing_id()), "block", n_shards
    )

    requests = blocks.select("block", inline("requests")).repartitionById(
        n_shards, "shard"
    )
    replies = requests.mapInArrow(
        lambda batches: _encode_shard(batches, broadcast_vocab.value),
        "block long, shard int, ids binary, lengths binary",
    )
    by_block = replies.repartition(n_shards, "block").groupBy("block")
    block_replies = by_block.agg(
        sort_array(collect_list(struct("shard", "ids", "lengths"))).alias("replies")
    )
    return (
        blocks.drop("requests")
        .join(block_replies, "block", "left")
        .mapInArrow(_reassemble_documents, "doc_id long, ids array<int>")
    )


def build_token_table(vocabulary: Vocabulary) -> pa.RecordBatch:
    """Build a lookup table of each token's `id` and `bytes`. It is no larger than the vocabulary file."""
    tokens = vocabulary.ranks | vocabulary.specials
    return pa.record_batch(
        {"id": pa.array(tokens.values(), pa.int32()), "bytes": list(tokens)}
    )


def decode(
    encoded: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode the token `ids` in each row of `encoded` into the binary column `decoded`.

    Null or empty lists decode to empty bytes, and a null or unknown id to U+FFFD. The token table is broadcast and each
    task hash-joins its ids to it as one Arrow column, which preserves token order without exploding tokens into rows.
    """
    broadcast_tokens = encoded.sparkSession.sparkContext.broadcast(
        build_token_table(vocabulary)
    )
    df = encoded.select(
        carried(keep), coalesce(col("ids").cast("array<int>"), array()).alias("ids")
    )
    schema = StructType([df.schema["carried"]]).add("decoded", BinaryType())
    return select_with_passthrough(
        df.mapInArrow(
            lambda batches: _decode_batches(batches, broadcast_tokens.value), schema
        ),
        "decoded",
    )


def _compress_ints(values: np.ndarray) -> bytes:
    return zstandard.compress(values.astype("<i4").tobytes())


def _decompress_ints(chunks: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(map(zstandard.decompress, chunks)), "<i4")


def _estimate_shard_count(texts: DataFrame) -> int:
    """Return a shard count at which each shard fits in one task, even if every word in the corpus is distinct."""
    [(n_bytes,)] = texts.agg(F.sum(octet_length("text"))).collect()
    return max(
        get_shuffle_partitions(texts.sparkSession), -(-(n_bytes or 0) // SHARD_BYTES)
    )


def _build_shard_requests(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Vocabulary,
    n_shards: int,
    block_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block. Its `slots` index into the words of its requests, concatenated in shard order."""
    for block in iter_text_blocks(batches, block_bytes):
        pretokens = vocabulary.splitter.split(block["text"])
        words = pretokens.words.to_numpy(zero_copy_only=False)
        shards = (
            np.fromiter(map(xxhash.xxh32_intdigest, words), np.int64, len(words))
            % n_shards
        )
        order = np.argsort(shards, kind="stable")
        shard_ids, shard_starts = np.unique(shards[order], return_index=True)
        payloads = (
            zstandard.compress(_WORD_SEPARATOR.join(shard_words))
            for shard_words in np.split(words[order], shard_starts[1:])
        )
        yield pa.record_batch(
            {
                "doc_ids": build_list_array(block["doc_id"], np.array([0, len(block)])),
                "text_bounds": [_compress_ints(pretokens.text_bounds)],
                "slots": [_compress_ints(np.argsort(order)[pretokens.slots])],
                "requests": pa.array(
                    [list(zip(shard_ids, payloads))], pa.list_(_REQUEST_TYPE)
                ),
            }
        )


def _encode_shard(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    """Yield the token ids for each request's words. Results are cached, so BPE merges run once per distinct word."""
    cache = {
        word: np.array([token_id], "<i4").tobytes()
        for word, token_id in vocabulary.specials.items()
    }
    for batch in batches:
        replies = []
        for request in batch.to_pylist():
            words = zstandard.decompress(request["words"]).split(_WORD_SEPARATOR)
            for word in words:
                if word not in cache:
                    cache[word] = np.array(vocabulary.merge(word), "<i4").tobytes()
            ids = [cache[word] for word in words]
            lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
            replies.append(
                request
                | {
                    "ids": zstandard.compress(b"".join(ids)),
                    "lengths": _compress_ints(lengths),
                }
            )
        yield pa.RecordBatch.from_pylist(replies, _REPLY_SCHEMA)


def _reassemble_documents(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_idx in range(len(batch)):
            [block] = batch.slice(row_idx, 1).to_pylist()
            ids, lengths = (
                _decompress_ints([reply[name] for reply in block["replies"] or ()])
                for name in ("ids", "lengths")
            )
            ordered_ids, offsets = flatten_list_array(
                build_list_array(ids, lengths_to_offsets(lengths)).take(
                    _decompress_ints([block["slots"]])
                )
            )
            ids_by_document = build_list_array(
                ordered_ids, offsets[_decompress_ints([block["text_bounds"]])]
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(block["doc_ids"], pa.int64()),
                    "ids": ids_by_document,
                }
            )


def _decode_batches(
    batches: Iterator[pa.RecordBatch], token_table: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in split_batch(
            batch, pc.list_value_length(batch["ids"]).to_numpy(), _IDS_PER_JOIN
        ):
            token_indices = pc.index_in(chunk["ids"].flatten(), token_table["id"])
            data, offsets = flatten_binary_array(
                token_table["bytes"].take(token_indices).fill_null("\ufffd".encode())
            )
            decoded = build_binary_array(
                data,
                offsets[
                    lengths_to_offsets(pc.list_value_length(chunk["ids"]).to_numpy())
                ],
            )
            yield pa.record_batch(
                {"carried": chunk["carried"], "decoded": decoded.cast(pa.binary())}
            )
