"""Near-duplicate detection with SimHash, using the pigeonring principle (Qin and Xiao, 2018) for the search.

The 64 bits are split into a ring of `m` segments. If two fingerprints differ in at most `d` bits, some segment starts a
chain in which the first `l` segments differ in at most `l * d / m` bits, for every `l`. With 8 segments and 2 bits,
these distance budgets are 0, 0, 0, 1, 1, 1, 1, 2.

Each distinct fingerprint is assigned one bucket per start segment and allowed combination of differing segments, keyed
by the segments that must match. Candidate pairs in a bucket must satisfy every budget along their chain before their
full Hamming distance is computed. Because a key fixes all but `d` segments, a bucket holds at most 2^16 fingerprints
with the defaults, regardless of the corpus. Fingerprints are deduplicated before the search, and tasks emit a spanning
forest instead of every edge.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    format_string,
    inline,
    lit,
    row_number,
    struct,
    xxhash64,
)

from basketworks.llm.arrays import flatten_list_array, split_batch
from basketworks.llm.columns import (
    DOCUMENT_KEY,
    carried,
    document_key,
    origin,
    apply_document_udf,
    sanitize_text,
    select_with_passthrough,
)
from basketworks.operators.components import connected_components
from basketworks.operators.skew import salted_join
from basketworks.workspace import materialize_table

FINGERPRINT_BITS = 64
_FINGERPRINTS_PER_PASS = 1 << 14
_SHINGLES_PER_PASS = 1 << 16
_LINK_SCHEMA = "node long, root long"


@dataclass(frozen=True)
class HammingSearchConfig:
    """Settings for linking fingerprints within Hamming distance `max_distance`. `n_segments` only tunes performance."""

    max_distance: int = 2
    n_segments: int = 8

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < self.n_segments <= FINGERPRINT_BITS:
            raise ValueError(
                f"the ring needs more segments than max_distance, and at most {FINGERPRINT_BITS}"
            )

    def budget(self, length: int) -> int:
        """Return the maximum number of bits that may differ in the first `length` segments of a chain."""
        return length * self.max_distance // self.n_segments

    def mask(self, start: int, offsets: Sequence[int]) -> int:
        """Return the bitmask of the segments at the given `offsets` from `start`, wrapping around the ring."""
        boundaries = [
            1 << (FINGERPRINT_BITS * segment // self.n_segments)
            for segment in range(self.n_segments + 1)
        ]
        segments = [(start + offset) % self.n_segments for offset in offsets]
        return sum(
            boundaries[segment + 1] - boundaries[segment] for segment in segments
        )

    def bucket_masks(self) -> list[tuple[int, int]]:
        """Return (start, mask of bits that must match) for each start and allowed combination of differing segments."""
        candidates = combinations(range(self.n_segments), self.max_distance)
        allowed = [
            offsets
            for offsets in candidates
            if all(n <= self.budget(offset + 1) for n, offset in enumerate(offsets, 1))
        ]
        starts = range(self.n_segments)
        return [
            (start, 2**FINGERPRINT_BITS - 1 - self.mask(start, offsets))
            for start in starts
            for offsets in allowed
        ]

    def chain_checks(self) -> list[tuple[np.ndarray, int]]:
        """Return (masks by start segment, budget) for the longest chain under each budget, excluding the full ring."""
        starts = range(self.n_segments)
        lengths = [
            n for n in range(1, self.n_segments) if self.budget(n) < self.budget(n + 1)
        ]
        return [
            (
                np.array([self.mask(i, range(n)) for i in starts], np.uint64),
                self.budget(n),
            )
            for n in lengths
        ]


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of a non-null text, as a long.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set in more than half of
    the shingles' XXH64 hashes (seed 42), counting duplicates. A text shorter than `shingle_words` is a single shingle,
    and a text with no words hashes to 0.
    """

    def compute_fingerprint(doc_text: str) -> int:
        words = doc_text.encode().lower().split()
        shingles = map(
            b" ".join,
            zip(*[words[offset:] for offset in range(min(shingle_words, len(words)))]),
        )
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), ">u8")
        bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
        for start in range(0, len(hashes), _SHINGLES_PER_PASS):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLES_PER_PASS].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.int32)
        return int.from_bytes(
            np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
        )

    return apply_document_udf(compute_fingerprint, "long", text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    ring: HammingSearchConfig = HammingSearchConfig(),
) -> DataFrame:
    """Return the hex `fingerprint` and `component_id` for each row of `docs` (doc_id, text).

    `component_id` is the minimum non-null `doc_id` in the connected component, or null if all of its ids are null.
    Null and empty texts have fingerprint 0 and are linked like any other. Duplicate input rows are preserved.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    members = _find_connected_components(fingerprints, col("doc_id"), ring)
    component_ids = materialize_table(
        members.groupBy("root").agg(F.min("least").alias("component_id"))
    )
    labeled_nodes = salted_join(
        members, component_ids, ["root"], spread_by="node"
    ).select("node", "component_id")
    labeled_docs = salted_join(
        fingerprints, labeled_nodes, ["node"], spread_by="origin"
    )
    return labeled_docs.select(
        "doc_id", format_string("%016x", "node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    ring: HammingSearchConfig = HammingSearchConfig(),
) -> DataFrame:
    """Keep one full row per group from `find_near_duplicate_groups`, choosing the lowest `doc_id`."""
    members = _find_connected_components(
        _compute_fingerprints(docs, shingle_words), struct(*DOCUMENT_KEY), ring
    )
    canonical_keys = (
        members.groupBy("root").agg(F.min("least").alias("least")).select("least.*")
    )
    dedup_window = Window.partitionBy(*DOCUMENT_KEY).orderBy(
        xxhash64(col("carried").cast("string"))
    )
    # Deduplicate before joining: Spark prunes duplicate rows ahead of the shuffle, and the join reuses that shuffle.
    ranked_docs = docs.select(carried(docs.columns), *document_key()).withColumn(
        "copy", row_number().over(dedup_window)
    )
    return select_with_passthrough(
        ranked_docs.filter("copy = 1").join(canonical_keys, list(DOCUMENT_KEY))
    )


def link_fingerprints(
    fingerprints: DataFrame, ring: HammingSearchConfig = HammingSearchConfig()
) -> DataFrame:
    """Build edges (node, root) that span exactly the near-duplicate components of the distinct fingerprints (node)."""
    bucket_keys = [
        struct(
            lit(mask_index).alias("way"),
            lit(start).alias("start"),
            col("node").bitwiseAND(signed_mask).alias("key"),
        )
        for mask_index, (start, mask) in enumerate(ring.bucket_masks())
        for signed_mask in [
            lit(mask - (mask >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS)).cast(
                "long"
            )
        ]
    ]
    # Nearly all buckets hold one fingerprint, so partial aggregation before the shuffle would only add a second sort.
    bucket_entries = fingerprints.select(
        "node", inline(array(*bucket_keys))
    ).repartition("way", "key")
    buckets = (
        bucket_entries.groupBy("way", "start", "key")
        .agg(collect_list("node").alias("nodes"))
        .filter("size(nodes) > 1")
    )
    edges = materialize_table(
        buckets.select("start", "nodes").mapInArrow(
            lambda batches: _search_buckets(batches, ring), _LINK_SCHEMA
        )
    )
    # Linked fingerprints usually share their leading bits, so this sort lets most components be contracted in one batch.
    # The sort order has no ties, so contraction is deterministic across task retries.
    return (
        edges.repartitionByRange("root", "node")
        .sortWithinPartitions("root", "node")
        .mapInArrow(_contract_links, _LINK_SCHEMA)
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    node = simhash(sanitize_text(), shingle_words).alias("node")
    return materialize_table(
        docs.select(col("doc_id").cast("long"), *document_key(), origin(), node)
    )


def _find_connected_components(
    fingerprints: DataFrame, sort_key: Column, ring: HammingSearchConfig
) -> DataFrame:
    """Return each distinct fingerprint (node) with its minimum `sort_key` (`least`) and its component's `root`."""
    nodes = materialize_table(
        fingerprints.groupBy("node").agg(F.min(sort_key).alias("least"))
    )
    roots = connected_components(link_fingerprints(nodes, ring))
    return materialize_table(
        nodes.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))
    )


def _search_buckets(
    batches: Iterator[pa.RecordBatch], ring: HammingSearchConfig
) -> Iterator[pa.RecordBatch]:
    checks = ring.chain_checks()
    for batch in batches:
        for buckets in split_batch(
            batch,
            pc.list_value_length(batch["nodes"]).to_numpy(),
            _FINGERPRINTS_PER_PASS,
        ):
            nodes, bounds = flatten_list_array(buckets["nodes"])
            sizes = np.diff(bounds)
            chain_start = np.repeat(buckets["start"].to_numpy(), sizes)
            bucket_end = np.repeat(bounds[1:], sizes)
            union_find = _UnionFind(nodes)
            rows = np.arange(len(nodes))
            for offset in count(1):
                rows = rows[rows + offset < bucket_end[rows]]
                if not len(rows):
                    break
                candidates = rows
                diff_bits = (nodes[rows] ^ nodes[rows + offset]).view(np.uint64)
                for masks, budget in checks:
                    within_budget = (
                        np.bitwise_count(diff_bits & masks[chain_start[candidates]])
                        <= budget
                    )
                    candidates = candidates[within_budget]
                    diff_bits = diff_bits[within_budget]
                matches = candidates[np.bitwise_count(diff_bits) <= ring.max_distance]
                union_find.link(matches, matches + offset)
            yield union_find.stars()


def _contract_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in batches:
        union_find = _UnionFind(np.concatenate([edges["node"], edges["root"]]))
        rows = np.arange(len(edges))
        union_find.link(rows, rows + len(edges))
        yield union_find.stars()


class _UnionFind:
    """Union-find over the fingerprints of one batch, addressed by row index."""

    def __init__(self, rows: np.ndarray) -> None:
        self.nodes, self.node_of_row = np.unique(rows, return_inverse=True)
        self.parent = np.arange(len(self.nodes))

    def link(self, rows: np.ndarray, other_rows: np.ndarray) -> None:
        left = self.node_of_row[rows]
        right = self.node_of_row[other_rows]
        while (is_disjoint := self.parent[left] != self.parent[right]).any():
            left = self.parent[left[is_disjoint]]
            right = self.parent[right[is_disjoint]]
            np.minimum.at(self.parent, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparent := self.parent[self.parent], self.parent
            ):
                self.parent = grandparent

    def stars(self) -> pa.RecordBatch:
        is_non_root = self.parent != np.arange(len(self.parent))
        return pa.record_batch(
            {
                "node": self.nodes[is_non_root],
                "root": self.nodes[self.parent[is_non_root]],
            }
        )
