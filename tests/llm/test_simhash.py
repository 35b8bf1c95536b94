import random
import re
from itertools import combinations

import pytest
import xxhash

from basketworks.llm import queries
from basketworks.llm.simhash import (
    HammingSearchConfig,
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
)
from basketworks.operators.components import connected_components
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    TINY_BATCH_SETTINGS,
    documents,
    prose,
    settings,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    bits = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits)),
        2,
    )


def find_connected_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    components = {node: {node} for node in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (
            (fingerprints[a] ^ fingerprints[b]) % 2**64
        ).bit_count() <= max_distance and components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def assert_matches_brute_force(result_df, texts: dict[int, str | None]) -> None:
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in find_connected_components(fingerprints, 2).items()
    ]
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)


@pytest.mark.parametrize(
    "ring",
    [
        HammingSearchConfig(),
        HammingSearchConfig(2, 6),
        HammingSearchConfig(1, 3),
        HammingSearchConfig(0, 1),
    ],
)
def test_pairs_within_max_distance_share_bucket_and_pass_chain_checks(ring):
    buckets = ring.bucket_masks()
    checks = ring.chain_checks()
    for bits in (
        bits
        for n in range(ring.max_distance + 1)
        for bits in combinations(range(64), n)
    ):
        diff_mask = sum(1 << bit for bit in bits)
        starts = [
            start for start, bucket_mask in buckets if not diff_mask & bucket_mask
        ]
        assert any(
            all(
                (diff_mask & int(masks[i])).bit_count() <= threshold
                for masks, threshold in checks
            )
            for i in starts
        )


@pytest.mark.parametrize(
    ("ring", "batches"),
    [(HammingSearchConfig(), TINY_BATCH_SETTINGS), (HammingSearchConfig(3, 8), {})],
)
def test_components_match_brute_force_for_long_chains_and_dense_clusters(
    spark, ring, batches
):
    rng = random.Random(1)
    fingerprints = [0, 2**64 - 1]
    for _ in range(300):
        source = (
            fingerprints[-1] if rng.random() < 0.5 else rng.choice(fingerprints[:5])
        )
        fingerprints.append(
            source
            ^ sum(
                1 << bit
                for bit in rng.sample(range(64), rng.choice([1, 2, 2, 2, 3, 4]))
            )
        )
    signed = {value - (value >> 63 << 64) for value in fingerprints}
    with settings(spark, batches):
        edges_df = link_fingerprints(
            spark.createDataFrame([(value,) for value in signed], "node long"), ring
        )
        roots = dict(connected_components(edges_df).collect())
    expected = find_connected_components(
        {value: value for value in signed}, ring.max_distance
    )
    assert {value: roots.get(value, value) for value in signed} == expected


def test_handles_edge_case_and_long_texts(spark):
    long_text = prose(1, 70_000)
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, "TWO\tWORDS", long_text, long_text + " more"])
    )
    assert_matches_brute_force(
        find_near_duplicate_groups(documents(spark, list(texts.items()))), texts
    )


def test_handles_null_ids_and_duplicate_rows(spark):
    docs_df = documents(
        spark,
        [
            (None, "a b c"),
            (4, "A b c"),
            (4, "A b c"),
            (9, "a b  c"),
            (None, "other words"),
        ],
    )
    groups = sorted(
        (row.doc_id or 0, row.component_id or 0)
        for row in find_near_duplicate_groups(docs_df).collect()
    )
    assert groups == [(0, 0), (0, 4), (4, 4), (4, 4), (9, 4)]
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(row.text for row in deduped_df.collect()) == ["A b c", "other words"]


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_sample_matches_brute_force(spark, sample_dir):
    texts = dict(
        queries.read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_matches_brute_force(queries.near_duplicates(spark, sample_dir), texts)
