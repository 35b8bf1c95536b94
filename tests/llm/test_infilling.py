import hashlib
import re

import pytest
import zstandard
from pyspark.sql.functions import col, lit

from basketworks.llm import queries, queries_sql
from basketworks.llm.infilling import (
    InfillingConfig,
    compress_frames,
    fill_in_middle,
    output_digests,
    output_text,
)
from tests.compare import assert_same_table, run_sql
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    TINY_BATCH_SETTINGS,
    documents,
    prose,
    settings,
)

UNIT_PATTERN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
ALWAYS_INFILL = InfillingConfig(seed=7, percent=100, spm_percent=50)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_infill(
    doc_id: int | None, text: str | None, infilling: InfillingConfig
) -> tuple:
    """Compute the expected fill-in-the-middle result directly from the uncompressed text."""
    text = text or ""
    digest = sha256(f"{infilling.seed}:{'' if doc_id is None else doc_id}")
    units = UNIT_PATTERN.findall(text)
    hash_values = [int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)]
    if (
        not text
        or re.search("<[PSM]>", text)
        or hash_values[2] % 100 >= infilling.percent
    ):
        return doc_id, len(units), "plain", None, None, text, sha256(text), sha256(text)
    start, end = sorted(value % (len(units) + 1) for value in hash_values[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    form = "spm" if hash_values[3] % 100 < infilling.spm_percent else "psm"
    output = (
        f"<S>{suffix}<P>{prefix}<M>{middle}"
        if form == "spm"
        else f"<P>{prefix}<S>{suffix}<M>{middle}"
    )
    return (
        doc_id,
        len(units),
        form,
        len(prefix),
        len(middle),
        output,
        sha256(output),
        sha256(text),
    )


def collect_expanded_examples(examples):
    output = col("output")
    decoded = examples.withColumns(
        {"text": output_text(output), "digests": output_digests(output, col("form"))}
    )
    return list(
        map(
            tuple, decoded.select(*examples.columns[:-1], "text", "digests.*").collect()
        )
    )


@pytest.mark.parametrize(
    "frame_bytes, infilling",
    [
        (1, ALWAYS_INFILL),
        (5, ALWAYS_INFILL),
        (64, InfillingConfig()),
        (1 << 14, ALWAYS_INFILL),
    ],
)
def test_edge_cases_match_reference_across_frame_sizes(spark, frame_bytes, infilling):
    texts = [
        *EDGE_CASE_TEXTS,
        "a <M> b",
        "<P <S <M < P> S> M>",
        " lead",
        "x" * 300,
        " " * 300 + "x",
        prose(1, 150),
    ] * 6
    rows = [
        *enumerate(texts),
        (None, "no id at all"),
        (-3, "a b c"),
        (-3, "a b c"),
        (-3, "one id, two texts"),
    ]
    with settings(spark, TINY_BATCH_SETTINGS):
        actual = collect_expanded_examples(
            fill_in_middle(
                compress_frames(documents(spark, rows), frame_bytes), infilling
            )
        )
    assert sorted(actual, key=repr) == sorted(
        (reference_infill(*row, infilling) for row in rows), key=repr
    )
    assert {row[2] for row in actual} == {"plain", "psm", "spm"}


def test_long_text_rewrites_only_frames_with_split_points(spark):
    text = prose(2, 300_000, "ba dé 한 😀 lo")
    framed = compress_frames(documents(spark, [text]))
    examples = fill_in_middle(framed, ALWAYS_INFILL)
    input_frames = framed.first().frames
    output_frames = examples.first().output
    assert collect_expanded_examples(examples) == [
        reference_infill(0, text, ALWAYS_INFILL)
    ]
    assert (
        len(input_frames) > 100
        and len({frame.data for frame in input_frames} - set(output_frames)) == 2
    )
    assert input_frames[-1][:2] == (300_000, len(text))
    assert all(
        len(zstandard.decompress(frame.data).decode().encode()) < (1 << 14) + 4
        for frame in input_frames
    )


def test_decompresses_only_frames_with_split_points(spark):
    framed = compress_frames(documents(spark, [prose(3, 400)]), frame_bytes=50)
    [baseline] = fill_in_middle(framed, ALWAYS_INFILL).collect()
    # Deliberately corrupt every frame without a split point, so decompressing it would fail.
    frames = [
        (units, chars, b"junk" if data in baseline.output else data)
        for units, chars, data in framed.first().frames
    ]
    [actual] = fill_in_middle(
        spark.createDataFrame([(0, frames, False)], framed.schema), ALWAYS_INFILL
    ).collect()
    assert actual[:5] == baseline[:5]
    assert actual.output.count(b"junk") == len(frames) - 2


def test_restore_handles_sentinels_spanning_frames(spark):
    frames = [zstandard.compress(bytes([byte])) for byte in b"<S> c<P>a<M> b"]
    output = spark.createDataFrame([(frames,)], "output array<binary>")
    assert output.select(output_digests(col("output"), lit("spm"))).first()[
        0
    ].restored_sha256 == sha256("a b c")


def test_sample_round_trip_matches_reference_sql(spark, sample_dir):
    expected = run_sql(queries_sql.INFILLING_ROUND_TRIP, sample_dir)
    assert_same_table(queries.infilling_round_trip(spark, sample_dir), expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_expanded_examples(fill_in_middle(compress_frames(documents(spark, []))))
        == []
    )
