"""Fill-in-the-middle examples (Bavarian et al., 2022), generated from texts stored as seekable compressed frames.

Each text is stored as independent zstandard frames with cumulative unit and character counts. A unit is a word with
its leading whitespace, or the text's trailing whitespace. Spark samples two cut points and uses the counts to locate
their frames. Only those frames are decompressed; the rest pass through unchanged. A framed corpus can therefore be
saved once and split again for every epoch, at a cost that does not grow with text length.
"""

import hashlib
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    element_at,
    get,
    greatest,
    least,
    lit,
    sha2,
    size,
    substring,
    when,
)

from basketworks.llm.columns import WHITE_SPACE, apply_document_udf, sanitize_text

FRAME_BYTES = 16 << 10
MARKERS = {"prefix": "<P>", "middle": "<M>", "suffix": "<S>"}
# Segment order for each output form. Every segment is preceded by its marker.
LAYOUTS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}
PLAIN = "plain"

_IS_SPACE = np.isin(np.arange(256), list(WHITE_SPACE.encode()))
_FRAMES_TYPE = "array<struct<units: long, chars: long, data: binary>>"
_SPLIT_SCHEMA = "chars array<long>, pieces array<binary>"


@dataclass(frozen=True)
class InfillingConfig:
    """Fill-in-the-middle sampling settings.

    `percent` of the texts are rearranged, and `spm_percent` of those put the suffix first. Vary `seed` by epoch.
    """

    seed: int = 42
    percent: int = 50
    spm_percent: int = 80


def compress_frames(docs: DataFrame, frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """Compress each row of `docs` (doc_id, text), returning `doc_id`, `frames` and `has_marker`.

    `has_marker` is true if the text contains a marker. A frame holds about `frame_bytes` uncompressed bytes and may
    split a unit, but never a character. Null and empty texts produce one empty frame.
    """
    if frame_bytes < 1:
        raise ValueError("a frame must hold at least one byte")
    text = col("text")
    has_marker = greatest(*[text.contains(marker) for marker in MARKERS.values()])
    frames = apply_document_udf(
        lambda data: _build_frames(data, frame_bytes), _FRAMES_TYPE, text.cast("binary")
    )
    sanitized_df = docs.select("doc_id", sanitize_text().alias("text"))
    return sanitized_df.select(
        "doc_id", frames.alias("frames"), has_marker.alias("has_marker")
    )


def fill_in_middle(
    framed_df: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Return `doc_id`, unit count `n`, `form`, `prefix_chars`, `middle_chars` and `output` per `compress_frames` row.

    `output` is a list of frames; decode it with `output_text`. Texts that are empty or contain a marker stay plain, and
    plain rows have null lengths. Equal cut points give an empty middle. All random values are derived from the SHA-256
    of `seed:doc_id`, so duplicate rows give identical results, and a null id is hashed as an empty string.
    """
    digest = sha2(
        concat_ws("", lit(f"{config.seed}:"), col("doc_id").cast("string")), 256
    )
    random_values = [
        conv(substring("digest", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)
    ]
    n_units = col("n")
    form = when(
        (n_units == 0) | col("has_marker") | (random_values[2] % 100 >= config.percent),
        PLAIN,
    )
    form = form.when(random_values[3] % 100 < config.spm_percent, "spm").otherwise(
        "psm"
    )
    cuts = [value % (n_units + 1) for value in random_values[:2]]

    df = framed_df.select("doc_id", "frames", "has_marker", digest.alias("digest"))
    df = df.withColumn("n", element_at("frames.units", -1))
    df = df.withColumns(
        {"form": form, "first": least(*cuts), "second": greatest(*cuts)}
    )
    df = df.withColumns(
        {
            f"{cut_col}_frame": _find_frame_index(cut_col)
            for cut_col in ("first", "second")
        }
    )
    df = df.withColumn("split", _split_cut_frames())

    prefix_end = _before("chars", "first") + get("split.chars", 0)
    middle_end = _before("chars", "second") + get("split.chars", 1)
    lengths = [
        prefix_end.alias("prefix_chars"),
        (middle_end - prefix_end).alias("middle_chars"),
    ]
    return df.select(
        "doc_id", "n", "form", *lengths, _rearrange_frames().alias("output")
    )


def output_text(output: Column) -> Column:
    """Decompress a list of frames into a string."""
    return apply_document_udf(
        lambda frames: b"".join(map(zstandard.decompress, frames)).decode(),
        "string",
        output,
    )


def output_digests(output: Column, form: Column) -> Column:
    """Return a struct of `output_sha256` and `restored_sha256`, the hash of the text reconstructed using the markers.

    Frames are streamed, so the full text is never held in memory.
    """
    return apply_document_udf(
        _compute_digests, "output_sha256 string, restored_sha256 string", output, form
    )


def _find_frame_index(cut_col: str) -> Column:
    """Return the index of the first frame whose cumulative unit count reaches the cut point in `cut_col`."""
    return size(F.filter("frames.units", lambda units: units < col(cut_col)))


def _before(count_field: str, cut_col: str) -> Column:
    """Return the number of units or characters that precede the frame containing the cut point."""
    return coalesce(get(f"frames.{count_field}", col(f"{cut_col}_frame") - 1), lit(0))


def _split_cut_frames() -> Column:
    """Split the one or two frames containing a cut point. Only these are sent to Python, and none for plain rows."""
    needs_split = col("form") != PLAIN
    first = when(needs_split, get("frames.data", "first_frame"))
    second = when(
        needs_split & (col("second_frame") > col("first_frame")),
        get("frames.data", "second_frame"),
    )
    unit_offsets = [
        col(cut_col) - _before("units", cut_col) for cut_col in ("first", "second")
    ]
    return apply_document_udf(
        _split_at_cuts, _SPLIT_SCHEMA, first, second, *unit_offsets
    )


def _rearrange_frames() -> Column:
    data = col("frames.data")
    first_index = col("first_frame")
    second_index = col("second_frame")
    pieces = [F.slice("split.pieces", position, 1) for position in (1, 2, 3, 4)]
    segments = {
        "prefix": [F.slice(data, 1, first_index), pieces[0]],
        "middle": [
            pieces[1],
            F.slice(
                data, first_index + 2, greatest(second_index - first_index - 1, lit(0))
            ),
            pieces[2],
        ],
        "suffix": [pieces[3], F.slice(data, second_index + 2, size(data))],
    }
    markers = {
        name: array(lit(zstandard.compress(marker.encode())))
        for name, marker in MARKERS.items()
    }
    marked_segments = {
        name: concat(markers[name], *frames) for name, frames in segments.items()
    }
    output = when(col("form") == PLAIN, data)
    for form, layout in LAYOUTS.items():
        output = output.when(
            col("form") == form,
            array_compact(concat(*map(marked_segments.get, layout))),
        )
    return output


def _find_unit_ends(data: bytes) -> np.ndarray:
    """Return the byte offsets at which whitespace follows a word.

    The end of `data` is excluded, since whether it ends a unit depends on the next byte.
    """
    is_space = _IS_SPACE[np.frombuffer(data, np.uint8)]
    return np.flatnonzero(is_space[1:] > is_space[:-1]) + 1


def _build_frames(data: bytes, frame_bytes: int) -> list[tuple[int, int, bytes]]:
    frames, start, n_units, n_chars = [], 0, 0, 0
    while start < len(data):
        stop = min(start + frame_bytes, len(data))
        while stop < len(data) and data[stop] & 0xC0 == 0x80:
            stop += 1
        n_units += len(_find_unit_ends(data[start : stop + 1])) + (stop == len(data))
        n_chars += len(data[start:stop].decode())
        frames.append((n_units, n_chars, zstandard.compress(data[start:stop])))
        start = stop
    return frames or [(0, 0, zstandard.compress(b""))]


def _offset_after_units(data: bytes, n_units: int) -> int:
    unit_ends = _find_unit_ends(data)
    return (
        0
        if n_units == 0
        else int(unit_ends[n_units - 1]) if n_units <= len(unit_ends) else len(data)
    )


def _split_at_cuts(
    first: bytes | None, second: bytes | None, first_units: int, second_units: int
) -> tuple | None:
    """Return each cut point's character offset within its frame, and the four compressed pieces around the cuts.

    If `second` is None, both cut points are in the `first` frame. Empty pieces are None.
    """
    if first is None:
        return None
    left = zstandard.decompress(first)
    right = left if second is None else zstandard.decompress(second)
    start = _offset_after_units(left, first_units)
    stop = _offset_after_units(right, second_units)
    middle = (left[start:stop], b"") if second is None else (left[start:], right[:stop])
    pieces = [
        zstandard.compress(piece) if piece else None
        for piece in (left[:start], *middle, right[stop:])
    ]
    return [len(left[:start].decode()), len(right[:stop].decode())], pieces


def _compute_digests(frames: Sequence[bytes], form: str) -> tuple[str, str]:
    """Hash the output and locate its markers in one pass, then hash the segments in their original order."""
    markers = {name: MARKERS[name].encode() for name in LAYOUTS.get(form, ())}
    overlap = max(map(len, MARKERS.values()))
    output_hash = hashlib.sha256()
    frame_offsets = [0]
    marker_offsets = {}
    window = b""
    for data in map(zstandard.decompress, frames):
        output_hash.update(data)
        frame_offsets.append(frame_offsets[-1] + len(data))
        window = window[-overlap:] + data
        for name, marker in markers.items():
            if (pos := window.find(marker)) >= 0:
                marker_offsets.setdefault(name, frame_offsets[-1] - len(window) + pos)
    if form == PLAIN:
        return output_hash.hexdigest(), output_hash.hexdigest()

    spans = dict(
        zip(markers, pairwise([*map(marker_offsets.get, markers), frame_offsets[-1]]))
    )
    restored_hash = hashlib.sha256()
    for name in MARKERS:
        start, stop = spans[name]
        for data in _read(frames, frame_offsets, start + len(markers[name]), stop):
            restored_hash.update(data)
    return output_hash.hexdigest(), restored_hash.hexdigest()


def _read(
    frames: Sequence[bytes], frame_offsets: list[int], start: int, stop: int
) -> Iterator[bytes]:
    """Yield the decompressed bytes in [start, stop), one frame at a time."""
    index = bisect_right(frame_offsets, start) - 1
    while frame_offsets[index] < stop:
        yield zstandard.decompress(frames[index])[
            max(start - frame_offsets[index], 0) : stop - frame_offsets[index]
        ]
        index += 1
