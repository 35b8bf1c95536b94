"""Conversions between Arrow batches and flat NumPy arrays within a task.

A list of lists is stored as flat values plus `offsets`: list `i` is `values[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive lists with the given lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten_binary_array(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array. The array must not contain nulls."""
    array = array.cast(pa.large_binary())
    _, offsets_buffer, data = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. Inverse of `flatten_binary_array`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_list_array(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a numeric list array. The array must not contain nulls."""
    offsets = array.offsets.to_numpy().astype(np.int64)
    return array.flatten().to_numpy(), offsets - offsets[0]


def build_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from values and offsets. Inverse of `flatten_list_array`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_batch(
    batch: pa.RecordBatch, row_sizes: np.ndarray, target_size: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch on row boundaries into evenly sized slices, each at most `target_size` plus its last row."""
    offsets = lengths_to_offsets(row_sizes + 1)
    split_points = np.linspace(0, offsets[-1], -(-offsets[-1] // target_size) + 1)
    for start, stop in pairwise(np.unique(np.searchsorted(offsets, split_points))):
        yield batch.slice(start, stop - start)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of whole rows with about `block_bytes` bytes of `text` each, to bound a task's working memory."""
    for batch in batches:
        yield from split_batch(
            batch, pc.binary_length(batch["text"]).to_numpy(), block_bytes
        )
