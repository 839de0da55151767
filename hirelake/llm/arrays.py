"""Vectorized array helpers for processing batches of texts without a per-row Python loop.

Ragged arrays are represented as a flat array of values plus the size of each segment.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated UTF-8 bytes and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets. Zero-copy inverse of ``to_utf8_buffer``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def chunk_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Slice the rows into chunks of at most ``max_bytes`` plus one text. Texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    chunk_starts = np.flatnonzero(
        run_start_mask(segment_offsets(sizes)[:-1] // max_bytes)
    )
    return (slice(*bounds) for bounds in pairwise([*chunk_starts.tolist(), len(texts)]))


def apply_in_chunks(
    func: Callable[[pa.Array], np.ndarray], texts: pa.Array, max_bytes: int
) -> np.ndarray:
    """Apply ``func``, which returns one result per text, in chunks to bound memory usage."""
    return np.concatenate(
        [func(texts[chunk]) for chunk in chunk_slices(texts, max_bytes)] or [[]]
    )


def segment_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def segment_positions(sizes: np.ndarray, starts: np.ndarray | int = 0) -> np.ndarray:
    """Return each element's position in its segment, offset by the segment's ``starts`` value."""
    offsets = segment_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment. Empty segments sum to 0."""
    return np.diff(segment_offsets(values)[segment_offsets(sizes)])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Convert segments to an Arrow list array."""
    return pa.ListArray.from_arrays(
        pa.array(segment_offsets(sizes), pa.int32()), values
    )


def to_binary_array(values: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """Convert segments to an Arrow binary array, which Spark transfers as opaque bytes."""
    offsets = pa.array(segment_offsets(sizes) * values.itemsize, pa.int32()).buffers()[
        1
    ]
    buffers = [None, offsets, pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a list column's flattened values and list sizes. Nulls are treated as empty."""
    sizes = pc.list_value_length(lists).fill_null(0)
    return pc.list_flatten(lists).to_numpy(), sizes.to_numpy()


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
