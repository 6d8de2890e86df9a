"""NumPy helpers for vectorized processing of text batches inside tasks.

A *ragged* array is flat ``values`` plus ``offsets``: list ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

HASH_BASE = 0x9E3779B97F4A7C15


def to_ragged_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow string or binary array to flat bytes and offsets. Nulls become empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buf, data_buf = texts.buffers()
    offsets = np.frombuffer(offsets_buf, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buf or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array with one value per list."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to ragged array offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list, given the list sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For integers, sorting is far faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def find(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up targets in a sorted array, returning a membership mask and the match indices."""
    indices = np.searchsorted(sorted_values, targets)
    found = indices < len(sorted_values)
    found[found] = sorted_values[indices[found]] == targets[found]
    return found, indices[found]


def batch_slices(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Batch consecutive lists into slices of at most ``limit`` elements.

    A list that exceeds the limit gets its own slice.
    """
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values.astype(np.uint64) + np.uint64(HASH_BASE)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def rolling_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Return the Karp-Rabin hash of every window of ``width`` symbols, finalized with ``mix64``."""
    return mix64(_polynomial_hashes(symbols.astype(np.uint64), width))


def _polynomial_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Hash each window by combining the hashes of its two halves, in O(log width) passes."""
    if width == 1:
        return symbols
    half = width // 2
    half_hashes = _polynomial_hashes(symbols, half)
    hashes = half_hashes[:-half] * pow(HASH_BASE, half, 2**64) + half_hashes[half:]
    return hashes[:-1] * HASH_BASE + symbols[width - 1 :] if width % 2 else hashes
