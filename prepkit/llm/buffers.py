"""NumPy views of Arrow columns for vectorized batch processing.

A ragged array is a flat array plus ``offsets``: row ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

SLICE_BYTES = 256 * 1024
# BYTE_MASKS[n] keeps the first n bytes of a little-endian 64-bit word.
BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and row offsets of a string or binary column, which must have no nulls."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to a binary column containing the raw bytes of each row."""
    buffers = [
        None,
        pa.py_buffer((offsets * flat.itemsize).astype(np.int32)),
        pa.py_buffer(flat),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(flat: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to a list column."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), flat)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Combine equal-length arrays into a struct column."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def iter_slices(values: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Split a string or binary column at row boundaries into slices of about ``size`` bytes."""
    row_starts = flatten_bytes(values)[1][:-1]
    for start, end in pairwise(group_offsets(row_starts // size)):
        yield values[start:end]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive rows with the given lengths."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def group_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal keys."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element of a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the maximal runs of true values within each row."""
    continues = np.zeros(len(mask) + 1, bool)
    continues[1:-1] = mask[1:] & mask[:-1]
    continues[offsets] = False
    return (
        np.flatnonzero(mask & ~continues[:-1]),
        np.flatnonzero(mask & ~continues[1:]) + 1,
    )


def utf8_char_offsets(data: np.ndarray) -> np.ndarray:
    """Count the characters that start before each UTF-8 byte offset, including the end offset."""
    return lengths_to_offsets((data & 0xC0) != 0x80)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each offset, including the end, as a zero-padded uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=1)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span. Spans must be non-empty."""
    counts = (ends - starts + 7) >> 3
    chunk_starts = np.repeat(starts, counts) + 8 * ranges(0, counts)
    remaining = np.repeat(ends, counts) - chunk_starts
    chunks = uint64_windows(data)[chunk_starts] & BYTE_MASKS[np.minimum(remaining, 8)]
    return np.add.reduceat(
        splitmix64(chunks + splitmix64(remaining.view(np.uint64))),
        lengths_to_offsets(counts)[:-1],
    )
