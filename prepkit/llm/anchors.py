"""Content-defined partitioning of sliding windows using minimizers (Roberts et al., 2004).

A window's *anchor* is its minimizer: the minimum hash of the n-grams it contains. Identical windows
have the same anchor regardless of position, and adjacent windows usually share one, so a text
splits into a small number of *runs* (the ``stretches`` column) of windows with the same anchor.
"""

import numpy as np
import pyarrow as pa

from prepkit.llm.buffers import (
    BYTE_MASKS,
    uint64_windows,
    to_list_array,
    splitmix64,
    ranges,
    to_struct_array,
)
from prepkit.llm.units import ByteUnits, Unit

ANCHOR_RUNS_SCHEMA = (
    "stretches array<struct<start: int, windows: int, anchor: bigint, recurs: boolean>>"
)
_WINDOWS_PER_CHUNK = 2**15


def find_stretches(
    texts: pa.Array, length: int, unit: Unit = ByteUnits
) -> dict[str, pa.Array]:
    """Split each text into anchor runs of at most ``length`` windows, each ``length`` units long.

    ``recurs`` is true if the anchor occurs more than once in the run, as in periodic text. Only
    such runs can contain duplicate windows.
    """
    units = unit(texts)
    offsets = units.bounds
    anchors, recurs = _window_anchors(units.hashes(), length)
    limits = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    anchor_changes = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
    splits = np.unique(np.concatenate([anchor_changes, offsets, limits]))
    text_indices = np.searchsorted(offsets, splits[:-1], "right") - 1

    run_counts = np.where(
        splits[:-1] < limits[text_indices], -(-np.diff(splits) // length), 0
    )
    starts = np.repeat(splits[:-1], run_counts) + length * ranges(0, run_counts)
    ends = np.minimum(starts + length, np.repeat(splits[1:], run_counts))
    recurrences = np.flatnonzero(recurs)
    runs = to_struct_array(
        start=(starts - np.repeat(offsets[text_indices], run_counts)).astype(np.int32),
        windows=(ends - starts).astype(np.int32),
        anchor=anchors[starts].view(np.int64),
        recurs=np.searchsorted(recurrences, ends - 1)
        > np.searchsorted(recurrences, starts),
    )
    return {"stretches": to_list_array(runs, np.searchsorted(starts, offsets))}


def _window_anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor and a recurrence flag.

    The flag is set when the anchor is the window's first n-gram and also anchors the next window.
    """
    count = max(len(data) - length + 1, 0)
    ngram_size = 1 << (max(length // 3, 1).bit_length() - 1)
    anchors = np.empty(count, np.uint64)
    is_first_ngram = np.empty(count, bool)
    for start in range(0, count, _WINDOWS_PER_CHUNK):
        end = min(start + _WINDOWS_PER_CHUNK, count)
        hashes = _ngram_hashes(data[start : end + length - 1], ngram_size)
        anchors[start:end] = _sliding_minimum(hashes, length - ngram_size + 1)
        is_first_ngram[start:end] = hashes[: end - start] == anchors[start:end]
    return anchors, is_first_ngram[:-1] & (anchors[1:] == anchors[:-1])


def _ngram_hashes(data: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every n-gram in ``data``. ``ngram_size`` must be a power of two."""
    width = min(ngram_size, 8 // data.itemsize)
    windows = uint64_windows(data.view(np.uint8))[:: data.itemsize]
    hashes = splitmix64(
        ~(windows[: len(data) - width + 1] & BYTE_MASKS[width * data.itemsize])
    )
    while width < ngram_size:
        hashes = hashes[:-width] * (0x9E3779B97F4A7C15 + width) + hashes[width:]
        width *= 2
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values
