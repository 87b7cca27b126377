"""Compute shingle sets and circulant MinHash signatures (Li and Li, 2022) for batches of texts."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from prepkit.llm.buffers import (
    lengths_to_offsets,
    flatten_bytes,
    hash_spans,
    splitmix64,
    offsets_to_row_indices,
    ranges,
    find_true_runs,
)

_ROWS_PER_CHUNK = 2_048
_COLUMNS_PER_CHUNK = 2_048


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width`` words
    produces a single shingle of all its words, and a text with no words produces none.
    """
    data, text_offsets = flatten_bytes(pc.ascii_lower(texts))
    starts, ends = find_true_runs(
        (data != 0x20) & ((data < 0x09) | (data > 0x0D)), text_offsets
    )
    word_counts = np.diff(np.searchsorted(starts, text_offsets))
    # Zero-pad each text so that its shingles do not extend into the next text.
    padded_offsets = lengths_to_offsets(word_counts + width)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[ranges(padded_offsets[:-1], word_counts)] = hash_spans(data, starts, ends)
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(width):
        hashes = splitmix64(hashes + padded[shift : shift + len(hashes)])
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    return [
        _sorted_unique(hashes[start : start + count])
        for start, count in zip(padded_offsets, shingle_counts)
    ]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


@dataclass(frozen=True)
class CirculantMinHash:
    """Circulant MinHash (C-MinHash), defined by two permutations of the shingle hash positions.

    ``scramble`` is the initial permutation and is applied once. Element ``k`` of a signature is the
    minimum of ``circulant``, circularly shifted by ``k``, over the set's permuted positions.
    """

    scramble: np.ndarray
    circulant: np.ndarray

    @staticmethod
    def draw_permutations(
        num_positions: int, seed: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Generate the two random permutations from ``seed``."""
        rng = np.random.default_rng(seed)
        identity = np.arange(num_positions, dtype=np.uint32)
        return rng.permutation(identity), rng.permutation(identity)

    def signatures(self, sets: list[np.ndarray], num_hashes: int) -> np.ndarray:
        """Return a signature matrix with one row of ``num_hashes`` values per set."""
        # All shifts of a position are adjacent in memory, so each shingle is one contiguous read.
        shifts = sliding_window_view(
            np.append(self.circulant, self.circulant[: num_hashes - 1]), num_hashes
        )
        signatures = np.full((len(sets), num_hashes), len(self.circulant), np.uint32)
        for signature, shingles in zip(signatures, sets):
            positions = self.scramble[shingles % len(self.scramble)]
            for start in range(0, len(positions), _ROWS_PER_CHUNK):
                chunk_min = shifts[positions[start : start + _ROWS_PER_CHUNK]].min(
                    axis=0
                )
                np.minimum(signature, chunk_min, out=signature)
        return signatures


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return a 64-bit LSH bucket key for each signature and band."""
    keys = splitmix64(np.arange(1, num_bands + 1, dtype=np.uint64))
    for band_values in np.split(signatures, signatures.shape[1] // num_bands, axis=1):
        keys = splitmix64(keys + band_values)
    return keys.view(np.int64)


def cluster_similar_sets(
    shingles: np.ndarray, offsets: np.ndarray, threshold_percent: int
) -> np.ndarray:
    """Cluster non-empty sets and return, for each, the smallest index in its connected component.

    Two sets share an edge if their exact Jaccard similarity is at least ``threshold_percent / 100``.
    """
    sizes = np.diff(offsets)
    order = np.argsort(shingles)
    set_indices = offsets_to_row_indices(offsets)[order]
    adjacent_equal = np.diff(shingles[order]) == 0
    equals_previous = np.append(False, adjacent_equal)
    is_shared = equals_previous | np.append(adjacent_equal, False)
    set_indices = set_indices[is_shared]
    column_indices = np.cumsum(~equals_previous[is_shared]) - 1

    overlap = np.zeros((len(sizes), len(sizes)))
    chunk_starts = np.arange(
        0, column_indices.max(initial=0) + _COLUMNS_PER_CHUNK + 1, _COLUMNS_PER_CHUNK
    )
    for start, end in pairwise(np.searchsorted(column_indices, chunk_starts)):
        incidence = np.zeros(
            (len(sizes), min(end - start, _COLUMNS_PER_CHUNK)), np.float32
        )
        incidence[
            set_indices[start:end], column_indices[start:end] % _COLUMNS_PER_CHUNK
        ] = 1
        overlap += incidence @ incidence.T
    adjacency = (100 + threshold_percent) * overlap >= threshold_percent * np.add.outer(
        sizes, sizes
    )

    roots = np.full(len(sizes), -1)
    for root in range(len(sizes)):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
