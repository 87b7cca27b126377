"""Per-shard suffix arrays and longest common prefix (LCP) arrays, and merging across shards.

A text is an array of unsigned symbols of up to 32 bits: either bytes or word ranks.
"""

from collections import deque

import numpy as np

from prepkit.llm.buffers import uint64_windows, group_offsets

_FIRST_KEY_BITS = 45


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``text`` by prefix doubling (Larsson and Sadakane, 2007).

    Suffixes that share their first ``depth`` symbols form a group, ranked by its last slot.
    Sorting a group by the ranks ``depth`` symbols ahead doubles the depth. Singleton groups are
    final and skipped in later rounds; all other groups are refined in a single sort.
    """
    size = len(text)
    base = int(text.max(initial=0xFF)) + 2
    depth = _FIRST_KEY_BITS // base.bit_length()
    symbols = np.append(text.astype(np.int64) + 1, np.zeros(depth, np.int64))
    keys = sum(symbols[i : i + size] * base ** (depth - 1 - i) for i in range(depth))
    suffix_order = np.empty(size, np.int64)
    ranks = np.zeros(size + 1, np.int64)
    slots = suffixes = np.arange(size)
    while len(slots):
        keys, sort_indices = _sort_with_indices(keys)
        suffix_order[slots] = suffixes = suffixes[sort_indices]
        offsets = group_offsets(keys)
        group_sizes = np.diff(offsets)
        ranks[suffixes] = np.repeat(slots[offsets[1:] - 1] + 1, group_sizes)
        unsorted = np.flatnonzero(np.repeat(group_sizes > 1, group_sizes))
        slots = slots[unsorted]
        suffixes = suffixes[unsorted]
        keys = ranks[suffixes] * (size + 1) + ranks[suffixes + depth]
        depth *= 2
    return suffix_order


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted keys and their original indices. Packing both in one integer is much faster."""
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        sort_indices = np.argsort(keys)
        return keys[sort_indices], sort_indices
    packed = (keys << index_bits) | np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & ((1 << index_bits) - 1)


def lcp_array(text: np.ndarray, suffix_order: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in suffix order (Kasai et al., 2001).

    In text order, a suffix's match never ends before that of the previous suffix. When a suffix
    only continues the previous match, the end position is reused. The remaining suffixes are
    compared in a vectorized loop, eight bytes per step.
    """
    size, stride = len(text), 8 // text.itemsize
    blocks = uint64_windows(text.view(np.uint8))[:: text.itemsize]
    predecessors = np.full(size, size)
    predecessors[suffix_order[1:]] = suffix_order[:-1]
    is_reducible = np.zeros(size, bool)
    is_reducible[1:] = (np.diff(predecessors) == 1) & (
        text == text.take(predecessors, mode="clip")
    )[:-1]

    match_ends = np.arange(size)
    starts = suffix_pos = np.flatnonzero(~is_reducible)
    predecessor_pos = predecessors[starts]
    while len(starts):
        diff_bits = blocks[suffix_pos] ^ blocks[predecessor_pos]
        match_lengths = np.bitwise_count((diff_bits - 1) & ~diff_bits) // (
            8 * text.itemsize
        )
        step = np.minimum(match_lengths, size - np.maximum(suffix_pos, predecessor_pos))
        match_ends[starts] = suffix_pos + step
        active = np.flatnonzero(step == stride)
        starts = starts[active]
        suffix_pos = suffix_pos[active] + stride
        predecessor_pos = predecessor_pos[active] + stride
    return np.maximum.accumulate(match_ends)[suffix_order] - suffix_order


def sorted_windows(
    text: np.ndarray, is_window_start: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window starts in suffix order and the offsets of each group of equal windows."""
    suffix_order = suffix_array(text)
    group_ids = np.cumsum(lcp_array(text, suffix_order) < length)
    slots = np.flatnonzero(is_window_start[suffix_order])
    return suffix_order[slots], group_offsets(group_ids[slots])


def merge_runs(text: np.ndarray, runs: list[np.ndarray], length: int) -> np.ndarray:
    """Return a mask of the starts whose ``length``-symbol window occurs in more than one run.

    Each run holds the starts of distinct windows, sorted by window content. Runs are merged
    pairwise, by binary searching one run for each window of the other.
    """
    # In big-endian order, comparing windows as byte strings matches comparing their symbols.
    width = text.itemsize
    big_endian = text.astype(text.dtype.newbyteorder(">"), copy=False)
    windows = np.ndarray(
        len(text) - length + 1, f"S{length * width}", big_endian, strides=width
    )
    is_repeated = np.zeros(len(text), bool)
    queue = deque(runs)
    while len(queue) > 1:
        left, right = queue.popleft(), queue.popleft()
        right_windows = windows[right]
        insert_indices = np.searchsorted(windows[left], right_windows)
        candidates = left.take(insert_indices, mode="clip")
        is_equal = windows[candidates] == right_windows
        is_repeated[candidates[is_equal]] = is_repeated[right[is_equal]] = True
        queue.append(np.insert(left, insert_indices[~is_equal], right[~is_equal]))
    return is_repeated
