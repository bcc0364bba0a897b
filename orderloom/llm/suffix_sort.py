"""Depth-limited suffix sorting, and the anchors (minimizers) used to partition the suffixes."""

import numpy as np

_DIGIT_BYTES = 8
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def find_repeated_suffixes(
    data: bytes, starts: np.ndarray, counts: np.ndarray, buckets: np.ndarray, depth: int
) -> np.ndarray:
    """Return a mask of the suffixes of ``data`` whose first ``depth`` bytes occur more than once.

    ``counts`` gives the number of occurrences each suffix represents. Suffixes are compared only
    within their bucket, and each bucket must be contiguous. This is an MSD radix sort: each pass
    sorts every group of tied suffixes by the next eight bytes and drops singleton groups. The
    groups that remain at ``depth`` are exactly the repeated windows.
    """
    digit_view = np.ndarray(len(data), ">u8", data + bytes(_DIGIT_BYTES), strides=(1,))
    active = np.arange(len(starts))
    positions = starts.copy()
    is_group_start = np.r_[True, buckets[1:] != buckets[:-1]]
    for offset in range(0, depth, _DIGIT_BYTES):
        digits = digit_view[offset:][positions].astype(np.uint64)
        if excess_bytes := max(offset + _DIGIT_BYTES - depth, 0):
            digits >>= np.uint64(8 * excess_bytes)
        differs = (digits[1:] != digits[:-1]) & ~is_group_start[1:]
        if differs.any():
            group_ids = is_group_start.cumsum()
            needs_sort = np.zeros(group_ids[-1] + 1, bool)
            needs_sort[group_ids[1:][differs]] = True
            sort_indices = np.flatnonzero(needs_sort[group_ids])
            by_digit = sort_indices[digits[sort_indices].argsort()]
            order = by_digit[group_ids[by_digit].argsort(kind="stable")]
            for array in (active, positions, digits):
                array[sort_indices] = array[order]
            is_group_start[1:] |= digits[1:] != digits[:-1]
        is_tied = ~(is_group_start & np.r_[is_group_start[1:], True])
        active = active[is_tied]
        positions = positions[is_tied]
        is_group_start = is_group_start[is_tied]
        if not len(active):
            break
    is_repeated = counts > 1
    is_repeated[active] = True
    return is_repeated


def compute_window_anchors(data: bytes, window: int, anchor_bytes: int) -> np.ndarray:
    """Return the minimum hash over the ``anchor_bytes``-byte substrings of each window of ``data``.

    Identical windows have the same anchor, and adjacent windows usually do (winnowing; Schleimer
    et al., 2003).
    """
    hashes = np.frombuffer(data, np.uint8).astype(np.uint64)
    span = 1
    while span < anchor_bytes:
        step = min(span, anchor_bytes - span)
        mixed = hashes[:-step] * np.uint64(_HASH_MULTIPLIER)
        mixed ^= mixed >> np.uint64(29)
        mixed += hashes[step:]
        hashes, span = mixed, span + step
    while span < window:
        step = min(span - anchor_bytes + 1, window - span)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        span = span + step
    return hashes.view(np.int64)


def find_run_boundaries(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each run of equal values."""
    starts = np.flatnonzero(np.r_[True, values[1:] != values[:-1]])
    return starts, np.r_[starts[1:], len(values)]
