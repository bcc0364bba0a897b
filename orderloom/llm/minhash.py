"""Shingle hashing, circulant MinHash signatures (Li and Li, 2022) and exact intersection sizes."""

from collections.abc import Sequence

import numpy as np
import xxhash

_SHINGLE_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# The multipliers are odd, which makes ``_permute`` a permutation of the 32-bit integers.
_SIGMA = (0x85EBCA6B, 0xC2B2AE35)
_PI = (0x7FEB352D, 0x846CA68B)
_SHINGLE_BATCH_SIZE = 256
_COLUMN_BATCH_SIZE = 4096


def hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of a text's word n-grams.

    A text with fewer than ``shingle_words`` words is hashed as a single shingle.
    """
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    width = min(shingle_words, len(word_hashes))
    hashes = word_hashes[: len(word_hashes) - width + 1].copy()
    for offset in range(1, width):
        hashes *= _SHINGLE_MULTIPLIER
        hashes += word_hashes[offset : offset + len(hashes)]
    hashes.sort()
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def compute_signature(shingles: np.ndarray, length: int) -> np.ndarray:
    """Return min pi(sigma(x) - k) over shingles x, modulo 2 ** 32, for k from 1 to ``length``.

    The permutation sigma removes any structure in the set. Circular shifts of the single
    permutation pi then perform as well as independent permutations.
    """
    permuted = _permute((shingles >> np.uint64(32)).astype(np.uint32), _SIGMA)
    shifts = np.arange(1, length + 1, dtype=np.uint32)
    signature = np.full(length, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(permuted), _SHINGLE_BATCH_SIZE):
        shifted = permuted[start : start + _SHINGLE_BATCH_SIZE, None] - shifts
        np.minimum(signature, _permute(shifted, _PI).min(axis=0), out=signature)
    return signature


def compute_band_keys(shingles: np.ndarray, bands: int, band_rows: int) -> list[int]:
    """Return a non-negative LSH bucket key for each band of the signature."""
    band_values = compute_signature(shingles, bands * band_rows).reshape(
        bands, band_rows
    )
    return [
        xxhash.xxh3_64_intdigest(values, band) >> 1
        for band, values in enumerate(band_values)
    ]


def pairwise_intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return a matrix of pairwise intersection sizes. Only off-diagonal entries are meaningful."""
    set_ids = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])
    _, shingle_ids, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    shared_mask = is_shared[shingle_ids]
    column_by_shingle = is_shared.cumsum() - 1
    set_ids = set_ids[shared_mask]
    columns = column_by_shingle[shingle_ids[shared_mask]]
    intersection_sizes = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, is_shared.sum(), _COLUMN_BATCH_SIZE):
        in_batch = (start <= columns) & (columns < start + _COLUMN_BATCH_SIZE)
        incidence = np.zeros(
            (len(sets), columns[in_batch].max() - start + 1), np.float32
        )
        incidence[set_ids[in_batch], columns[in_batch] - start] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    return intersection_sizes


def _permute(values: np.ndarray, multipliers: tuple[int, int]) -> np.ndarray:
    for multiplier in multipliers:
        values ^= values >> np.uint32(15)
        values *= np.uint32(multiplier)
    return values
