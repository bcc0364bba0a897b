"""Distributed counter arrays of any size, stored as rows of nonzero counters per slice."""

from collections.abc import Iterable, Iterator

import numpy as np
import zstandard
from pyspark.sql import DataFrame

from orderloom.llm.execution import map_groups, materialize_and_clean_shuffle

SLICE_SCHEMA = "slice long, counters binary"

Counters = tuple[np.ndarray, np.ndarray]
"""Sparse counters, as parallel arrays of indices and counts."""

_SLICE_SIZE = 2**16
_MAX_DENSE_COUNTERS = 2**24
_SORTED_AT_ONCE = 2**21
_OVERFLOW_THRESHOLD = 2**31


def partial_sums(batches: Iterable[Counters], size: int) -> Iterator[tuple[int, bytes]]:
    """Sum ``batches`` within a task and yield them by slice, in bounded memory for any ``size``."""
    sums = (
        _dense_sums(batches, size)
        if size <= _MAX_DENSE_COUNTERS
        else _sorted_sums(batches)
    )
    for indices, counts in sums:
        boundaries = np.flatnonzero(np.diff(indices // _SLICE_SIZE)) + 1
        for chunk in zip(
            np.split(indices, boundaries), np.split(counts, boundaries), strict=True
        ):
            yield int(chunk[0][0]) // _SLICE_SIZE, _pack(*chunk)


def merge_partial_sums(slices: DataFrame) -> DataFrame:
    """Aggregate the output of ``partial_sums`` and materialize one row per slice."""

    def sum_slice(rows: Iterator[tuple[bytes]]) -> Iterator[tuple[int, bytes]]:
        totals = np.zeros(_SLICE_SIZE, np.int64)
        for (packed,) in rows:
            indices, counts = _unpack(packed)
            slice_id = int(indices[0]) // _SLICE_SIZE
            totals[indices - slice_id * _SLICE_SIZE] += counts
        nonzero = np.flatnonzero(totals)
        yield slice_id, _pack(slice_id * _SLICE_SIZE + nonzero, totals[nonzero])

    return materialize_and_clean_shuffle(
        map_groups(slices, ["slice"], sum_slice, SLICE_SCHEMA)
    )


def collect_dense(table: DataFrame, size: int) -> np.ndarray:
    """Collect a ``merge_partial_sums`` table as a dense array.

    The caller must check that it fits in driver memory.
    """
    totals = np.zeros(size, np.float32)
    for row in table.collect():
        totals.put(*_unpack(row.counters))
    return totals


def collect_sparse(table: DataFrame) -> Counters:
    """Like ``collect_dense``, but return only the nonzero counters, sorted by index.

    The table must not be empty.
    """
    rows = sorted(table.collect())
    indices, counts = zip(*(_unpack(row.counters) for row in rows), strict=True)
    return np.concatenate(indices), np.concatenate(counts)


def collect_sparse_pairs(table: DataFrame) -> Iterator[Counters]:
    """Like ``collect_dense``, but yield the ids and counts of nonzero pairs, one slice at a time."""
    for row in table.collect():
        indices, counts = _unpack(row.counters)
        pair_ids, inverse = np.unique(indices // 2, return_inverse=True)
        pair_counts = np.zeros((len(pair_ids), 2), np.float32)
        pair_counts[inverse, indices % 2] = counts
        yield pair_ids, pair_counts


def look_up_pairs(requests: DataFrame, table: DataFrame) -> DataFrame:
    """Return the counter at each even index that a ``block`` requests, and the counter after it.

    Requests are grouped by slice. A block requests an index at most a few times, however often it
    uses it, so no slice becomes a hot key.
    """

    def look_up_slice(
        rows: Iterator[tuple[int | None, bytes]],
    ) -> Iterator[tuple[int, bytes]]:
        totals = np.zeros(_SLICE_SIZE, np.int64)
        for block, packed in rows:
            indices, counts = _unpack(packed)
            if block is None:
                totals[indices % _SLICE_SIZE] = counts
            else:
                pair_indices = (indices[:, None] + (0, 1)).ravel()
                yield block, _pack(pair_indices, totals[pair_indices % _SLICE_SIZE])

    # The table row has a null block, so it sorts before the requests for its slice.
    combined = requests.unionByName(table, allowMissingColumns=True)
    rows = combined.select("slice", "block", "counters")
    return map_groups(
        rows, ["slice"], look_up_slice, "block long, counters binary", order=["block"]
    )


def merge_lookup_results(results: Iterable[bytes]) -> Counters:
    """Merge one block's lookup results into sorted pair ids and the two counts of each pair."""
    indices, counts = map(np.concatenate, zip(*map(_unpack, results), strict=True))
    pair_ids, first_indices = np.unique(indices[::2] // 2, return_index=True)
    return pair_ids, counts.reshape(-1, 2)[first_indices].astype(np.float32)


def _dense_sums(batches: Iterable[Counters], size: int) -> Iterator[Counters]:
    def iter_nonzero() -> Iterator[Counters]:
        for start in range(0, size, _SLICE_SIZE):
            if len(
                nonzero := start
                + np.flatnonzero(totals[start : start + _SLICE_SIZE] > 0)
            ):
                yield nonzero, totals[nonzero]

    totals = np.zeros(size, np.uint32)
    running_total = 0
    for indices, counts in batches:
        np.add.at(totals, indices, counts.astype(np.uint32, copy=False))
        running_total += int(counts.sum())
        if running_total >= _OVERFLOW_THRESHOLD:
            yield from iter_nonzero()
            totals[:], running_total = 0, 0
    yield from iter_nonzero()


def _sorted_sums(batches: Iterable[Counters]) -> Iterator[Counters]:
    pending, size = [], 0
    for batch in batches:
        pending.append(batch)
        size += len(batch[0])
        if size >= _SORTED_AT_ONCE:
            pending = [_merge_counters(pending)]
            size = len(pending[0][0])
            if 2 * size >= _SORTED_AT_ONCE:
                yield pending.pop()
                size = 0
    if pending:
        yield _merge_counters(pending)


def _merge_counters(batches: Iterable[Counters]) -> Counters:
    indices, counts = map(np.concatenate, zip(*batches, strict=True))
    order = indices.argsort()
    run_starts = np.flatnonzero(np.diff(indices[order], prepend=-1))
    return indices[order[run_starts]], np.add.reduceat(
        counts[order], run_starts, dtype=np.int64
    )


def _pack(indices: np.ndarray, counts: np.ndarray) -> bytes:
    """Delta-encode the sorted indices and compress them with the counts, split into byte planes.

    The first byte is the width of the narrowest integer type that holds all values.
    """
    values = np.concatenate([np.diff(indices, prepend=0), counts])
    width = np.min_scalar_type(values.max()).itemsize
    planes = values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T
    return bytes([width]) + zstandard.compress(
        np.ascontiguousarray(planes).tobytes(), 1
    )


def _unpack(packed: bytes) -> Counters:
    width = packed[0]
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        width, -1
    )
    deltas, counts = (
        np.stack(planes, axis=1).view(f"<u{width}").astype(np.int64).reshape(2, -1)
    )
    return deltas.cumsum(), counts
