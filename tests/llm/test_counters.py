"""Test sliced counters against a dictionary-based reference."""

from collections import Counter

import numpy as np
import pytest

from orderloom.llm import counters
from tests.llm.corpus import table


@pytest.mark.parametrize("size", [2**18, 2**45])
def test_sums_are_exact_across_overflows_and_flushes(spark, monkeypatch, size):
    monkeypatch.setattr(counters, "_SORTED_AT_ONCE", 64)
    rng = np.random.default_rng(0)
    index_pool = np.r_[0, 1, size - 1, rng.integers(size, size=60)]
    batches = [(rng.choice(index_pool, 20), rng.integers(1, 9, 20)) for _ in range(30)]
    batches += [(np.array([7]), np.array([2**30]))] * 9
    expected = Counter()
    for indices, increments in batches:
        for index, increment in zip(indices.tolist(), increments.tolist(), strict=True):
            expected[index] += increment

    slices_df = table(
        spark, list(counters.partial_sums(batches, size)), counters.SLICE_SCHEMA
    )
    actual = {
        2 * pair_index + offset: total
        for pair_indices, batch_totals in counters.collect_sparse_pairs(
            counters.merge_partial_sums(slices_df)
        )
        for pair_index, pair_totals in zip(
            pair_indices.tolist(), batch_totals.tolist(), strict=True
        )
        for offset, total in enumerate(pair_totals)
        if total
    }
    assert actual == expected
