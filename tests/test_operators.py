"""Tests for the relational operators against expected results computed in plain Python."""

import math
import random
import statistics
from collections import defaultdict

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count

from orderloom.operators import ranges
from orderloom.operators.asof import as_of
from orderloom.operators.constraints import ConstraintError, require_primary_key
from orderloom.operators.joins import (
    anti_join,
    flag_key_matches,
    join_null_safe,
    join_lookup,
)
from orderloom.operators.medians import aggregate_with_median
from orderloom.operators.ranking import (
    rank_by_count,
    filter_top_with_ties,
    mode_per_group,
)
from orderloom.operators.sets import multiset_symmetric_difference
from orderloom.operators.upsert import validate_changes, update_from, upsert
from tests.comparison import assert_same_rows, rows_of
from tests.marketplace import make_df

fast_settings = settings(max_examples=8, deadline=None, database=None, derandomize=True)
group_keys = st.none() | st.integers(0, 3)


@pytest.fixture
def many_slices(settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_joins_handle_null_and_duplicate_keys(spark):
    df = make_df(spark, "key int", [(0,), (1,), (None,)])
    lookup_df = make_df(
        spark, "key int, label string", [(1, "a"), (1, "b"), (None, "c")]
    )
    assert rows_of(join_lookup(df, lookup_df, ["key"])) == [(1, "a"), (1, "b")]
    assert rows_of(join_null_safe(df, lookup_df, ["key"])) == [
        (1, "a"),
        (1, "b"),
        (None, "c"),
    ]
    assert rows_of(anti_join(df, lookup_df, ["key"])) == [(0,), (None,)]
    flagged_df = flag_key_matches(df, lookup_df, ["key"], "listed")
    assert rows_of(flagged_df) == [(0, False), (1, True), (None, False)]


def test_symmetric_difference_counts_duplicates_and_is_null_safe(spark):
    left_df = make_df(spark, "a int", [(1,), (1,), (2,), (None,)])
    right_df = make_df(spark, "a int", [(1,), (3,), (None,)])
    assert rows_of(multiset_symmetric_difference(left_df, right_df)) == [
        (1,),
        (2,),
        (3,),
    ]


@fast_settings
@given(st.lists(st.tuples(group_keys, st.none() | st.integers(-3, 3)), max_size=40))
@example([(0, 2), (0, 5), (1, None), (2, None), (2, 4), (3, 2**31 - 1), (3, 2**31 - 2)])
def test_aggregate_with_median_matches_reference(spark, rows):
    values_by_group = defaultdict(list)
    for group, value in rows:
        values_by_group[group].append(value)
    expected = []
    for group, values in values_by_group.items():
        non_null = [value for value in values if value is not None]
        expected.append(
            (
                group,
                len(values),
                float(statistics.median(non_null)) if non_null else None,
            )
        )
    result_df = aggregate_with_median(
        make_df(spark, "g int, v int", rows),
        ["g"],
        {"n": count("*")},
        col("v"),
        "median",
    )
    assert_same_rows(result_df.collect(), expected)


@fast_settings
@given(st.lists(st.tuples(group_keys, st.integers(0, 4)), max_size=40))
def test_rank_by_count_matches_reference(spark, rows):
    expected = [(g, n, 1 + sum(h == g and m > n for h, m in rows)) for g, n in rows]
    ranked_df = rank_by_count(make_df(spark, "g int, n long", rows), ["g"], "n", "rank")
    assert_same_rows(ranked_df.collect(), expected)


def test_mode_breaks_ties_and_top_filter_keeps_them(spark):
    counts_df = make_df(
        spark,
        "g int, v string, n long",
        [(1, "b", 2), (1, "a", 2), (1, "A", 1), (2, None, 9)],
    )
    assert rows_of(mode_per_group(counts_df, ["g"], "v", "n")) == [(1, "a")]
    top_df = filter_top_with_ties(counts_df, ["g"], "n", "winners")
    assert rows_of(top_df) == [(1, "a", 2, 2), (1, "b", 2, 2), (2, None, 9, 1)]


def test_as_of_returns_latest_observation_at_or_before_row_time(spark):
    events = [(1, 1), (1, 2), (1, 4), (1, 9), (2, 9), (None, 9), (1, None)]
    events_df = make_df(spark, "k int, t int", events)
    observations_df = make_df(
        spark,
        "k int, t int, v string",
        [(1, 2, "old"), (1, 3, None), (1, 5, "new"), (None, 1, "x"), (1, None, "x")],
    )
    actual = {
        (k, t): v
        for k, t, v in as_of(events_df, observations_df, ["k"], "t", "v").collect()
        if v
    }
    assert actual == {(1, 2): "old", (1, 4): "old", (1, 9): "new"}


def test_explode_range_is_complete_across_chunk_boundaries(spark, monkeypatch):
    monkeypatch.setattr(ranges, "PIECE_LENGTH", 4)
    bounds = [(1, 1), (3, 2), (0, 7), (-2, 10)]
    exploded_df = ranges.explode_range(
        make_df(spark, "a long, b long", bounds), col("a"), col("b"), "n"
    )
    assert_same_rows(
        exploded_df.collect(), [(a, b, n) for a, b in bounds for n in range(a, b + 1)]
    )


def test_invalid_change_does_not_cause_key_conflict(spark):
    changes_df = make_df(
        spark, "k int, v int", [(None, 1), (1, 1), (1, -1), (2, 1), (2, None)]
    )
    validated_df = validate_changes(changes_df, ["k"], {"negative": col("v") < 0})
    assert {(k, v): reason for k, v, reason in validated_df.collect()} == {
        (None, 1): "null_key",
        (1, 1): None,
        (1, -1): "negative",
        (2, 1): "conflict",
        (2, None): "conflict",
    }


def test_updates_write_nulls_and_change_only_specified_columns(spark):
    target_df = make_df(
        spark, "k int, a string, b string", [(1, "old", "old"), (2, "old", "old")]
    )
    changes_df = make_df(
        spark, "k int, a string, b string", [(1, None, "new"), (3, None, "new")]
    )
    expected_existing = [(1, None, "old", "update"), (2, "old", "old", "keep")]
    assert (
        rows_of(update_from(target_df, changes_df, ["k"], ["a"])) == expected_existing
    )
    assert rows_of(upsert(target_df, changes_df, ["k"], ["a"])) == [
        *expected_existing,
        (3, None, "new", "insert"),
    ]


@pytest.mark.parametrize("ids", [[1, 2, 2], [1, None]])
def test_require_primary_key_rejects_duplicates_and_nulls(spark, ids):
    with pytest.raises(ConstraintError):
        require_primary_key(make_df(spark, "id int", [(value,) for value in ids]), "id")
