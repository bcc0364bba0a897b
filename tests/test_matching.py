"""Tests for edit-distance matching against a brute-force reference implementation."""

import random
from datetime import date
from itertools import product

import pyarrow.parquet as pq
import pytest

from orderloom.customers.matching import match_external_customers
from orderloom.operators.similarity import edit_distance_join
from tests.comparison import assert_same_rows, get_physical_plan
from tests.marketplace import make_df

ALPHABET = "abя\U0001f381"


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[j - 1] + 1,
                    prev_row[j - 1] + (left_char != right_char),
                )
            )
    return row[-1]


def check_edit_distance_join(spark, left, right, max_edits) -> str:
    input_dfs = (
        make_df(spark, "block int, name string", rows) for rows in (left, right)
    )
    result_df = edit_distance_join(*input_dfs, ["block"], "name", max_edits)
    expected = [
        (left_block, left_name, right_name, distance)
        for (left_block, left_name), (right_block, right_name) in product(
            set(left), set(right)
        )
        if left_block == right_block
        and (distance := edit_distance(left_name, right_name)) <= max_edits
    ]
    assert_same_rows(result_df.collect(), expected)
    return get_physical_plan(result_df)


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_edit_distance_join_matches_brute_force_on_short_strings(spark, max_edits):
    rng = random.Random(max_edits)

    def generate_rows():
        words = ("".join(rng.choices(ALPHABET, k=i % 9)) for i in range(200))
        return [(rng.randrange(2), word) for word in words]

    check_edit_distance_join(spark, generate_rows(), generate_rows(), max_edits)


def test_edit_distance_join_uses_deletion_variants_for_common_prefix(spark):
    rng = random.Random(0)

    def generate_rows():
        lengths = rng.choices([4, 5], weights=[1, 3], k=400)
        suffixes = ("".join(rng.choices(ALPHABET, k=length)) for length in lengths)
        return [(0, f"ann {suffix}") for suffix in suffixes]

    assert "overlay" in check_edit_distance_join(
        spark, generate_rows(), [*generate_rows(), (0, "nn abab")], 2
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_external_customer_matches_agree_with_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)

    def read_customers(table):
        columns = ["customer_id", "customer_name", "customer_birthday"]
        rows = (
            pq.read_table(f"{data_dir}/{table}.parquet", columns=columns)
            .drop_null()
            .to_pylist()
        )
        return [
            tuple(row.values())
            for row in rows
            if row["customer_birthday"] != date(1900, 1, 1)
        ]

    distances = {}
    for external, internal in product(
        read_customers("ext_customers"), read_customers("d_customer")
    ):
        if external[2] == internal[2]:
            distance = edit_distance(
                external[1].strip(" ").lower(), internal[1].strip(" ").lower()
            )
            if distance < distances.get((external[0], internal[0]), 3):
                distances[external[0], internal[0]] = distance
    pairs_by_distance_desc = sorted(
        distances, key=lambda pair: (distances[pair], pair), reverse=True
    )
    best_matches = dict(pairs_by_distance_desc)

    expected = [
        (*pair, distance, best_matches[pair[0]] == pair[1])
        for pair, distance in distances.items()
    ]
    assert len(expected) > len(best_matches)
    assert_same_rows(match_external_customers(spark, data_dir).collect(), expected)
