"""Edge-case tests for column expressions."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from orderloom.functions.dates import (
    age_in_years,
    calendar_months_between,
    format_period,
    load_timestamp_lit,
)
from orderloom.functions.logic import all_matching_labels, first_matching_label
from orderloom.functions.money import payout, platform_fee
from orderloom.functions.orders import status_to_rank, rank_to_status
from orderloom.functions.text import email_key


@pytest.fixture
def value_of(spark):
    return lambda column: spark.range(1, numPartitions=1).select(column).first()[0]


@pytest.mark.parametrize(
    ("day", "age"),
    [("2023-02-28", 18), ("2023-03-01", 19), ("2024-02-28", 19), ("2024-02-29", 20)],
)
def test_age_in_years_handles_leap_day_birthday(value_of, day, age):
    assert (
        value_of(age_in_years(lit(date.fromisoformat(day)), lit(date(2004, 2, 29))))
        == age
    )


def test_calendar_months_between_ignores_day_of_month(value_of):
    assert (
        value_of(
            calendar_months_between(lit(date(2024, 1, 1)), lit(date(2023, 12, 31)))
        )
        == 1
    )


def test_timestamps_and_periods_ignore_session_time_zone(value_of, settings):
    settings({"spark.sql.session.timeZone": "America/Los_Angeles"})
    dst_gap_timestamp = datetime(2024, 3, 10, 2, 30, 0, 1)
    assert value_of(load_timestamp_lit(dst_gap_timestamp)) == dst_gap_timestamp
    assert value_of(format_period(lit(date(2024, 3, 1)))) == "2024-03"


def test_fee_and_payout_sum_exactly_to_amount(value_of):
    amount = lit(Decimal("12345678901234567890123.45"))
    assert value_of(platform_fee(amount)) == Decimal("1234567890123456789012.345")
    assert value_of(platform_fee(amount) + payout(amount) == amount)


@pytest.mark.parametrize(
    ("spelled", "status"),
    [(" Done ", "done"), ("created", "created"), ("lost", None), (None, None)],
)
def test_status_normalization(value_of, spelled, status):
    assert (
        value_of(rank_to_status(status_to_rank(lit(spelled).cast("string")))) == status
    )


@pytest.mark.parametrize(
    ("email", "key"),
    [(" A@B.test ", "a@b.test"), ("\ta@b.test", "\ta@b.test"), ("n/a", None)],
)
def test_email_keys(value_of, email, key):
    assert value_of(email_key(lit(email))) == key


def test_null_conditions_are_treated_as_false(value_of):
    conditions = {"a": lit(None).cast("boolean"), "b": lit(True), "c": lit(True)}
    assert value_of(all_matching_labels(conditions)) == "b,c"
    assert value_of(first_matching_label(conditions)) == "b"
    assert value_of(all_matching_labels({"a": lit(False)})) is None
