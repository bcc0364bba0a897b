"""Date arithmetic and load timestamps."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    dayofmonth,
    lit,
    month,
    nullif,
    trunc,
    year,
)

PERIOD_FORMAT = "yyyy-MM"

UNKNOWN_BIRTHDAY = date(1900, 1, 1)
"""The placeholder that source systems use for an unknown birthday."""


def current_load_time() -> datetime:
    """Return the current UTC time as a load timestamp. Call once per run so all rows share it."""
    return datetime.now(UTC).replace(tzinfo=None)


def load_timestamp_lit(timestamp: datetime | date) -> Column:
    """Return a load timestamp literal that is independent of the session and Python time zones."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to its month. Group by this and label the groups with ``format_period``."""
    return trunc(date_col, "month")


def format_period(date_col: Column | str) -> Column:
    """Format a date as a report period, such as ``2024-03``."""
    return date_format(date_col, PERIOD_FORMAT)


def calendar_months_between(end: Column | str, start: Column | str) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def age_in_years(as_of_date: Column | str, birthday: Column | str) -> Column:
    """Return the age in full years. A 29 February birthday falls on 1 March in non-leap years."""

    def to_month_day(value: Column | str) -> Column:
        return month(value) * 100 + dayofmonth(value)

    is_before_birthday = to_month_day(as_of_date) < to_month_day(birthday)
    return year(as_of_date) - year(birthday) - is_before_birthday.cast("int")


def nullify_placeholder_birthday(birthday: Column | str) -> Column:
    """Replace the ``UNKNOWN_BIRTHDAY`` placeholder with null."""
    return nullif(birthday, lit(UNKNOWN_BIRTHDAY))
