"""Expressions derived from an order's status and date columns."""

from pyspark.sql import Column
from pyspark.sql.functions import array_position, col, datediff, get, lit, zeroifnull

from orderloom.functions.dates import month_start
from orderloom.functions.text import normalize_text

# Order statuses, in lifecycle order.
CREATED = "created"
IN_PROGRESS = "in progress"
DELIVERY = "delivery"
DONE = "done"
STATUSES = (CREATED, IN_PROGRESS, DELIVERY, DONE)


def has_status(status: str) -> Column:
    """Return true where ``order_status`` is exactly ``status``, and null where it is null."""
    return col("order_status") == status


def order_month() -> Column:
    """Return the first day of the order's creation month, aliased as ``month``."""
    return month_start("order_created_date").alias("month")


def completion_days() -> Column:
    """Return the days from creation to completion, regardless of status. May be negative."""
    return datediff("order_completion_date", "order_created_date")


def status_to_rank(status: Column | str) -> Column:
    """Return the 1-based position of the normalized status in ``STATUSES``, or 0 if unknown."""
    return zeroifnull(array_position(lit(list(STATUSES)), normalize_text(status))).cast(
        "int"
    )


def rank_to_status(rank: Column) -> Column:
    """Return the status for a 1-based rank, or null for rank 0."""
    return get(lit(list(STATUSES)), rank - 1)
