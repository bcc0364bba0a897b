"""Monetary expressions. Amounts stay decimal throughout, so totals do not depend on row order."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, zeroifnull
from pyspark.sql.types import DecimalType

AMOUNT = DecimalType(25, 2)
FEE = DecimalType(27, 3)

PLATFORM_FEE_RATE = Decimal("0.1")
"""The platform's commission rate on every sale."""


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning null if there are none."""
    return F.sum(amount).cast(AMOUNT)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return zeroifnull(F.sum(amount)).cast(AMOUNT)


def platform_fee(amount: Column) -> Column:
    """Return the platform fee on ``amount``."""
    return (amount * lit(PLATFORM_FEE_RATE)).cast(FEE)


def payout(amount: Column) -> Column:
    """Return the craftsman's payout: ``amount`` net of the platform fee."""
    return (amount * lit(1 - PLATFORM_FEE_RATE)).cast(FEE)
