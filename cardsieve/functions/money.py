"""Exact monetary arithmetic. Amounts are processed as integer cents and converted to decimals on output.

Cent values and their medians are far below 2**53, so a double represents them and their small
multiples exactly.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardsieve.schemas import MONEY, MONEY_MEDIAN, MONEY_TOTAL


def to_cents(amount: Column) -> Column:
    """Convert an amount with cent precision to integer cents."""
    return F.rint(amount.cast("double") * 100).cast("long")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a decimal amount."""
    return (cents * Decimal("0.01")).cast(MONEY)


def median_from_cents(cents: Column) -> Column:
    """Convert a median in cents to a decimal amount, preserving half-cent precision."""
    return ((cents * 10).cast("long") * Decimal("0.001")).cast(MONEY_MEDIAN)


def sum_amounts(amount: Column | str) -> Column:
    """Sum the non-null amounts over rows, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL)
