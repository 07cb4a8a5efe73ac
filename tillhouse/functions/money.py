"""Exact decimal sums and derived ratios for monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.schemas import PRICE, TOTAL


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning null if there are none."""
    return F.sum(amount).cast(TOTAL)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the amounts in a group, treating nulls as 0."""
    return zero_if_null(F.sum(amount))


def zero_if_null(amount: Column | str) -> Column:
    """Return the amount, or 0 if it is null."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL)


def to_cents(amount: Column) -> Column:
    """Convert a decimal amount to integer cents."""
    return (amount * 100).cast("long")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a decimal amount."""
    return (cents.cast(TOTAL) / 100).cast(TOTAL)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def overflows_price(amount: Column) -> Column:
    """Return whether an amount would overflow the warehouse's money columns."""
    return F.abs(amount) >= 10 ** (PRICE.precision - PRICE.scale)
