"""Column expressions for row-level validation."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.schemas import MAX_TEXT_LENGTHS


def any_of(conditions: Iterable[Column]) -> Column:
    """Return whether any condition is true, treating null as false."""
    return F.coalesce(reduce(or_, conditions), F.lit(False))


def any_null(*columns: str) -> Column:
    """Return whether any of the columns is null."""
    return any_of(F.col(name).isNull() for name in columns)


def any_too_long(*columns: str) -> Column:
    """Return whether any of the columns exceeds its maximum length in the warehouse."""
    return any_of(F.length(name) > MAX_TEXT_LENGTHS[name] for name in columns)


def is_non_empty(column: str) -> Column:
    """Return whether a column is neither null nor empty. Whitespace counts as non-empty."""
    return F.col(column).isNotNull() & (F.col(column) != "")


def first_failed_check(checks: Mapping[str, Column]) -> Column:
    """Return the name of the first check whose failure condition is true, or null if there is none."""
    return F.coalesce(*[F.when(failed, name) for name, failed in checks.items()])
