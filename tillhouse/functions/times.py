"""UTC calendar arithmetic that is independent of the session time zone."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_ZONE = r"(?:Z|[-+]\d\d(?::?\d\d)?)"
_SECOND_PRECISION_PATTERN = rf"^{_DATE}[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_MINUTE_PRECISION_PATTERN = rf"^{_DATE}[T ]\d\d:\d\d"


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset and midnight if it has no time.

    Any other input returns null, including partial formats that a plain cast accepts, such as ``2025`` or
    ``10:30``.
    """
    text_with_zone = (
        F.when(
            text.rlike(rf"{_SECOND_PRECISION_PATTERN}\z"), F.concat(text, F.lit("Z"))
        )
        .when(text.rlike(rf"{_SECOND_PRECISION_PATTERN}{_ZONE}\z"), text)
        .when(
            text.rlike(rf"{_MINUTE_PRECISION_PATTERN}\z"), F.concat(text, F.lit(":00Z"))
        )
        .when(
            text.rlike(rf"{_MINUTE_PRECISION_PATTERN}{_ZONE}\z"),
            F.regexp_replace(text, _MINUTE_PRECISION_PATTERN, "$0:00"),
        )
        .when(text.rlike(rf"^{_DATE}\z"), F.concat(text, F.lit("T00:00:00Z")))
    )
    return text_with_zone.try_cast("timestamp")


def parse_utc_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as a UTC timestamp, returning null for any other format."""
    return F.when(
        text.rlike(rf"^{_DATE} \d\d:\d\d:\d\d\z"),
        F.concat(text, F.lit("Z")).try_cast("timestamp"),
    )


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch).cast("string")


def day_start(day: dt.date) -> Column:
    """Return midnight UTC at the start of ``day`` as a literal, which allows Parquet predicate pushdown."""
    return F.lit(f"{day.isoformat()}T00:00:00Z").cast("timestamp")


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods from the Unix epoch to ``timestamp``."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    """Truncate ``timestamp`` to the start of its UTC minute, hour or other fixed-length period."""
    return F.timestamp_seconds(
        period_number(timestamp, period_seconds) * period_seconds
    )


def period_end(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the exclusive end of the period containing ``timestamp``."""
    return F.timestamp_seconds(
        (period_number(timestamp, period_seconds) + 1) * period_seconds
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def gap_exceeds(
    start: Column | str, end: Column | str, threshold_seconds: int
) -> Column:
    """Return whether ``end`` is strictly more than ``threshold_seconds`` after ``start``."""
    return micros_between(start, end) > threshold_seconds * MICROS_PER_SECOND


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def date_partition_column(timestamp_column: str) -> str:
    """Return the name of the UTC date partition column derived from a timestamp column."""
    return f"{timestamp_column}_date"


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of day, from 0 to 23."""
    return F.pmod(period_number(timestamp, HOUR), F.lit(24)).cast("int")


def date_key(date: Column | str) -> Column:
    """Convert a date to an integer key in yyyymmdd format."""
    return F.year(date).cast("long") * 10_000 + F.month(date) * 100 + F.dayofmonth(date)
