"""Batch simulation of late-data detection for a stream with a one-minute trigger interval."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    period_end,
    utc_date,
)
from tillhouse.operators.ordering import with_preceding_max

ALLOWED_LATENESS_MINUTES = 10


def trigger_time() -> Column:
    """Return the time of the trigger that processes a message: the end of its arrival minute."""
    return period_end("arrived_at", MINUTE).alias("trigger_time")


def with_max_event_time(df: DataFrame, event_time_col: str) -> DataFrame:
    """Add ``clock``, the maximum event time over all rows with an earlier ``trigger_time``. Scans ``df`` twice."""
    triggers = df.groupBy("trigger_time").agg(F.max(event_time_col).alias("_newest"))
    max_event_times = with_preceding_max(
        triggers, utc_date("trigger_time"), "trigger_time", "_newest", "clock"
    )
    return df.join(max_event_times.drop("_newest"), "trigger_time")


def is_late(
    window_end: Column | str, allowed_minutes: Column | int = ALLOWED_LATENESS_MINUTES
) -> Column:
    """Return whether a window ended at least ``allowed_minutes`` before the maximum event time (``clock``)."""
    threshold_micros = F.lit(allowed_minutes).cast("long") * (
        MINUTE * MICROS_PER_SECOND
    )
    return F.coalesce(
        micros_between(window_end, "clock") >= threshold_micros, F.lit(False)
    )
