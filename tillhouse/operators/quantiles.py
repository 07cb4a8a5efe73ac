"""Exact quantiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_RADIX_BITS = 21


def exact_percentiles(
    df: DataFrame, group_col: str, value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Compute nearest-rank percentiles of the non-null BIGINT ``value_col`` per group, including the null group.

    Returns ``group_col``, ``percent`` and the ``value_col`` at rank ceiling(percent / 100 * n). Instead of sorting,
    this uses radix selection, 21 bits at a time, on histograms that are pre-aggregated before the shuffle. A task
    sees at most 2**22 counters per group, regardless of group size. ``df`` is read three times, so stage it.
    """

    def build_histogram(shift: int) -> DataFrame:
        # Wrap the group in a struct to make the join null-safe.
        keys = F.struct(group_col).alias("_group"), F.shiftright(
            value_col, shift
        ).alias("prefix")
        return df.groupBy(*keys).agg(F.count("*").alias("rows"))

    def select_bucket(candidates: DataFrame) -> DataFrame:
        window = Window.partitionBy("_group", "percent").orderBy("prefix")
        rows_before = F.sum("rows").over(window) - F.col("rows")
        return (
            candidates.withColumn("position", F.col("position") - rows_before)
            .filter(F.col("position").between(1, F.col("rows")))
            .select("_group", "percent", "position", F.col("prefix").alias("parent"))
        )

    histogram = build_histogram(2 * _RADIX_BITS).withColumn(
        "size", F.sum("rows").over(Window.partitionBy("_group"))
    )
    per_percentile = histogram.withColumn(
        "percent", F.explode(F.lit(list(percentiles)))
    )
    selected = select_bucket(
        per_percentile.withColumn("position", F.expr("(size * percent + 99) div 100"))
    )
    for shift in (_RADIX_BITS, 0):
        child_buckets = build_histogram(shift).withColumn(
            "parent", F.shiftright("prefix", _RADIX_BITS)
        )
        selected = select_bucket(child_buckets.join(selected, ["_group", "parent"]))
    return selected.select("_group.*", "percent", F.col("parent").alias(value_col))
