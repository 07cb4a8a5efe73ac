"""Order-dependent operators that avoid sorting an entire group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.sources.scratch import Scratch

_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Regardless of group size, its task receives at most ``n`` rows from each input partition. Spark applies
    small limits before the shuffle. For larger limits, rows are first ranked within their input partition.
    """

    def keep_top_n(candidates: DataFrame, *salt_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols, *salt_cols).orderBy(*order_by)
        )
        return candidates.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)

    if n > int(df.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_CONF)):
        df = keep_top_n(df.withColumn("_split", F.spark_partition_id()), "_split").drop(
            "_split"
        )
    return keep_top_n(df)


def assign_range_slices(
    df: DataFrame, order_by: Sequence[Column | str], scratch: Scratch
) -> DataFrame:
    """Range-partition the rows by ``order_by`` into roughly equal slices, numbered in the ``slice`` column.

    Range boundaries are sampled, so the result is staged to keep them consistent across downstream reads.
    """
    return scratch.stage(
        df.repartitionByRange(*order_by).withColumn("slice", F.spark_partition_id())
    )


def with_running_sums(
    df: DataFrame,
    block: Column,
    order_by: Sequence[Column | str],
    sums: Mapping[str, str],
) -> DataFrame:
    """Add global running sums; ``sums`` maps each output column to its non-null source column.

    ``block`` must be non-decreasing in ``order_by``, e.g. a timestamp's date or a :func:`assign_range_slices` slice.
    Blocks are summed in parallel, and only one total per block passes through a single task.
    """
    with_block = df.withColumn("_block", block)
    preceding_blocks = Window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = with_block.groupBy("_block").agg(
        *[
            F.sum(F.sum(source)).over(preceding_blocks).alias(name)
            for name, source in sums.items()
        ]
    )
    window = (
        Window.partitionBy("_block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.coalesce(name, F.lit(0)) + F.sum(source).over(window)
        for name, source in sums.items()
    }
    return with_block.join(offsets, "_block").withColumns(totals).drop("_block")


def with_sequential_index(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Add a contiguous, zero-based index whose order depends only on ``key``, which must be unique."""
    indexed = with_running_sums(
        df.withColumn("_one", F.lit(1)),
        F.xxhash64(key) % 4096,
        [key],
        {output_col: "_one"},
    )
    return indexed.select(*df.columns, (F.col(output_col) - 1).alias(output_col))


def with_preceding_max(
    df: DataFrame, block: Column, order_by: str, source_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the maximum ``source_col`` of preceding rows; ``block`` as in :func:`with_running_sums`."""
    with_block = df.withColumn("_block", block)
    preceding_blocks = Window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix_maxima = with_block.groupBy("_block").agg(
        F.max(F.max(source_col)).over(preceding_blocks).alias(output_col)
    )
    preceding_rows = (
        Window.partitionBy("_block")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_max = F.greatest(output_col, F.max(source_col).over(preceding_rows))
    return (
        with_block.join(prefix_maxima, "_block")
        .withColumn(output_col, preceding_max)
        .drop("_block")
    )


def with_previous_row(
    df: DataFrame, key: str, order_by: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Add the struct ``previous``: the preceding row with the same non-null key, or null for a key's first row.

    ``order_by`` must be unique within a key. A hot key spans several slices, and the last row
    of each slice becomes ``previous`` for the first row of the next.
    """
    row = F.struct(
        *order_by,
        *[name for name in df.columns if name != key and name not in order_by]
    )
    sliced = assign_range_slices(df, [key, *order_by], scratch)
    boundary_rows = (
        sliced.groupBy(key, "slice")
        .agg(
            F.lag(F.max(row))
            .over(Window.partitionBy(key).orderBy("slice"))
            .alias("previous")
        )
        .filter(F.col("previous").isNotNull())
    )
    lagged = sliced.withColumn(
        "_near", F.lag(row).over(Window.partitionBy(key, "slice").orderBy(*order_by))
    )
    joined = lagged.join(boundary_rows, [key, "slice"], "left")
    return joined.select(*df.columns, F.coalesce("_near", "previous").alias("previous"))
