"""Aggregation over multiple grouping sets, with an exact distinct count for each."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rollup(
    df: DataFrame,
    attributes: Sequence[str],
    grouping_sets: Sequence[Sequence[str]],
    distinct_count: tuple[str, str],
    sums: Mapping[str, str],
) -> DataFrame:
    """Aggregate ``df`` by each grouping set, a subset of ``attributes``.

    ``distinct_count`` names the output column and the non-null source column of the distinct count;
    ``sums`` maps output columns to the columns they sum. ``rolled_up`` is the SQL grouping ID.

    A plain ``CUBE`` with ``COUNT(DISTINCT)`` shuffles every row once per grouping set. Here the counted column
    is shuffled once, each value with the set of cube cells it occurs in, which is bounded by the dimensions'
    cardinality. Values with the same cells are counted together before the grouping sets are expanded.
    """
    count_col, distinct_col = distinct_count

    def roll_up_cell(cell: Column, grouping_set: Sequence[str]) -> Column:
        grouping_id = sum(
            1 << bit
            for bit, name in enumerate(reversed(attributes))
            if name not in grouping_set
        )
        values = [
            F.when(F.lit(name in grouping_set), cell[name]).alias(name)
            for name in attributes
        ]
        return F.struct(F.lit(grouping_id).alias("rolled_up"), *values)

    def get_distinct_groups(grouping_set: Sequence[str]) -> Column:
        return F.array_distinct(
            F.transform("cells", lambda cell: roll_up_cell(cell, grouping_set))
        )

    cell = F.struct(*attributes)
    counts = (
        df.groupBy(distinct_col)
        .agg(F.sort_array(F.collect_set(cell)).alias("cells"))
        .groupBy("cells")
        .agg(F.count("*").alias(count_col))
    )
    totals = (
        df.groupBy(*attributes)
        .agg(*[F.sum(source).alias(name) for name, source in sums.items()])
        .select(F.array(cell).alias("cells"), *sums)
    )
    measures = [count_col, *sums]
    return (
        counts.unionByName(totals, allowMissingColumns=True)
        .select(F.inline(F.concat(*map(get_distinct_groups, grouping_sets))), *measures)
        .groupBy("rolled_up", *attributes)
        .agg(*[F.sum(name).alias(name) for name in measures])
    )
