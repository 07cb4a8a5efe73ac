"""Fixed-size, mergeable sketches for approximate aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate a column's non-null values into a HyperLogLog sketch.

    Values are hashed first, because the sketch would skip the empty string, which is a valid ID.
    """
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), _HLL_LG_CONFIG_K
    )
