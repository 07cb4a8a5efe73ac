"""Skew detection: find hot keys that have too many rows for a single task."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Minimum row count for a key to be worth salting.
HOT_KEY_ROWS = 1000

# A frequent-items sketch with this many entries per task finds every key that has a task's share of the rows.
_TRACKED_KEYS_PER_TASK = 6
_MIN_TRACKED, _MAX_TRACKED = 6000, 1_000_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, which is configured to match the cluster size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(df: DataFrame, key: Sequence[str]) -> dict[int, int]:
    """Map the ``xxhash64`` of each key with over half a task's share of the rows to its number of salt buckets.

    This requires a scan of the key columns. There are at most two hot keys per shuffle partition.
    """
    tasks = get_shuffle_partitions(df.sparkSession)
    capacity = min(max(_TRACKED_KEYS_PER_TASK * 2 * tasks, _MIN_TRACKED), _MAX_TRACKED)
    hashed = df.select(F.xxhash64(*key).alias("hash"))
    top_k, total = hashed.selectExpr(
        f"approx_top_k(hash, {min(2 * tasks, capacity)}, {capacity})", "count(*)"
    ).first()
    buckets = {
        key_hash: math.ceil(2 * tasks * count / total)
        for key_hash, count in top_k
        if count >= HOT_KEY_ROWS
    }
    return {
        key_hash: n_buckets for key_hash, n_buckets in buckets.items() if n_buckets > 1
    }
