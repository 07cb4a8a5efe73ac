"""Deterministic deduplication.

Among rows with the same key (nulls compare equal), the *first* row is determined by sorting on the non-key
columns from left to right, ascending, nulls last.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.ordering import top_n_per_group
from tillhouse.operators.skew import find_hot_keys


def deduplicate_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the first row for each key, ordered by the non-key columns."""
    return top_n_per_group(df, key, _row_order(df, key), 1, "_rank").drop("_rank")


def deduplicate_partitioned_by(
    df: DataFrame, key: Sequence[str], partition_col: str
) -> DataFrame:
    """Deduplicate like :func:`deduplicate_by_key`, but partition only by the key column ``partition_col``.

    Adjacent rows with the same value stay adjacent in the shuffle, so their shared data compresses well.
    Rows with a hot value are first deduplicated on the full key, so their task receives one row per key.
    """
    if hot_hashes := list(find_hot_keys(df, [partition_col])):
        is_hot = F.xxhash64(partition_col).isin(hot_hashes)
        df = df.filter(~is_hot).unionByName(deduplicate_by_key(df.filter(is_hot), key))
    return deduplicate_by_key(df.repartition(partition_col), key)


def mark_duplicates(df: DataFrame, key: Sequence[str], flag_col: str) -> DataFrame:
    """Add ``flag_col``, which is true for every row except a single copy of each key's first row.

    Rows cannot be dropped before the shuffle here, so hot keys are salted instead: their rows are ranked
    within each input partition, and only each partition's first row goes to a common task. All other rows are
    shuffled once. Detecting hot keys requires an extra scan, so ``df`` should be materialised.
    """

    def is_duplicate(*salt_cols: str) -> Column:
        return (
            F.row_number().over(
                Window.partitionBy(*key, *salt_cols).orderBy(*_row_order(df, key))
            )
            > 1
        )

    hashed = df.withColumn("_hash", F.xxhash64(*key))
    hot_hashes = [f"{key_hash}L" for key_hash in find_hot_keys(df, key)]
    if not hot_hashes:
        return df.withColumn(flag_col, is_duplicate())
    is_hot = F.expr(f"_hash IN ({', '.join(hot_hashes)})")
    hot_rows = (
        hashed.filter(is_hot)
        .withColumn("_split", F.spark_partition_id())
        .withColumn("_lost_in", F.when(is_duplicate("_split"), F.col("_split")))
        .withColumn(flag_col, F.col("_lost_in").isNotNull() | is_duplicate("_lost_in"))
        .drop("_split", "_lost_in")
    )
    return (
        hashed.filter(~is_hot)
        .withColumn(flag_col, is_duplicate())
        .unionByName(hot_rows)
        .drop("_hash")
    )


def row_digest(columns: Sequence[str]) -> list[Column]:
    """Return a 128-bit digest for counting duplicates of wide rows. Includes null flags, as hashing skips nulls."""
    hash_args = ", ".join(f"`{name}`, `{name}` IS NULL" for name in columns)
    return [
        F.expr(f"xxhash64({seed}, {hash_args})").alias(f"_digest_{seed}")
        for seed in range(2)
    ]


def _row_order(df: DataFrame, key: Sequence[str]) -> list[Column]:
    return [F.asc_nulls_last(name) for name in df.columns if name not in key]
