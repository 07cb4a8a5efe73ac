"""Joins that avoid shuffling the large side when the other side is known to be small."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.times import DAY, HOUR, date_partition_column, period_number
from tillhouse.operators.skew import find_hot_keys, get_shuffle_partitions
from tillhouse.sources.scratch import Scratch

# Maximum on-disk size for broadcasting a dimension.
MAX_BROADCAST_BYTES = 16 << 20

# The Bloom filter uses one byte per key, so the key count bounds the broadcast size regardless of key length.
MAX_FILTERED_KEYS = 8_000_000

# Each key sets four bits in one 64-bit word, giving a false positive rate of about 3%.
_KEYS_PER_WORD = 8
_BITS_PER_KEY = 4

_MAX_TIME_RANGES = 64


def join_dimension(
    rows: DataFrame, dimension: DataFrame, *key: str, where: Column | None = None
) -> DataFrame:
    """Left join a dimension, adding its non-key columns, which are null for null or unmatched join keys.

    ``where`` is an additional join condition. A dimension of up to ``MAX_BROADCAST_BYTES`` is broadcast.
    For a larger one, hot keys are salted by row hash in proportion to their row count, and only their
    dimension rows are replicated. Rows with a null key are spread across all tasks and need no replication.
    """
    if not _is_broadcastable(dimension) and not dimension.inputFiles():
        # A database table has no size statistics until it is staged to files.
        dimension = Scratch(dimension.sparkSession).stage(dimension)
    aliases = {name: f"_their_{name}" for name in key}
    join_on = [F.col(name) == F.col(alias) for name, alias in aliases.items()]
    if _is_broadcastable(dimension):
        dimension, salt_cols = F.broadcast(dimension), []
    else:
        salt_cols = [f"_salt_of_{name}" for name in (key[0], aliases[key[0]])]
        dimension = dimension.withColumns(
            {name: F.col(name).try_cast(rows.schema[name].dataType) for name in key}
        )
        replicas = _salt_bucket_count(rows, key)
        has_null_key = F.array_contains(F.array([F.isnull(name) for name in key]), True)
        buckets = F.when(
            has_null_key, get_shuffle_partitions(rows.sparkSession)
        ).otherwise(replicas)
        rows = rows.withColumn(
            salt_cols[0],
            F.when(buckets > 1, F.pmod(_row_hash(rows), buckets).cast("int")).otherwise(
                0
            ),
        )
        dimension = dimension.withColumn(
            salt_cols[1], F.explode(F.sequence(F.lit(0), replicas - 1))
        )
        join_on.append(F.col(salt_cols[0]) == F.col(salt_cols[1]))
    joined = rows.join(
        dimension.withColumnsRenamed(aliases),
        join_on if where is None else [*join_on, where],
        "left",
    )
    return joined.drop(*aliases.values(), *salt_cols)


def prefilter_by_keys(
    target: DataFrame, lookup: DataFrame, key: Sequence[str], max_lookup_rows: int
) -> DataFrame:
    """Return a superset of the ``target`` rows whose key is in ``lookup``; follow it with an exact join."""
    return split_by_keys(target, lookup, key, max_lookup_rows)[0]


def build_key_prefilter(
    batch: DataFrame, key: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that applies :func:`prefilter_by_keys` for the non-null keys of a batch.

    It also range-filters the first key column. When IDs increase over time, Parquet then skips all older row groups.
    """
    count, min_key, max_key = batch.agg(
        F.count("*"), F.min(key[0]), F.max(key[0])
    ).first()
    return lambda target: prefilter_by_keys(
        target.filter(F.col(key[0]).between(min_key, max_key)), batch, key, count
    )


def split_by_keys(
    target: DataFrame, lookup: DataFrame, key: Sequence[str], max_lookup_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``target`` into rows whose key may be in ``lookup`` and rows whose key definitely is not.

    ``max_lookup_rows`` is an upper bound on the size of ``lookup``. Up to ``MAX_FILTERED_KEYS``, a Bloom filter
    of the lookup keys splits the table during the scan. Above that, the first result is the whole table.
    """
    if max_lookup_rows > MAX_FILTERED_KEYS:
        return target, target.limit(0)
    key_hash = F.xxhash64(
        *[F.col(name).cast(target.schema[name].dataType) for name in key]
    )
    word = F.pmod("_hash", F.lit(max_lookup_rows // _KEYS_PER_WORD + 1))
    bit_positions = [
        f"CAST(shiftright(_hash, {58 - 6 * i}) & 63 AS INT)"
        for i in range(_BITS_PER_KEY)
    ]
    mask = F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    bloom = (
        lookup.select(key_hash.alias("_hash"))
        .groupBy(word.alias("_word"))
        .agg(F.bit_or(mask).alias("_bits"))
    )
    is_hit = (word == F.col("_word")) & (mask.bitwiseAND(F.col("_bits")) == mask)
    target, bloom = target.withColumn("_hash", key_hash), F.broadcast(bloom)
    return target.join(bloom, is_hit, "left_semi").drop("_hash"), target.join(
        bloom, is_hit, "left_anti"
    ).drop("_hash")


def find_missing_rows(
    incoming: DataFrame, target: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return incoming rows whose key is not in ``target``. Only the target's keys are read; they must be unique.

    This uses an outer join because Spark pushes an anti join below a ``distinct``, where it would shuffle
    every line of a shared customer card instead of one row per card.
    """
    joined = incoming.join(
        target.select(*key, F.lit(True).alias("_stored")), list(key), "left"
    )
    return joined.filter(F.col("_stored").isNull()).select(*incoming.columns)


def build_time_range_filter(
    batch: DataFrame,
    time: str,
    margin_seconds: int = 0,
    span: Sequence[str] = (),
    dated: bool = False,
) -> Column:
    """Build a predicate matching at least the stored rows whose ``time`` is within the margin of a batch timestamp.

    For stored rows that cover an interval, ``span`` names the start and end columns to use instead. With
    ``dated``, the predicate also prunes date partitions.

    The predicate uses simple ranges that can be pushed down to Parquet statistics. It excludes the largest gaps
    between the batch's hours, so a reset till clock does not trigger a scan of all history. The distinct hours
    are sorted in a single task, which is safe because the calendar bounds their number.
    """
    start, end = span or (time, time)
    hours = batch.select(period_number(time, HOUR).alias("hour")).dropna().distinct()
    window = Window.orderBy("hour")
    max_hour = F.max("hour").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    gaps = hours.withColumns(
        {"gap": F.col("hour") - F.lag("hour").over(window), "final": max_hour}
    )
    sorted_gaps = gaps.filter("gap IS NULL OR gap > 1").orderBy(
        F.desc_nulls_first("gap"), "hour"
    )
    boundaries = sorted(sorted_gaps.take(_MAX_TIME_RANGES))
    starts = [row.hour for row in boundaries]
    ends = [row.hour - row.gap for row in boundaries[1:]] + [
        row.final for row in boundaries[:1]
    ]
    ranges = [
        (first * HOUR - margin_seconds, (last + 1) * HOUR + margin_seconds)
        for first, last in zip(starts, ends)
    ]
    time_sql = [
        f"{end} >= timestamp_seconds({low}) AND {start} < timestamp_seconds({high})"
        for low, high in ranges
    ]
    date_sql = [
        f"{date_partition_column(end)} >= date_from_unix_date({low // DAY})"
        f" AND {date_partition_column(start)} <= date_from_unix_date({(high - 1) // DAY})"
        for low, high in ranges
    ]
    return _any_of(time_sql) & _any_of(date_sql) if dated else _any_of(time_sql)


def _any_of(conditions: Sequence[str]) -> Column:
    return F.expr(" OR ".join(dict.fromkeys(conditions)) or "false")


def _salt_bucket_count(rows: DataFrame, key: Sequence[str]) -> Column:
    """Return the number of salt buckets for each row's key.

    A stream's hot keys are not known in advance, and Spark does not split skewed tasks in stateful queries. Streams
    use the square root of the shuffle partition count for every key, balancing skew against dimension replication.
    """
    if rows.isStreaming:
        return F.lit(math.isqrt(get_shuffle_partitions(rows.sparkSession)) + 1)
    hot_keys = find_hot_keys(rows, key)
    key_hash = F.xxhash64(*key)
    if not hot_keys:
        return F.lit(1)
    bucket_counts = F.expr(
        f"map({', '.join(f'{hot_hash}L, {buckets}' for hot_hash, buckets in hot_keys.items())})"
    )
    return F.when(key_hash.isin(*hot_keys), bucket_counts[key_hash]).otherwise(1)


def _row_hash(rows: DataFrame) -> Column:
    """Hash all columns except those containing maps, which Spark cannot hash."""
    return F.xxhash64(
        *[
            rows[i]
            for i, field in enumerate(rows.schema)
            if "map<" not in field.dataType.simpleString()
        ]
    )


def _is_broadcastable(table: DataFrame) -> bool:
    """Return whether the file-based size estimate, as shown by ``explain("cost")``, is within the broadcast limit."""
    return (
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= MAX_BROADCAST_BYTES
    )
