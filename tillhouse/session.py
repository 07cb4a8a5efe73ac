"""Spark session setup for the CLI.

These settings only tune performance; jobs return the same results in any session, regardless of time zone.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

TIMESTAMP_TYPE_CONF = "spark.sql.parquet.outputTimestampType"

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if a downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join when partitions are this small at runtime, to avoid sorting long string keys.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Keep a sketch per store and month in memory instead of falling back to sort-based aggregation at 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # Keep streaming state on executor disks instead of the heap, and checkpoint only the changelog.
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Unlike INT96, this type has column statistics, so timestamp filters can skip whole row groups.
    TIMESTAMP_TYPE_CONF: "TIMESTAMP_MICROS",
}

# These can be set only before the session starts.
_STARTUP_SETTINGS = {
    # Let streaming queries, which run in their own sessions, reuse generated code instead of recompiling it.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    name: str = "tillhouse", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, applying ``SETTINGS`` unless overridden by ``settings`` or the cluster config."""
    spark = (
        SparkSession.builder.appName(name)
        .config(map={**_STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    configured_keys = {*dict(spark.sparkContext.getConf().getAll()), *(settings or {})}
    for key in SETTINGS.keys() - configured_keys:
        spark.conf.set(key, SETTINGS[key])
    return spark


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Apply a setting for the duration of a ``with`` block, unless it is already set in the session."""
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


def local_settings(cores: int) -> dict[str, str]:
    """Return local mode settings, with one shuffle partition and one in-memory state store per core."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.HDFSBackedStateStoreProvider",
        # On a local disk, the default manager spawns several processes for every checkpoint file.
        "spark.sql.streaming.checkpointFileManagerClass": (
            f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
