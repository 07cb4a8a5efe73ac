"""Redis mirror of the live metrics table, polled by dashboards. Requires the ``redis`` package on executors."""

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.errors import PythonException
from pyspark.sql import DataFrame

from tillhouse.schemas import FLAG, LIVE_METRIC_SCHEMA, extend_schema
from tillhouse.sources.scratch import Scratch

_ENTRIES_PER_CALL = 1000

# Opens a client that has redis-py's ``pipeline`` and ``hgetall`` methods and decodes responses to strings.
ConnectionFactory = Callable[[], AbstractContextManager]


def redis_connection_factory(url: str) -> ConnectionFactory:
    """Return a connection factory for the Redis server at ``url``."""

    def connect():
        import redis

        return redis.Redis.from_url(url, decode_responses=True)

    return connect


def fetch_entries(
    keys: DataFrame, connect: ConnectionFactory, scratch: Scratch
) -> DataFrame:
    """Fetch a snapshot of the hash for each ``metric_key``: its fields (null if missing) and an ``exists`` flag.

    Executors run read-only, pipelined lookups by key. Raises ``ConnectionError`` if the lookups fail.
    """
    fields = LIVE_METRIC_SCHEMA.names[1:]
    chunk_size = _ENTRIES_PER_CALL

    def fetch(batches):
        import pyarrow as pa

        with connect() as client:
            for chunk in (
                batch[i : i + chunk_size]
                for batch in batches
                for i in range(0, len(batch), chunk_size)
            ):
                pipeline = client.pipeline(transaction=False)
                for key in chunk["metric_key"].to_pylist():
                    pipeline.hgetall(key)
                entries = pipeline.execute()
                for name in fields:
                    chunk = chunk.append_column(
                        name,
                        pa.array([entry.get(name) for entry in entries], pa.string()),
                    )
                yield chunk.append_column("exists", pa.array(map(bool, entries)))

    try:
        return scratch.stage(
            keys.select("metric_key").mapInArrow(
                fetch, extend_schema(LIVE_METRIC_SCHEMA, exists=FLAG)
            )
        )
    except PythonException as error:
        raise ConnectionError(
            f"the key-value store cannot be read: {str(error).strip().splitlines()[-1]}"
        ) from error


def mirror_to_redis(entries: DataFrame, url: str) -> None:
    """Write each row to the Redis hash at ``metric_key``, with one field for each of its other non-null columns.

    Writes are idempotent, so a task or a batch can safely be retried.
    """

    def write_partition(rows) -> None:
        # Nested with a local import so it is pickled by value and runs on executors without tillhouse installed.
        import redis

        with redis.Redis.from_url(url) as client:
            pipeline = client.pipeline(transaction=False)
            for row_count, row in enumerate(rows, start=1):
                fields = {
                    name: value
                    for name, value in row.asDict().items()
                    if value is not None
                }
                key = fields.pop("metric_key")
                if fields:
                    pipeline.hset(key, mapping=fields)
                if row_count % _ENTRIES_PER_CALL == 0:
                    pipeline.execute()
            pipeline.execute()

    entries.foreachPartition(write_partition)
