"""Shared infrastructure for streaming jobs: output folder, stable checkpoint locations, triggers and shutdown.

Every job takes two options:

``output``
    The folder for its tables and checkpoints. A job restarted on the same folder resumes where it
    stopped, without losing or duplicating rows. Defaults to a new folder under the shared one.
``interval``
    The trigger interval for a live job, which runs until it is stopped. Usually ``LIVE_INTERVAL``, which is
    60 seconds. If omitted, the job processes all available input and returns.
"""

import logging
import time
from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.sources.batches import UpsertTable
from tillhouse.sources.scratch import Scratch, resolve_output_folder
from tillhouse.sources.tables import Tables, read_table, stream_parquet

LIVE_INTERVAL = "60 seconds"

_POLL_SECONDS = 0.02
_LIVE_POLL_SECONDS = 1

BatchHandler = Callable[[DataFrame, int], None]

log = logging.getLogger(__name__)


class StreamJob:
    """Context manager for a job's streaming queries. On exit, it waits for them and stops any still running."""

    def __init__(
        self, spark: SparkSession, name: str, output: str | None, interval: str | None
    ):
        self.spark = spark
        self.output = resolve_output_folder(spark, name, output)
        self.interval = interval
        self._queries: list[StreamingQuery] = []
        self._last_logged: dict[str, int] = {}
        self._frozen = ExitStack()

    def __enter__(self) -> "StreamJob":
        return self

    def __exit__(self, exc_type, *_) -> None:
        try:
            if exc_type is None:
                self.wait()
        finally:
            while self._queries:
                self._queries.pop().stop()
            self._frozen.close()

    def path(self, table: str) -> str:
        """Return the path of a table in the job's output folder."""
        return f"{self.output}/{table}"

    def freeze(self, tables: Tables, name: str) -> DataFrame:
        """Snapshot a dimension until the ``with`` block exits. Unlike a cache, it cannot change on executor loss."""
        return self._frozen.enter_context(Scratch(self.spark)).stage(
            read_table(self.spark, tables, name)
        )

    def append_files(
        self,
        df: DataFrame,
        table: str,
        partition_by: Sequence[str] = (),
        interval: str | None = None,
    ) -> None:
        """Start appending a stream to a Parquet folder."""
        writer = df.writeStream.format("parquet").option("path", self.path(table))
        self._start(
            writer.partitionBy(*partition_by) if partition_by else writer,
            table,
            interval,
        )

    def read_files(self, table: str, schema: StructType) -> DataFrame:
        """Read the committed rows of a table written by :meth:`append_files`."""
        return self.spark.read.schema(schema).parquet(self.path(table))

    def follow_files(self, table: str, schema: StructType) -> DataFrame:
        """Read a table's committed rows as a stream. A job that is not live first waits for its writes to finish."""
        if not self.interval:
            self.wait()
        return stream_parquet(self.spark, self.path(table), schema)

    def each_batch(
        self,
        df: DataFrame,
        name: str,
        handler: BatchHandler,
        interval: str | None = None,
        cache: bool = True,
    ) -> None:
        """Start a query that calls ``handler`` with each micro-batch's new or updated rows and its batch id.

        After a crash the last batch is replayed. With ``cache``, which stateful streams require, each batch
        is persisted so that it is computed only once, and empty batches are skipped.
        """

        def handle_cached(batch_df: DataFrame, batch_id: int) -> None:
            batch_df.persist()
            try:
                # Unlike isEmpty(), count() evaluates every partition, which is required for each state store to commit.
                if batch_df.count():
                    handler(batch_df, batch_id)
            finally:
                batch_df.unpersist()

        writer = df.writeStream.outputMode("update").foreachBatch(
            handle_cached if cache else handler
        )
        self._start(writer, name, interval)

    def upsert(
        self, df: DataFrame, table: str, key_columns: Sequence[str]
    ) -> UpsertTable:
        """Start a query that upserts each batch's changed rows into a table, and return that table."""
        target_table = UpsertTable(self.spark, self.path(table), df.schema, key_columns)
        self.each_batch(df, table, target_table.upsert)
        return target_table

    def wait(self) -> None:
        """Block until all input is processed or, for a live job, until any query terminates. Raise if one fails."""
        while self._queries:
            terminated = [query for query in self._queries if not query.isActive]
            if log.isEnabledFor(logging.INFO):
                for query in self._queries if self.interval else terminated:
                    self._log_progress(query)
            for query in terminated:
                query.awaitTermination()
            if len(terminated) == len(self._queries) or (terminated and self.interval):
                return
            time.sleep(_LIVE_POLL_SECONDS if self.interval else _POLL_SECONDS)

    def _log_progress(self, query: StreamingQuery) -> None:
        """Log one line per new batch. Late data is counted in groups, as Spark aggregates rows before dropping them."""
        for progress in (
            [query.lastProgress] if query.isActive else query.recentProgress
        ):
            if (
                progress
                and progress.numInputRows
                and progress.batchId > self._last_logged.get(progress.name, -1)
            ):
                self._last_logged[progress.name] = progress.batchId
                late_group_count = sum(
                    state.numRowsDroppedByWatermark for state in progress.stateOperators
                )
                metrics = (
                    progress.batchId,
                    progress.numInputRows,
                    progress.batchDuration,
                    late_group_count,
                )
                log.info(
                    "%s batch %d: %d rows read in %d ms, %d late groups dropped",
                    progress.name,
                    *metrics,
                )

    def _start(self, writer: DataStreamWriter, name: str, interval: str | None) -> None:
        trigger = (
            {"processingTime": interval or self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.queryName(self.path(name)).trigger(**trigger)
        self._queries.append(
            writer.option(
                "checkpointLocation", self.path(f"checkpoints/{name}")
            ).start()
        )
