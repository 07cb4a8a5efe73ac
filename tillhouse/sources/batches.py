"""Exactly-once Parquet sinks for ``foreachBatch`` and for batch jobs that may be rerun.

Every write goes to a new folder, ``<table>/batch=<number>/attempt=<id>``, and is committed only once Spark
writes its ``_SUCCESS`` marker. Failed writes are therefore never visible, replayed batches are skipped, and
no file is ever overwritten or deleted. Only one job may write to a table at a time.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.times import date_partition_column, utc_date
from tillhouse.operators.ordering import top_n_per_group
from tillhouse.schemas import DATE, FLAG, LONG, TEXT, extend_schema
from tillhouse.session import SETTINGS, TIMESTAMP_TYPE_CONF, default_setting
from tillhouse.sources import folders
from tillhouse.sources.tables import empty_table

# Batch number for a table's initial data, which precedes a stream's first micro-batch.
SEED_BATCH = -1

# Label for a batch that contains a full snapshot of the table.
WHOLE = "whole"

# Compact ten batches with equal upsert counts into one, so readers open few folders even after weeks of streaming.
FOLDED_AT_ONCE = 10

RowFilter = Callable[[DataFrame], DataFrame]


class Batch(NamedTuple):
    """A committed write."""

    number: int
    label: str
    folder: str


class BatchTable:
    """A table stored as a folder of numbered batches."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = str(path)
        self.schema = schema
        self.partition_by = list(partition_by)

    def write(
        self, df: DataFrame, batch_id: int | None = None, label: str = ""
    ) -> Batch:
        """Write ``df`` as batch ``batch_id`` (by default the next one), unless that batch is already committed."""
        if batch_id is None:
            batch_id = self.next_number()
        elif committed := self._completed(batch_id):
            return committed
        attempt = "-".join(filter(None, [uuid.uuid4().hex[:12], label]))
        folder = f"{self.path}/batch={batch_id}/attempt={attempt}"
        writer = df.select(*self.schema.names).write.partitionBy(*self.partition_by)
        with default_setting(
            df.sparkSession, TIMESTAMP_TYPE_CONF, SETTINGS[TIMESTAMP_TYPE_CONF]
        ):
            writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            ).parquet(folder)
        return Batch(batch_id, label, folder)

    def replace(self, df: DataFrame) -> Batch:
        """Replace the table's contents with ``df``."""
        return self.write(df, label=WHOLE)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to batch ``before``. Later writes do not affect the result."""
        return self.scan(list(self.batches(before))).drop("batch")

    def batches(self, before: int | None = None) -> Iterator[Batch]:
        """Yield the committed batches that make up the table, newest first."""
        for batch in filter(None, map(self._completed, self._numbers(before))):
            yield batch
            if batch.label == WHOLE:
                return

    def exists(self, before: int | None = None) -> bool:
        """Return whether any batch has been committed."""
        return next(self.batches(before), None) is not None

    def next_number(self) -> int:
        """Return the latest committed batch number plus one, or 0 if there is none."""
        latest = next(self.batches(), None)
        return latest.number + 1 if latest else 0

    def scan(self, batches: Sequence[Batch]) -> DataFrame:
        """Read the given batches, including each row's ``batch`` number."""
        schema = extend_schema(self.schema, batch=LONG)
        if not batches:
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(extend_schema(schema, attempt=TEXT)).option(
            "basePath", self.path
        )
        return reader.parquet(*[batch.folder for batch in batches]).select(
            *schema.names
        )

    def _completed(self, batch_id: int) -> Batch | None:
        batch_path = f"{self.path}/batch={batch_id}"
        for name in sorted(folders.list_child_names(self.spark, batch_path)):
            if folders.exists(self.spark, f"{batch_path}/{name}/_SUCCESS"):
                return Batch(batch_id, name.partition("-")[2], f"{batch_path}/{name}")
        return None

    def _numbers(self, before: int | None) -> Iterable[int]:
        """Return candidate batch numbers, descending. Streams pass ``before`` to avoid listing a long history."""
        if before is not None:
            return reversed(range(SEED_BATCH, before))
        names = folders.list_child_names(self.spark, self.path)
        return sorted(
            (
                int(name.removeprefix("batch="))
                for name in names
                if name.startswith("batch=")
            ),
            reverse=True,
        )


class SnapshotTable(BatchTable):
    """A table fully replaced by each write. Readers see the previous snapshot until the new one is committed."""

    def batches(self, before: int | None = None) -> Iterator[Batch]:
        """Yield only the latest committed batch."""
        return islice(super().batches(before), 1)


class UpsertTable(BatchTable):
    """A merge-on-read table with one row per key, using null-safe equality. Batches store only changed rows.

    ``dated_by`` lists timestamp columns of the key whose dates partition the data, so that filtering on
    those dates prunes all other partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        dated_by: Sequence[str] = (),
    ):
        self._dates = {
            date_partition_column(column): utc_date(column) for column in dated_by
        }
        storage_schema = extend_schema(
            schema, removed=FLAG, **dict.fromkeys(self._dates, DATE)
        )
        super().__init__(spark, path, storage_schema, list(self._dates))
        self.key = list(key)

    def upsert(
        self, df: DataFrame, batch_id: int | None = None, remove: Column | None = None
    ) -> None:
        """Upsert ``df``, which must have one row per key, deleting the keys for which ``remove`` is true."""
        batch_id = self.next_number() if batch_id is None else batch_id
        changes = df.withColumns(
            {"removed": F.lit(False) if remove is None else remove, **self._dates}
        )
        active, upserts, merged = list(self.batches(batch_id)), 1, 0
        per_tier = FOLDED_AT_ONCE - 1
        while [
            _get_compaction_info(batch)[0]
            for batch in active[merged : merged + per_tier]
        ] == [upserts] * per_tier:
            upserts, merged = upserts * FOLDED_AT_ONCE, merged + per_tier
        if merged:
            current_batch = changes.select(
                *self.schema.names, F.lit(batch_id).alias("batch")
            )
            changes = self._newest(
                self.scan(active[:merged]).unionByName(current_batch)
            )
        self.write(
            changes,
            batch_id,
            f"{upserts}_{active[merged].number + 1 if merged < len(active) else SEED_BATCH}",
        )

    def read(
        self, before: int | None = None, narrow: RowFilter | None = None
    ) -> DataFrame:
        """Read the current rows, or the rows as they were prior to batch ``before``.

        ``narrow`` filters the stored rows before deduplication and must use only key columns and their
        dates. It is not called while the table has no batches.
        """
        batches = list(self.batches(before))
        df = self.scan(batches)
        if narrow and batches:
            df = narrow(df)
        if len(batches) > 1:
            df = self._newest(df)
        return df.filter(~F.col("removed")).drop("removed", "batch", *self._dates)

    def batches(self, before: int | None = None) -> Iterator[Batch]:
        """Yield the committed batches that have not been compacted into a later one, newest first."""
        min_covered_id = float("inf")
        for batch_id in self._numbers(before):
            if batch_id < min_covered_id and (batch := self._completed(batch_id)):
                min_covered_id = _get_compaction_info(batch)[1]
                yield batch

    def _newest(self, versions: DataFrame) -> DataFrame:
        return top_n_per_group(versions, self.key, [F.desc("batch")], 1, "_age").drop(
            "_age"
        )


def _get_compaction_info(batch: Batch) -> tuple[int, int]:
    """Return the number of upserts in a batch and the lowest batch number it covers."""
    upsert_count, _, first_batch_id = batch.label.partition("_")
    return int(upsert_count or 1), int(first_batch_id or batch.number)
