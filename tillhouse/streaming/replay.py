"""Replay a stored message log in arrival order, one delivery (a range of arrival times) at a time.

Reading the whole log at once produces a single batch with no late data. Jobs whose results depend on
batch boundaries replay the log instead.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.schemas import MESSAGE_SCHEMA
from tillhouse.sources.batches import BatchTable
from tillhouse.sources.tables import (
    Tables,
    is_stream,
    read_messages,
    stream_messages,
    stream_parquet,
)
from tillhouse.streaming.runner import StreamJob

# Default cutoffs, as ISO 8601 timestamps: after the lunch rush and at the start of the evening.
MIDDAY = "2025-03-31T12:30:00Z"
EVENING = "2025-03-31T18:00:00Z"


def replay_deliveries(
    job: StreamJob, tables: Tables, cutoffs: Sequence[str]
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each delivery's index and a stream in which its messages are available.

    ``cutoffs`` are the ascending arrival times at which a new delivery begins. Process each delivery fully before
    requesting the next: deliveries are written lazily, so a restarted job resumes from the last one written.
    If the job is live or the source is already a stream, the source stream is yielded once, as the last delivery.
    """
    if job.interval or not cutoffs or is_stream(tables, "till_messages"):
        yield len(cutoffs), stream_messages(job.spark, tables)
        return
    message_log = read_messages(job.spark, tables)
    staging_table = BatchTable(job.spark, job.path("deliveries"), MESSAGE_SCHEMA)
    for index in range(max(staging_table.next_number() - 1, 0), len(cutoffs) + 1):
        delivery = message_log
        if index > 0:
            delivery = delivery.filter(
                F.col("arrived_at") >= F.lit(cutoffs[index - 1]).cast("timestamp")
            )
        if index < len(cutoffs):
            delivery = delivery.filter(
                F.col("arrived_at") < F.lit(cutoffs[index]).cast("timestamp")
            )
        yield index, stream_parquet(
            job.spark,
            staging_table.write(delivery, index).folder,
            MESSAGE_SCHEMA,
            recursiveFileLookup=True,
        )
