"""Read the Kafka sales topic as the ``till_messages`` stream. Requires Spark's Kafka connector at runtime."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SALES_TOPIC = "sales_transactions"

_PARTITION_BITS = 16


def kafka_options(
    servers: str, topic: str = SALES_TOPIC, **options: str
) -> dict[str, str]:
    """Build Kafka reader options. A new query starts at the earliest offset; restarts resume from the checkpoint."""
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        **options,
    }


def stream_kafka_messages(
    spark: SparkSession, servers: str, topic: str = SALES_TOPIC, **options: str
) -> DataFrame:
    """Stream messages from the topic, using all cores even if its partitions are skewed."""
    reader_options = {
        "minPartitions": str(spark.sparkContext.defaultParallelism),
        **options,
    }
    reader = spark.readStream.format("kafka").options(
        **kafka_options(servers, topic, **reader_options)
    )
    return records_to_messages(reader.load())


def records_to_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema.

    Kafka offsets are per partition. Encoding the partition in the low bits makes ``msg_offset`` unique
    across the topic while still increasing within each partition.
    """
    return records.select(
        (F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")).alias(
            "msg_offset"
        ),
        F.col("timestamp").alias("arrived_at"),
        "value",
    )
