"""Streaming ingestion into the data lake: raw archive, quarantine, bronze and silver.

See :mod:`tillhouse.streaming.runner` for the options ``output`` and ``interval``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.checks import any_null, any_of, first_failed_check
from tillhouse.functions.money import total
from tillhouse.functions.times import utc_date
from tillhouse.plans.catalogue import (
    build_product_versions,
    valid_between,
    with_product_as_of,
)
from tillhouse.plans.facts import filter_accepted, filter_rejected
from tillhouse.plans.sales import (
    enrich_lines,
    message_lines,
    parse_sales,
    explode_sale_lines,
    with_store,
)
from tillhouse.schemas import (
    BRONZE_SCHEMA,
    MESSAGE_SCHEMA,
    SALE_SCHEMA,
    SALE_PRODUCT_SCHEMA,
    SILVER_SCHEMA,
    TEXT,
    extend_schema,
)
from tillhouse.sources.batches import BatchTable
from tillhouse.sources.tables import Tables, read_tables, stream_messages, stream_table
from tillhouse.streaming.replay import EVENING, replay_deliveries
from tillhouse.streaming.runner import StreamJob


def archive_messages(
    spark: SparkSession, tables: Tables, output: str | None, interval: str | None = None
) -> DataFrame:
    """Append every message to ``archive``, partitioned by ``arrival_date``, and return the archive."""
    messages = stream_table(spark, tables, "till_messages").withColumn(
        "arrival_date", utc_date("arrived_at")
    )
    with StreamJob(spark, "archive", output, interval) as job:
        job.append_files(messages, "archive", partition_by=["arrival_date"])
    return job.read_files("archive", messages.schema)


def raw_message_archive_stream(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    interval: str | None = None
) -> DataFrame:
    """Archive every message byte for byte, partitioned by arrival date, so that any layer can be rebuilt.

    Returns the length and SHA-256 digest of each archived message.
    """
    return archive_messages(spark, tables, output, interval).select(
        "msg_offset",
        "arrived_at",
        "arrival_date",
        F.octet_length("value").cast("long").alias("byte_count"),
        F.sha2("value", 256).alias("value_sha256"),
    )


def validate_messages(messages: DataFrame) -> DataFrame:
    """Parse the messages and add ``reason``: the first failed validation check, or null for a valid sale.

    Unknown stores and products, anonymous sales and returns all pass validation.
    """
    has_incomplete_line = F.exists(
        "products",
        lambda line: any_of(line[name].isNull() for name in SALE_PRODUCT_SCHEMA.names),
    )
    checks = {
        "unreadable": ~F.col("readable"),
        "no_transaction_id": any_null("transaction_id"),
        "bad_time": any_null("sale_timestamp"),
        "no_products": any_null("products") | (F.size("products") == 0),
        "bad_line": has_incomplete_line,
    }
    return (
        parse_sales(messages)
        .withColumn("reason", first_failed_check(checks))
        .drop("readable")
    )


def message_quarantine_stream(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    interval: str | None = None
) -> DataFrame:
    """Route valid, parsed sales to ``accepted_sales`` and invalid raw messages to ``quarantine`` with a reason.

    Returns the quarantined rows without their raw payload.
    """
    validated = validate_messages(stream_messages(spark, tables))
    validated = validated.withColumn(
        "value", F.when(F.col("reason").isNotNull(), F.col("value"))
    )
    with StreamJob(spark, "quarantine", output, interval) as job:
        accepted_sales = BatchTable(
            spark, job.path("accepted_sales"), validated.drop("value", "reason").schema
        )
        quarantine = BatchTable(
            spark,
            job.path("quarantine"),
            extend_schema(MESSAGE_SCHEMA, transaction_id=TEXT, reason=TEXT),
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            accepted_sales.write(filter_accepted(batch_df), batch_id)
            quarantine.write(filter_rejected(batch_df), batch_id)

        job.each_batch(validated, "quarantine", process_batch)
    return quarantine.read().drop("value")


def bronze_stream(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    interval: str | None = None
) -> DataFrame:
    """Append the line items of every parseable message to ``bronze``, and return that layer."""
    with StreamJob(spark, "bronze", output, interval) as job:
        job.append_files(message_lines(stream_messages(spark, tables)), "bronze")
    return job.read_files("bronze", BRONZE_SCHEMA)


def bronze_schema_upgrade_stream(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    upgrade_at: str = EVENING
) -> DataFrame:
    """Load ``bronze`` from a message log, evolving the schema to include ``payment_method`` at ``upgrade_at``.

    The stream stops at that arrival time and resumes from its checkpoint with the new schema. No files
    are rewritten; the new column reads as null for older rows. Returns the line count and amount per store
    and payment method across both schema versions.
    """
    job = StreamJob(spark, "bronze-upgrade", output, None)
    for is_upgraded, messages in replay_deliveries(job, tables, [upgrade_at]):
        added_fields = {"payment_method": TEXT} if is_upgraded else {}
        with job:
            job.append_files(
                explode_sale_lines(
                    parse_sales(messages, extend_schema(SALE_SCHEMA, **added_fields)),
                    list(added_fields),
                ),
                "bronze",
            )
    lines = job.read_files("bronze", extend_schema(BRONZE_SCHEMA, payment_method=TEXT))
    return lines.groupBy("store_id", "payment_method").agg(
        F.count("*").alias("line_count"), total("line_item_total").alias("amount")
    )


def silver_stream(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    interval: str | None = None
) -> DataFrame:
    """Enrich line items from startup snapshots of stores and products, append to ``silver``, and return that layer."""
    with StreamJob(spark, "silver", output, interval) as job:
        stores = job.freeze(tables, "dim_stores")
        products = job.freeze(tables, "dim_products")
        job.append_files(
            enrich_lines(
                message_lines(stream_messages(spark, tables)), stores, products
            ),
            "silver",
        )
    return job.read_files("silver", SILVER_SCHEMA)


def silver_fresh_products_stream(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    interval: str | None = None
) -> DataFrame:
    """Like :func:`silver_stream`, but join products as of each message's arrival time.

    Every batch rereads the change log, so new and changed products need no restart. A batch is joined only to
    the versions valid during its arrival time range, usually one per product. Returns the line items, each with
    its ``msg_offset``.
    """
    with StreamJob(spark, "fresh-silver", output, interval) as job:
        stores = job.freeze(tables, "dim_stores")
        silver = BatchTable(
            spark,
            job.path("fresh_silver"),
            StructType([MESSAGE_SCHEMA["msg_offset"], *SILVER_SCHEMA]),
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            arrival_range = batch_df.agg(
                F.unix_micros(F.min("arrived_at")), F.unix_micros(F.max("arrived_at"))
            ).first()
            versions = build_product_versions(
                *read_tables(spark, tables, "dim_products", "product_changes")
            )
            valid_versions = versions.filter(
                valid_between(
                    *[F.timestamp_micros(F.lit(micros)) for micros in arrival_range]
                )
            )
            lines = with_store(
                message_lines(batch_df, ["msg_offset", "arrived_at"]),
                stores,
                "store_name",
                "city",
            )
            silver.write(
                with_product_as_of(lines, valid_versions, "arrived_at"), batch_id
            )

        job.each_batch(
            stream_messages(spark, tables), "fresh_silver", process_batch, cache=False
        )
    return silver.read()
