"""Transform silver lines into star schema rows, applying the constraints that a database would enforce."""

import datetime as dt
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.checks import any_null, any_too_long, first_failed_check
from tillhouse.functions.money import overflows_price
from tillhouse.functions.times import date_key, utc_date
from tillhouse.operators.dedup import deduplicate_by_key, deduplicate_partitioned_by
from tillhouse.operators.lookups import join_dimension, find_missing_rows
from tillhouse.schemas import FACT_SCHEMA, FACT_KEY, LINE_KEY, PRICE
from tillhouse.session import default_setting


def deduplicate_lines(silver: DataFrame) -> DataFrame:
    """Keep the earliest line per sale and product, breaking ties by lowest store ID and then the other columns."""
    return deduplicate_by_key(silver, LINE_KEY)


def deduplicate_lines_by_sale(silver: DataFrame) -> DataFrame:
    """Deduplicate like :func:`deduplicate_lines`, partitioned by sale so sale-level columns compress in the shuffle."""
    return deduplicate_partitioned_by(silver, LINE_KEY, "transaction_id")


def reuse_sale_partitioning(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context where joins on sale and product reuse the lines' sale partitioning and shuffle only facts."""
    return default_setting(
        spark, "spark.sql.requireAllClusterKeysForCoPartition", "false"
    )


def with_reject_reason(
    lines: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    duplicate: Column | None = None,
) -> DataFrame:
    """Add ``reason``: the first warehouse constraint that a line violates, or null if the line is valid.

    A null store, customer or measure is allowed. Dates and customers need no foreign key check, because their
    dimensions are loaded before the facts.
    """
    with_store = join_dimension(
        lines, stores.select("store_id", F.lit(True).alias("_store")), "store_id"
    )
    joined = join_dimension(
        with_store,
        products.select("product_id", F.lit(True).alias("_product")),
        "product_id",
    )
    reason = first_failed_check(
        {
            "null_key": any_null(*LINE_KEY),
            "duplicate": F.lit(False) if duplicate is None else duplicate,
            "no_time": any_null("sale_timestamp"),
            "too_long": any_too_long("transaction_id", "customer_id"),
            "overflow": overflows_price(F.col("line_item_total")),
            "unknown_store": F.col("store_id").isNotNull() & any_null("_store"),
            "unknown_product": any_null("_product"),
        }
    )
    return joined.select(*lines.columns, reason.alias("reason"))


def with_loaded_flag(lines: DataFrame, keys: DataFrame) -> DataFrame:
    """Add ``loaded``: whether a line matches one of the distinct ``keys``, which are full or partial fact keys."""
    line_keys = keys.withColumnsRenamed(dict(zip(FACT_KEY, LINE_KEY)))
    joined = lines.join(
        line_keys.withColumn("_loaded", F.lit(True)), line_keys.columns, "left"
    )
    return joined.select(*lines.columns, F.col("_loaded").isNotNull().alias("loaded"))


def to_fact_columns(lines: DataFrame) -> DataFrame:
    """Map silver lines to the fact table's columns. The amount keeps the wider type used in the lake."""
    return lines.select(
        F.col("transaction_id").alias("sale_id"),
        date_key(utc_date("sale_timestamp")).alias("date_key"),
        "store_id",
        "product_id",
        "customer_id",
        F.col("quantity").alias("quantity_sold"),
        "unit_price",
        F.col("line_item_total").alias("total_amount"),
    )


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the rows that have no reject reason, dropping the ``reason`` column."""
    return validated.filter(F.col("reason").isNull()).drop("reason")


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the rows that have a reject reason."""
    return validated.filter(F.col("reason").isNotNull())


def get_accepted_facts(validated: DataFrame) -> DataFrame:
    """Return the accepted lines as fact table rows."""
    return to_fact_columns(filter_accepted(validated)).withColumn(
        "total_amount", F.col("total_amount").try_cast(PRICE)
    )


def find_fact_upserts(
    facts: DataFrame, existing: DataFrame, finalised_keys: DataFrame
) -> DataFrame:
    """Return deduplicated facts that are new or sort before their ``existing`` fact, excluding ``finalised_keys``.

    The struct ``replaced`` holds the existing fact, if any. Duplicates are dropped before the shuffle, and the
    remaining rows are joined to both tables without a second shuffle.
    """

    def build_nulls_last_key(prefix: str) -> Column:
        fields = [
            field
            for name in FACT_SCHEMA.names
            for field in (F.isnull(prefix + name), F.col(prefix + name))
        ]
        return F.struct([field.alias(f"_{i}") for i, field in enumerate(fields)])

    candidates = find_missing_rows(
        deduplicate_by_key(facts, FACT_KEY), finalised_keys, FACT_KEY
    )
    joined = candidates.join(
        existing.select(*FACT_KEY, F.struct(*FACT_SCHEMA.names).alias("replaced")),
        list(FACT_KEY),
        "left",
    )
    return joined.filter(
        F.col("replaced").isNull()
        | (build_nulls_last_key("") < build_nulls_last_key("replaced."))
    )


def build_date_dimension(lines: DataFrame) -> DataFrame:
    """Build one date dimension row for each distinct UTC sale date."""
    dates = (
        lines.select(utc_date("sale_timestamp").alias("full_date")).dropna().distinct()
    )
    return dates.select(
        date_key("full_date").alias("date_key"),
        "full_date",
        F.date_format("full_date", "EEEE").alias("day_of_week"),
        F.date_format("full_date", "MMMM").alias("month"),
        F.year("full_date").alias("year"),
    )


def build_customer_dimension(lines: DataFrame, load_date: dt.date | None) -> DataFrame:
    """Build one dimension row per valid customer ID, with ``join_date`` set to ``load_date`` or today (UTC)."""
    join_date = load_date or dt.datetime.now(dt.timezone.utc).date()
    customer_ids = (
        lines.select("customer_id")
        .dropna()
        .filter(~any_too_long("customer_id"))
        .distinct()
    )
    return customer_ids.withColumn(
        "join_date", F.lit(join_date.isoformat()).cast("date")
    )
