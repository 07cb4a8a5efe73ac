"""Data quality checks for raw POS messages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.checks import any_null, first_failed_check
from tillhouse.functions.json_text import json_type, object_layout
from tillhouse.functions.money import zero_if_null
from tillhouse.plans.sales import (
    line_amount,
    sum_line_amounts,
    parse_sales,
    prune_sale_schema,
)
from tillhouse.schemas import SALE_SCHEMA, SALE_PRODUCT_SCHEMA, TOTAL
from tillhouse.sources.tables import Tables, read_messages


def message_schema_drift(spark: SparkSession, tables: Tables) -> DataFrame:
    """Report the observed sale and product fields, their JSON types, and whether the schema declares each field.

    Each combination includes its message count and first and last arrival times.
    Messages are aggregated by JSON layout first, so fields are extracted only from distinct layouts.
    """
    layouts = (
        read_messages(spark, tables)
        .groupBy(object_layout(F.col("value")).alias("layout"))
        .agg(
            F.count("*").alias("messages"),
            F.min("arrived_at").alias("first"),
            F.max("arrived_at").alias("last"),
        )
    )
    products = F.from_json(
        F.from_json("layout", "products string")["products"], "array<string>"
    )
    product_fields = F.transform(
        F.coalesce(products, F.array()), lambda item: _json_field_types(item, "product")
    )
    fields = F.flatten(
        F.array_compact(
            F.array_append(product_fields, _json_field_types(F.col("layout"), "sale"))
        )
    )

    name = F.col("field_name")
    is_declared = F.when(
        F.col("scope") == "sale", name.isin(SALE_SCHEMA.names)
    ).otherwise(name.isin(SALE_PRODUCT_SCHEMA.names))
    return (
        layouts.select("messages", "first", "last", F.inline(F.array_distinct(fields)))
        .groupBy("scope", "field_name", "json_type")
        .agg(
            is_declared.alias("declared"),
            F.sum("messages").alias("message_count"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
    )


def _json_field_types(layout: Column, scope: str) -> Column:
    """Return the scope, name and type of each field in a JSON object, or null for non-objects."""
    return F.transform(
        F.map_entries(F.from_json(layout, "map<string, string>")),
        lambda entry: F.struct(
            F.lit(scope).alias("scope"),
            entry["key"].alias("field_name"),
            json_type(entry["value"]).alias("json_type"),
        ),
    )


def receipt_total_check(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find non-empty receipts whose stated total is missing, unverifiable or not exactly the sum of their lines."""
    schema = prune_sale_schema("transaction_id", "store_id", "products", "total_amount")
    receipts = (
        parse_sales(read_messages(spark, tables), schema)
        .filter(F.size("products") > 0)
        .withColumns(
            {
                "stated_total": F.col("total_amount"),
                "lines_total": sum_line_amounts(F.col("products")),
            }
        )
        .withColumn(
            "difference", (F.col("stated_total") - F.col("lines_total")).cast(TOTAL)
        )
    )
    checks = {
        "no_total": any_null("stated_total"),
        "unpriced_line": F.exists(
            "products", lambda product: line_amount(product).isNull()
        ),
        "mismatch": F.col("difference") != 0,
    }
    failures = receipts.withColumn("finding", first_failed_check(checks)).filter(
        F.col("finding").isNotNull()
    )
    return failures.select(
        "msg_offset",
        "transaction_id",
        "store_id",
        "stated_total",
        "lines_total",
        "difference",
        "finding",
    )


def redelivered_sales(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find sales delivered to the topic more than once, with the extra amount added by redeliveries.

    ``versions`` counts distinct payloads. Only the SHA-256 digest of each payload is shuffled.
    """
    sales = parse_sales(
        read_messages(spark, tables), prune_sale_schema("transaction_id", "products")
    )
    deliveries = sales.filter(F.col("transaction_id").isNotNull()).withColumns(
        {
            "digest": F.unhex(F.sha2("value", 256)),
            "amount": zero_if_null(sum_line_amounts(F.col("products"))),
        }
    )
    return (
        deliveries.groupBy("transaction_id")
        .agg(
            F.count("*").alias("deliveries"),
            F.count_distinct("digest").alias("versions"),
            F.min("msg_offset").alias("first_offset"),
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
            (F.sum("amount") - F.min_by("amount", "msg_offset"))
            .cast(TOTAL)
            .alias("extra_amount"),
        )
        .filter(F.col("deliveries") > 1)
    )
