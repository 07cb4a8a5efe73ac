"""Transform POS messages into sales, priced lines and enriched lines. Each step supports streaming and batch."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.json_text import parse_json_object
from tillhouse.functions.times import parse_iso_time
from tillhouse.operators.lookups import join_dimension
from tillhouse.schemas import (
    BRONZE_SCHEMA,
    LINE_AMOUNT,
    SALE_SCHEMA,
    SILVER_SCHEMA,
    TOTAL,
)


def prune_sale_schema(*field_names: str) -> StructType:
    """Return the sale schema pruned to the given fields, so parsing skips those a job does not need."""
    return StructType([SALE_SCHEMA[name] for name in field_names])


def parse_sales(messages: DataFrame, schema: StructType = SALE_SCHEMA) -> DataFrame:
    """Parse each message, adding its sale fields, a ``readable`` flag and ``sale_timestamp``.

    Malformed messages are kept, with all sale fields null.
    """
    parsed = messages.select(
        "*", with_pushdown_barrier(_build_sale_parse_expr(schema)).alias("sale")
    )
    sales = parsed.select(
        *messages.columns, F.col("sale").isNotNull().alias("readable"), "sale.*"
    )
    if "timestamp_utc" not in schema.names:
        return sales
    return sales.select(
        "*",
        with_pushdown_barrier(parse_iso_time(F.col("timestamp_utc"))).alias(
            "sale_timestamp"
        ),
    )


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap ``expr`` in a single-row generator so predicate pushdown cannot duplicate its evaluation."""
    return F.explode_outer(F.array(expr))


@cache
def _build_sale_parse_expr(schema: StructType) -> Column:
    """Build the sale parsing expression. Cached per schema because building it takes thousands of JVM calls."""
    return parse_json_object(F.col("value"), schema)


def line_amount(product: Column) -> Column:
    """Return quantity times unit price for an element of ``products``; null if either is null or on overflow."""
    return (product["quantity"] * product["unit_price"]).try_cast(LINE_AMOUNT)


def sum_line_amounts(products: Column) -> Column:
    """Sum a sale's non-null line amounts, returning null if there are none."""
    amounts = F.array_compact(F.transform(products, line_amount))
    return F.aggregate(
        amounts,
        F.lit(None).cast(TOTAL),
        lambda acc, amount: F.coalesce(acc + amount, amount).cast(TOTAL),
    )


def explode_sale_lines(sales: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode ``products`` into one bronze line per element, appending the sale columns named in ``keep``."""
    lines = sales.select("*", F.explode("products").alias("product"))
    priced_lines = lines.select(
        "*", "product.*", line_amount(F.col("product")).alias("line_item_total")
    )
    return priced_lines.select(*BRONZE_SCHEMA.names, *keep)


def message_lines(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse messages into bronze lines without filtering out duplicates or null fields."""
    schema = prune_sale_schema(
        "transaction_id", "timestamp_utc", "store_id", "customer_id", "products"
    )
    return explode_sale_lines(parse_sales(messages, schema), keep)


def with_store(df: DataFrame, stores: DataFrame, *attributes: str) -> DataFrame:
    """Add the given store attributes, which are null when ``store_id`` is null or unmatched."""
    return join_dimension(df, stores.select("store_id", *attributes), "store_id")


def with_product(df: DataFrame, products: DataFrame, *attributes: str) -> DataFrame:
    """Add the given product attributes, which are null when ``product_id`` is null or unmatched."""
    return join_dimension(df, products.select("product_id", *attributes), "product_id")


def enrich_lines(lines: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Enrich bronze lines with store and product attributes to produce silver lines, preserving all rows."""
    lines_with_store = with_store(lines, stores, "store_name", "city")
    return with_product(lines_with_store, products, "product_name", "category").select(
        *SILVER_SCHEMA.names
    )
