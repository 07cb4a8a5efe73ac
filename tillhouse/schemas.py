"""Schemas for the sale message and all tables, plus the warehouse's keys and length limits."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
FLAG = BooleanType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
TIME = TimestampType()
PRICE = DecimalType(10, 2)
LINE_AMOUNT = DecimalType(18, 2)
TOTAL = DecimalType(28, 2)


def build_schema(**fields: DataType) -> StructType:
    """Build a schema of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend_schema(schema: StructType, **fields: DataType) -> StructType:
    """Return a copy of ``schema`` with ``fields`` appended."""
    return StructType(schema.fields + build_schema(**fields).fields)


MESSAGE_SCHEMA = build_schema(msg_offset=LONG, arrived_at=TIME, value=BinaryType())

SALE_PRODUCT_SCHEMA = build_schema(product_id=LONG, quantity=INT, unit_price=PRICE)

SALE_SCHEMA = build_schema(
    transaction_id=TEXT,
    timestamp_utc=TEXT,
    store_id=LONG,
    customer_id=TEXT,
    products=ArrayType(SALE_PRODUCT_SCHEMA),
    total_amount=PRICE,
)

BRONZE_SCHEMA = build_schema(
    transaction_id=TEXT,
    sale_timestamp=TIME,
    store_id=LONG,
    customer_id=TEXT,
    product_id=LONG,
    quantity=INT,
    unit_price=PRICE,
    line_item_total=LINE_AMOUNT,
)

SILVER_SCHEMA = build_schema(
    transaction_id=TEXT,
    sale_timestamp=TIME,
    store_id=LONG,
    store_name=TEXT,
    city=TEXT,
    customer_id=TEXT,
    product_id=LONG,
    product_name=TEXT,
    category=TEXT,
    quantity=INT,
    unit_price=PRICE,
    line_item_total=LINE_AMOUNT,
)

REJECTED_LINE_SCHEMA = extend_schema(SILVER_SCHEMA, reason=TEXT)

LIVE_METRIC_SCHEMA = build_schema(
    metric_key=TEXT, last_updated=TEXT, total_sales_last_minute=TEXT
)

FACT_SCHEMA = build_schema(
    sale_id=TEXT,
    date_key=LONG,
    store_id=LONG,
    product_id=LONG,
    customer_id=TEXT,
    quantity_sold=INT,
    unit_price=PRICE,
    total_amount=PRICE,
)

# Columns that an aggregate table tracks for each fact row it has already counted.
COUNTED_LINE_SCHEMA = build_schema(
    sale_id=TEXT, product_id=LONG, date_key=LONG, store_id=LONG, total_amount=PRICE
)

# Star schema tables, with dimensions listed before the fact table that references them.
STAR_SCHEMAS = {
    "dim_stores": build_schema(
        store_id=LONG, store_name=TEXT, city=TEXT, governorate=TEXT
    ),
    "dim_products": build_schema(product_id=LONG, product_name=TEXT, category=TEXT),
    "dim_customers": build_schema(customer_id=TEXT, join_date=DATE),
    "dim_date": build_schema(
        date_key=LONG, full_date=DATE, day_of_week=TEXT, month=TEXT, year=INT
    ),
    "fact_sales": FACT_SCHEMA,
}

# Star schema tables that grow with sales volume.
GROWING_TABLES = ("dim_customers", "fact_sales")

# Dimension tables, keyed by the short names used in audit reports.
DIMENSIONS = {
    "date": "dim_date",
    "store": "dim_stores",
    "product": "dim_products",
    "customer": "dim_customers",
}

TABLE_SCHEMAS = {
    "till_messages": MESSAGE_SCHEMA,
    "silver_sales": SILVER_SCHEMA,
    "live_metrics": LIVE_METRIC_SCHEMA,
    "product_changes": build_schema(
        change_id=LONG,
        product_id=LONG,
        product_name=TEXT,
        category=TEXT,
        changed_at=TIME,
    ),
    **STAR_SCHEMAS,
}

# A sale has one line per product, so the product is part of the key in the lake and in the warehouse.
LINE_KEY = ("transaction_id", "product_id")
FACT_KEY = ("sale_id", "product_id")

PRIMARY_KEYS = {
    "dim_stores": ("store_id",),
    "dim_products": ("product_id",),
    "dim_customers": ("customer_id",),
    "dim_date": ("date_key",),
    "fact_sales": FACT_KEY,
}

# Maximum string length, in code points, that the warehouse accepts in each column.
MAX_TEXT_LENGTHS = {
    "transaction_id": 255,
    "sale_id": 255,
    "customer_id": 255,
    "store_name": 255,
    "city": 255,
    "governorate": 100,
    "product_name": 255,
    "category": 100,
    "day_of_week": 20,
    "month": 20,
}
