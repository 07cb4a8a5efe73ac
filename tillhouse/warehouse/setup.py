"""Creation of the star schema."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.checks import any_null, any_too_long
from tillhouse.schemas import PRIMARY_KEYS, STAR_SCHEMAS, MAX_TEXT_LENGTHS
from tillhouse.sources.scratch import Scratch, resolve_output_folder
from tillhouse.sources.tables import Tables, read_tables
from tillhouse.sources.warehouse import ParquetWarehouse, Warehouse
from tillhouse.warehouse.loader import CountedRows, append_new


def set_up_warehouse(
    warehouse: Warehouse, stores: DataFrame, products: DataFrame
) -> dict[str, int]:
    """Create missing tables and insert missing stores and products, leaving existing data unchanged.

    Rows with a null or duplicate key, or text over the length limit, are rejected. Returns the reject count per table.
    """
    warehouse.create()
    seed_data = {"dim_stores": stores, "dim_products": products}
    return {
        name: _seed_dimension(warehouse, name, df) for name, df in seed_data.items()
    }


def warehouse_init(
    spark: SparkSession, tables: Tables, *, output: str | None = None
) -> DataFrame:
    """Set up a Parquet warehouse with the given stores and products, and return a summary of its five tables.

    Setup runs twice, so the summary also demonstrates that it is idempotent.
    """
    warehouse = ParquetWarehouse(
        spark, f"{resolve_output_folder(spark, 'init', output)}/gold"
    )
    for _ in range(2):
        rejected_counts = set_up_warehouse(
            warehouse, *read_tables(spark, tables, "dim_stores", "dim_products")
        )
    summaries = [
        warehouse.read(name).select(
            F.lit(name).alias("table_name"),
            F.lit(",".join(warehouse.stored_columns(name))).alias("column_names"),
            F.lit(",".join(PRIMARY_KEYS[name])).alias("key_columns"),
            F.count("*").alias("row_count"),
            F.lit(rejected_counts.get(name, 0)).cast("long").alias("rejected_rows"),
        )
        for name in STAR_SCHEMAS
    ]
    return reduce(DataFrame.unionByName, summaries)


def _seed_dimension(warehouse: Warehouse, table_name: str, df: DataFrame) -> int:
    """Append the valid rows missing from a dimension and return the number of rejected rows."""
    (key,) = PRIMARY_KEYS[table_name]
    is_invalid = any_null(key) | any_too_long(
        *[column for column in df.columns if column in MAX_TEXT_LENGTHS]
    )
    is_duplicate = (
        F.row_number().over(Window.partitionBy(key).orderBy(is_invalid, *df.columns))
        > 1
    )
    existing_keys = warehouse.read(table_name).select(key, F.lit(True).alias("stored"))
    validated = df.withColumn("refused", is_invalid | is_duplicate).join(
        existing_keys, key, "left"
    )
    is_new = ~F.col("refused") & F.col("stored").isNull()
    with Scratch(df.sparkSession) as scratch:
        staged, (new_count, rejected_count) = scratch.stage_measured(
            validated, F.array(F.count_if(is_new), F.count_if("refused"))
        )
        append_new(
            warehouse,
            table_name,
            CountedRows(staged.filter(is_new).select(*df.columns), new_count),
        )
    return rejected_count
