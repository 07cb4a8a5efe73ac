"""Price elasticity of demand."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.plans.sales import with_product
from tillhouse.sources.tables import Tables, read_tables


def price_elasticity(spark: SparkSession, tables: Tables) -> DataFrame:
    """Estimate each category's elasticity as the within-product slope of log quantity on log price.

    This is a regression with product fixed effects. It needs only each product's variance and covariance,
    so the fact table is scanned once and aggregated before the join. The slope is null if no price varies.
    """
    facts, products = read_tables(spark, tables, "fact_sales", "dim_products")
    log_price = F.log("unit_price")
    log_quantity = F.log("quantity_sold")
    weight = F.when(F.min("unit_price") < F.max("unit_price"), F.count("*"))
    moments = (
        facts.filter((F.col("quantity_sold") > 0) & (F.col("unit_price") > 0))
        .groupBy("product_id")
        .agg(
            F.count("*").alias("facts"),
            (F.covar_pop(log_price, log_quantity) * weight).alias("products"),
            (F.var_pop(log_price) * weight).alias("squares"),
        )
    )
    return (
        with_product(moments, products, "category")
        .groupBy("category")
        .agg(
            F.sum("facts").alias("fact_count"),
            F.count("*").alias("product_count"),
            F.try_divide(F.sum("products"), F.sum("squares")).alias("elasticity"),
        )
    )
