"""Customer reports. IDs are matched exactly, so each spelling of a card ID counts as a separate customer.

Facts are reduced to distinct sales or months before grouping by customer, which avoids data skew from
anonymous sales and cards shared at checkout.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import safe_divide, to_cents, sum_or_zero
from tillhouse.operators.quantiles import exact_percentiles
from tillhouse.plans.star import (
    compute_customer_rfm,
    dated_facts,
    read_facts_with_attributes,
    sales_measures,
)
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.tables import Tables, read_table

_QUINTILES = (20, 40, 60, 80)


def sales_by_customer(spark: SparkSession, tables: Tables) -> DataFrame:
    """Report sales, spend, store count and first and last purchase per customer; anonymous sales share one row."""
    totals = (
        read_facts_with_attributes(spark, tables, "full_date")
        .groupBy("customer_id")
        .agg(
            *sales_measures(),
            F.count_distinct("store_id").alias("store_count"),
            F.min("full_date").alias("first_purchase"),
            F.max("full_date").alias("last_purchase"),
        )
    )
    joined = totals.join(
        read_table(spark, tables, "dim_customers"), "customer_id", "left"
    )
    return joined.select("customer_id", "join_date", *totals.columns[1:])


def customer_rfm_scores(spark: SparkSession, tables: Tables) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value; ties share a score.

    A score increases by one for every full 20% of customers who rank strictly lower. This is equivalent
    to exceeding the exact quintile boundary, so twelve thresholds replace three global rankings.
    """
    customers = compute_customer_rfm(spark, tables)
    metrics = {
        "r_score": -F.col("recency_days").cast("long"),
        "f_score": F.col("sale_count"),
        "m_score": to_cents(F.col("amount")),
    }
    unpivoted = customers.withColumns(metrics).unpivot(
        [], list(metrics), "score", "merit"
    )
    thresholds = exact_percentiles(unpivoted, "score", "merit", _QUINTILES).collect()

    def compute_score(name: str) -> Column:
        exceeded_flags = [
            (metrics[name] > row.merit).cast("int")
            for row in thresholds
            if row.score == name
        ]
        return sum(exceeded_flags, F.lit(1))

    return customers.withColumns({name: compute_score(name) for name in metrics})


def customer_cohort_retention(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first purchase."""
    months_since = (
        F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    cohorts = (
        dated_facts(spark, tables, "customer_id")
        .groupBy("customer_id", F.trunc("full_date", "month").alias("month"))
        .agg(F.sum("total_amount").alias("amount"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", months_since)
        .agg(
            F.count("*").alias("active_customers"),
            sum_or_zero("amount").alias("amount"),
        )
        # Every member is active in the cohort's first month, so the maximum active count is the cohort size.
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
    )
    retention = safe_divide(F.col("active_customers"), F.col("cohort_size")).alias(
        "retention"
    )
    return cohorts.select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        retention,
        "amount",
    )


def customer_monthly_flow(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count new, retained, reactivated and churned customers per store, month over month."""
    month = F.col("month")
    window = Window.partitionBy("store_id", "customer_id").orderBy(month)
    prev_active = F.lag(month).over(window)
    next_active = F.lead(month).over(window)
    next_month = F.add_months(month, 1)
    active_status = (
        F.when(prev_active.isNull(), "new")
        .when(prev_active == F.add_months(month, -1), "kept")
        .otherwise("returned")
    )
    churn_status = F.when(~next_active.eqNullSafe(next_month), "lost")
    transitions = (
        dated_facts(spark, tables, "store_id", "customer_id")
        .select("store_id", "customer_id", F.trunc("full_date", "month").alias("month"))
        .distinct()
        .select(
            "store_id",
            F.create_map(month, active_status, next_month, churn_status).alias("moves"),
        )
        .select("store_id", F.explode("moves").alias("month_start", "move"))
    )
    flows = transitions.groupBy("store_id", "month_start").agg(
        *[
            F.count_if(F.col("move") == status).alias(f"{status}_customers")
            for status in ("new", "kept", "returned", "lost")
        ]
    )
    # Exclude the month after the data ends, in which every customer would appear churned.
    staged, cutoff_day = Scratch(spark).stage_measured(
        flows, F.unix_date(F.max("month_start"))
    )
    return staged.filter(F.unix_date("month_start") < F.lit(cutoff_day))
