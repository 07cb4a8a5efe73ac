"""Erasure of inactive loyalty cards."""

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import sum_or_zero
from tillhouse.models.metrics import report_metrics
from tillhouse.operators.lookups import join_dimension
from tillhouse.plans.star import dated_facts
from tillhouse.schemas import TABLE_SCHEMAS
from tillhouse.sources.batches import BatchTable
from tillhouse.sources.scratch import Scratch, resolve_output_folder
from tillhouse.sources.tables import Tables, read_silver_since, read_table

# Tables that contain loyalty card IDs, in erasure order, mapped to the SQL expression for their amount.
_AMOUNT_EXPRESSIONS = {
    "silver_sales": "line_item_total",
    "fact_sales": "total_amount",
    "dim_customers": "0",
}


def lapsed_customer_erasure(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    cut_off: dt.date = dt.date(2025, 1, 1),
) -> DataFrame:
    """Copy the silver, fact and customer tables, erasing cards with no sign-up or purchase since ``cut_off``.

    Their sales are kept but anonymised. Lapsed card IDs are never written, even to scratch space. Each table is written
    once, so ``output`` contains no earlier version; a different cut-off requires a new ``output``. Counts of erased
    customers and changed rows are published as ``metrics``. Returns the row count and amount per table and card.
    """
    folder = resolve_output_folder(spark, "erasure", output)
    label = f"{cut_off:%Y%m%d}"
    targets = {
        name: BatchTable(spark, f"{folder}/{name}", TABLE_SCHEMAS[name])
        for name in _AMOUNT_EXPRESSIONS
    }
    if any(
        batch.label != label
        for target in targets.values()
        for batch in target.batches()
    ):
        raise ValueError(
            f"{folder} holds tables that were erased by another cut-off; name a new output"
        )
    with Scratch(spark) as scratch:
        active_cards = scratch.stage(
            _find_active_cards(spark, tables, cut_off).withColumn("in_use", F.lit(True))
        )
        for name, target in targets.items():
            flagged = join_dimension(
                read_table(spark, tables, name), active_cards, "customer_id"
            )
            anonymised = flagged.withColumn(
                "customer_id", F.when(F.col("in_use"), F.col("customer_id"))
            )
            target.write(
                flagged.filter("in_use") if name == "dim_customers" else anonymised,
                0,
                label,
            )
        source_totals = _aggregate_by_card(
            {name: read_table(spark, tables, name) for name in targets}
        ).dropna(subset="customer_id")
        changed_row_counts = [
            F.sum(F.when(F.col("table_name") == name, F.col("row_count")))
            for name in targets
        ]
        erased_totals = source_totals.join(active_cards, "customer_id", "left").filter(
            "in_use IS NULL"
        )
        counts = erased_totals.agg(
            F.count_distinct("customer_id"), *changed_row_counts
        ).first()
    metric_names = ["customers_erased", *(f"{name}_rows_changed" for name in targets)]
    report_metrics(
        spark, folder, {name: count or 0 for name, count in zip(metric_names, counts)}
    )
    return _aggregate_by_card({name: target.read() for name, target in targets.items()})


def _find_active_cards(
    spark: SparkSession, tables: Tables, cut_off: dt.date
) -> DataFrame:
    activity_dfs = [
        read_table(spark, tables, "dim_customers").filter(
            F.col("join_date") >= cut_off.isoformat()
        ),
        dated_facts(spark, tables).filter(F.col("full_date") >= cut_off.isoformat()),
        read_silver_since(spark, tables, cut_off),
    ]
    return (
        reduce(DataFrame.union, [df.select("customer_id") for df in activity_dfs])
        .dropna()
        .distinct()
    )


def _aggregate_by_card(tables: dict[str, DataFrame]) -> DataFrame:
    amount_dfs = [
        df.select(
            F.lit(name).alias("table_name"),
            "customer_id",
            F.expr(_AMOUNT_EXPRESSIONS[name]).alias("amount"),
        )
        for name, df in tables.items()
    ]
    grouped = reduce(DataFrame.union, amount_dfs).groupBy("table_name", "customer_id")
    return grouped.agg(
        F.count("*").alias("row_count"), sum_or_zero("amount").alias("amount")
    )
