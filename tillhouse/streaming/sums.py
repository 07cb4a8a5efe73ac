"""Incremental totals stored in a table instead of the state store, to allow arbitrarily late data and retractions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.batches import UpsertTable


def add_to_totals(
    totals: UpsertTable,
    deltas: DataFrame,
    batch_id: int,
    key_filter: Column,
    delete_condition: Column | None = None,
) -> None:
    """Add ``deltas`` to the totals as of the start of batch ``batch_id``, and upsert only the affected groups.

    ``key_filter`` is a predicate on the key columns that must match every affected group. Groups whose updated
    sums satisfy ``delete_condition`` are deleted.
    """
    existing = totals.read(batch_id, lambda df: df.filter(key_filter))
    sum_exprs = [
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in existing.drop(*totals.key).schema
    ]
    combined = deltas.select(
        *existing.columns, F.lit(True).alias("touched")
    ).unionByName(existing, allowMissingColumns=True)
    updated_totals = combined.groupBy(*totals.key).agg(
        *sum_exprs, F.bool_or("touched").alias("touched")
    )
    totals.upsert(updated_totals.filter("touched"), batch_id, delete_condition)
