"""Product catalogue history, built from base rows and an unvalidated change log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.checks import any_null, any_too_long, first_failed_check
from tillhouse.operators.lookups import join_dimension
from tillhouse.operators.ordering import top_n_per_group
from tillhouse.plans.facts import filter_accepted

PRODUCT_ATTRIBUTES = ("product_name", "category")


def validate_changes(changes: DataFrame) -> DataFrame:
    """Add ``reason``: why a change is rejected, or null if it is valid."""
    checks = {
        "no_product": any_null("product_id"),
        "no_time": any_null("changed_at"),
        "too_long": any_too_long(*PRODUCT_ATTRIBUTES),
    }
    return changes.withColumn("reason", first_failed_check(checks))


def get_current_products(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the latest state of each product after all valid changes, breaking ties by highest ``change_id``."""
    newest_first = [F.desc_nulls_last("changed_at"), F.desc("change_id")]
    latest = top_n_per_group(
        _union_product_states(products, changes),
        ["product_id"],
        newest_first,
        1,
        "_rank",
    )
    return latest.select("product_id", *PRODUCT_ATTRIBUTES)


def build_product_versions(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Build SCD Type 2 product versions, valid from ``valid_from`` (inclusive) to ``valid_until`` (exclusive).

    A null bound is open-ended. Of a product's changes with the same timestamp, only the highest ``change_id`` is kept.
    """
    states = _union_product_states(products, changes)
    versions = top_n_per_group(
        states, ["product_id", "changed_at"], [F.desc("change_id")], 1, "_rank"
    )
    window = Window.partitionBy("product_id").orderBy(F.asc_nulls_first("changed_at"))
    return versions.select(
        "product_id",
        *PRODUCT_ATTRIBUTES,
        F.col("changed_at").alias("valid_from"),
        F.lead("changed_at").over(window).alias("valid_until"),
    )


def valid_between(start: Column, end: Column) -> Column:
    """Return whether a product version's validity period overlaps the range ``start`` to ``end``, inclusive."""
    has_started = F.col("valid_from").isNull() | (F.col("valid_from") <= end)
    return has_started & (
        F.col("valid_until").isNull() | (start < F.col("valid_until"))
    )


def with_product_as_of(
    lines: DataFrame, versions: DataFrame, time_col: str
) -> DataFrame:
    """Add each line's product attributes as of ``time_col``, or nulls if the product was unknown at that time."""
    joined = join_dimension(
        lines,
        versions,
        "product_id",
        where=valid_between(F.col(time_col), F.col(time_col)),
    )
    return joined.drop("valid_from", "valid_until")


def _union_product_states(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Union the valid changes with the base rows, which have a null ``changed_at``."""
    return filter_accepted(validate_changes(changes)).unionByName(
        products, allowMissingColumns=True
    )
