"""Live metrics table: one string-valued entry per store name with its latest one-minute sales total."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.checks import is_non_empty
from tillhouse.functions.times import parse_utc_timestamp, format_utc_timestamp
from tillhouse.plans.sales import with_store
from tillhouse.schemas import TOTAL

KEY_PREFIX = "live_metrics:store:"


def metric_key(store_name_col: str) -> Column:
    """Build the entry key from the given store name column."""
    return F.concat(F.lit(KEY_PREFIX), F.col(store_name_col)).alias("metric_key")


def filter_dashboard_lines(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Keep the lines eligible for the dashboard: those with a timestamp, an amount and a store name."""
    valid_lines = lines.dropna(subset=["sale_timestamp", "line_item_total"])
    return with_store(valid_lines, stores, "store_name").filter(
        is_non_empty("store_name")
    )


def get_latest_entries(totals: DataFrame) -> DataFrame:
    """Build an entry for each store's latest window from ``store_name``, ``window_end`` and ``total_sales``."""
    latest = totals.groupBy("store_name").agg(
        F.max(F.struct("window_end", "total_sales")).alias("newest")
    )
    return latest.select(
        metric_key("store_name"),
        format_utc_timestamp("newest.window_end").alias("last_updated"),
        F.col("newest.total_sales").cast("string").alias("total_sales_last_minute"),
    )


def merge_entries(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``existing``, keeping existing entries with a valid, strictly later timestamp."""

    def nest_values(df: DataFrame, alias: str) -> DataFrame:
        return df.select(
            "metric_key",
            F.struct("last_updated", "total_sales_last_minute").alias(alias),
        )

    joined = nest_values(existing, "old").join(
        nest_values(updates, "new"), "metric_key", "full"
    )
    old_is_later = parse_utc_timestamp(F.col("old.last_updated")) > parse_utc_timestamp(
        F.col("new.last_updated")
    )
    entry = F.when(F.col("new").isNull() | old_is_later, F.col("old")).otherwise(
        F.col("new")
    )
    return joined.select("metric_key", entry.alias("entry")).select(
        "metric_key", "entry.*"
    )


def parse_entries(entries: DataFrame) -> DataFrame:
    """Parse entries into typed ``store_name``, ``total_sales`` and ``last_updated``; malformed values become null."""
    return entries.select(
        F.substr("metric_key", F.lit(len(KEY_PREFIX) + 1)).alias("store_name"),
        F.col("total_sales_last_minute").try_cast(TOTAL).alias("total_sales"),
        parse_utc_timestamp(F.col("last_updated")).alias("last_updated"),
    )


def has_valid_total() -> Column:
    """Return whether an entry's total is well formed."""
    return F.col("total_sales_last_minute").rlike(r"^-?\d{1,18}\.\d\d\z")


def get_dashboard_entries(entries: DataFrame, stores: DataFrame) -> DataFrame:
    """Return the parsed entries that match a known store name and have a well-formed total."""
    valid_entries = entries.filter(has_valid_total())
    return parse_entries(
        valid_entries.join(
            stores.select(metric_key("store_name")), "metric_key", "left_semi"
        )
    )
