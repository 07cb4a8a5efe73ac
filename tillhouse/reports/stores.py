"""Store reports.

Facts are pre-aggregated by store and day (or month) before any window function runs, so a window
partition has at most one row per date, regardless of the store's sales volume.
"""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.functions.money import zero_if_null, safe_divide, sum_or_zero
from tillhouse.functions.times import utc_date, utc_hour
from tillhouse.plans.facts import deduplicate_lines
from tillhouse.plans.star import dated_facts, aggregate_daily_store_sales
from tillhouse.schemas import TOTAL
from tillhouse.sources.tables import Tables, read_table, read_tables

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)


def store_weekday_pivot(spark: SparkSession, tables: Tables) -> DataFrame:
    """Pivot revenue by weekday, with one row per store in ``dim_stores``."""
    weekday_sales = (
        dated_facts(spark, tables, "store_id")
        .groupBy("store_id", F.weekday("full_date").alias("weekday"))
        .agg(F.sum("total_amount").alias("amount"))
    )
    weekday_columns = [
        sum_or_zero(F.when(F.col("weekday") == index, F.col("amount"))).alias(name)
        for index, name in enumerate(WEEKDAYS)
    ]
    return (
        read_table(spark, tables, "dim_stores")
        .join(weekday_sales, "store_id", "left")
        .groupBy("store_id", "store_name")
        .agg(*weekday_columns, sum_or_zero("amount").alias("all_days"))
    )


def store_hourly_traffic(spark: SparkSession, tables: Tables) -> DataFrame:
    """Aggregate sales by store, weekday (Monday is 1) and UTC hour, for staff planning.

    Reads the deduplicated silver table, since the warehouse does not store the time of day.
    """
    silver = read_table(spark, tables, "silver_sales")
    # Deduplication always prefers a non-null timestamp, so both filters can safely be applied before it.
    lines = deduplicate_lines(
        silver.filter(
            F.col("transaction_id").isNotNull() & F.col("sale_timestamp").isNotNull()
        )
    )
    sale_date = utc_date("sale_timestamp")
    time_keys = [
        (F.weekday(sale_date) + 1).alias("weekday_number"),
        utc_hour("sale_timestamp").alias("hour_of_day"),
    ]
    return lines.groupBy("store_id", *time_keys).agg(
        F.count_distinct("transaction_id").alias("sale_count"),
        F.count_distinct(sale_date).alias("day_count"),
        sum_or_zero("line_item_total").alias("amount"),
    )


def store_daily_trend(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return daily, rolling seven-day and month-to-date revenue for every store and date in the dimensions."""
    stores, dates = read_tables(spark, tables, "dim_stores", "dim_date")
    # The report needs a row per store and date. The cross join is safe: neither dimension grows with sales volume.
    store_dates = stores.select("store_id").crossJoin(
        dates.select("full_date").dropna().distinct()
    )
    daily_sales = store_dates.join(
        aggregate_daily_store_sales(spark, tables), ["store_id", "full_date"], "left"
    )
    rolling_window = (
        Window.partitionBy("store_id")
        .orderBy(F.unix_date("full_date"))
        .rangeBetween(-6, 0)
    )
    month_window = Window.partitionBy(
        "store_id", F.trunc("full_date", "month")
    ).orderBy("full_date")
    return (
        daily_sales.withColumn("amount", zero_if_null("amount"))
        .withColumn("amount_7_days", F.sum("amount").over(rolling_window).cast(TOTAL))
        .withColumn("month_to_date", F.sum("amount").over(month_window).cast(TOTAL))
    )


def store_monthly_growth(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each store's monthly revenue with month-over-month and year-over-year growth.

    Growth is null unless the store had positive revenue in the exact comparison month.
    """
    monthly_sales = (
        dated_facts(spark, tables, "store_id")
        .groupBy("store_id", F.trunc("full_date", "month").alias("month_start"))
        .agg(sum_or_zero("total_amount").alias("amount"))
    )
    store_window = Window.partitionBy("store_id").orderBy("month_number")

    def lag_amount(months_back: int):
        return F.max("amount").over(
            store_window.rangeBetween(-months_back, -months_back)
        )

    def growth_rate(base_column: str):
        return F.when(
            F.col(base_column) > 0,
            safe_divide(F.col("amount") - F.col(base_column), F.col(base_column)),
        )

    return (
        monthly_sales.withColumn(
            "month_number", F.year("month_start") * 12 + F.month("month_start")
        )
        .withColumns({"previous_month": lag_amount(1), "previous_year": lag_amount(12)})
        .withColumns(
            {
                "month_growth": growth_rate("previous_month"),
                "year_growth": growth_rate("previous_year"),
            }
        )
        .drop("month_number")
    )


def store_sales_outliers(
    spark: SparkSession, tables: Tables, *, deviations: int = 5, min_peers: int = 8
) -> DataFrame:
    """Find days on which a store's revenue was an outlier for that weekday.

    An outlier differs from the median by more than ``deviations`` times the median absolute deviation (MAD),
    which is robust to outliers. Store and weekday groups with fewer than ``min_peers`` days of sales are skipped.
    """
    daily_sales = aggregate_daily_store_sales(spark, tables).withColumn(
        "weekday", F.weekday("full_date")
    )
    weekday_window = Window.partitionBy("store_id", "weekday")
    eligible = daily_sales.withColumn(
        "peers", F.count("*").over(weekday_window)
    ).filter(F.col("peers") >= min_peers)
    with_median = _with_lower_median(eligible, weekday_window, "amount", "usual_amount")
    with_deviation = with_median.withColumn(
        "distance", F.abs(F.col("amount") - F.col("usual_amount")).cast(TOTAL)
    )
    direction = F.when(F.col("amount") > F.col("usual_amount"), "high").otherwise("low")
    return (
        _with_lower_median(
            with_deviation, weekday_window, "distance", "usual_deviation"
        )
        .filter(
            (F.col("usual_deviation") > 0)
            & (F.col("distance") > F.col("usual_deviation") * deviations)
        )
        .select(
            "store_id",
            "full_date",
            "amount",
            "usual_amount",
            "usual_deviation",
            direction.alias("direction"),
        )
    )


def _with_lower_median(
    df: DataFrame, window: WindowSpec, column: str, alias: str
) -> DataFrame:
    """Add the lower median of ``column``. Unlike the built-in floating-point medians, this keeps decimals exact."""
    is_median = F.row_number().over(window.orderBy(column)) == F.ceil(
        F.col("peers") / 2
    )
    return df.withColumn(alias, F.when(is_median, F.col(column))).withColumn(
        alias, F.max(alias).over(window)
    )
