"""Forecast daily revenue per store.

A single store's daily revenue is too noisy to estimate trend and weekly seasonality, so the model is
top-down. The daily forecast is the product of

* the chain's weekly revenue, exponentially smoothed;
* the store's share of that revenue, smoothed with the half-life that performed best in a backtest; and
* the weekday's share of the store's weekly revenue, shrunk towards the chain's seasonality for stores with
  little history.

Outliers, such as a backlog booked on a single date, are capped before training.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import zero_if_null
from tillhouse.models.metrics import report_metrics
from tillhouse.plans.star import dated_facts
from tillhouse.sources.scratch import Scratch, resolve_output_folder
from tillhouse.sources.tables import Tables

HORIZON_DAYS = 28

# Half-lives in weeks.
_CHAIN_HALF_LIFE = 4
_STORE_HALF_LIVES = (2, 4, 8, 16, 32)

# Number of fact rows at which a store's own weekly seasonality has the same weight as the chain's.
_SEASONALITY_PRIOR_FACTS = 20_000

# Cap daily training revenue at this multiple of the store's highest non-outlier day. None disables capping.
SPIKE_FACTOR = 2
_SPIKE_BASELINE_QUANTILE = 0.99


def store_sales_forecast(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    horizon_days: int = HORIZON_DAYS,
    spike_factor: int | None = SPIKE_FACTOR,
) -> DataFrame:
    """Hold out the last ``horizon_days``, train on the earlier days, and return forecasts alongside actuals.

    Squared errors for the model and a seasonal naive baseline (repeating the last week) are published to ``metrics``.
    """
    scratch = Scratch(spark)
    daily_revenue, last_day = scratch.stage_measured(
        aggregate_daily_revenue(dated_facts(spark, tables, "store_id")), F.max("day")
    )
    origin = (last_day or 0) - horizon_days
    forecasts = forecast_revenue(
        daily_revenue.filter(F.col("day") <= origin), origin, horizon_days, spike_factor
    )

    actuals = daily_revenue.select("store_id", "day", F.col("amount").alias("actual"))
    last_week = daily_revenue.filter(F.col("day").between(origin - 6, origin)).select(
        "store_id", _weekday().alias("weekday"), F.col("amount").alias("repeated")
    )
    comparison = (
        forecasts.withColumn("weekday", _weekday())
        .join(actuals, ["store_id", "day"], "left")
        .join(last_week, ["store_id", "weekday"], "left")
    )
    errors = F.struct(
        _squared_error(F.col("forecast")).alias("model_squared_error"),
        _squared_error(zero_if_null("repeated")).alias("repeated_week_squared_error"),
    )
    result, metrics = scratch.stage_measured(comparison, errors)
    report_metrics(
        spark, resolve_output_folder(spark, "forecast", output), metrics.asDict()
    )
    return result.select(
        "store_id",
        F.date_from_unix_date("day").alias("forecast_date"),
        zero_if_null("actual").alias("actual_amount"),
        F.col("forecast").alias("forecast_amount"),
    )


def aggregate_daily_revenue(facts: DataFrame) -> DataFrame:
    """Aggregate revenue (``amount``) and row count (``facts``) by store and ``day`` (``full_date`` in epoch days)."""
    return facts.groupBy("store_id", F.unix_date("full_date").alias("day")).agg(
        zero_if_null(F.sum("total_amount")).alias("amount"), F.count("*").alias("facts")
    )


def forecast_revenue(
    history: DataFrame,
    origin: int,
    horizon_days: int = HORIZON_DAYS,
    spike_factor: int | None = SPIKE_FACTOR,
) -> DataFrame:
    """Return a ``forecast`` per store and ``day`` after ``origin``.

    ``history`` is the output of :func:`aggregate_daily_revenue` up to and including ``origin``.
    """
    if spike_factor:
        history = _cap_spikes(history, spike_factor)
    backtest_origin = origin - horizon_days
    backtest = _predict(
        history.filter(F.col("day") <= backtest_origin),
        backtest_origin,
        horizon_days,
        _STORE_HALF_LIVES,
    )
    backtest_errors = (
        backtest.join(
            history.withColumnRenamed("amount", "actual"), ["store_id", "day"], "left"
        )
        .groupBy("half_life")
        .agg(_squared_error(F.col("forecast")).alias("error"))
    )
    best_candidate = backtest_errors.orderBy("error", F.desc("half_life")).first()
    half_life = best_candidate.half_life if best_candidate else _STORE_HALF_LIVES[-1]
    return _predict(history, origin, horizon_days, [half_life]).drop("half_life")


def _cap_spikes(history: DataFrame, factor: int) -> DataFrame:
    """Cap daily revenue at ``factor`` times the store's maximum after excluding its top 1% of days."""
    store_window = Window.partitionBy("store_id")
    ranked = history.withColumn(
        "ordinary",
        F.cume_dist().over(store_window.orderBy("amount", "day"))
        <= _SPIKE_BASELINE_QUANTILE,
    )
    cap = factor * F.max(
        F.when(F.col("ordinary") & (F.col("amount") > 0), F.col("amount"))
    ).over(store_window)
    return ranked.withColumn("amount", F.least("amount", cap)).drop("ordinary")


def _predict(
    history: DataFrame, origin: int, horizon_days: int, half_lives: Sequence[int]
) -> DataFrame:
    """Forecast revenue for each candidate half-life. Each window partition holds only one row per store."""
    amount = F.greatest(F.col("amount").cast("double"), F.lit(0.0))
    weeks_ago = F.floor((origin - F.col("day")) / 7)
    store_stats = (
        history.withColumn("half_life", F.explode(F.lit(list(half_lives))))
        .groupBy("half_life", "store_id")
        .agg(
            F.sum(amount * F.pow(0.5, weeks_ago / _CHAIN_HALF_LIFE)).alias("recent"),
            F.sum(amount * F.pow(0.5, weeks_ago / F.col("half_life"))).alias("weight"),
            F.array(
                [
                    F.sum(F.when(_weekday() == day, amount).otherwise(0))
                    for day in range(7)
                ]
            ).alias("week"),
            F.sum(amount).alias("revenue"),
            F.sum("facts").alias("facts"),
            (origin + 1 - F.min("day")).alias("days"),
        )
    )

    def sum_over_chain(value: Column | str) -> Column:
        return F.sum(value).over(Window.partitionBy("half_life"))

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))

    decay = 0.5 ** (1 / _CHAIN_HALF_LIFE)
    history_weeks = F.max("days").over(Window.partitionBy("half_life")) / 7
    chain_weekly_revenue = (
        sum_over_chain("recent") * (1 - decay) / (1 - F.pow(decay, history_weeks))
    )
    store_weight = F.col("facts") / (F.col("facts") + _SEASONALITY_PRIOR_FACTS)
    seasonality = [
        store_weight * safe_divide(weekday_revenue, F.col("revenue"))
        + (1 - store_weight)
        * safe_divide(sum_over_chain(weekday_revenue), sum_over_chain("revenue"))
        for weekday_revenue in (F.col("week")[day] for day in range(7))
    ]
    fitted = store_stats.select(
        "half_life",
        "store_id",
        (
            chain_weekly_revenue
            * safe_divide(F.col("weight"), sum_over_chain("weight"))
        ).alias("level"),
        F.array(seasonality).alias("pattern"),
    )
    future_days = fitted.withColumn(
        "day", F.explode(F.sequence(F.lit(origin + 1), F.lit(origin + horizon_days)))
    )
    forecast = F.round(F.col("level") * F.col("pattern")[_weekday()], 2)
    return future_days.select(
        "half_life", "store_id", "day", forecast.alias("forecast")
    )


def _weekday() -> Column:
    return F.pmod("day", F.lit(7))


def _squared_error(prediction: Column) -> Column:
    return F.sum(
        F.pow(prediction.cast("double") - zero_if_null("actual").cast("double"), 2)
    )
