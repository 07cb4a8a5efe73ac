"""Churn prediction: the probability that a customer makes no purchase within the prediction horizon."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.models.metrics import report_metrics
from tillhouse.plans.star import dated_facts
from tillhouse.sources.scratch import Scratch, resolve_output_folder
from tillhouse.sources.tables import Tables

HORIZON_DAYS = 60


def customer_churn_scores(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return churn scores as of ``horizon_days`` before the latest purchase, along with the observed outcomes.

    A logistic regression is trained on a customer snapshot from one horizon before that cutoff. Its labels
    are known at the cutoff, so no later data leaks into the model. ROC AUC and mean squared error are
    published to ``metrics``, each with a simple baseline.
    """
    scratch = Scratch(spark)
    purchases = dated_facts(spark, tables, "customer_id").select(
        "customer_id", F.unix_date("full_date").alias("day")
    )
    visits, last_day = scratch.stage_measured(purchases.distinct(), F.max("day"))
    cutoff_day = (last_day or 0) - horizon_days
    is_training = F.col("as_of") < cutoff_day
    customer_features, (training_count, churned_count) = scratch.stage_measured(
        _build_customer_features(
            visits, [cutoff_day - horizon_days, cutoff_day], horizon_days
        ),
        F.array(F.count_if(is_training), F.count_if(is_training & F.col("churned"))),
    )
    if 0 < churned_count < training_count:
        probability = _fit(customer_features.filter(is_training))
    else:
        # Training requires both classes, so fall back to the Laplace-smoothed base rate.
        probability = F.lit((churned_count + 1) / (training_count + 2))
    scores = customer_features.filter(~is_training).select(
        "customer_id", "recency_days", "churned", probability.alias("churn_probability")
    )
    report_metrics(
        spark, resolve_output_folder(spark, "churn", output), _evaluate_scores(scores)
    )
    return scores


def _build_customer_features(
    visits: DataFrame, as_of_days: Sequence[int], horizon_days: int
) -> DataFrame:
    """Build point-in-time ``features`` and the subsequent ``churned`` label for customers seen by each ``as_of`` day."""
    days_ago = F.col("as_of") - F.col("day")
    visit_stats = (
        visits.withColumn("as_of", F.explode(F.lit(list(as_of_days))))
        .groupBy("customer_id", "as_of")
        .agg(
            F.min(F.when(days_ago >= 0, days_ago)).alias("recency_days"),
            F.max(days_ago).alias("tenure"),
            F.count_if(days_ago >= 0).alias("visits"),
            F.count_if(days_ago.between(0, horizon_days - 1)).alias("latest_visits"),
            F.count_if(days_ago.between(0, 3 * horizon_days - 1)).alias(
                "recent_visits"
            ),
            (F.count_if(days_ago.between(-horizon_days, -1)) == 0).alias("churned"),
        )
        .filter(F.col("visits") > 0)
    )
    visit_rate = F.col("visits") / (F.col("tenure") + horizon_days)
    missed_visits = F.col("recency_days") * visit_rate
    features = [
        F.log1p(value)
        for value in ("recency_days", "latest_visits", "recent_visits", missed_visits)
    ]
    return visit_stats.select(
        "customer_id",
        "as_of",
        "recency_days",
        "churned",
        F.array(F.log(visit_rate), *features).alias("features"),
    )


def _fit(training_df: DataFrame) -> Column:
    """Fit a logistic regression and return its probability as a standalone column expression over ``features``."""
    labelled_df = training_df.select(
        array_to_vector(F.col("features")), F.col("churned").cast("double")
    )
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(
        labelled_df.toDF("features", "label")
    )
    terms = [
        F.col("features")[index] * float(weight)
        for index, weight in enumerate(model.coefficients)
    ]
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def _evaluate_scores(scores: DataFrame) -> dict[str, float | None]:
    predictions = scores.select(
        F.col("churned").cast("double").alias("label"),
        F.col("recency_days").cast("double"),
        "churn_probability",
    )
    model_mse, baseline_mse = predictions.agg(
        F.avg((F.col("churn_probability") - F.col("label")) ** 2), F.var_pop("label")
    ).first()

    def compute_roc_auc(score_column: str) -> float | None:
        return (
            BinaryClassificationEvaluator(rawPredictionCol=score_column).evaluate(
                predictions
            )
            if baseline_mse
            else None
        )

    return {
        "model_auc": compute_roc_auc("churn_probability"),
        "recency_auc": compute_roc_auc("recency_days"),
        "model_squared_error": model_mse,
        "constant_squared_error": baseline_mse,
    }
