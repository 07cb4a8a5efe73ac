"""Customer segmentation using k-means on recency, frequency and monetary (RFM) features."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tillhouse.plans.star import compute_customer_rfm
from tillhouse.schemas import INT, build_schema
from tillhouse.sources.batches import SnapshotTable
from tillhouse.sources.scratch import resolve_output_folder
from tillhouse.sources.tables import Tables, literal_table

RFM_COLUMNS = ("recency_days", "sale_count", "amount")

_VECTOR_TYPE = ArrayType(DoubleType())
_MODEL_SCHEMA = build_schema(
    segment=INT, centre=_VECTOR_TYPE, means=_VECTOR_TYPE, deviations=_VECTOR_TYPE
)


@dataclass(frozen=True)
class SegmentModel:
    """Scaling parameters for the log-transformed RFM features, and the cluster centres in standardised space."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(
        cls, customers: DataFrame, segments: int, starts: int = 1
    ) -> "SegmentModel":
        """Fit up to ``segments`` clusters; there are fewer only if there are fewer distinct feature vectors.

        k-means converges to a local optimum, so it runs ``starts`` times and the lowest-cost model is kept.
        """
        log_cols = _log_transform_rfm()
        count, means, deviations = customers.agg(
            F.count("*"),
            F.array([F.avg(x) for x in log_cols]),
            F.array([F.stddev_pop(x) for x in log_cols]),
        ).first()
        if not count:
            origin = [0.0] * len(RFM_COLUMNS)
            return cls(origin, origin, [origin])
        features = customers.select(
            array_to_vector(F.array(_standardise_rfm(means, deviations))).alias(
                "features"
            )
        )
        models = [
            KMeans(k=segments, seed=seed, maxIter=100, tol=0.005).fit(features)
            for seed in range(starts)
        ]
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        return cls(
            means,
            deviations,
            sorted(centre.tolist() for centre in best_model.clusterCenters()),
        )

    def assign(self, customers: DataFrame) -> DataFrame:
        """Add ``segment``, the index of the nearest cluster centre, to any DataFrame with the RFM columns."""
        features = _standardise_rfm(self.means, self.deviations)
        distances = [
            F.struct(
                sum((x - c) ** 2 for x, c in zip(features, centre)).alias("distance"),
                F.lit(i).alias("segment"),
            )
            for i, centre in enumerate(self.centres)
        ]
        return customers.withColumn(
            "segment", F.array_min(F.array(distances))["segment"]
        )

    def save(self, spark: SparkSession, output: str) -> None:
        """Write the model to the ``segment_model`` table under ``output``, one row per segment."""
        rows = [
            (segment, centre, self.means, self.deviations)
            for segment, centre in enumerate(self.centres)
        ]
        _open_model_table(spark, output).write(
            literal_table(spark, _MODEL_SCHEMA, rows)
        )

    @classmethod
    def load(cls, spark: SparkSession, output: str) -> "SegmentModel":
        """Load the latest model saved under ``output``."""
        rows = sorted(_open_model_table(spark, output).read().collect())
        if not rows:
            raise FileNotFoundError(f"no segment model in {output}")
        return cls(rows[0].means, rows[0].deviations, [row.centre for row in rows])


def customer_segments(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    segments: int = 5,
    starts: int = 1,
) -> DataFrame:
    """Assign every customer to a segment, and save the model so that new customers can be scored later."""
    customers = compute_customer_rfm(spark, tables)
    model = SegmentModel.fit(customers, segments, starts)
    model.save(spark, resolve_output_folder(spark, "segments", output))
    return model.assign(customers)


def _log_transform_rfm() -> list[Column]:
    """Log-transform the RFM columns so that a few outliers do not each form their own cluster."""
    return [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in RFM_COLUMNS
    ]


def _standardise_rfm(means: list[float], deviations: list[float]) -> list[Column]:
    return [
        (value - mean) / deviation if deviation else F.lit(0.0)
        for value, mean, deviation in zip(_log_transform_rfm(), means, deviations)
    ]


def _open_model_table(spark: SparkSession, output: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{output}/segment_model", _MODEL_SCHEMA)
