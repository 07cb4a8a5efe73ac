"""Publish and read model evaluation metrics."""

import logging
from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.types import DoubleType

from tillhouse.schemas import TEXT, build_schema
from tillhouse.sources.batches import SnapshotTable
from tillhouse.sources.tables import literal_table

METRIC_SCHEMA = build_schema(metric=TEXT, value=DoubleType())

log = logging.getLogger(__name__)


def report_metrics(
    spark: SparkSession, output: str, metrics: Mapping[str, float | None]
) -> None:
    """Log the metrics and write them to the ``metrics`` table in the job's output folder."""
    log.info(
        "%s: %s",
        output,
        ", ".join(f"{name}={value}" for name, value in metrics.items()),
    )
    SnapshotTable(spark, f"{output}/metrics", METRIC_SCHEMA).write(
        literal_table(spark, METRIC_SCHEMA, list(metrics.items()))
    )


def read_metrics(spark: SparkSession, output: str) -> dict[str, float | None]:
    """Read the latest run's metrics from an output folder."""
    return dict(
        SnapshotTable(spark, f"{output}/metrics", METRIC_SCHEMA).read().collect()
    )
