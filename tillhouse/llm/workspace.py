"""Scratch storage for multi-job corpus operators, and checkpoints that survive a failed run."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import default_setting
from tillhouse.sources import folders
from tillhouse.sources.scratch import Scratch

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace(Scratch):
    """Scratch storage that enables shuffle file cleanup when staging, unless the session already configures it.

    A staged table's shuffle files are never read again and would otherwise fill executor disks until garbage collection.
    """

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` and return a DataFrame that scans the stored result."""
        with default_setting(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
            return super().stage(df)


def load_or_compute(
    spark: SparkSession, folder: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load the checkpoint in ``folder``, first writing the result of ``compute`` if no completed one exists.

    Each attempt writes to a new subfolder, so partial output from a failed attempt is never read or overwritten.
    """
    if not (attempt_path := find_completed_attempt(spark, folder)):
        attempt_path = f"{folder}/attempt-{uuid.uuid4().hex}"
        compute().write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(attempt_path)
    return spark.read.parquet(attempt_path)


def find_completed_attempt(spark: SparkSession, folder: str) -> str | None:
    """Return the Parquet path of a completed :func:`load_or_compute` attempt, or ``None`` if there is none."""
    attempt_paths = (
        f"{folder}/{name}" for name in sorted(folders.list_child_names(spark, folder))
    )
    return next(
        (path for path in attempt_paths if folders.exists(spark, f"{path}/_SUCCESS")),
        None,
    )
