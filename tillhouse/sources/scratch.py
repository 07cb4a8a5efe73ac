"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

An intermediate result that is used more than once is written there as a table. That cuts its lineage in
a way that survives the loss of any executor, and it gives the planner the result's true size, so Spark
broadcasts it only if it really is small and can split it if it is skewed.
"""

import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.sources.folders import hadoop_path


def get_shared_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary folder in local mode only."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master != "local" and not sc.master.startswith(("local[", "local-cluster[")):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_root(spark)}/tillhouse/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(
    spark: SparkSession, job_name: str, output: str | None
) -> str:
    """Return a job's output folder: ``output`` if given, otherwise a new path under the shared folder."""
    return str(output).rstrip("/") if output else new_scratch_path(spark, job_name)


class Scratch:
    """A private folder for intermediate tables.

    It is deleted at the end of a ``with`` block or, without one, when the application exits.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._path = new_scratch_path(spark, "scratch")
        self._system, self._location = hadoop_path(spark, self._path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and return a DataFrame that reads it back."""
        path = f"{self._path}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def stage_measured(self, df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
        """Stage ``df`` and compute the aggregate ``metric`` in the same pass."""
        observation = Observation()
        staged = self.stage(df.observe(observation, metric.alias("measure")))
        return staged, observation.get["measure"]

    def stage_counted(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Stage ``df`` and count its rows in the same pass."""
        return self.stage_measured(df, F.count("*"))
