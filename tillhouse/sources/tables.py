"""Readers for named input tables.

Every job takes its inputs as ``tables``, which is either

* a folder containing ``<name>.parquet`` (a file or a folder) for each table, or
* a mapping from table name to a Parquet path or to a DataFrame, such as the Kafka stream from
  :mod:`tillhouse.sources.topic` or a warehouse table. A table that is expensive to open can be passed
  as a callable to load it lazily.
"""

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.times import day_start
from tillhouse.schemas import SILVER_SCHEMA, TABLE_SCHEMAS
from tillhouse.sources import folders

Tables = (
    str | PathLike | Mapping[str, str | PathLike | DataFrame | Callable[[], DataFrame]]
)

# Input with less than this per core has too few Parquet row groups to keep the cores busy.
_MIN_BYTES_PER_CORE = 32 << 20

# By default, the file source skips files over a week older than the newest one, which would miss restored files.
_MAX_FILE_AGE = "1000000d"


def resolve_table(tables: Tables, name: str) -> str | DataFrame:
    """Return a table's path, or its DataFrame if the caller supplied one."""
    if not isinstance(tables, Mapping):
        return f"{str(tables).rstrip('/')}/{name}.parquet"
    if name not in tables:
        raise ValueError(f"no source was given for the table {name}")
    source = tables[name]() if callable(tables[name]) else tables[name]
    return source if isinstance(source, DataFrame) else str(source)


def is_stream(tables: Tables, name: str) -> bool:
    """Return whether the table was supplied as a streaming DataFrame."""
    source = resolve_table(tables, name)
    return isinstance(source, DataFrame) and source.isStreaming


def read_table(spark: SparkSession, tables: Tables, name: str) -> DataFrame:
    """Read a table's current contents. For a streaming sink's folder, only committed files are read."""
    return _read_raw_table(spark, tables, name).to(TABLE_SCHEMAS[name])


def read_silver_since(
    spark: SparkSession, tables: Tables, start_date: dt.date
) -> DataFrame:
    """Read silver lines sold on or after ``start_date`` (UTC), pruning earlier partitions if silver is compacted."""
    silver = _read_raw_table(spark, tables, "silver_sales")
    if "sale_date" in silver.columns:
        silver = silver.filter(F.col("sale_date") >= start_date.isoformat())
    return silver.filter(F.col("sale_timestamp") >= day_start(start_date)).to(
        SILVER_SCHEMA
    )


def read_tables(spark: SparkSession, tables: Tables, *names: str) -> list[DataFrame]:
    """Read the named tables, in the order given."""
    return [read_table(spark, tables, name) for name in names]


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can eliminate from joins and unions."""
    columns = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(0).selectExpr(*columns).limit(0)


def literal_table(
    spark: SparkSession, schema: StructType, rows: Sequence[Sequence]
) -> DataFrame:
    """Build a small DataFrame from literals, avoiding the Python workers that ``createDataFrame`` would start."""
    if not rows:
        return empty_table(spark, schema)
    structs = [
        F.struct([F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, schema)])
        for row in rows
    ]
    return spark.range(0, 1, 1, 1).select(F.inline(F.array(structs)))


def stream_table(spark: SparkSession, tables: Tables, name: str) -> DataFrame:
    """Read a table as a stream, starting from its earliest row."""
    source = resolve_table(tables, name)
    if not isinstance(source, DataFrame):
        return stream_parquet(spark, source, TABLE_SCHEMAS[name])
    if not source.isStreaming:
        raise ValueError(
            f"{name} must be a Parquet path or a streaming DataFrame to be read as a stream"
        )
    return source.select(*TABLE_SCHEMAS[name].names)


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, **options
) -> DataFrame:
    """Stream a single Parquet file, or a folder's files as they arrive."""
    if folders.is_file(spark, path):
        # The file source only accepts folders and glob patterns, so convert the file path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return (
        spark.readStream.schema(schema)
        .options(maxFileAge=_MAX_FILE_AGE, **options)
        .parquet(path)
    )


def read_messages(spark: SparkSession, tables: Tables) -> DataFrame:
    """Read the message log, partitioned for parsing on all cores."""
    return repartition_for_parsing(read_table(spark, tables, "till_messages"))


def stream_messages(spark: SparkSession, tables: Tables) -> DataFrame:
    """Stream messages from the earliest offset, partitioned for parsing on all cores."""
    messages = stream_table(spark, tables, "till_messages")
    if is_stream(tables, "till_messages"):
        return messages
    return repartition_for_parsing(messages, read_table(spark, tables, "till_messages"))


def repartition_for_parsing(
    messages: DataFrame, backlog: DataFrame | None = None
) -> DataFrame:
    """Repartition a log of a few small files across all cores, since parsing costs far more than the shuffle.

    Larger logs are parsed without a shuffle. For a stream, pass ``backlog`` to estimate the input size.
    """
    spark = messages.sparkSession
    cores = spark.sparkContext.defaultParallelism
    files = (messages if backlog is None else backlog).inputFiles()
    if (
        0 < len(files) < cores
        and sum(folders.get_file_size(spark, f) for f in files)
        < cores * _MIN_BYTES_PER_CORE
    ):
        return messages.repartition(cores, "msg_offset")
    return messages


def _read_raw_table(spark: SparkSession, tables: Tables, name: str) -> DataFrame:
    """Read a table, keeping any extra columns such as partition columns."""
    source = resolve_table(tables, name)
    return (
        source
        if isinstance(source, DataFrame)
        else spark.read.schema(TABLE_SCHEMAS[name]).parquet(source)
    )
