"""Helpers for running Arrow code over text DataFrames in bounded memory and joining the results back."""

import ctypes
import sys
import uuid
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import run_starts
from tillhouse.operators.lookups import prefilter_by_keys, split_by_keys

# Intermediate arrays use tens of bytes per byte of text, and are fastest when they fit in the CPU cache.
SLICE_BYTES = 1 << 20

# The JVM keeps several off-heap copies of each Arrow batch. A batch ends with the row that takes it past this size.
BATCH_BYTES = 1_000_000
_BATCH_LIMIT_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# A 128-bit hash of the text. Using it as the join key avoids the need for a unique or non-null document id.
TEXT_KEY = ["text_key_0", "text_key_1"]

Columns = Mapping[str, np.ndarray | pa.Array | list]


def text_or_empty(column: str) -> Column:
    """Return a text column as valid UTF-8, replacing null with the empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def text_key(text: Column) -> list[Column]:
    """Hash a text column into the ``TEXT_KEY`` columns."""
    return [
        F.xxhash64(F.lit(salt), text).alias(name) for salt, name in enumerate(TEXT_KEY)
    ]


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def iter_slices(values: pa.Array, slice_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a string or list array into slices of about ``slice_size`` bytes or elements, keeping each value whole."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    starts = run_starts(
        np.cumsum(lengths.fill_null(0).to_numpy(), dtype=np.int64) // slice_size
    ).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch by selecting and casting ``columns`` to match ``schema``."""

    def to_arrow_array(values, data_type: pa.DataType) -> pa.Array:
        if isinstance(values, np.ndarray) and values.dtype == np.uint64:
            values = values.view(np.int64)
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.record_batch(
        [to_arrow_array(columns[field.name], field.type) for field in schema],
        schema=schema,
    )


def with_computed_columns(
    df: DataFrame,
    compute: Callable[..., Columns],
    schema: str,
    *inputs: Column,
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to slices of the inputs, producing one value per row.

    Slices are sized by the first input. Columns of ``df`` that are not inputs stay in the JVM.
    """
    _set_arrow_batch_limit(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in _coalesce_batches(batches, pa.concat_arrays, slice_size):
            for row_slice in iter_slices(batch.field(0), slice_size):
                yield record_batch(
                    compute(*batch[row_slice].flatten()), arrow_schema
                ).to_struct_array()
        _release_memory()

    # Mark the UDF nondeterministic, or Spark would inline it into filters on its output and evaluate it twice.
    compute_udf = F.arrow_udf(compute_slices, spark_schema).asNondeterministic()
    result_col = temp_column_name()
    computed_df = df.withColumn(
        result_col,
        compute_udf(F.struct([col.alias(f"_{i}") for i, col in enumerate(inputs)])),
    )
    return computed_df.withColumns(
        {name: F.col(result_col)[name] for name in spark_schema.names}
    ).drop(result_col)


def map_slices(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], Columns],
    schema: str,
    by: str,
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``compute`` to slices of ``df``, sized by column ``by``. Each slice may produce any number of rows."""
    _set_arrow_batch_limit(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def compute_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(batches, pa.concat_batches, slice_size):
            for row_slice in iter_slices(batch[by], slice_size):
                yield record_batch(compute(batch[row_slice]), arrow_schema)
        _release_memory()

    return df.mapInArrow(compute_slices, schema)


def skew_join_aggregate(
    df: DataFrame, agg_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to an aggregate with one row per key.

    Spark splits a skewed partition only if both sides come directly from a shuffle. The aggregate's join key is
    therefore wrapped in a no-op expression, which forces a new shuffle instead of reusing its partitioning.
    """
    return df.join(agg_df.withColumn(key, F.greatest(key, key)), key, how)


def select_distinct_texts(
    docs: DataFrame, text: Column, keys_df: DataFrame, key_count: int
) -> DataFrame:
    """Return distinct ``TEXT_KEY`` and ``text`` rows for a superset of the texts in ``keys_df``.

    Duplicates are dropped map-side, before the shuffle.
    """
    texts_df = prefilter_by_keys(
        docs.select(*text_key(text), text.alias("text")), keys_df, TEXT_KEY, key_count
    )
    return texts_df.dropDuplicates(TEXT_KEY)


def split_by_text_key(
    docs: DataFrame, text: Column, keys_df: DataFrame, key_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split documents into those whose ``TEXT_KEY`` may be in ``keys_df`` and the rest, which can skip the join.

    Both outputs contain the key, with the original columns nested in a ``doc`` struct to avoid name collisions.
    """
    return split_by_keys(
        docs.select(*text_key(text), F.struct("*").alias("doc")),
        keys_df,
        TEXT_KEY,
        key_count,
    )


def _set_arrow_batch_limit(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES`` unless the session already sets a limit.

    The setting is not restored afterwards, because Spark reads it only when a plan executes.
    """
    if spark.conf.get(_BATCH_LIMIT_KEY, None) is None:
        spark.conf.set(_BATCH_LIMIT_KEY, str(BATCH_BYTES))


def _coalesce_batches(
    batches: Iterator, concatenate: Callable, max_bytes: int
) -> Iterator:
    """Concatenate consecutive batches up to ``max_bytes``, for operations that are cheaper on large slices."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        if buffer and buffered_bytes + batch.nbytes > max_bytes:
            combined = concatenate(buffer)
            buffer = []
            buffered_bytes = 0
            yield combined
            pa.default_memory_pool().release_unused()
        buffer.append(batch)
        buffered_bytes += batch.nbytes
    if buffer:
        yield concatenate(buffer)


def _release_memory() -> None:
    """Return memory freed by Arrow and NumPy to the OS. Python workers outlive tasks and would retain it while idle."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(ctypes.c_size_t(0))
