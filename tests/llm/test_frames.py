"""Test the DataFrame helpers that operators use to bound memory usage and handle skewed keys."""

import pyarrow as pa
from pyspark.sql import functions as F

from tests.support import get_physical_plan
from tillhouse.llm.frames import (
    skew_join_aggregate,
    map_slices,
    iter_slices,
    text_or_empty,
    with_computed_columns,
)

BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_slices_cover_each_value_once_with_bounded_size():
    values = pa.array([None, "", "x" * 500, *["abc"] * 100])
    chunks = [
        values[chunk_slice].to_pylist() for chunk_slice in iter_slices(values, 30)
    ]
    assert sum(chunks, []) == values.to_pylist()
    assert max(sum(len(value or "") for value in chunk[1:]) for chunk in chunks) < 30


def test_join_with_aggregate_uses_aqe_skew_join(spark, settings):
    size_thresholds = dict.fromkeys(
        ["advisoryPartitionSizeInBytes", "skewJoin.skewedPartitionThresholdInBytes"],
        "1k",
    )
    settings(
        {f"spark.sql.adaptive.{name}": value for name, value in size_thresholds.items()}
    )
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "30",
        }
    )
    df = spark.range(0, 30_000, 1, 6).select(
        "id", F.when(F.col("id") % 3 > 0, 0).otherwise(F.col("id")).alias("key")
    )
    joined_df = skew_join_aggregate(df, df.groupBy("key").count(), "key")
    assert len(joined_df.collect()) == 30_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_invalid_utf8_reaches_task_as_replacement_characters(spark):
    # The bytes are deliberately invalid UTF-8.
    df = spark.range(1).select(F.lit(b"a\xff\x80b").cast("string").alias("text"))
    result_df = with_computed_columns(
        df,
        lambda texts: {"seen": texts.to_pylist()},
        "seen string",
        text_or_empty("text"),
    )
    assert result_df.select("seen").first().seen == "a\ufffd\ufffdb"


def test_task_buffers_one_slice_of_long_texts_at_a_time(spark):
    slice_size = 3 << 20
    df = spark.range(0, 3000, 1, 1).select(
        "id", F.rpad(F.col("id").cast("string"), 5000, " ").alias("text")
    )

    def measure_buffer(texts):
        return {
            "seen": list(map(int, texts.to_pylist())),
            "held": [texts.get_total_buffer_size()] * len(texts),
        }

    for compute in (
        lambda: with_computed_columns(
            df,
            measure_buffer,
            "seen long, held long",
            F.col("text"),
            slice_size=slice_size,
        ).filter("seen = id"),
        lambda: map_slices(
            df,
            lambda batch: measure_buffer(batch["text"]),
            "seen long, held long",
            "text",
            slice_size,
        ),
    ):
        spark.conf.unset(BATCH_LIMIT)
        ids, buffer_sizes = zip(*compute().select("seen", "held").collect())
        assert list(ids) == list(range(3000))
        assert slice_size / 2 < max(buffer_sizes) <= slice_size


def test_preserves_existing_session_batch_limit(spark, settings):
    settings({BATCH_LIMIT: "12345"})
    with_computed_columns(
        spark.range(1),
        lambda texts: {"seen": texts},
        "seen string",
        text_or_empty("id"),
    )
    assert spark.conf.get(BATCH_LIMIT) == "12345"
