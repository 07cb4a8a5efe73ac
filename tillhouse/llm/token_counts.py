"""Count tokens per document without materializing token ids.

A tokenizer first splits a text into *pre-tokens*, roughly its words, and then splits each one into subword pieces
independently. Piece counts are therefore computed once per distinct pre-token and joined to each document's pre-token
frequencies.

Word frequencies make the join key highly skewed, so the join has two parts. The most frequent pre-tokens are joined
map-side against a lookup table of bounded size. Only the remaining pre-tokens are shuffled.
"""

from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import list_array, group_indices, run_starts
from tillhouse.llm.frames import (
    map_slices,
    iter_slices,
    text_or_empty,
    with_computed_columns,
)
from tillhouse.llm.tokenizer_files import PreTokenizer, load_tokenizer
from tillhouse.llm.workspace import Workspace

# Limits on word count and word size in bytes for the pre-token lookup table that is sent to every task.
FREQUENT_WORDS = 400_000
_FREQUENT_WORD_BYTES = 32

# Words are deduplicated within a slice, so larger slices avoid more repeated work.
_SLICE_BYTES = 10 << 20

# Keep batches small: words take about 20x more memory as Python objects.
_SPLIT_BATCH_BYTES = 64 << 10


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str | Path,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each input row.

    Counts match ``tokenizers`` for a ``.json`` file and ``sentencepiece`` for a ``.model`` file. No special tokens are
    added. A special token's string inside a text counts as that token with the former and as plain text with the latter.
    Null text has zero tokens. Rows with duplicate or null ids are counted separately.
    """
    tokenizer = load_tokenizer(tokenizer_file)
    scratch = Workspace(docs.sparkSession)
    texts = docs.select(
        F.col(id_column).alias("doc_id"), text_or_empty(text_column).alias("text")
    )
    frequent_lookup = (
        _with_piece_counts(
            _find_frequent_pre_tokens(texts, tokenizer, scratch), tokenizer
        )
        .toArrow()
        .combine_chunks()
    )

    def join_frequent(batch: pa.Array) -> dict:
        pre_tokens, text_indices, pre_token_indices, frequencies = _count_pre_tokens(
            batch, tokenizer
        )
        matched_counts = frequent_lookup["pieces"].take(
            pc.index_in(pre_tokens, frequent_lookup["pre_token"])
        )
        piece_counts = matched_counts.fill_null(-1).to_numpy()[pre_token_indices]
        rare_indices = np.flatnonzero(piece_counts < 0)
        unmatched = pa.StructArray.from_arrays(
            [
                pre_tokens.take(pre_token_indices[rare_indices]),
                frequencies[rare_indices],
            ],
            ["pre_token", "uses"],
        )
        return {
            "frequent_tokens": np.bincount(
                text_indices, np.maximum(piece_counts, 0) * frequencies, len(batch)
            ).astype(np.int64),
            "rare": list_array(
                np.searchsorted(text_indices[rare_indices], np.arange(len(batch) + 1)),
                unmatched,
            ),
        }

    schema = "frequent_tokens long, rare array<struct<pre_token: string, uses: int>>"
    joined = with_computed_columns(
        texts, join_frequent, schema, F.col("text"), slice_size=_SLICE_BYTES
    )
    with_byte_counts = joined.withColumn(
        "n_bytes", F.octet_length("text").cast("long")
    ).drop("text")
    staged_docs = scratch.stage(
        with_byte_counts.withColumn("row", F.monotonically_increasing_id())
    )
    rare_pre_tokens = staged_docs.select("row", F.inline("rare"))
    rare_token_counts = (
        rare_pre_tokens.join(
            scratch.stage(_with_piece_counts(rare_pre_tokens, tokenizer)), "pre_token"
        )
        .groupBy("row")
        .agg(F.sum(F.col("pieces") * F.col("uses")).alias("rare_tokens"))
    )
    n_tokens = F.col("frequent_tokens") + F.coalesce("rare_tokens", F.lit(0))
    return staged_docs.join(rare_token_counts, "row", "left").select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens")
    )


def _count_pre_tokens(
    texts: pa.Array, tokenizer: PreTokenizer
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct pre-tokens and parallel arrays of text index, pre-token index and frequency in that text."""
    chunks, chunk_offsets = tokenizer.chunks(texts)
    distinct_chunks = chunks.dictionary.cast(pa.string())
    batches = (
        distinct_chunks[batch_slice].to_pylist()
        for batch_slice in iter_slices(distinct_chunks, _SPLIT_BATCH_BYTES)
    )
    list_type = pa.list_(pa.string())
    split_chunks = pa.chunked_array(
        [pa.array(map(tokenizer.split, batch), list_type) for batch in batches],
        list_type,
    ).combine_chunks()
    pre_tokens = split_chunks.flatten().dictionary_encode()
    occurrences = pa.ListArray.from_arrays(
        split_chunks.offsets, pre_tokens.indices
    ).take(chunks.indices)
    packed_keys = group_indices(np.diff(occurrences.offsets.to_numpy()[chunk_offsets]))
    packed_keys <<= 32
    packed_keys |= occurrences.values.to_numpy()
    packed_keys.sort()
    starts = run_starts(packed_keys)
    pre_token_indices, text_indices = (
        packed_keys[starts].astype("<i8", copy=False).view("<i4").reshape(-1, 2).T
    )
    return (
        pre_tokens.dictionary,
        text_indices,
        pre_token_indices,
        np.diff(starts, append=len(packed_keys)),
    )


def _with_piece_counts(rows: DataFrame, tokenizer: PreTokenizer) -> DataFrame:
    """Return each distinct ``pre_token`` with its subword count in ``pieces``."""

    def count_pieces(batch: pa.RecordBatch) -> dict:
        return {
            "pre_token": batch["pre_token"],
            "pieces": tokenizer.count_pieces(batch["pre_token"].to_pylist()),
        }

    return map_slices(
        rows.select("pre_token").distinct(),
        count_pieces,
        "pre_token string, pieces long",
        by="pre_token",
    )


def _find_frequent_pre_tokens(
    texts: DataFrame, tokenizer: PreTokenizer, scratch: Workspace
) -> DataFrame:
    """Return the pre-tokens of the words repeated most within slices. The selection affects only the join strategy."""

    def count_repeated_words(batch: pa.RecordBatch) -> dict:
        chunks, _ = tokenizer.chunks(batch["text"])
        frequencies = np.bincount(chunks.indices.to_numpy())
        is_candidate = (frequencies > 1) & (
            pc.binary_length(chunks.dictionary).to_numpy() <= _FREQUENT_WORD_BYTES
        )
        return {
            "word": chunks.dictionary.filter(is_candidate),
            "uses": frequencies[is_candidate],
        }

    def pre_tokenize(batch: pa.RecordBatch) -> dict:
        return {
            "pre_token": [
                pre_token
                for word in batch["word"].to_pylist()
                for pre_token in tokenizer.split(word)
            ]
        }

    word_counts = map_slices(
        texts.select("text"),
        count_repeated_words,
        "word string, uses long",
        "text",
        _SLICE_BYTES,
    )
    # Find the cutoff from a histogram of a few hundred buckets; a sort would send every task's top words to one task.
    bucketed_words = scratch.stage(
        word_counts.groupBy("word").agg(
            F.floor(8 * F.log2(F.sum("uses"))).alias("level")
        )
    )
    histogram = sorted(bucketed_words.groupBy("level").count().collect(), reverse=True)
    cumulative_counts = accumulate(count for _, count in histogram)
    selected_levels = [
        level
        for (level, _), total in zip(histogram, cumulative_counts)
        if total <= FREQUENT_WORDS
    ]
    return map_slices(
        bucketed_words.filter(F.col("level").isin(selected_levels)),
        pre_tokenize,
        "pre_token string",
        by="word",
    )
