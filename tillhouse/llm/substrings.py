"""Substring deduplication: use recompression to remove every long passage that occurs more than once in a corpus.

Identical word windows have the same anchor symbol (see :mod:`tillhouse.llm.recompression`), and about a dozen
consecutive windows share an anchor. Spark shuffles one row per such *segment* of windows:

1. A segment whose anchor is unique in the corpus contains no duplicate window. This filters out most segments.
2. Identical segments with the same anchor are duplicates in full.
3. If an anchor's segments differ, as at the edges of a duplicate, each distinct segment is verified window by window.

Segments and windows are considered equal if both their 64-bit anchors and 64-bit fingerprints match. Each step is a
count with map-side aggregation or a join against such counts, so a passage may occur in any number of documents.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    binary_array,
    span_mask,
    list_array,
    counts_to_offsets,
    group_indices,
    pair_hashes,
    concat_ranges,
    run_starts,
    window_hashes,
)
from tillhouse.llm.frames import (
    TEXT_KEY,
    skew_join_aggregate,
    map_slices,
    split_by_text_key,
    text_key,
    text_or_empty,
    select_distinct_texts,
    temp_column_name,
    with_computed_columns,
)
from tillhouse.llm.recompression import window_anchors
from tillhouse.llm.words import Words
from tillhouse.llm.workspace import Workspace

_CONTENT_KEY = ["anchor", "fingerprint"]
_LOCATION_COLUMNS = [*TEXT_KEY, "first", "windows"]
_SEGMENT_SCHEMA = ", ".join(
    [
        *(f"{name} long" for name in [*TEXT_KEY, *_CONTENT_KEY]),
        "first int",
        "windows int",
    ]
)
_RESULT_SCHEMA = "n_words long, n_removed long, removed array<struct<start: int, end: int>>, kept_text string"


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 35,
    keep_layout: bool = True,
    text_column: str = "text",
) -> DataFrame:
    """Remove duplicate passages, adding ``n_words``, ``n_removed``, ``removed`` (word index spans) and ``kept_text``.

    A word is removed if it is in a window of ``window_words`` words that also occurs elsewhere, in any text including
    its own. All occurrences are removed, including those in duplicate rows. Texts shorter than a window lose no words.
    With ``keep_layout``, remaining words retain their trailing whitespace; otherwise they are joined by single spaces.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    text = text_or_empty(text_column)
    with Workspace(docs.sparkSession) as workspace:
        locations_df = _find_repeated_windows(docs, text, window_words, workspace)
        # Collect a set so that its size is bounded by the text length, regardless of how many copies of the text exist.
        by_text_df = locations_df.groupBy(*TEXT_KEY).agg(
            F.collect_set(F.struct("first", "windows")).alias("places")
        )
        duplicates_df, text_count = Workspace(docs.sparkSession).stage_counted(
            by_text_df
        )
    affected_df, unaffected_df = split_by_text_key(
        docs, text, duplicates_df, text_count
    )
    locations_col = temp_column_name()
    annotated_df = affected_df.join(duplicates_df, TEXT_KEY, "left").unionByName(
        unaffected_df, allowMissingColumns=True
    )
    annotated_df = annotated_df.select("doc.*", F.col("places").alias(locations_col))

    def deduplicate_batch(texts: pa.Array, locations: pa.Array) -> dict:
        return _remove_spans(Words(texts), locations, window_words, keep_layout)

    return with_computed_columns(
        annotated_df, deduplicate_batch, _RESULT_SCHEMA, text, F.col(locations_col)
    ).drop(locations_col)


def _find_repeated_windows(
    docs: DataFrame, text: Column, width: int, workspace: Workspace
) -> DataFrame:
    """Return runs of duplicate windows as ``TEXT_KEY``, start word ``first`` and count ``windows``. Runs may overlap."""
    with Workspace(docs.sparkSession) as segment_workspace:
        texts = docs.select(*text_key(text), text.alias("text"))
        segments = segment_workspace.stage(
            map_slices(
                texts,
                lambda batch: _extract_segments(batch, width),
                f"{_SEGMENT_SCHEMA}, uses int",
                "text",
            )
        )
        repeated_anchors = (
            segments.groupBy("anchor")
            .agg(F.sum("uses").alias("uses"))
            .filter("uses > 1")
            .select("anchor")
        )
        candidates = workspace.stage(
            skew_join_aggregate(segments.drop("uses"), repeated_anchors, "anchor")
        )
    distinct_segments = workspace.stage(
        candidates.groupBy(*_CONTENT_KEY).agg(
            F.count("*").alias("copies"),
            F.min(F.struct(*_LOCATION_COLUMNS)).alias("place"),
        )
    )
    duplicate_segments = candidates.join(
        distinct_segments.filter("copies > 1"), _CONTENT_KEY, "left_semi"
    )

    unresolved_anchors = (
        distinct_segments.filter("copies = 1").select("anchor").distinct()
    )
    representatives = skew_join_aggregate(
        distinct_segments, unresolved_anchors, "anchor"
    ).select("anchor", "place.*")
    locations_to_verify = representatives.groupBy(*TEXT_KEY).agg(
        F.collect_list(F.struct("anchor", "first", "windows")).alias("places")
    )
    locations_to_verify, text_count = workspace.stage_counted(locations_to_verify)
    texts_to_verify = locations_to_verify.join(
        select_distinct_texts(docs, text, locations_to_verify, text_count), TEXT_KEY
    )
    windows = workspace.stage(
        map_slices(
            texts_to_verify,
            lambda batch: _explode_windows(batch, width),
            _SEGMENT_SCHEMA,
            "text",
        )
    )
    duplicate_keys = (
        windows.groupBy(*_CONTENT_KEY)
        .agg(F.sum("windows").alias("uses"))
        .filter("uses > 1")
        .select(*_CONTENT_KEY)
    )
    duplicate_windows = windows.join(
        workspace.stage(duplicate_keys), _CONTENT_KEY, "left_semi"
    )
    return duplicate_segments.select(*_LOCATION_COLUMNS).union(
        duplicate_windows.select(*_LOCATION_COLUMNS)
    )


def _extract_segments(batch: pa.RecordBatch, width: int) -> dict:
    """Split each text into segments of windows sharing an anchor. ``uses`` counts the anchor's occurrences in a segment."""
    words = Words(batch["text"])
    text_idx, window_starts = words.windows(width)
    if not len(window_starts):
        return dict.fromkeys([*_LOCATION_COLUMNS, *_CONTENT_KEY, "uses"], [])
    hashes = words.hashes()
    anchors, anchor_positions = (
        column[window_starts] for column in window_anchors(hashes, width)
    )
    starts = run_starts(text_idx, anchors)
    window_counts = np.diff(starts, append=len(window_starts))
    positional_hashes = pair_hashes(
        window_hashes(hashes, width)[window_starts],
        concat_ranges(np.zeros_like(window_counts), window_counts),
    )
    occurrences = run_starts(text_idx, anchors, anchor_positions)
    return {
        **{name: batch[name].take(text_idx[starts]) for name in TEXT_KEY},
        "anchor": anchors[starts],
        "fingerprint": np.add.reduceat(positional_hashes, starts),
        "first": window_starts[starts] - words.offsets[text_idx[starts]],
        "windows": window_counts,
        "uses": np.diff(np.searchsorted(occurrences, starts), append=len(occurrences)),
    }


def _explode_windows(batch: pa.RecordBatch, width: int) -> dict:
    """Explode each text's ``places`` into one row per window, collapsing consecutive identical windows into one row."""
    words = Words(batch["text"])
    text_idx, first_word, window_counts = _resolve_locations(words, batch["places"])
    location_idx = group_indices(window_counts)
    positions = concat_ranges(first_word, window_counts)
    fingerprints = window_hashes(words.hashes(), width)[positions]
    starts = run_starts(location_idx, fingerprints)
    text_idx = text_idx[location_idx[starts]]
    return {
        **{name: batch[name].take(text_idx) for name in TEXT_KEY},
        "anchor": batch["places"].flatten().field("anchor").take(location_idx[starts]),
        "fingerprint": fingerprints[starts],
        "first": positions[starts] - words.offsets[text_idx],
        "windows": np.diff(starts, append=len(positions)),
    }


def _resolve_locations(
    words: Words, locations: pa.ListArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each location's text index, first word index within the batch, and window count."""
    text_idx = group_indices(locations.value_lengths().fill_null(0).to_numpy())
    flattened = locations.flatten()
    return (
        text_idx,
        words.offsets[text_idx] + flattened.field("first").to_numpy(),
        flattened.field("windows").to_numpy(),
    )


def _remove_spans(
    words: Words, locations: pa.ListArray, width: int, keep_layout: bool
) -> dict:
    _, first_word, window_counts = _resolve_locations(words, locations)
    text_idx = group_indices(words.counts)
    text_count = len(words.counts)
    is_removed = span_mask(
        first_word, first_word + window_counts + width - 1, len(text_idx)
    )
    starts = run_starts(text_idx, is_removed)
    starts, ends = (
        starts[is_removed[starts]],
        np.append(starts, len(text_idx))[1:][is_removed[starts]],
    )
    text_offsets = words.offsets[text_idx[starts]]
    spans = pa.StructArray.from_arrays(
        [starts - text_offsets, ends - text_offsets], ["start", "end"]
    )
    if keep_layout:
        byte_ends = np.minimum(
            np.append(words.starts, len(words.data))[ends],
            words.byte_offsets[text_idx[starts] + 1],
        )
        data = words.data
        removed_ranges = (words.starts[starts], byte_ends)
        keep_mask = ~span_mask(*removed_ranges, len(data))
        sizes = np.diff(words.byte_offsets) - np.bincount(
            text_idx[starts], removed_ranges[1] - removed_ranges[0], text_count
        )
    else:
        kept_idx = np.flatnonzero(~is_removed)
        # Include the byte after each remaining word as its separator, except for the last one in each text.
        kept_ends = words.ends[kept_idx] + (np.diff(text_idx[kept_idx], append=-1) == 0)
        data = np.where(words.in_word, words.data, np.uint8(0x20))
        keep_mask = span_mask(words.starts[kept_idx], kept_ends, len(data))
        sizes = np.bincount(
            text_idx[kept_idx], kept_ends - words.starts[kept_idx], text_count
        )
    return {
        "n_words": words.counts,
        "n_removed": np.bincount(text_idx[is_removed], minlength=text_count),
        "removed": list_array(np.searchsorted(starts, words.offsets), spans),
        "kept_text": binary_array(
            data[keep_mask], counts_to_offsets(sizes.astype(np.int64))
        ),
    }
