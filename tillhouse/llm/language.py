"""Word-level language identification for texts that may switch between languages."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    list_array,
    counts_to_offsets,
    group_indices,
    run_starts,
)
from tillhouse.llm.crf import LetterWords, WordCrf
from tillhouse.llm.frames import text_or_empty, with_computed_columns
from tillhouse.operators.ordering import top_n_per_group

UNDETERMINED = "und"

# The model is sent to every task and takes about 0.5 MB per language.
MAX_LANGUAGES = 256

# Budget for text bytes per slice times the number of languages; intermediate arrays scale with this product.
_SLICE_MEMORY_BUDGET = 6 << 20

_RESULT_SCHEMA = "lang_pred string, score double, lang_spans array<struct<start: int, end: int, lang: string>>"


def train_language_model(
    labelled_df: DataFrame,
    max_examples: int = 8000,
    example_chars: int = 500,
    seed: int = 0,
    label_column: str = "lang",
    text_column: str = "text",
) -> WordCrf:
    """Fit a model on a stratified sample of up to ``max_examples`` distinct texts, with an equal quota per language.

    Each example is a passage of ``example_chars`` characters at a random offset. The sample depends only on the texts
    and the seed. Rows with no label or no letters are ignored; if none remain, the model has no languages.
    """
    df = labelled_df.select(
        F.col(label_column).alias("lang"), text_or_empty(text_column).alias("text")
    )
    df = df.withColumn("draw", F.xxhash64(F.lit(seed), "text"))
    df = df.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    lang_counts = (
        df.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"a model can tell at most {MAX_LANGUAGES} languages apart")
    if not lang_counts:
        return WordCrf([], pa.array([], pa.string()))
    quota = max(max_examples // len(lang_counts), 1)
    # Downsample during the scan so each language's task sorts only a few times its quota, regardless of corpus size.
    fractions = F.create_map(
        [
            F.lit(value)
            for lang, count in lang_counts
            for value in (lang, (2 * quota + 20) / count)
        ]
    )
    sampled_df = df.filter(
        F.pmod("draw", F.lit(1 << 53)) < fractions[F.col("lang")] * (1 << 53)
    )
    start = (
        F.pmod(
            F.xxhash64("draw"),
            F.greatest(F.length("text") - example_chars + 1, F.lit(1)),
        ).cast("int")
        + 1
    )
    passages_df = sampled_df.select(
        "lang", "draw", F.substring("text", start, example_chars).alias("text")
    ).distinct()
    examples = top_n_per_group(passages_df, ["lang"], ["draw"], quota, "rank").toArrow()
    examples = examples.sort_by([("lang", "ascending"), ("rank", "ascending")])
    examples = examples.filter(
        LetterWords.of(examples["text"].combine_chunks()).counts > 0
    )
    return WordCrf.fit(
        examples["text"].combine_chunks(), examples["lang"].to_pylist(), seed
    )


def identify_language(
    docs: DataFrame, model: WordCrf, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_spans``, using only each document's full text and without a shuffle.

    The score is the expected fraction of words in the predicted language. Spans are word-index ranges of consecutive
    words with the same most likely language. The result is ``UNDETERMINED`` with score 0 if the text is null or has
    no letters, or if the model has no languages. Ties go to the first language by name.
    """
    slice_size = _SLICE_MEMORY_BUDGET // max(len(model.languages), 4)
    return with_computed_columns(
        docs,
        lambda texts: _predict_languages(texts, model),
        _RESULT_SCHEMA,
        text_or_empty(text_column),
        slice_size=slice_size,
    )


def _predict_languages(texts: pa.Array, model: WordCrf) -> dict:
    words = LetterWords.of(texts)
    if not model.languages or not len(words.spelling):
        undetermined = {"lang_pred": UNDETERMINED, "score": 0.0, "lang_spans": []}
        return {name: [value] * len(texts) for name, value in undetermined.items()}
    marginals = model.marginals(words)
    text_idx = group_indices(words.counts)
    labels = pa.array([*model.languages, UNDETERMINED])
    expected_counts = np.stack(
        [np.bincount(text_idx, column, len(texts)) for column in marginals.T], axis=1
    )
    word_preds = marginals.argmax(axis=1)
    first_idx = run_starts(text_idx, word_preds)
    last_idx = np.append(first_idx[1:], len(text_idx)) - 1
    span_fields = [
        words.number[first_idx],
        words.number[last_idx] + 1,
        labels.take(word_preds[first_idx]),
    ]
    spans = pa.StructArray.from_arrays(span_fields, ["start", "end", "lang"])
    return {
        "lang_pred": labels.take(
            np.where(
                words.counts > 0, expected_counts.argmax(axis=1), len(model.languages)
            )
        ),
        # Round to the digits that are stable in float32 regardless of how the texts are batched.
        "score": (expected_counts.max(axis=1) / np.maximum(words.counts, 1)).round(5),
        "lang_spans": list_array(
            np.searchsorted(first_idx, counts_to_offsets(words.counts)), spans
        ),
    }
