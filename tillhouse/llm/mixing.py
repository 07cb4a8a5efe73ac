"""Mix potentially overlapping sources to target weights.

Document sizes are aggregated by *pattern*, the set of sources a document belongs to. A min-cost flow over these totals
determines how much each source samples from each pattern (:mod:`tillhouse.llm.quotas`).

A seeded hash, the *draw*, then defines a cyclic order over each pattern's documents, and the pattern's sources are
assigned consecutive ranges of it. Each range ends at a number of full epochs (``laps``) plus a cutoff draw, so a
document's copy count can be computed from its own draw. The texts are never shuffled or sorted.
"""

import json
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate, cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillhouse.llm.frames import text_or_empty, temp_column_name
from tillhouse.llm.quotas import solve_token_flows, allocate_budget
from tillhouse.llm.words import WORD_PATTERN
from tillhouse.operators.lookups import join_dimension
from tillhouse.sources.scratch import Scratch

# The min-cost flow is solved in a single process, over one total per pattern.
MAX_PATTERNS = 200_000

# Each round resolves this many bits of a cutoff draw, until about SORTED_DOCUMENTS candidates or fewer remain.
_BITS_PER_ROUND = 12
SORTED_DOCUMENTS = 10_000

_PLAN_SCHEMA = pa.schema(
    {
        "pattern": pa.string(),
        "turn": pa.int32(),
        "source": pa.string(),
        "source_size": pa.int64(),
        "target": pa.float64(),
        "laps": pa.int32(),
        "remainder": pa.int64(),
    }
)

Weights = (
    Mapping[str | None, float]
    | Callable[[Sequence[str | None]], Mapping[str | None, float]]
)


def cyclic_weights(*weights: float) -> Weights:
    """Assign ``weights`` round-robin to the sources, sorted by name in code point order with null last."""
    return lambda sources: dict(zip(sources, cycle(weights)))


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
    size: Column | None = None,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Add each document's ``size``, its number of ``copies`` in the mix, and its per-source ``shares``.

    The source column holds a name or an array of names. Null is treated as a regular source, and empty arrays map to
    it. ``budget`` times the total corpus size is allocated to sources by weight; sources without a weight get nothing.
    Each target is capped at ``max_epochs`` times its source's size, and each document at ``max_epochs`` copies.
    ``shares`` has the ``source``, ``source_size``, ``target`` and ``copies`` for each of the document's sources.

    ``size`` defaults to the word count; zero-size documents are never sampled. Documents are sampled whole, so a
    source misses its target by less than one document per pattern, unless overlapping sources request more than their
    combined capacity. Rows with the same id and text are sampled identically. The result is deterministic given a seed.
    """
    if budget < 0 or max_epochs < 1:
        raise ValueError("budget must not be negative, and max_epochs must be positive")
    scratch = Scratch(docs.sparkSession)
    text = text_or_empty(text_column)
    size = F.greatest(
        F.regexp_count(text, F.lit(WORD_PATTERN)) if size is None else size, F.lit(0)
    ).cast("long")
    pattern = _source_pattern(docs, source_column)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_column, text), 1)
    sizes_df = scratch.stage(
        docs.select(pattern.alias("pattern"), draw.alias("draw"), size.alias("size"))
    )
    totals = (
        sizes_df.groupBy("pattern")
        .agg(F.sum("size"), F.count("*"))
        .limit(MAX_PATTERNS + 1)
        .collect()
    )
    if len(totals) > MAX_PATTERNS:
        raise ValueError(
            f"the documents fall into more than {MAX_PATTERNS} sets of sources"
        )
    plan_rows = _build_sampling_plan(
        {key: total for key, total, _ in sorted(totals)},
        weights,
        Fraction(budget),
        max_epochs,
    )
    plan_df = scratch.stage(
        docs.sparkSession.createDataFrame(pa.Table.from_pylist(plan_rows, _PLAN_SCHEMA))
    )
    cutoffs_df = _find_sampling_cutoffs(
        sizes_df, plan_df, max((count for *_, count in totals), default=0), scratch
    )
    range_ends_df = plan_df.join(cutoffs_df, ["pattern", "turn"], "left").fillna(
        {"last_draw": -1}
    )
    range_struct = F.struct(
        "turn", "source", "source_size", "target", "laps", "last_draw"
    )
    join_key, ranges_col, draw_col, size_col = (temp_column_name() for _ in range(4))
    ranges_df = range_ends_df.groupBy(F.col("pattern").alias(join_key)).agg(
        F.sort_array(F.collect_list(range_struct)).alias(ranges_col)
    )

    def cumulative_copies(source_range: Column) -> Column:
        """Count the document's copies across all ranges up to and including ``source_range``."""
        count = source_range["laps"] + (
            F.col(draw_col) <= source_range["last_draw"]
        ).cast("int")
        return F.coalesce(F.when(F.col(size_col) > 0, count), F.lit(0))

    def build_share(source_range: Column, index: Column) -> Column:
        copies = cumulative_copies(source_range) - cumulative_copies(
            F.get(ranges_col, index - 1)
        )
        return source_range.dropFields("turn", "laps", "last_draw").withField(
            "copies", copies
        )

    joined_df = join_dimension(
        docs.withColumns({join_key: pattern, draw_col: draw, size_col: size}),
        scratch.stage(ranges_df),
        join_key,
    )
    output_cols = {
        "size": F.col(size_col),
        "copies": cumulative_copies(F.element_at(ranges_col, -1)),
        "shares": F.transform(ranges_col, build_share),
    }
    return joined_df.withColumns(output_cols).drop(
        join_key, ranges_col, draw_col, size_col
    )


def repeat_documents(mixed_df: DataFrame) -> DataFrame:
    """Explode each :func:`mix_sources` row into ``copies`` rows, with a zero-based ``copy`` index."""
    return mixed_df.filter("copies > 0").withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )


def _source_pattern(docs: DataFrame, source_column: str) -> Column:
    """Return a document's sorted, distinct sources as a JSON array."""
    source = F.col(source_column)
    if not isinstance(docs.select(source).schema[0].dataType, ArrayType):
        return F.to_json(F.array(source.cast("string")))
    names = F.array_sort(F.array_distinct(source.cast("array<string>")))
    return F.when(F.size(source) > 0, F.to_json(names)).otherwise("[null]")


def _build_sampling_plan(
    sizes_by_key: Mapping[str, int], weights: Weights, budget: Fraction, max_epochs: int
) -> list[dict]:
    """Return one row per pattern and source, in ``turn`` order, giving the end of that source's sampling range."""
    patterns = {key: tuple(json.loads(key)) for key in sizes_by_key}
    pattern_sizes = {patterns[key]: size for key, size in sizes_by_key.items()}
    source_sizes = Counter()
    for pattern, size in pattern_sizes.items():
        source_sizes.update(dict.fromkeys(pattern, size))
    if callable(weights):
        weights = weights(
            sorted(source_sizes, key=lambda source: (source is None, source))
        )
    limits = {source: max_epochs * size for source, size in source_sizes.items()}
    targets = allocate_budget(budget * sum(pattern_sizes.values()), weights, limits)
    flows = solve_token_flows(
        pattern_sizes,
        {source: round(target) for source, target in targets.items()},
        max_epochs,
    )
    plan_rows = []
    for key, pattern in patterns.items():
        range_ends = accumulate(flows[source].get(pattern, 0) for source in pattern)
        for index, (source, end) in enumerate(zip(pattern, range_ends)):
            values = (
                key,
                index,
                source,
                source_sizes[source],
                float(targets[source]),
                *divmod(end, pattern_sizes[pattern] or 1),
            )
            plan_rows.append(dict(zip(_PLAN_SCHEMA.names, values)))
    return plan_rows


def _find_sampling_cutoffs(
    sizes_df: DataFrame, plan_df: DataFrame, max_candidates: int, scratch: Scratch
) -> DataFrame:
    """Find, for each range, the ``last_draw`` at which its pattern's cumulative size is closest to its ``remainder``.

    This is a weighted quantile. Histograms over progressively longer bit prefixes of the draw narrow the search to a
    few candidate documents, and only those are sorted.
    """
    preceding_window = (
        Window.partitionBy("pattern", "turn")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cutoffs_df = plan_df.filter("remainder > 0").select(
        "pattern", "turn", "remainder", F.lit(0).cast("long").alias("prefix")
    )
    prefix_shift = 63
    while True:
        bucket_shift = (
            max(prefix_shift - _BITS_PER_ROUND, 0)
            if max_candidates > SORTED_DOCUMENTS
            else 0
        )
        joined_df = join_dimension(
            sizes_df.withColumn("prefix", F.shiftright("draw", prefix_shift)),
            cutoffs_df,
            "pattern",
            "prefix",
        )
        buckets_df = joined_df.filter(F.col("turn").isNotNull()).withColumn(
            "part", F.shiftright("draw", bucket_shift)
        )
        buckets_df = buckets_df.groupBy(
            "pattern", "turn", "remainder", "prefix", "part"
        ).agg(F.sum("size").alias("size"))
        buckets_df = buckets_df.withColumn(
            "remainder",
            F.col("remainder")
            - F.coalesce(F.sum("size").over(preceding_window), F.lit(0)),
        )
        boundary_df = buckets_df.filter("remainder > 0 AND remainder <= size")
        if not bucket_shift:
            return boundary_df.selectExpr(
                "pattern",
                "turn",
                "IF(2 * remainder >= size, part, part - 1) AS last_draw",
            )
        cutoffs_df = scratch.stage(
            boundary_df.select(
                "pattern", "turn", "remainder", F.col("part").alias("prefix")
            )
        )
        prefix_shift = bucket_shift
        max_candidates = max_candidates >> _BITS_PER_ROUND
