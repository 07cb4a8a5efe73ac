"""Groups of near-duplicate documents, by MinHash with banding.

Equal texts are one *node*, and nodes whose signatures share a band share a *bucket*. Any two nodes of a bucket are
linked if their signatures agree well enough and their full shingle sets confirm it. A bucket may hold a third of the
corpus, so its pairs are never listed:

1. Each node is compared with one *hub*, a central node of its buckets. This joins most near copies in linear work.
2. Only buckets that still hold several components stay open. From a crowded one go the nodes with so many shingles
   of their own that they provably have no partner, such as documents that merely share a passage.
3. What remains is compared in tiles of bounded size, except for the pairs within a bucket's largest component. A
   tile returns a spanning forest of its links.
"""

from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import counts_to_offsets
from tillhouse.llm.components import connected_components
from tillhouse.llm.frames import (
    TEXT_KEY,
    skew_join_aggregate,
    map_slices,
    split_by_text_key,
    text_key,
    text_or_empty,
    select_distinct_texts,
    with_computed_columns,
)
from tillhouse.llm.minhash import MinHash, count_signature_matches, intersection_sizes
from tillhouse.llm.words import WORD_PATTERN
from tillhouse.llm.workspace import Workspace
from tillhouse.operators.lookups import prefilter_by_keys
from tillhouse.operators.ordering import top_n_per_group

# Each side of a tile holds about this many nodes or shingles, whichever is reached first.
BLOCK_NODES = 256
BLOCK_SHINGLES = 500_000

# In a bucket up to this size, comparing signatures is cheaper than counting each node's own shingles.
CROWDED_BUCKET = 256

_TILE_KEY = ["group", "low", "high"]


def near_duplicate_groups(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Per input row: ``doc_id``, ``n_shingles`` and ``component_id``, the least id that its links reach.

    A text without words is linked with nothing. A row with a null id is linked like any other, and its
    ``component_id`` is null only if no row of its group has an id. Sharing an id does not link two rows.
    """
    search = _NearDuplicateSearch(docs, minhash, id_column, text_column)
    found = search.signed.join(search.grouped_texts(), TEXT_KEY, "left")
    return found.select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The documents, with all their columns, of which each group keeps exactly one: that with the least id.

    Null ids come last, and rows that tie are told apart by their content. Texts without words all stay.
    """
    search = _NearDuplicateSearch(docs, minhash, id_column, text_column)
    grouped, count = search.scratch.stage_counted(search.grouped_texts())
    affected, unaffected = split_by_text_key(
        docs, text_or_empty(text_column), grouped, count
    )
    has_words = F.col("doc")[text_column].rlike(WORD_PATTERN).eqNullSafe(True)
    order = [
        F.col("doc")[id_column].asc_nulls_last(),
        F.xxhash64(F.col("doc").cast("string")),
    ]
    # Ranking comes before the join, so that each task drops its exact copies instead of shuffling them.
    firsts = top_n_per_group(affected.filter(has_words), TEXT_KEY, order, 1, "rank")
    leaders = firsts.join(grouped, TEXT_KEY, "left").filter("leads IS NOT FALSE")
    return reduce(
        DataFrame.union,
        [
            rows.select("doc.*")
            for rows in (unaffected, affected.filter(~has_words), leaders)
        ],
    )


class _NearDuplicateSearch:
    """The staged tables of one search."""

    def __init__(
        self, docs: DataFrame, minhash: MinHash, id_column: str, text_column: str
    ):
        self.scratch = Workspace(docs.sparkSession)
        self._minhash = minhash
        text = text_or_empty(text_column)
        keyed = docs.select(
            F.col(id_column).alias("doc_id"), *text_key(text), text.alias("text")
        )
        signed = with_computed_columns(
            keyed, minhash.sign, "n_shingles long, signature array<long>", F.col("text")
        )
        self.signed = self.scratch.stage(signed.drop("text"))
        texts = self.signed.filter("n_shingles > 0").groupBy(*TEXT_KEY, "n_shingles")
        nodes = texts.agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            F.first("signature").alias("signature"),
        )
        self._nodes = self.scratch.stage(
            nodes.withColumn("node", F.monotonically_increasing_id())
        )
        self._members = self._bucket_members()
        # The corpus is read a second time for the texts that share a bucket, and then no more.
        sharing = self._nodes.select("node", *TEXT_KEY).join(
            self._members.select("node").distinct(), "node"
        )
        sharing, count = self.scratch.stage_counted(sharing)
        self._texts = self.scratch.stage(
            select_distinct_texts(docs, text, sharing, count)
            .join(sharing, TEXT_KEY)
            .drop(*TEXT_KEY)
        )

    def grouped_texts(self) -> DataFrame:
        """The texts in groups of several rows: ``TEXT_KEY``, ``component_id``, and ``leads`` for one of each group."""
        members = self._members
        by_hubs = connected_components(
            self._links(self._around_hubs(members)), self.scratch
        )
        merged = connected_components(
            self._links(self._open_buckets(_with_component(members, by_hubs))),
            self.scratch,
        )
        texts = (
            _with_component(self._nodes.drop("signature"), by_hubs)
            .drop("node")
            .withColumnRenamed("component", "node")
        )
        texts = self.scratch.stage(_with_component(texts, merged))
        precedence = F.struct(
            F.col("doc_id").isNull().alias("unnamed"), "doc_id", *TEXT_KEY
        )
        groups = texts.groupBy("component").agg(
            F.min(precedence).alias("leader"), F.sum("copies").alias("rows")
        )
        return skew_join_aggregate(
            texts, groups.filter("rows > 1"), "component"
        ).select(
            *TEXT_KEY,
            F.col("leader.doc_id").alias("component_id"),
            (precedence == F.col("leader")).alias("leads"),
        )

    def _bucket_members(self) -> DataFrame:
        """The nodes of every bucket that has several, with its ``band`` and ``size``."""
        bands = self._nodes.select(
            "node", "n_shingles", F.posexplode("signature").alias("band", "minima")
        )
        members = bands.select(
            F.xxhash64("band", "minima").alias("bucket"), "band", "node", "n_shingles"
        )
        sizes = (
            members.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
        )
        return self.scratch.stage(skew_join_aggregate(members, sizes, "bucket"))

    def _around_hubs(self, members: DataFrame) -> DataFrame:
        """One group for each hub, with the nodes that share more buckets with it than with any other hub."""
        # A node in many large buckets is close to what its near copies have in common.
        ranked = members.withColumn(
            "centrality", F.sum("size").over(Window.partitionBy("node"))
        )
        hubs = ranked.groupBy("bucket").agg(
            F.max(F.struct("centrality", "node")).alias("hub")
        )
        met = (
            skew_join_aggregate(members, hubs, "bucket")
            .filter("node != hub.node")
            .groupBy("node", "hub")
            .count()
        )
        spokes = met.groupBy("node").agg(
            F.max(F.struct("count", "hub"))["hub"]["node"].alias("group")
        )
        both_ends = spokes.select(
            "group", F.explode(F.array("node", "group")).alias("node")
        ).distinct()
        return both_ends.selectExpr(
            "group",
            "node",
            "node AS component",
            "node = group AS probe",
            "0 AS band",
            "0L AS n_own",
        )

    def _open_buckets(self, members: DataFrame) -> DataFrame:
        """One group for each bucket with several components; the nodes outside its largest one are probes."""
        parts = members.groupBy("bucket", "component").agg(
            F.count("*").alias("nodes"), F.min("n_shingles").alias("n")
        )
        buckets = parts.groupBy("bucket").agg(
            F.count("*").alias("components"),
            F.max(F.struct("nodes", "component"))["component"].alias("largest"),
            F.min("n").alias("fewest_shingles"),
        )
        is_crowded = F.col("size") > CROWDED_BUCKET
        unsettled = skew_join_aggregate(
            members, buckets.filter("components > 1"), "bucket"
        )
        members, crowded = self.scratch.stage_measured(
            unsettled, F.count_if(is_crowded)
        )
        if crowded:
            members = members.join(
                self._own_shingles(members.filter(is_crowded)), "node", "left"
            )
        # Only towards the other nodes of crowded buckets is a shingle known to be a node's own.
        n_own = (
            F.coalesce(F.when(is_crowded, F.col("n_own")), F.lit(0))
            if crowded
            else F.lit(0)
        )
        shared = F.col("n_shingles") - n_own
        hopeful = self._minhash.is_similar(
            shared, F.col("n_shingles"), F.greatest(shared, "fewest_shingles")
        )
        return members.filter(hopeful).select(
            F.col("bucket").alias("group"),
            "node",
            "component",
            (F.col("component") != F.col("largest")).alias("probe"),
            "band",
            n_own.cast("long").alias("n_own"),
        )

    def _own_shingles(self, members: DataFrame) -> DataFrame:
        """``n_own``: how many shingles of each of these nodes none of the others has."""
        minhash = self._minhash

        def shingles(batch: pa.RecordBatch) -> dict:
            sets = minhash.shingle_sets(batch["text"])
            nodes = np.repeat(
                batch["node"].to_numpy(), [len(hashes) for hashes in sets]
            )
            distinct, first, counts = np.unique(
                np.concatenate(sets), return_index=True, return_counts=True
            )
            return {"shingle": distinct, "node": nodes[first], "nodes": counts}

        texts = self._with_texts(members.select("node").distinct())
        counted = map_slices(
            texts, shingles, "shingle long, node long, nodes long", by="text"
        )
        holders = counted.groupBy("shingle").agg(
            F.sum("nodes").alias("nodes"), F.min("node").alias("node")
        )
        return (
            holders.filter("nodes = 1").groupBy("node").agg(F.count("*").alias("n_own"))
        )

    def _links(self, groups: DataFrame) -> DataFrame:
        """Links between components, ``a`` and ``b``, that connect each probe with its group's similar nodes."""
        minhash = self._minhash
        least_agreement = self._minhash.least_agreement()
        members = self.scratch.stage(
            groups.join(self._nodes.select("node", "n_shingles", "signature"), "node")
        )
        signatures = _group_by_tile(
            self._tiled(members), "node", "band", "n_shingles", "n_own", "signature"
        )
        schema = ", ".join(
            f"{name} long" for name in [*_TILE_KEY, "block", "component", "node"]
        )
        likely = map_slices(
            signatures,
            lambda tiles: _filter_candidates(tiles, minhash, least_agreement),
            schema,
            by="members",
        )
        texts = _group_by_tile(self._with_texts(likely), "text")
        return map_slices(
            texts,
            lambda tiles: _verify_candidates(tiles, minhash),
            "a long, b long",
            "members",
            BLOCK_NODES,
        )

    def _tiled(self, members: DataFrame) -> DataFrame:
        """Each member once for every tile, a pair of blocks ``low <= high``, that its ``block`` takes part in.

        Probes fill the first blocks of a group, and two blocks without probes form no tile.
        """
        filled = F.greatest(
            F.lit(1 / BLOCK_NODES), F.col("n_shingles") / BLOCK_SHINGLES
        )
        layout = members.groupBy("group").agg(
            F.ceil(F.sum(filled * F.col("probe").cast("int"))).alias("probing"),
            F.ceil(F.sum(filled * (~F.col("probe")).cast("int"))).alias("passive"),
        )
        placed = skew_join_aggregate(
            members, layout.filter("probing > 0"), "group"
        ).selectExpr(
            "*",
            "IF(probe, pmod(xxhash64(node), probing), probing + pmod(xxhash64(node), passive)) AS block",
            "explode(sequence(0L, IF(probe, probing + passive, probing) - 1)) AS partner",
        )
        return placed.withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )

    def _with_texts(self, rows: DataFrame) -> DataFrame:
        rows, count = self.scratch.stage_counted(rows)
        return rows.join(prefilter_by_keys(self._texts, rows, ["node"], count), "node")


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    return rows.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _group_by_tile(rows: DataFrame, *columns: str) -> DataFrame:
    """One row for each tile that holds two components or more."""
    members = F.collect_list(F.struct("block", "component", *columns)).alias("members")
    mixed = (F.min("component") != F.max("component")).alias("mixed")
    # Rows that a join has dealt out by group would satisfy the grouping too, and leave a whole group in one task.
    return (
        rows.repartition(*_TILE_KEY)
        .groupBy(*_TILE_KEY)
        .agg(members, mixed)
        .filter("mixed")
        .drop("mixed")
    )


def _tile_block_indices(tiles: pa.RecordBatch):
    """For each tile, the positions of its two blocks' members among the members of all tiles."""
    block = tiles["members"].flatten().field("block").to_numpy()
    offsets = counts_to_offsets(tiles["members"].value_lengths().to_numpy())
    for (start, end), low, high in zip(
        pairwise(offsets), tiles["low"].to_numpy(), tiles["high"].to_numpy()
    ):
        yield start + np.flatnonzero(block[start:end] == low), start + np.flatnonzero(
            block[start:end] == high
        )


def _filter_candidates(
    tiles: pa.RecordBatch, minhash: MinHash, least_agreement: int
) -> dict:
    """The members whose signature is close to that of another component's member across their tile."""
    members = tiles["members"].flatten()
    component, band, size, own = (
        members.field(n).to_numpy()
        for n in ("component", "band", "n_shingles", "n_own")
    )
    signature = (
        members.field("signature").flatten().to_numpy().reshape(len(members), -1)
    )
    shared = size - own
    likely = np.zeros(len(members), bool)
    for left, right in _tile_block_indices(tiles):
        pairs = component[left, None] != component[right]
        pairs &= minhash.is_similar(
            np.minimum(shared[left, None], shared[right]), size[left, None], size[right]
        )
        if pairs.any():
            pairs &= (
                count_signature_matches(signature[left], signature[right])
                >= least_agreement
            )
            # A pair that shares several bands is left to the bucket of the first.
            earlier = slice(band[left[0]])
            pairs &= (signature[left, None, earlier] != signature[right, earlier]).all(
                axis=2
            )
            likely[left[pairs.any(axis=1)]] = likely[right[pairs.any(axis=0)]] = True
    tile = np.repeat(np.arange(len(tiles)), tiles["members"].value_lengths())[likely]
    kept = {
        name: members.field(name).filter(likely)
        for name in ("block", "component", "node")
    }
    return kept | {name: tiles[name].take(tile) for name in _TILE_KEY}


def _verify_candidates(tiles: pa.RecordBatch, minhash: MinHash) -> dict:
    """Links that span the components which the full shingle sets of each tile connect."""
    members = tiles["members"].flatten()
    component = members.field("component").to_numpy()
    texts = members.field("text")
    links = {"a": [], "b": []}
    for left, right in _tile_block_indices(tiles):
        both = np.concatenate([left, right])
        sets = minhash.shingle_sets(texts.take(both))
        sizes = np.array([len(shingles) for shingles in sets])
        middle = len(left)
        similar = minhash.is_similar(
            intersection_sizes(sets[:middle], sets[middle:]),
            sizes[:middle, None],
            sizes[middle:],
        )
        label = component[both]
        for row in np.flatnonzero(similar.any(axis=1)):
            reached = np.setdiff1d(label[middle:][similar[row]], label[row])
            links["a"] += [int(label[row])] * len(reached)
            links["b"] += reached.tolist()
            label[np.isin(label, reached)] = label[row]
    return links
