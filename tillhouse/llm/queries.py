"""Queries that run each operator on a full table with production settings and return one summary row per input row.

As in every job, ``tables`` is a folder or a mapping. It provides ``documents``, ``embeddings`` or ``pages``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.bpe import BytePairEncoding, encode_texts
from tillhouse.llm.captures import (
    archive_pages,
    assemble_captures,
    extract_page_id,
    resolve_revisits,
)
from tillhouse.llm.language import identify_language, train_language_model
from tillhouse.llm.mixing import mix_sources, cyclic_weights
from tillhouse.llm.near_duplicates import near_duplicate_groups
from tillhouse.llm.neighbours import nearest_neighbours
from tillhouse.llm.pii import redact_personal_data, train_pii_model
from tillhouse.llm.pii_candidates import BASE_KINDS
from tillhouse.llm.quality import judge_quality
from tillhouse.llm.substrings import remove_repeated_passages
from tillhouse.llm.token_counts import count_tokens
from tillhouse.llm.vocabularies import get_vocabulary_path
from tillhouse.llm.warc_files import read_records
from tillhouse.sources.scratch import resolve_output_folder
from tillhouse.sources.tables import Tables, resolve_table

MIN_WORDS = 50
CONTEXT_TOKENS = 2048
QUERY_EVERY = 20
WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
MIX_CONFIG = {"weights": cyclic_weights(5, 2, 1), "budget": 1.5, "max_epochs": 2}


def read_corpus_table(spark: SparkSession, tables: Tables, name: str) -> DataFrame:
    """Read the named table with all of its columns."""
    source = resolve_table(tables, name)
    return source if isinstance(source, DataFrame) else spark.read.parquet(source)


def quality_rules(spark: SparkSession, tables: Tables) -> DataFrame:
    """Flag documents as kept if the rules classify them as good, unless they are too short or mostly repeated phrases."""
    scored_df = judge_quality(read_corpus_table(spark, tables, "documents"))
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        2 * F.col("n_repeat_words") > F.col("n_words")
    )
    flag_cols = base_failed.alias("base_failed"), (~base_failed & F.col("good")).alias(
        "kept"
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return scored_df.select(
        "doc_id",
        *count_cols,
        *flag_cols,
        "quality",
        F.array_join("objections", ",").alias("objections"),
    )


def minhash_dedup(spark: SparkSession, tables: Tables) -> DataFrame:
    """Cluster near-duplicates at 75% similarity on five-word shingles, and flag each cluster's lowest id as kept."""
    clusters_df = near_duplicate_groups(read_corpus_table(spark, tables, "documents"))
    return clusters_df.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def substring_dedup(spark: SparkSession, tables: Tables) -> DataFrame:
    """Remove all duplicated passages of at least 35 words, and report a digest of each document's remaining text."""
    texts = read_corpus_table(spark, tables, "documents").select("doc_id", "text")
    deduplicated_df = remove_repeated_passages(texts, keep_layout=False)
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def token_counts(
    spark: SparkSession, tables: Tables, vocabularies: str | None = None
) -> DataFrame:
    """Count the tokens in each document, and flag documents that exceed the model's context length."""
    docs = read_corpus_table(spark, tables, "documents")
    counts_df = count_tokens(docs, get_vocabulary_path(WORD_VOCABULARY, vocabularies))
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def language_id(spark: SparkSession, tables: Tables) -> DataFrame:
    """Train on two thirds of the documents and predict the language of every document. Null ids are not held out."""
    docs = read_corpus_table(spark, tables, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions_df = identify_language(
        docs.select("doc_id", "text"), train_language_model(docs.filter(~held_out))
    )
    switch_count = F.greatest(F.size("lang_spans") - 1, F.lit(0))
    return predictions_df.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        switch_count.alias("n_switches"),
    )


def personal_data(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count each document's base-format PII matches, and list all spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    texts = read_corpus_table(spark, tables, "documents").select("doc_id", "text")
    base_spans = F.filter("pii_spans", lambda span: span.base)
    span_cols = F.sha2(format_spans(base_spans), 256).alias(
        "base_sha256"
    ), format_spans(F.col("pii_spans")).alias("spans")
    return redact_personal_data(texts, train_pii_model(texts)).select(
        "doc_id", *map(count_base_spans, BASE_KINDS), *span_cols
    )


def embedding_neighbours(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find the top 20 neighbours by inner product among all embeddings, using every 20th embedding as a query."""
    vectors = read_corpus_table(spark, tables, "embeddings")
    return nearest_neighbours(
        vectors.filter(F.col("vec_id") % QUERY_EVERY == 0), vectors
    )


def warc_round_trip(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Write the pages to WARC files with deduplicated payloads, then read them back and report each page's record."""
    folder = resolve_output_folder(spark, "warc_round_trip", output)
    archive_pages(read_corpus_table(spark, tables, "pages"), folder)
    captures = assemble_captures(read_records(spark, folder, payloads=False))
    content_cols = "payload_bytes", "payload_digest", "record_type"
    pages = captures.select(
        extract_page_id(F.col("metadata")).alias("page_id"),
        *content_cols,
        "record_id",
        "refers_to",
    )
    return resolve_revisits(pages, "page_id").select(
        "page_id", *content_cols, F.col("original.page_id").alias("refers_to")
    )


def source_mix(spark: SparkSession, tables: Tables) -> DataFrame:
    """Mix the sources with a budget of 1.5 times the corpus size, and report the words sampled from each document."""
    mixed_df = mix_sources(read_corpus_table(spark, tables, "documents"), **MIX_CONFIG)
    source_cols = [
        F.col("shares")[0][name].alias(name) for name in ("source_size", "target")
    ]
    sampled_words = F.col("copies") * F.col("size")
    return mixed_df.select(
        "doc_id", "size", *source_cols, sampled_words.alias("taken"), "source", "copies"
    )


def bpe_round_trip(
    spark: SparkSession, tables: Tables, vocabularies: str | None = None
) -> DataFrame:
    """Encode and decode each document, and report digests of the token ids and the decoded text."""
    encoding = BytePairEncoding(get_vocabulary_path(BYTE_VOCABULARY, vocabularies))
    encoded_df = encode_texts(
        read_corpus_table(spark, tables, "documents"),
        encoding,
        packed=True,
        decoded=True,
    )
    digest_cols = F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    return encoded_df.select("doc_id", "n_tokens", *digest_cols)
