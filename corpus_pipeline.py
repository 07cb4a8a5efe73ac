"""Pipeline that turns raw documents into a tokenised training mix.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages except the
last preserve the input columns, regardless of their names. Every stage processes texts of any length without
truncation and returns an empty DataFrame for empty input.
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.bpe import BytePairEncoding, encode_texts
from tillhouse.llm.frames import text_or_empty
from tillhouse.llm.language import identify_language, train_language_model
from tillhouse.llm.mixing import mix_sources, repeat_documents
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.pii import redact_personal_data, train_pii_model
from tillhouse.llm.queries import BYTE_VOCABULARY, MIX_CONFIG, read_corpus_table
from tillhouse.llm.vocabularies import get_vocabulary_path
from tillhouse.llm.workspace import find_completed_attempt, load_or_compute
from tillhouse.session import build_session, local_settings
from tillhouse.sources.scratch import Scratch

# Minimum fraction of a document's words that must be in a single language.
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents with no letters or no dominant language.

    If no document has a ``lang`` label, only the letter check applies. Null and empty texts count as having no letters.
    The filter uses only the text, so rows are not dropped for having a null ``lang`` or for being duplicates.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(text_or_empty("text").rlike(r"\p{L}"))
    scored_df = identify_language(_with_doc_struct(docs, "text"), model)
    return scored_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select("doc.*")


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each group of exact and near duplicates.

    Null IDs sort last, and identical rows are reduced to one. Null and empty texts are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder for its type, and update ``n_chars`` for redacted texts.

    All rows are preserved, including duplicates. Texts without PII, including null and empty ones, are unchanged.
    """
    redacted_df = redact_personal_data(
        _with_doc_struct(docs, "text"), train_pii_model(docs)
    )
    doc = F.col("doc").withField("text", F.col("redacted_text"))
    if "n_chars" in docs.columns:
        length = F.when(F.size("pii_spans") > 0, F.length("redacted_text")).otherwise(
            F.col("doc.n_chars")
        )
        doc = doc.withField("n_chars", length)
    return redacted_df.select(doc.alias("doc")).select("doc.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source reaches its target proportion.

    Upsampled copies keep the original ID. A null source is treated as its own source. Texts with no words are dropped.
    """
    return repeat_documents(
        mix_sources(_with_doc_struct(docs, "doc_id", "text", "source"), **MIX_CONFIG)
    ).select("doc.*")


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``n_tokens``, ``token_ids`` and ``round_trip`` (whether the token IDs decode to the original text).

    Existing columns with these names are overwritten. All rows are preserved; null and empty texts have no tokens.
    """
    encoded_df = encode_texts(
        _with_doc_struct(docs, "text"),
        BytePairEncoding(get_vocabulary_path(BYTE_VOCABULARY)),
        decoded=True,
    )
    doc = (
        F.col("doc")
        .withField("n_tokens", F.col("n_tokens"))
        .withField("token_ids", F.col("token_ids"))
    )
    doc = doc.withField(
        "round_trip", F.col("decoded") == text_or_empty("text").cast("binary")
    )
    return encoded_df.select(doc.alias("doc")).select("doc.*")


STAGES = [
    ("language_id", keep_known_languages),
    ("minhash_dedup", keep_one_of_near_duplicates),
    ("personal_data", redact),
    ("source_mix", mix),
    ("bpe_round_trip", tokenise),
]


def run(spark: SparkSession, sf_dir: str, *, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each stage reads the previous stage's Parquet output.

    Without ``output``, stage results are scratch tables in the shared directory. With ``output``, they are persisted in
    one subdirectory per stage, and a rerun resumes after the last completed stage. Each corpus therefore needs its own
    output directory.
    """
    scratch = Scratch(spark)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        compute = partial(stage, spark, docs, sf_dir)
        docs = (
            load_or_compute(spark, f"{output}/{name}", compute)
            if output
            else scratch.stage(compute())
        )
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print each stage with its number of documents and its Parquet folder."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the stages of this corpus"
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine, not where spark-submit says",
    )
    args = parser.parse_args(argv)
    spark = build_session(
        "tillhouse corpus", local_settings(args.local) if args.local else None
    )
    run(spark, args.data, output=args.output)
    for name, _ in STAGES:
        stage_dir = find_completed_attempt(spark, f"{args.output}/{name}")
        print(name, spark.read.parquet(stage_dir).count(), stage_dir, sep="\t")


def _with_doc_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus the full row as a ``doc`` struct, so operators cannot overwrite the original columns."""
    return docs.select(*columns, F.struct("*").alias("doc"))


if __name__ == "__main__":
    main()
