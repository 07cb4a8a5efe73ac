"""Synthetic documents for testing the corpus operators."""

import random
import re
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tests.support import collect_sorted_rows, sample_data_dir
from tillhouse.definitions import load_sql_definition

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

SYLLABLES = {
    "aa": "th er on an re he in ed nd ha".split(),
    "bb": "sch ung keit zu ver ö pf ach ge ü".split(),
    "cc": "ка ли мо ст ра же ны по вы ть".split(),
}

# Names the operators use for their output and internal columns.
CONFLICTING_COLUMN_NAMES = "doc size copies shares node rank row places text_key_0 score n_words _hash pattern draw a.b".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed, words: int, lang: str = "aa") -> str:
    """Generate sentences of random words built from the syllables of ``lang``."""
    rng = random.Random(seed)
    random_words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.choice([1, 1, 3, 4, 4])))
        for _ in range(words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 4, 1])[0]
        for word in random_words
    ).strip()


def replace_random_words(text: str, seed, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng = random.Random(seed)
    words = split_words(text)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def make_documents(rows) -> pa.Table:
    """Build a documents table from texts, or from tuples of leading column values."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    defaults = {"lang": "aa", "source": "web"}
    records = [
        defaults | {"n_chars": len(row[1] or "")} | dict(zip(DOCUMENTS.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, DOCUMENTS)


def edge_case_documents() -> pa.Table:
    """Build documents with nulls in every column, duplicate rows and IDs, empty and long texts, and rare characters."""
    duplicate_text = prose("twice", 80)
    shared_passage = prose("shared", 60)
    return make_documents(
        [
            (1, None),
            (2, ""),
            (3, " \t\n\x0b\x0c\r "),
            (4, "one"),
            (5, "ONE\n"),
            (6, "one two three four"),
            (7, duplicate_text),
            (7, duplicate_text),
            (7, prose(1, 70, "bb"), "bb"),
            (None, duplicate_text.upper(), None, None, None),
            (None, prose(2, 90), "aa", None),
            (None, None, None, None, None),
            (-(2**63), f"{prose(3, 50)} {shared_passage}"),
            (2**63 - 1, f"  {shared_passage}\r\n{prose(4, 55, 'cc')} ", "cc", "Web"),
            (
                8,
                "a\xa0b\u2003c\x1cd\x85e \x00 é e\u0301 İ ΟΔΟΣ 😀😀 漢字かな",
                "aa",
                "é",
            ),
            (8, "<|endoftext|> <|ENDOFTEXT|> it's  I'LL"),
            (9, "echo " * 120, "aa", ""),
            (10, "tick tock " * 60 + "\nsame line\nsame line\n \n \nsame line"),
            (11, "12 345 #$% 6789 ***"),
            (12, prose(5, 3000), "aa", "books"),
            (13, "x" * 20_000),
        ]
    )


def sample_documents(scale: str = "sf0.001") -> pa.Table:
    return pq.read_table(f"{sample_data_dir(scale)}/documents.parquet")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *[
            df[df.columns[0]].cast("string").alias(name)
            for name in CONFLICTING_COLUMN_NAMES
        ],
    )


def assert_matches_definition(result_df: DataFrame, name: str, table: pa.Table) -> None:
    """Assert that the leading columns of ``result_df`` match the schema and rows of the named SQL run on ``table``."""
    with duckdb.connect() as conn:
        conn.register("documents", table)
        expected = conn.sql(load_sql_definition(name)).to_arrow_table()
    actual = result_df.toArrow().select(range(expected.num_columns))
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert Counter(collect_sorted_rows(actual)) == Counter(
        collect_sorted_rows(expected)
    )
