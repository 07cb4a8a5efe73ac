"""Input table fixtures for the corpus queries."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    DOCUMENTS,
    edge_case_documents,
    sample_documents,
    with_conflicting_columns,
)


@pytest.fixture
def stored(spark, tmp_path_factory):
    """Return a function that writes an Arrow table to several Parquet files and reads them back as a DataFrame."""

    def to_parquet_df(table, files=3):
        table_dir = tmp_path_factory.mktemp("table")
        for part in range(files):
            start, end = (
                len(table) * boundary // files for boundary in (part, part + 1)
            )
            pq.write_table(
                table.slice(start, end - start), table_dir / f"{part}.parquet"
            )
        return spark.read.parquet(str(table_dir))

    return to_parquet_df


@pytest.fixture(params=["sample and odd", "empty"])
def corpus(request):
    """Documents used to compare each query with its reference implementation."""
    if request.param == "empty":
        return DOCUMENTS.empty_table()
    return pa.Table.from_pylist(
        sample_documents().to_pylist() + edge_case_documents().to_pylist(), DOCUMENTS
    )


@pytest.fixture
def tables(stored, corpus):
    """``corpus`` as query input, with extra columns to test for name collisions."""
    return {"documents": with_conflicting_columns(stored(corpus))}
