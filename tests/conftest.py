"""Shared Spark session and small input table fixtures."""

import pytest

from tests.odd_tables import write_edge_case_tables
from tests.support import append_parquet_file
from tillhouse.schemas import TABLE_SCHEMAS
from tillhouse.session import build_session, local_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Shared Spark session. Its time zone is deliberately far from UTC, since results must not depend on it."""
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        **local_settings(4),
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(base_dir / "catalog"),
    }
    session = build_session("tillhouse tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    """All input tables, populated with nulls, duplicates, skewed keys and boundary values."""
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir, seed=1)
    return data_dir


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    """All input tables, with no rows."""
    data_dir = tmp_path_factory.mktemp("empty")
    for name in TABLE_SCHEMAS:
        append_parquet_file(data_dir, name, [])
    return data_dir


@pytest.fixture
def shop(tmp_path):
    """Input tables seeded with two synthetic stores and two products. All other tables are empty."""
    data_dir = tmp_path / "tables"
    seed_rows = {
        "dim_stores": [(1, "Harbour", "Alba", "North"), (2, "Market", "Brig", "South")],
        "dim_products": [(10, "Tea", "Drinks"), (11, "Salt", "Pantry")],
    }
    for name in TABLE_SCHEMAS:
        append_parquet_file(data_dir, name, seed_rows.get(name, []))
    return data_dir


@pytest.fixture
def output(tmp_path):
    """Path to an output directory that does not exist yet."""
    return str(tmp_path / "output")


@pytest.fixture
def settings(spark):
    """Override Spark session settings for the duration of one test."""
    original_values = {}

    def override_settings(overrides):
        for name, value in overrides.items():
            original_values.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in reversed(original_values.items()):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
