"""End-to-end CLI tests, from an empty warehouse to a report. All sales data is synthetic."""

import pytest

from tests.support import (
    append_messages,
    utc_datetime,
    collect_sorted_rows,
    make_sale_payload,
)
from tillhouse import cli
from tillhouse.jobs import JOBS


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Provide a CLI runner that uses the test Spark session, checks the exit status and returns stdout."""
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)

    def run_command(*args, status=0):
        assert cli.main(list(map(str, args))) == status
        return capsys.readouterr().out

    return run_command


def test_end_to_end_from_messages_to_report(spark, shop, output, run):
    path_args = ["--lake", f"{output}/lake", "--warehouse", f"{output}/gold"]
    append_messages(
        shop,
        0,
        make_sale_payload("a", "10:00:00", products=[(10, 2, 600.25), (11, 1, 4)]),
        b"not a sale",
    )

    assert "dim_stores: 0 rows refused" in run("init", "--data", shop, *path_args)
    assert "silver is unreadable" in run("load", *path_args, status=1)
    run("stream", "--once", "--data", shop, *path_args)
    assert "1,204.50" in run("dashboard", *path_args)
    assert "no sale since 2025-04-01" in run(
        "load", "--since", "2025-04-01", *path_args
    )
    assert "dim_date 1, dim_customers 1, fact_sales 2" in run("load", *path_args)
    run(
        "run",
        "top_products_per_store",
        "--option",
        "top=1",
        "--save",
        f"{output}/report",
        *path_args,
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/report").select("product_name", "units")
    ) == [("Tea", 2)]


def test_lists_all_jobs_and_rejects_unknown_options(run):
    stdout = run("list")
    assert all(f"{name}(" in stdout for name in JOBS)
    with pytest.raises(SystemExit, match="no option size; it has: top"):
        run("run", "top_products_per_store", "--option", "size=1")
