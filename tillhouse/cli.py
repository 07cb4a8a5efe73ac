"""Command line: set up the warehouse, run the stream, load gold, show the dashboard, or run any job."""

import argparse
import ast
import datetime as dt
import inspect
import logging
import time
from collections.abc import Sequence
from functools import partial
from pathlib import Path
from typing import get_args

from pyspark.sql import SparkSession

from tillhouse.jobs import JOBS
from tillhouse.lake.maintenance import compacted_silver
from tillhouse.reports.dashboard import (
    fetch_dashboard,
    dashboard_kpis,
    dashboard_store_ranking,
)
from tillhouse.schemas import STAR_SCHEMAS, TABLE_SCHEMAS
from tillhouse.session import build_session, local_settings
from tillhouse.sources.catalog import CatalogWarehouse
from tillhouse.sources.database import open_database
from tillhouse.sources.redis_mirror import redis_connection_factory
from tillhouse.sources.tables import resolve_table, read_table, read_tables
from tillhouse.sources.topic import SALES_TOPIC, stream_kafka_messages
from tillhouse.sources.warehouse import ParquetWarehouse, PublishedWarehouse, Warehouse
from tillhouse.streaming.live import open_live_table, run_sales_stream
from tillhouse.streaming.runner import LIVE_INTERVAL
from tillhouse.warehouse.loader import open_line_quarantine, load_gold
from tillhouse.warehouse.setup import set_up_warehouse


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    return args.command(args) or 0


def _list(_: argparse.Namespace) -> None:
    """List the jobs and their options."""
    for name, job in JOBS.items():
        options = ", ".join(_get_job_options(job))
        print(f"{name}({options})\n    {inspect.getdoc(job).splitlines()[0]}")


def _init(args: argparse.Namespace) -> None:
    """Create the star schema in --warehouse and add the stores and products of --data or --table."""
    spark = _create_session(args, "init")
    given = read_tables(
        spark, _resolve_parquet_paths(args), "dim_stores", "dim_products"
    )
    for name, count in set_up_warehouse(_open_warehouse(spark, args), *given).items():
        print(f"{name}: {count} rows refused")


def _stream(args: argparse.Namespace) -> None:
    """Stream messages into the bronze, silver and live tables of --lake, every 60 seconds."""
    spark = _create_session(args, "stream")
    run_sales_stream(
        spark,
        _resolve_tables(spark, args),
        args.lake,
        None if args.once else LIVE_INTERVAL,
        args.redis,
    )


def _load(args: argparse.Namespace) -> int:
    """Load the silver layer of --lake into --warehouse. The status is 1 if silver is unreadable."""
    spark = _create_session(args, "load")
    warehouse = _open_warehouse(spark, args)
    quarantine = open_line_quarantine(spark, args.lake)
    tables = _resolve_parquet_paths(args) | (
        {"silver_sales": compacted_silver(spark, args.lake).read()}
        if args.compacted
        else {}
    )
    report = load_gold(spark, tables, warehouse, quarantine, args.load_date, args.since)
    print(report)
    return int(report.unreadable)


def _dashboard(args: argparse.Namespace) -> None:
    """Show the headline figures and the store ranking from the live table of --lake, or from --redis."""
    spark = _create_session(args, "dashboard")
    while True:
        tables = _resolve_tables(spark, args)
        if args.redis:
            fetch_dashboard(
                read_table(spark, tables, "dim_stores"),
                redis_connection_factory(args.redis),
            ).show(args.rows, False)
        else:
            dashboard_kpis(spark, tables).show(truncate=False)
            dashboard_store_ranking(spark, tables).show(args.rows, truncate=False)
        if not args.every:
            return
        time.sleep(args.every)


def _run(args: argparse.Namespace) -> None:
    """Run one job, and show its result or save it as Parquet. A load date is today's unless it is given."""
    job = JOBS[args.job]
    known = _get_job_options(job)
    if unknown := [name for name, _ in args.option if name not in known]:
        raise SystemExit(
            f"{args.job} has no option {unknown[0]}; it has: {', '.join(known) or 'none'}"
        )
    options = {
        name: _parse_option_value(known[name], text) for name, text in args.option
    }
    if "load_date" in known:
        options.setdefault("load_date", None)
    spark = _create_session(args, args.job)
    result = job(spark, _resolve_tables(spark, args), **options)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=False)


def _create_session(args: argparse.Namespace, name: str) -> SparkSession:
    return build_session(
        f"tillhouse {name}", local_settings(args.local) if args.local else None
    )


def _get_job_options(job) -> dict[str, type]:
    parameters = inspect.signature(job).parameters.values()
    return {
        p.name: p.annotation
        for p in parameters
        if p.kind is inspect.Parameter.KEYWORD_ONLY
    }


def _parse_option_value(annotation: type, text: str):
    """Text stays text, a date is ISO 8601, a duration is in seconds, and all else is a Python literal."""
    kinds = (
        get_args(annotation) if type(None) in get_args(annotation) else (annotation,)
    )
    if text == "None":
        return None
    if str in kinds:
        return text
    if dt.date in kinds:
        return dt.date.fromisoformat(text)
    if dt.timedelta in kinds:
        return dt.timedelta(seconds=int(text))
    return ast.literal_eval(text)


def _resolve_parquet_paths(args: argparse.Namespace) -> dict:
    """The tables that are plain Parquet: --table wins over --lake, and that over --data."""
    files = (
        {name: resolve_table(args.data, name) for name in TABLE_SCHEMAS}
        if args.data
        else {}
    )
    if args.lake:
        files["silver_sales"] = f"{args.lake}/silver"
    return files | dict(args.table)


def _resolve_tables(spark: SparkSession, args: argparse.Namespace) -> dict:
    tables = _resolve_parquet_paths(args)
    if args.lake:
        tables["live_metrics"] = open_live_table(spark, args.lake).read
    if args.warehouse:
        warehouse = _open_warehouse(spark, args)
        tables |= {name: partial(warehouse.read, name) for name in STAR_SCHEMAS}
    if args.kafka:
        tables["till_messages"] = stream_kafka_messages(
            spark, args.kafka, args.topic, **dict(args.kafka_option)
        )
    return tables | dict(args.table)


def _open_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    if args.warehouse.startswith("catalog:"):
        return CatalogWarehouse(spark, args.warehouse.removeprefix("catalog:"))
    if args.publish:
        if args.base or args.warehouse.startswith("jdbc:"):
            raise SystemExit("--publish needs a warehouse folder without --base")
        return PublishedWarehouse(spark, args.warehouse, args.publish)
    if not args.warehouse.startswith("jdbc:"):
        return ParquetWarehouse(spark, args.warehouse, args.base)
    lines = (
        args.jdbc_properties.read_text().splitlines() if args.jdbc_properties else []
    )
    properties = dict(
        _pair(line) for line in lines if line.strip() and not line.startswith("#")
    )
    return open_database(spark, args.warehouse, properties)


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    return name.strip(), value.strip()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(action, *required: str) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__, description=action.__doc__
        )
        sub.set_defaults(command=action)
        if action is not _list:
            _add_source_arguments(sub, required)
        return sub

    command(_list)
    command(_init, "warehouse")
    stream = command(_stream, "lake")
    stream.add_argument(
        "--once", action="store_true", help="stop when no message is waiting"
    )
    stream.add_argument(
        "--redis", metavar="URL", help="also copy the live table to this Redis server"
    )
    load = command(_load, "lake", "warehouse")
    load.add_argument(
        "--load-date",
        type=dt.date.fromisoformat,
        help="join date of new customers; today by default",
    )
    load.add_argument(
        "--since",
        type=dt.date.fromisoformat,
        help="read only the sales from this UTC date on",
    )
    load.add_argument(
        "--compacted",
        action="store_true",
        help="read what silver_compaction last wrote to --lake",
    )
    dashboard = command(_dashboard)
    dashboard.add_argument(
        "--redis", metavar="URL", help="read the entries from this Redis server"
    )
    dashboard.add_argument("--rows", type=int, default=20, help="stores to show")
    dashboard.add_argument(
        "--every",
        type=float,
        metavar="SECONDS",
        help="show again and again, this far apart",
    )
    run = command(_run)
    run.add_argument("job", choices=JOBS, metavar="JOB", help="see the list command")
    run.add_argument(
        "--option",
        type=_pair,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job option",
    )
    run.add_argument("--save", help="new folder for the result")
    run.add_argument("--rows", type=int, default=20, help="rows to show")
    return parser


def _add_source_arguments(
    parser: argparse.ArgumentParser, required: Sequence[str]
) -> None:
    add = parser.add_argument
    add("--data", help="folder with one <table>.parquet per input table")
    add(
        "--table",
        type=_pair,
        action="append",
        default=[],
        metavar="NAME=PATH",
        help="one table's Parquet path",
    )
    add(
        "--lake",
        required="lake" in required,
        help="output folder of the stream command",
    )
    add(
        "--warehouse",
        required="warehouse" in required,
        help="the star schema: a folder, catalog:NAME or a JDBC URL",
    )
    add(
        "--base",
        help="folder of the tables that a Parquet warehouse started as a copy of",
    )
    add(
        "--publish",
        metavar="DATABASE",
        help="keep the tables of a warehouse folder readable in this catalog database",
    )
    add(
        "--jdbc-properties",
        type=Path,
        help="file of NAME=VALUE lines, such as user and password",
    )
    add("--kafka", help="bootstrap servers to read the messages from")
    add("--topic", default=SALES_TOPIC, help="Kafka topic of the messages")
    add(
        "--kafka-option",
        type=_pair,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Kafka reader option",
    )
    add(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of where spark-submit says",
    )
