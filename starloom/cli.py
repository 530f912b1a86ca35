"""Load, maintain and query a star-schema warehouse of CRM data."""

from __future__ import annotations

import argparse
import logging
import os
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from starloom.model import (
    FACT_LINES,
    QUARANTINED_LINES,
    REJECTS,
    STAR_SCHEMA,
    WATERMARKS,
)
from starloom.plans import extract, facts, maintenance, runs, views
from starloom.plans.pull import pull_pages
from starloom.session import build_session
from starloom.sources.crm import CrmConfig
from starloom.sources.folders import import_tables
from starloom.sources.warehouse import Warehouse
from starloom.streaming import merges, monitors


def pull(
    spark: SparkSession, url: str, landing: str, warehouse: str, start_date: str | None
) -> None:
    """Fetch new and changed records. Authenticates with $CRM_CLIENT_ID and $CRM_CLIENT_SECRET."""
    if start_date:
        cutoff = extract.backfill_cutoff(runs.parse_start_date(start_date))
    else:
        cutoff = extract.watermark_cutoff(Warehouse(spark, warehouse).read(WATERMARKS))
    crm_session = CrmConfig(url).log_in(
        os.environ["CRM_CLIENT_ID"], os.environ["CRM_CLIENT_SECRET"]
    )
    pull_pages(spark, crm_session, landing, cutoff)


def release(spark: SparkSession, warehouse: str) -> None:
    """Load quarantined order lines whose missing product has since arrived."""
    with Warehouse(spark, warehouse).transaction() as transaction:
        facts.release_quarantined_lines(transaction)
    print("Lines released:", transaction.read_added(FACT_LINES).count())


def export(spark: SparkSession, warehouse: str, destination: str) -> None:
    """Export both reporting views for BI, partitioned by month, overwriting the previous export."""
    views.export_views(Warehouse(spark, warehouse).snapshot(), destination)
    for view in views.VIEWS:
        print(f"{destination}/{view.name}")


def publish(spark: SparkSession, warehouse: str, namespace: str) -> None:
    """Register the tables and reporting views under stable catalog names and keep them current."""
    maintenance.publish_catalog(Warehouse(spark, warehouse), namespace)


def compact(spark: SparkSession, warehouse: str, file_mb: int) -> None:
    """Compact every table into evenly sized files and print the unused folders."""
    target = Warehouse(spark, warehouse)
    streaming_tables = (*merges.GROWING_TABLES, *monitors.GROWING_TABLES)
    maintenance.compact(
        target,
        (*STAR_SCHEMA, QUARANTINED_LINES, REJECTS, *streaming_tables),
        file_mb << 20,
    )
    for folder in maintenance.list_unused_folders(target):
        print(folder)


def sql(
    spark: SparkSession, warehouse: str, statement: str, output: str | None
) -> None:
    """Run a SQL statement over the tables and reporting views."""
    views.publish_all(Warehouse(spark, warehouse).snapshot())
    _write_or_show(spark.sql(statement), output)


def job(spark: SparkSession, name: str, folder: str, output: str | None) -> None:
    """Run a report, audit or model by name, e.g. reports.orders.province_sales_map."""
    _write_or_show(pkgutil.resolve_name(f"starloom.{name}")(spark, folder), output)


def main(arguments: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(arguments))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    command = options.pop("command")
    command(SparkSession.getActiveSession() or build_session(), **options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Callable[..., object], *arg_names: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=command.__doc__.splitlines()[0])
        subparser.set_defaults(command=command)
        for arg_name in arg_names:
            subparser.add_argument(arg_name)
        return subparser

    add_command("import", import_tables, "folder", "warehouse")
    add_command("pull", pull, "url", "landing", "warehouse").add_argument(
        "--start-date",
        help="fetch back to this day (YYYY-MM-DD) instead of to the watermarks",
    )
    daily_parser = add_command("daily", runs.run_daily, "landing", "warehouse")
    backfill_parser = add_command("backfill", runs.run_backfill, "landing", "warehouse")
    backfill_parser.add_argument(
        "--start-date", default=runs.DEFAULT_BACKFILL_START, help="YYYY-MM-DD"
    )
    for run_parser in (daily_parser, backfill_parser):
        run_parser.add_argument(
            "--strict", action="store_true", help="fail instead of rejecting input"
        )
    add_command("release", release, "warehouse")
    add_command("export", export, "warehouse", "destination")
    add_command("publish", publish, "warehouse", "namespace")
    add_command("compact", compact, "warehouse").add_argument(
        "--file-mb",
        type=int,
        default=maintenance.TARGET_FILE_BYTES >> 20,
        help="size of a file",
    )
    for query_parser in (
        add_command("sql", sql, "warehouse", "statement"),
        add_command("job", job, "name", "folder"),
    ):
        query_parser.add_argument(
            "--output", help="a new folder for the whole result as Parquet"
        )
    return parser


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show()
