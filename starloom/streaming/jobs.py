"""Job entry points that run the streams over a directory of tables.

Each job streams all available files of its input table into a shallow clone of the warehouse and
returns the stream's output. `folder` is never modified.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from starloom.functions.amounts import combine_amount_parts
from starloom.model import (
    FACT_LINES,
    FACT_ORDERS,
    ORDERS,
    PAGES,
    STAR_SCHEMA,
    WATERMARKS,
    Table,
)
from starloom.operators.merge import union_by_name
from starloom.sources.folders import open_tables, shallow_clone
from starloom.sources.warehouse import Snapshot, Warehouse
from starloom.streaming import ingest, merges, monitors
from starloom.streaming.slices import run_available_now, read_parquet_stream

StreamBuilder = Callable[[DataFrame, Warehouse], DataStreamWriter]


def stream_pages_to_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Stage new records from the pages, and return counts and the watermark per entity."""
    return ingest.ingest_summary(
        _run_stream(spark, folder, ingest.stage_arriving_pages, PAGES)
    )


def stream_order_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the staged orders into the order fact table, and return it."""
    return _run_stream(spark, folder, merges.upsert_orders).read(FACT_ORDERS)


def stream_order_lines_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Replace each staged order's lines with its latest version's, and return the line table."""
    return _run_stream(spark, folder, merges.replace_order_lines).read(FACT_LINES)


def stream_province_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return order count and amount by province and status, using the latest staged versions."""
    totals = _run_stream(spark, folder, merges.total_province_sales).read(
        merges.PROVINCE_SALES
    )
    amount = combine_amount_parts().alias("total_amount")
    return totals.select("province", "status", "order_count", amount)


def stream_employee_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each salesperson's latest name and last activity from the staged orders."""
    return _run_stream(spark, folder, monitors.track_employees).read(
        monitors.EMPLOYEE_ACTIVITY
    )


def stream_hourly_order_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return order change counts and arrival delays by hour and status."""
    return _run_stream(spark, folder, monitors.count_hourly_changes).read(
        monitors.HOURLY_CHANGES
    )


def stream_drop_redelivered(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the staged orders, and return each distinct version exactly once."""
    return _run_stream(spark, folder, monitors.pass_versions_once).read(
        monitors.ORDER_VERSIONS
    )


def _run_stream(
    spark: SparkSession,
    folder: str,
    build_stream: StreamBuilder,
    input_table: Table = ORDERS.staged,
) -> Snapshot:
    source = open_tables(spark, folder)
    warehouse = shallow_clone(source, *STAR_SCHEMA, WATERMARKS)
    stream_df = union_by_name(
        read_parquet_stream(spark, path, input_table)
        for path in source.paths_of(input_table)
    )
    run_available_now(build_stream(stream_df, warehouse))
    return warehouse.snapshot()
