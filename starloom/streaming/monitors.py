"""Stateful aggregations of the order stream, backed by Spark's state store.

A backfill may deliver a record months late and it must still be counted, so these streams set no
event-time watermark. Their state grows with the number of groups, not of records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, current_timestamp, expr, floor
from pyspark.sql.streaming import DataStreamWriter

from starloom.functions.dates import seconds_between, truncate_to_hour
from starloom.model import (
    BIGINT,
    DIM_EMPLOYEES,
    DOUBLE,
    ORDERS,
    STRING,
    TIMESTAMP,
    Table,
)
from starloom.plans.dimensions import EMPLOYEE_COLUMNS, employee_aggregates
from starloom.sources.records import filter_keyed_records, parse_records
from starloom.sources.warehouse import Transaction, Warehouse
from starloom.streaming.slices import foreach_micro_batch

LATE_AFTER_SECONDS = 48 * 3600

EMPLOYEE_ACTIVITY = Table(
    "employee_activity",
    {**DIM_EMPLOYEES.types, "record_count": BIGINT},
    key="employee_code",
)
HOURLY_CHANGES = Table(
    "hourly_order_changes",
    {
        "window_start": TIMESTAMP,
        "status": STRING,
        "record_count": BIGINT,
        "late_records": BIGINT,
        "max_delay_seconds": BIGINT,
    },
    key="window_start",
    within="status",
)
ORDER_VERSIONS = Table(
    "order_versions",
    {
        "sale_order_id": STRING,
        "modified_at": TIMESTAMP,
        "status": STRING,
        "total_amount": DOUBLE,
    },
)
# Tables that accumulate one directory per micro-batch until they are compacted.
GROWING_TABLES = (EMPLOYEE_ACTIVITY, HOURLY_CHANGES, ORDER_VERSIONS)


def track_employees(staged: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Track each salesperson's latest name, last activity and order record count."""
    activity = (
        parse_records(staged, ORDERS, EMPLOYEE_COLUMNS)
        .filter("employee_code IS NOT NULL")
        .groupBy("employee_code")
        .agg(*employee_aggregates(), count("*").alias("record_count"))
    )
    return _upsert_aggregates(activity, warehouse, EMPLOYEE_ACTIVITY)


def count_hourly_changes(staged: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Aggregate order record counts and arrival delays by UTC modification hour and status."""
    delay = seconds_between("modified_at", "extracted_at")
    hourly_stats = (
        filter_keyed_records(parse_records(staged, ORDERS, ["status"]), ORDERS)
        .filter("modified_at IS NOT NULL")
        .groupBy(truncate_to_hour("modified_at").alias("window_start"), "status")
        .agg(
            count("*").alias("record_count"),
            count_if(delay > LATE_AFTER_SECONDS).alias("late_records"),
            F.max(floor(delay).cast("bigint")).alias("max_delay_seconds"),
        )
    )
    return _upsert_aggregates(hourly_stats, warehouse, HOURLY_CHANGES)


def pass_versions_once(staged: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Deduplicate order versions across micro-batches, appending each exactly once.

    `dropDuplicates` would send every duplicate of a version to one task. Partial aggregation
    combines them before the shuffle. A version is new if its first and last micro-batch are the same.
    """
    versions = (
        filter_keyed_records(
            parse_records(staged, ORDERS, ORDER_VERSIONS.columns), ORDERS
        )
        .withColumn("slice_time", current_timestamp())
        .groupBy(ORDER_VERSIONS.columns)
        .agg(expr("min(slice_time) = max(slice_time) AS is_new"))
    )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        txn.append(ORDER_VERSIONS, batch_df.filter("is_new"))

    return foreach_micro_batch(
        versions, warehouse, ORDER_VERSIONS.name, process_batch
    ).outputMode("update")


def _upsert_aggregates(
    agg_df: DataFrame, warehouse: Warehouse, table: Table
) -> DataStreamWriter:
    """Upsert the aggregate rows updated by each micro-batch."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        txn.upsert(table, batch_df)

    return foreach_micro_batch(agg_df, warehouse, table.name, process_batch).outputMode(
        "update"
    )
