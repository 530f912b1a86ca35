"""A materialized monthly sales summary, refreshed incrementally by month partition."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from starloom.functions.amounts import sum_or_zero
from starloom.functions.dates import Calendar
from starloom.model import (
    BIGINT,
    DIM_DATE,
    DOUBLE,
    FACT_ORDERS,
    INT,
    ORDER_AMOUNTS,
    ORDERS,
    Table,
)
from starloom.operators.merge import upsert
from starloom.plans.calendar import read_calendar
from starloom.reports.star import orders_with_calendar
from starloom.sources.folders import open_tables, read_records, shallow_clone
from starloom.sources.records import get_latest_orders
from starloom.sources.warehouse import Transaction

MONTHLY_SALES = Table(
    "monthly_sales",
    {
        "year": INT,
        "month": INT,
        "order_count": BIGINT,
        **dict.fromkeys(ORDER_AMOUNTS, DOUBLE),
    },
)


def refresh_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Build the summary, refresh the months `touched` by staged orders, and return all months."""
    source = open_tables(spark, folder)
    records = read_records(source, ORDERS, ["order_date", *ORDER_AMOUNTS])
    warehouse = shallow_clone(source, DIM_DATE, FACT_ORDERS)
    with warehouse.transaction() as txn:
        write_summary(txn)
    with warehouse.transaction() as txn:
        affected_periods = refresh_summary(
            txn, get_latest_orders(records, read_calendar(source))
        )
    return warehouse.read(MONTHLY_SALES).withColumn(
        "touched", _period().isin(affected_periods)
    )


def write_summary(txn: Transaction) -> None:
    """Write the summary of all stored orders, partitioned by month."""
    txn.adopt(MONTHLY_SALES, [])
    txn.overwrite_partitions(
        MONTHLY_SALES, _summarise(orders_with_calendar(txn)), "period"
    )


def refresh_summary(txn: Transaction, updates: DataFrame) -> list[str]:
    """Overwrite the month partitions affected by upserting `updates`, and return them as YYYY-MM.

    Call this before the upsert, while the stored orders still have their previous dates. Other
    partitions are not rewritten, and a partition left without orders is dropped.
    """
    columns = ["sale_order_id", "year", "month", *ORDER_AMOUNTS]
    calendar = read_calendar(txn)
    date_parts = calendar.parts("order_date", "year", "month")
    updates = txn.spool(updates.select("*", *date_parts).select(columns))
    stored_df = orders_with_calendar(txn)
    old_and_new = (
        stored_df.select(columns)
        .join(updates, "sale_order_id", "left_semi")
        .unionByName(updates)
    )
    # Safe to collect: the calendar bounds the number of periods.
    affected_periods = [
        row.period for row in old_and_new.select(_period()).distinct().collect()
    ]
    period_orders = stored_df.filter(period_filter(affected_periods, calendar)).select(
        columns
    )
    merged = upsert(period_orders, updates, "sale_order_id")
    txn.overwrite_partitions(
        MONTHLY_SALES, _summarise(merged), "period", affected_periods
    )
    return affected_periods


def period_filter(periods: Collection[str], calendar: Calendar) -> Column:
    """Build a filter for orders in `periods`, using date ranges to allow data skipping."""

    def date_range_sql(start: str, months: int) -> str:
        return f"(order_date >= DATE '{start}' AND order_date < add_months('{start}', {months}))"

    predicates = [
        date_range_sql(f"{period}-01", 1) for period in periods if period != "undated"
    ]
    if "undated" in periods:
        in_calendar = " OR ".join(
            date_range_sql(f"{year:04d}-01-01", 12) for year in calendar.years
        )
        predicates.append(f"order_date IS NULL OR NOT ({in_calendar})")
    return expr(" OR ".join(predicates) or "false")


def _period() -> Column:
    return expr(
        "IF(year IS NULL, 'undated', format_string('%04d-%02d', year, month)) AS period"
    )


def _summarise(orders: DataFrame) -> DataFrame:
    monthly_totals = orders.groupBy("year", "month").agg(
        count("*").alias("order_count"),
        *(sum_or_zero(amount).alias(amount) for amount in ORDER_AMOUNTS),
    )
    return monthly_totals.select("*", _period())
