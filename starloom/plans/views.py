"""Build the two reporting views and export them for BI tools.

Facts join to dimensions on business codes, which need not be unique: a code shared by several
customers or products fans out to one row per match. There are no join hints, because every
dimension grows with the data. Spark broadcasts the dimensions that turn out to be small, and
otherwise splits the skewed partitions of hot keys, such as the walk-in customer's code.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    count,
    count_distinct,
    desc_nulls_last,
    lit,
    row_number,
)

from starloom import model
from starloom.functions.dates import DEFAULT_CALENDAR, Calendar, utc_now
from starloom.model import DATE, FACT_LINES, FACT_ORDERS, INT, STRING, Table
from starloom.operators.merge import union_by_name
from starloom.plans.calendar import read_calendar
from starloom.session import run_concurrently
from starloom.sources.files import HadoopFileSystem
from starloom.sources.warehouse import Snapshot

_CALENDAR_PARTS = {"year": INT, "month": INT, "quarter": INT}

SALES_VIEW = Table(
    "v_sales_analysis",
    {
        **FACT_ORDERS.types,
        "customer_name": STRING,
        "customer_address": STRING,
        "customer_province": STRING,
        "account_type": STRING,
        "employee_name": STRING,
        **_CALENDAR_PARTS,
    },
)

ITEM_VIEW = Table(
    "v_item_analysis",
    {
        **FACT_LINES.types,
        "sale_order_no": STRING,
        "order_date": DATE,
        "product_name": STRING,
        "product_category": STRING,
        "customer_name": STRING,
        "customer_province": STRING,
        "employee_name": STRING,
        **_CALENDAR_PARTS,
    },
)


def enrich_orders(
    orders: DataFrame,
    customers: DataFrame,
    employees: DataFrame,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Add customer, employee and calendar columns to each order, with nulls where unmatched."""
    customers = customers.selectExpr(
        "customer_code",
        "customer_id",
        "customer_name",
        "address AS customer_address",
        "province AS customer_province",
        "account_type",
    )
    return (
        orders.join(
            employees.select("employee_code", "employee_name"), "employee_code", "left"
        )
        .join(customers, "customer_code", "left")
        .select("*", *calendar.parts("order_date", *_CALENDAR_PARTS))
    )


def enrich_lines(
    lines: DataFrame, enriched_orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Add product and order columns to each line, dropping lines with no matching order."""
    products = products.selectExpr(
        "product_code", "product_name", "category AS product_category"
    )
    orders = enriched_orders.drop("total_amount", "modified_date")
    return lines.join(products, "product_code", "left").join(orders, "sale_order_id")


def sales_view(tables: Snapshot) -> DataFrame:
    """Build the order-level reporting view."""
    return enrich_orders(
        tables.read(FACT_ORDERS),
        tables.read(model.DIM_CUSTOMERS),
        tables.read(model.DIM_EMPLOYEES),
        read_calendar(tables),
    ).select(SALES_VIEW.columns)


def item_view(tables: Snapshot) -> DataFrame:
    """Build the line-level reporting view."""
    return enrich_lines(
        tables.read(FACT_LINES), sales_view(tables), tables.read(model.DIM_PRODUCTS)
    ).select(ITEM_VIEW.columns)


VIEWS = {SALES_VIEW: sales_view, ITEM_VIEW: item_view}


def publish_view(tables: Snapshot, view: Table) -> DataFrame:
    """Register a reporting view in the session, replacing any earlier definition."""
    df = VIEWS[view](tables)
    df.createOrReplaceTempView(view.name)
    return df


def publish_all(tables: Snapshot) -> None:
    """Register both reporting views, their base tables and the staged batches as temp views."""
    for table in (*model.STAR_SCHEMA, *model.STAGED_BATCHES):
        tables.read(table).createOrReplaceTempView(table.name)
    for view in VIEWS:
        publish_view(tables, view)


def get_latest_sales(tables: Snapshot, limit: int = 10) -> DataFrame:
    """Return the `limit` most recently modified rows of the order-level view, with a `row_no`.

    Every order produces at least one row, so only the latest `limit` orders need to be joined.
    """
    latest_first = [desc_nulls_last("modified_date"), asc("sale_order_id")]
    orders = tables.read(FACT_ORDERS).orderBy(latest_first).limit(limit)

    def read_matching_rows(table: Table, join_key: str) -> DataFrame:
        return tables.read(table).join(
            broadcast(orders.select(join_key)), join_key, "left_semi"
        )

    enriched_orders = enrich_orders(
        orders,
        read_matching_rows(model.DIM_CUSTOMERS, "customer_code"),
        read_matching_rows(model.DIM_EMPLOYEES, "employee_code"),
        read_calendar(tables),
    )
    sort_order = [*latest_first, asc("customer_id")]
    row_no = row_number().over(Window.orderBy(sort_order)).alias("row_no")
    return (
        enriched_orders.orderBy(sort_order)
        .limit(limit)
        .select(row_no, *SALES_VIEW.columns)
    )


def export_views(tables: Snapshot, destination: str) -> None:
    """Write both views to `<destination>/<view>/year=/month=`, replacing the previous export.

    The export is written to a staging folder and then renamed into place, so a failed write leaves
    the current export intact. The replaced export is archived under `<destination>/_previous`.
    """
    fs = HadoopFileSystem(tables.spark, destination)
    timestamp = f"{utc_now():%Y%m%dT%H%M%S.%f}"

    def write_view(view: Table) -> None:
        # Rebalancing coalesces a small month into one file and splits a large one into several.
        df = VIEWS[view](tables).hint("rebalance", "year", "month")
        df.write.partitionBy("year", "month").parquet(
            f"{destination}/_next/{view.name}-{timestamp}"
        )

    run_concurrently(tables.spark, *(partial(write_view, view) for view in VIEWS))
    for view in VIEWS:
        current_path = f"{destination}/{view.name}"
        if fs.exists(current_path):
            fs.move(current_path, f"{destination}/_previous/{view.name}-{timestamp}")
        fs.move(f"{destination}/_next/{view.name}-{timestamp}", current_path)


def export_manifest(spark: SparkSession, destination: str) -> DataFrame:
    """Read an export and return its row count, order count and total amount per view and month."""

    def summarise_view(view: Table) -> DataFrame:
        return (
            spark.read.schema(view.ddl)
            .parquet(f"{destination}/{view.name}")
            .groupBy(lit(view.name).alias("view_name"), "year", "month")
            .agg(
                count("*").alias("row_count"),
                count_distinct("sale_order_id").alias("order_count"),
                F.sum("total_amount").alias("total_amount"),
            )
        )

    return union_by_name(map(summarise_view, VIEWS))
