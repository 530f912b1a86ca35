"""Star schema joins shared by reports and models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc

from starloom.model import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_LINES, FACT_ORDERS
from starloom.operators.merge import first_per_key
from starloom.operators.partitioning import prepare_for_skew_join
from starloom.plans.calendar import read_calendar
from starloom.sources.warehouse import Snapshot


def orders_with_calendar(tables: Snapshot) -> DataFrame:
    """Return all orders with `year`, `quarter` and `month`, which are null outside the calendar."""
    date_parts = read_calendar(tables).parts("order_date", "year", "quarter", "month")
    return tables.read(FACT_ORDERS).select("*", *date_parts)


def lines_with_calendar(tables: Snapshot) -> DataFrame:
    """Inner join order lines to their orders, adding the customer code and date columns."""
    orders = orders_with_calendar(tables).select(
        "sale_order_id", "customer_code", "order_date", "year", "quarter", "month"
    )
    return tables.read(FACT_LINES).join(orders, "sale_order_id")


def with_category(df: DataFrame, tables: Snapshot) -> DataFrame:
    """Add `category` by product code. Rows fan out if several products share a code.

    Where possible, pre-aggregate lines by product so that best-sellers do not skew the join.
    """
    categories = tables.read(DIM_PRODUCTS).select("product_code", "category")
    return df.join(categories, "product_code", "left")


def with_customer(df: DataFrame, tables: Snapshot, *columns: str) -> DataFrame:
    """Add customer `columns`, using the lowest `customer_id` per code to avoid join fan-out."""
    customers = first_per_key(
        tables.read(DIM_CUSTOMERS), ["customer_code"], [asc("customer_id")]
    )
    return df.join(
        prepare_for_skew_join(customers.select("customer_code", *columns)),
        "customer_code",
        "left",
    )
