"""Integrity checks on warehouse tables, since file storage does not enforce constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest

from starloom.functions.amounts import sum_or_zero
from starloom.model import (
    DIM_CUSTOMERS,
    DIM_EMPLOYEES,
    DIM_PRODUCTS,
    FACT_LINES,
    FACT_ORDERS,
)
from starloom.operators import constraints
from starloom.operators.merge import union_by_name
from starloom.plans.calendar import read_calendar
from starloom.sources.folders import open_tables

# Rule name -> (child table, foreign key column, parent table).
FOREIGN_KEYS = {
    "order_employee": (FACT_ORDERS, "employee_code", DIM_EMPLOYEES),
    "order_customer": (FACT_ORDERS, "customer_code", DIM_CUSTOMERS),
    "line_order": (FACT_LINES, "sale_order_id", FACT_ORDERS),
    "line_product": (FACT_LINES, "product_code", DIM_PRODUCTS),
}
UNIQUE_CODES = {
    "product_code_unique": (DIM_PRODUCTS, "product_code"),
    "customer_code_unique": (DIM_CUSTOMERS, "customer_code"),
}

# Gap column -> (order header amount, line amount that should sum to it).
RECONCILED_AMOUNTS = {
    "total_gap": ("total_amount", "total_amount"),
    "discount_gap": ("total_discount", "discount_amount"),
    "vat_gap": ("total_vat", "tax_amount"),
}


def stored_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the violating rows and values for each uniqueness or foreign key rule.

    Rows are pre-aggregated by value before any join, so hot keys do not cause skew.
    """
    tables = open_tables(spark, folder)

    def count_by_value(df: DataFrame, column: str) -> DataFrame:
        return df.groupBy(col(column).alias("value")).agg(count("*").alias("rows"))

    date_counts = count_by_value(tables.read(FACT_ORDERS), "order_date")
    results = {
        "order_date": date_counts.withColumn(
            "violates", read_calendar(tables).excludes("value")
        )
    }
    for rule, (table, column, parent) in FOREIGN_KEYS.items():
        parent_keys = (
            tables.read(parent)
            .selectExpr(f"{column} AS value", "true AS is_known")
            .distinct()
        )
        joined = count_by_value(tables.read(table), column).join(
            parent_keys, "value", "left"
        )
        results[rule] = joined.withColumn("violates", col("is_known").isNull())
    for rule, (table, column) in UNIQUE_CODES.items():
        results[rule] = count_by_value(tables.read(table), column).withColumn(
            "violates", col("rows") > 1
        )

    return union_by_name(
        counts.selectExpr(
            f"'{rule}' AS rule",
            "zeroifnull(sum(rows) FILTER (WHERE value IS NOT NULL)) AS checked_rows",
            "zeroifnull(sum(rows) FILTER (WHERE value IS NULL)) AS null_rows",
            "zeroifnull(sum(rows) FILTER (WHERE violates AND value IS NOT NULL)) AS violating_rows",
            "count(value) FILTER (WHERE violates) AS violating_values",
        )
        for rule, counts in results.items()
    )


def customer_code_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows and revenue that join fan-out adds to the views, per duplicate code."""
    tables = open_tables(spark, folder)
    duplicate_codes = constraints.find_duplicate_values(
        tables.read(DIM_CUSTOMERS), "customer_code"
    )
    sales = (
        tables.read(FACT_ORDERS)
        .groupBy("customer_code")
        .agg(
            count("*").alias("order_count"),
            sum_or_zero("total_amount").alias("order_total"),
        )
    )
    return duplicate_codes.join(sales, "customer_code", "left").selectExpr(
        "customer_code",
        "holder_count AS customer_count",
        "zeroifnull(order_count) AS order_count",
        "zeroifnull(order_total) AS order_total",
        "zeroifnull(order_count) * (holder_count - 1) AS surplus_rows",
        "zeroifnull(order_total) * (holder_count - 1) AS surplus_amount",
    )


def order_total_reconciliation(
    spark: SparkSession, folder: str, tolerance: float = 1
) -> DataFrame:
    """Return orders with no lines, or whose header and line totals differ by `tolerance` or more."""
    tables = open_tables(spark, folder)
    line_totals = (
        tables.read(FACT_LINES)
        .groupBy("sale_order_id")
        .agg(
            count("*").alias("line_count"),
            *(
                F.sum(line_col).alias(f"lines_{line_col}")
                for _, line_col in RECONCILED_AMOUNTS.values()
            ),
        )
    )
    gap_exprs = [
        f"round(zeroifnull({header_col}) - zeroifnull(lines_{line_col}), 2) AS {gap_col}"
        for gap_col, (header_col, line_col) in RECONCILED_AMOUNTS.items()
    ]
    max_abs_gap = greatest(*map(F.abs, RECONCILED_AMOUNTS))
    return (
        tables.read(FACT_ORDERS)
        .join(line_totals, "sale_order_id", "left")
        .selectExpr("sale_order_id", "zeroifnull(line_count) AS line_count", *gap_exprs)
        .filter((col("line_count") == 0) | (max_abs_gap >= tolerance))
    )
