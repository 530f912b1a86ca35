"""Dashboards over order headers. Orders of all statuses are included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_add,
    expr,
    lead,
    least,
    try_divide,
    weekofyear,
)

from starloom.functions.amounts import sum_or_zero
from starloom.functions.dates import iso_weekday
from starloom.model import DIM_CUSTOMERS, DIM_EMPLOYEES, ORDER_AMOUNTS
from starloom.operators.running import rank_descending
from starloom.reports.star import orders_with_calendar
from starloom.sources.folders import open_tables


def sales_dashboard_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up orders, customers and amounts per status by month, quarter, year and overall.

    Orders are pre-aggregated by customer and month before the four grouping sets expand the rows.
    """
    rollup_keys = ["status", "year", "quarter", "month"]
    customer_totals = (
        orders_with_calendar(open_tables(spark, folder))
        .groupBy(*rollup_keys, "customer_code")
        .agg(
            count("*").alias("orders"),
            count("total_amount").alias("priced_orders"),
            *(F.sum(amount).alias(amount) for amount in ORDER_AMOUNTS),
        )
    )
    level_sql = """CASE
        WHEN grouping(year) = 1 THEN 'all'
        WHEN grouping(quarter) = 1 THEN 'year'
        WHEN grouping(month) = 1 THEN 'quarter'
        ELSE 'month' END"""
    rollup_df = customer_totals.groupingSets(
        [rollup_keys[:depth] for depth in (1, 2, 3, 4)], *rollup_keys
    ).agg(
        expr(level_sql).alias("level"),
        F.sum("orders").alias("order_count"),
        count_distinct("customer_code").alias("customer_count"),
        *(F.sum(amount).alias(amount) for amount in ORDER_AMOUNTS),
        try_divide(F.sum("total_amount"), F.sum("priced_orders")).alias("avg_amount"),
    )
    return rollup_df.selectExpr("level", "* EXCEPT (level)")


def province_sales_map(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales by year, province and account type, with each group's share of its year.

    As in the order-level view, orders with a duplicate customer code count once per customer.
    """
    tables = open_tables(spark, folder)
    customer_totals = (
        orders_with_calendar(tables)
        .groupBy("year", "customer_code")
        .agg(count("*").alias("orders"), F.sum("total_amount").alias("total_amount"))
    )
    province_totals = (
        customer_totals.join(tables.read(DIM_CUSTOMERS), "customer_code", "left")
        .groupBy("year", "province", "account_type")
        .agg(
            F.sum("orders").alias("row_count"),
            count("customer_id").alias("customer_count"),
            F.sum("total_amount").alias("total_amount"),
        )
    )
    year_total = F.sum("total_amount").over(Window.partitionBy("year"))
    return province_totals.withColumn(
        "year_share", try_divide("total_amount", year_total)
    )


def sales_rep_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Rank sales reps by order value per quarter, with customer count and approval rate."""
    tables = open_tables(spark, folder)
    quarterly_sales = (
        orders_with_calendar(tables)
        .filter("employee_code IS NOT NULL AND year IS NOT NULL")
        .groupBy("year", "quarter", "employee_code")
        .agg(
            count("*").alias("order_count"),
            count_distinct("customer_code").alias("customer_count"),
            sum_or_zero("total_amount").alias("total_amount"),
            expr("count_if(status = 'Approved') / count(*) AS approved_share"),
        )
    )
    ranked = rank_descending(
        quarterly_sales, ["year", "quarter"], F.round("total_amount", 2)
    )
    return ranked.join(tables.read(DIM_EMPLOYEES), "employee_code", "left").select(
        *quarterly_sales.columns[:3],
        "employee_name",
        *quarterly_sales.columns[3:],
        col("rank").alias("sales_rank"),
    )


def daily_sales_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Return a gap-filled daily sales series with rolling 7-day and 28-day metrics.

    To avoid exploding each order into 28 rows, distinct customers are a running sum of deltas:
    +1 on each order date, and -1 after 28 days or on the customer's next order date, if earlier.
    """
    customer_days = (
        orders_with_calendar(open_tables(spark, folder))
        .filter("year IS NOT NULL")
        .groupBy("customer_code", "order_date")
        .agg(count("*").alias("orders"), sum_or_zero("total_amount").alias("amount"))
    )
    customer_window = Window.partitionBy("customer_code").orderBy("order_date")
    next_order_date = lead("order_date").over(customer_window)
    daily_deltas = (
        customer_days.withColumn(
            "leaves", least(next_order_date, date_add("order_date", 28))
        )
        .withColumn("counted", col("customer_code").isNotNull().cast("int"))
        .selectExpr(
            """stack(2, order_date, orders, amount, counted, leaves, 0L, 0D, -counted)
               AS (day, orders, amount, entering)"""
        )
        .groupBy("day")
        .agg(
            *(
                F.sum(column).alias(column)
                for column in ("orders", "amount", "entering")
            )
        )
    )

    # The unpartitioned windows below process at most one row per calendar day.
    sparse_series = daily_deltas.select(
        "*",
        F.sum("entering").over(Window.orderBy("day")).alias("customers_28d"),
        lead("day").over(Window.orderBy("day")).alias("next_day"),
        expr("max(IF(orders > 0, day, NULL)) OVER () AS last_day"),
    )
    dense_series = (
        sparse_series.filter("day <= last_day")
        .withColumn(
            "elapsed", expr("explode(sequence(0, datediff(next_day, day) - 1))")
        )
        .withColumn("date_key", date_add("day", "elapsed"))
        .filter("date_key <= last_day")
        .withColumn("total_amount", expr("IF(date_key = day, amount, 0)"))
    )
    rolling_windows = {
        f"amount_{days}d": Window.orderBy("date_key").rowsBetween(1 - days, 0)
        for days in (7, 28)
    }
    return dense_series.select(
        "date_key",
        iso_weekday("date_key").alias("iso_dw"),
        weekofyear("date_key").alias("week_of_year"),
        expr("IF(date_key = day, orders, 0) AS order_count"),
        "total_amount",
        *(
            F.sum("total_amount").over(window).alias(name)
            for name, window in rolling_windows.items()
        ),
        "customers_28d",
    )
