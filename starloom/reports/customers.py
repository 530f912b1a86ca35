"""Customer reports. Orders of all statuses are included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, zeroifnull

from starloom.functions.amounts import sum_or_zero
from starloom.model import CONTACTS, DIM_CUSTOMERS, FACT_ORDERS
from starloom.operators.partitioning import prepare_for_skew_join
from starloom.reports.star import orders_with_calendar
from starloom.sources.folders import open_tables, read_records
from starloom.sources.records import get_latest_records


def account_contact_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return contact and order metrics per customer, to find buyers with no reachable contact."""
    tables = open_tables(spark, folder)
    records = read_records(tables, CONTACTS, ["account_code", "email", "mobile"])
    contact_stats = (
        get_latest_records(records, CONTACTS)
        .groupBy(col("account_code").alias("customer_code"))
        .agg(
            count("*").alias("contact_count"),
            expr(
                "count_if(trim(email) != '' OR trim(mobile) != '') AS reachable_contacts"
            ),
        )
    )
    order_stats = (
        tables.read(FACT_ORDERS)
        .groupBy("customer_code")
        .agg(
            count("*").alias("order_count"),
            F.sum("total_amount").alias("total_amount"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    customer_stats = contact_stats.join(order_stats, "customer_code", "full")
    metrics = ("contact_count", "reachable_contacts", "order_count", "total_amount")
    return (
        tables.read(DIM_CUSTOMERS)
        .join(prepare_for_skew_join(customer_stats), "customer_code", "left")
        .select(
            "customer_id",
            "customer_code",
            *(zeroifnull(metric).alias(metric) for metric in metrics),
            "last_order_date",
        )
    )


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by the month of their first order."""
    active_months = (
        orders_with_calendar(open_tables(spark, folder))
        .filter("customer_code IS NOT NULL AND year IS NOT NULL")
        .groupBy("customer_code", expr("12 * year + month - 1 AS month_no"))
        .agg(sum_or_zero("total_amount").alias("total_amount"))
    )
    first_month = F.min("month_no").over(Window.partitionBy("customer_code"))
    cohort_activity = (
        active_months.withColumn("cohort", first_month)
        .groupBy("cohort", "month_no")
        .agg(
            count("*").alias("active_customers"),
            F.sum("total_amount").alias("total_amount"),
        )
    )
    # The whole cohort is active in its first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort"))
    return cohort_activity.withColumn("cohort_size", cohort_size).selectExpr(
        "make_date(cohort DIV 12, cohort % 12 + 1, 1) AS cohort_month",
        "month_no - cohort AS months_since",
        "active_customers",
        "cohort_size",
        "active_customers / cohort_size AS retention",
        "total_amount",
    )
