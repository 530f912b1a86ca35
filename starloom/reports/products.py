"""Order line reports by product and category, covering all statuses and net of returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count_if, desc, expr, lit, try_divide

from starloom.functions.amounts import sum_or_zero
from starloom.model import FACT_LINES, PRODUCTS
from starloom.operators.baskets import frequent_pairs
from starloom.operators.merge import first_per_key, top_n_per_key
from starloom.operators.partitioning import prepare_for_skew_join
from starloom.operators.running import add_running_totals
from starloom.reports.star import (
    lines_with_calendar,
    orders_with_calendar,
    with_category,
)
from starloom.sources.folders import open_tables, read_records
from starloom.sources.records import filter_keyed_records, newest_first


def monthly_time_intelligence(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly revenue per category, with year-to-date totals and year-over-year growth."""
    tables = open_tables(spark, folder)
    product_totals = (
        lines_with_calendar(tables)
        .filter("year IS NOT NULL")
        .groupBy("product_code", "year", "month")
        .agg(sum_or_zero("total_amount").alias("revenue"))
    )
    monthly_revenue = (
        with_category(product_totals, tables)
        .groupBy("category", "year", "month")
        .agg(F.sum("revenue").alias("revenue"))
    )
    ytd_window = Window.partitionBy("category", "year").orderBy("month")
    prior_year_window = (
        Window.partitionBy("category", "month").orderBy("year").rangeBetween(-1, -1)
    )
    return monthly_revenue.withColumns(
        {
            "ytd_revenue": F.sum("revenue").over(ytd_window),
            "prior_year_revenue": F.sum("revenue").over(prior_year_window),
        }
    ).withColumn("yoy_growth", try_divide("revenue", "prior_year_revenue") - 1)


def top_products_per_category(
    spark: SparkSession, folder: str, count: int = 10
) -> DataFrame:
    """Return the top `count` products by revenue for each category and year."""
    tables = open_tables(spark, folder)
    sum_exprs = [
        sum_or_zero("revenue").alias("revenue"),
        sum_or_zero("quantity").alias("quantity"),
    ]
    product_totals = (
        tables.read(FACT_LINES)
        .withColumnRenamed("total_amount", "revenue")
        .groupBy("sale_order_id", "product_code")
        .agg(*sum_exprs)
        .join(orders_with_calendar(tables), "sale_order_id")
        .filter("year IS NOT NULL AND product_code IS NOT NULL")
        .groupBy("year", "product_code")
        .agg(*sum_exprs, F.count("*").alias("order_count"))
    )
    # If two products in a category share a code, its lines are counted twice but its orders once.
    product_metrics = (
        with_category(product_totals, tables)
        .groupBy("year", "category", "product_code")
        .agg(*sum_exprs, F.max("order_count").alias("order_count"))
    )
    sort_order = [F.round("revenue", 2).desc(), asc("product_code")]
    return top_n_per_key(
        product_metrics, ["year", "category"], sort_order, count
    ).select(
        "year",
        "category",
        "place",
        "product_code",
        "revenue",
        "quantity",
        "order_count",
    )


def sku_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify products by descending revenue: A up to 80% of the total, B up to 95%, then C."""
    products = (
        open_tables(spark, folder)
        .read(FACT_LINES)
        .groupBy("product_code")
        .agg(
            F.count("*").alias("line_count"),
            F.round(F.sum("total_amount"), 2).alias("revenue"),
        )
        .filter("product_code IS NOT NULL AND revenue > 0")
    )
    # Use decimals so that a product starting exactly on a threshold is classified correctly.
    # Revenues that overflow the decimal type are summed separately as doubles.
    as_decimal = "try_cast(revenue AS decimal(22, 2))"
    exact_sql = f"zeroifnull({as_decimal})"
    overflow_sql = f"IF({as_decimal} IS NULL, revenue, 0)"
    running_totals = add_running_totals(
        products,
        group=[],
        order=[desc("revenue"), asc("product_code")],
        values={"rows": lit(1), "exact": expr(exact_sql), "giant": expr(overflow_sql)},
    )

    def prior_share_below(percent: int) -> str:
        return f"""100 * (running_exact - {exact_sql}) - {percent} * total_exact
                   + (100 * (running_giant - {overflow_sql}) - {percent} * total_giant) < 0"""

    return running_totals.selectExpr(
        *products.columns,
        "running_rows AS place",
        "(running_exact + running_giant) / (total_exact + total_giant) AS cumulative_share",
        f"""CASE WHEN {prior_share_below(80)} THEN 'A' WHEN {prior_share_below(95)} THEN 'B'
                 ELSE 'C' END AS abc_class""",
    )


def promotion_share_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate promotion and discount metrics by category and quarter."""
    tables = open_tables(spark, folder)
    metrics = {
        "line_count": F.count("*"),
        "promotion_lines": count_if("is_promotion"),
        "quantity": sum_or_zero("quantity"),
        "promotion_quantity": sum_or_zero(expr("IF(is_promotion, quantity, NULL)")),
        "gross_amount": sum_or_zero(expr("quantity * unit_price")),
        "discount_amount": sum_or_zero("discount_amount"),
    }
    product_totals = (
        lines_with_calendar(tables)
        .groupBy("product_code", "year", "quarter")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    return (
        with_category(product_totals, tables)
        .groupBy("category", "year", "quarter")
        .agg(*(F.sum(name).alias(name) for name in metrics))
        .withColumn("discount_rate", try_divide("discount_amount", "gross_amount"))
    )


def price_against_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each product's selling prices, excluding promotions, with its catalog price.

    The exact median is derived from the running line count per price, so the prices of a
    high-volume product never have to fit in one task.
    """
    tables = open_tables(spark, folder)
    products = filter_keyed_records(
        read_records(tables, PRODUCTS, ["product_code", "unit_price"]), PRODUCTS
    )
    catalog = first_per_key(products, ["product_code"], newest_first())
    price_counts = (
        tables.read(FACT_LINES)
        .filter("unit_price IS NOT NULL AND is_promotion IS NOT TRUE")
        .groupBy("product_code", "unit_price")
        .agg(F.count("*").alias("lines"))
        .join(
            prepare_for_skew_join(
                catalog.selectExpr("product_code", "unit_price AS catalog_price")
            ),
            "product_code",
        )
    )
    running_counts = add_running_totals(
        price_counts, ["product_code"], [asc("unit_price")], {"lines": col("lines")}
    )
    lower_median = "min(unit_price) FILTER (WHERE 2 * running_lines >= total_lines)"
    upper_median = "min(unit_price) FILTER (WHERE 2 * running_lines > total_lines)"
    return running_counts.groupBy("product_code", "catalog_price").agg(
        F.sum("lines").alias("line_count"),
        F.min("unit_price").alias("min_price"),
        expr(f"({lower_median} + {upper_median}) / 2 AS median_price"),
        F.max("unit_price").alias("max_price"),
        expr(
            "sum(lines * CAST(unit_price < catalog_price AS int)) AS lines_below_catalog"
        ),
    )


def products_bought_together(
    spark: SparkSession, folder: str, min_orders: int = 5
) -> DataFrame:
    """Return product pairs that co-occur in at least `min_orders` orders, with their lift."""
    lines = open_tables(spark, folder).read(FACT_LINES)
    pairs = frequent_pairs(
        lines.select("sale_order_id", "product_code").dropna(), min_orders
    )
    return pairs.selectExpr(
        "a.item AS product_a",
        "b.item AS product_b",
        "together AS pair_orders",
        "a.baskets AS orders_a",
        "b.baskets AS orders_b",
        "lift",
    )
