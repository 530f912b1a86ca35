"""Approximate reports built on sketches, whose size does not depend on the row count."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from starloom.model import FACT_LINES, FACT_ORDERS
from starloom.operators.merge import union_by_name
from starloom.reports.star import (
    lines_with_calendar,
    orders_with_calendar,
    with_category,
)
from starloom.session import run_concurrently
from starloom.sources.folders import open_tables

# 2^14 registers give a standard error of 0.8 percent.
HLL_PRECISION = 14
# The rank error of an approximate quantile is at most 1 / 2000 of the group size.
QUANTILE_ACCURACY = 2000

JOIN_KEYS = {
    "customer_code": FACT_ORDERS,
    "employee_code": FACT_ORDERS,
    "product_code": FACT_LINES,
}


def approx_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct active customers per category by month, by year and overall.

    Only monthly HLL sketches are built from the lines. Years and totals are unions of those.
    """
    tables = open_tables(spark, folder)
    lines = lines_with_calendar(tables).filter(
        "customer_code IS NOT NULL AND year IS NOT NULL"
    )
    rollup_keys = ["category", "year", "month"]
    # Hash the code first, because HLL sketches ignore empty strings.
    sketch = hll_sketch_agg(xxhash64("customer_code"), HLL_PRECISION)
    return (
        with_category(lines, tables)
        .groupBy(rollup_keys)
        .agg(sketch.alias("sketch"))
        .groupingSets([rollup_keys[:depth] for depth in (1, 2, 3)], *rollup_keys)
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("customers"))
    )


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order value per year and status."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx(
        "total_amount", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        orders_with_calendar(open_tables(spark, folder))
        .filter("total_amount IS NOT NULL")
        .groupBy("year", "status")
        .agg(
            count("*").alias("order_count"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def approx_hot_keys(spark: SparkSession, folder: str, percent: float = 1) -> DataFrame:
    """Find skewed fact table join keys: those in at least `percent` percent of non-null rows.

    A frequent-items sketch yields a bounded candidate set with no false negatives, and a second
    scan counts only those candidates. The long tail of keys is never shuffled.
    """
    tables = open_tables(spark, folder)

    def find_hot_keys(column: str) -> DataFrame:
        codes = (
            tables.read(JOIN_KEYS[column]).select(col(column).alias("code")).dropna()
        )
        candidates = codes.freqItems(["code"], support=percent / 100).first()[0]
        return (
            codes.groupBy(when(col("code").isin(candidates), col("code")).alias("code"))
            .agg(count("*").alias("estimated_rows"))
            .withColumn("total_rows", expr("sum(estimated_rows) OVER ()"))
            .filter(
                f"code IS NOT NULL AND 100 * estimated_rows >= {percent} * total_rows"
            )
            .select(lit(column).alias("column_name"), "*")
        )

    return union_by_name(
        run_concurrently(
            spark, *(partial(find_hot_keys, column) for column in JOIN_KEYS)
        )
    )
