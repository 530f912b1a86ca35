"""Recommend the products that each customer is most likely to buy next.

A customer's next purchase is modelled as a mixture over several scopes (the `shelf` column): each
category, weighted by how many products the customer has bought from it, and the full catalogue.
Within a scope, a product's probability is its share of that scope's order lines.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, expr, lit

from starloom.model import DIM_PRODUCTS
from starloom.operators.merge import top_n_per_key
from starloom.operators.partitioning import prepare_for_skew_join
from starloom.operators.running import add_running_totals
from starloom.reports.star import lines_with_calendar
from starloom.session import checkpoint_dataframe
from starloom.sources.folders import open_tables

# The full catalogue's mixture weight is RANGE_WEIGHT + RANGE_SHARE * number of products bought.
RANGE_WEIGHT, RANGE_SHARE = 2, 0.5
# Each scope's best-sellers are joined to customers in rank buckets of this size.
RUN_LENGTH = 16


def product_recommendations(
    spark: SparkSession, folder: str, before: date = date(2026, 1, 1), count: int = 10
) -> DataFrame:
    """Return the top `count` products for each customer, excluding those already purchased.

    Uses only orders dated earlier than `before`.
    """
    tables = open_tables(spark, folder)
    purchases = (
        lines_with_calendar(tables)
        .filter(col("order_date") < before)
        .groupBy("customer_code", "product_code")
        .agg(F.count("*").alias("lines"))
        .dropna()
    )
    categories = (
        tables.read(DIM_PRODUCTS)
        .groupBy("product_code")
        .agg(F.min("category").alias("category"))
    )
    purchases = checkpoint_dataframe(
        purchases.join(prepare_for_skew_join(categories), "product_code", "left")
    )
    scoped_purchases = purchases.withColumn("shelf", _explode_scopes())

    keys = ["customer_code", "product_code"]
    candidates = (
        _score_candidates(scoped_purchases, count)
        .unionByName(purchases.select(*keys, "lines"), allowMissingColumns=True)
        .groupBy(keys)
        .agg(F.max("score").alias("score"), F.count("lines").alias("purchases"))
        .filter("purchases = 0")
    )
    top_products = top_n_per_key(
        candidates, ["customer_code"], [desc("score"), asc("product_code")], count
    )
    return top_products.select("customer_code", "place", "product_code")


def _explode_scopes() -> Column:
    return expr("explode(array_compact(array('whole range', 'category ' || category)))")


def _score_candidates(scoped_purchases: DataFrame, count: int) -> DataFrame:
    """Score the top `bought + count` best-sellers for each customer and scope.

    `bought` is the number of products the customer has purchased in that scope. Probability
    increases with sales within a category, and across all categories the customer never bought
    from. The candidates therefore always include the customer's top `count` unpurchased products,
    and the cost scales with purchases rather than with the customer-product cross join.

    A candidate from a category scope gets both the category and the catalogue terms of its score.
    One from the catalogue scope gets only the latter, so callers must take the maximum score.
    """
    best_sellers = add_running_totals(
        scoped_purchases.groupBy("shelf", "product_code").agg(
            F.sum("lines").alias("lines")
        ),
        group=["shelf"],
        order=[desc("lines"), asc("product_code")],
        values={"rows": lit(1), "lines": col("lines")},
    ).withColumn("run", expr(f"(running_rows - 1) DIV {RUN_LENGTH}"))
    catalogue_lines = (
        scoped_purchases.filter("shelf = 'whole range'").agg(F.sum("lines")).first()[0]
        or 1
    )
    # The maximum is the full-catalogue count, since no category count can exceed it.
    total_bought = F.max("bought").over(Window.partitionBy("customer_code"))
    preferences = (
        scoped_purchases.groupBy("customer_code", "shelf")
        .agg(F.count("*").alias("bought"))
        .withColumn(
            "range_rate", (RANGE_WEIGHT + RANGE_SHARE * total_bought) / catalogue_lines
        )
        .withColumn(
            "run",
            expr(f"explode(sequence(0, (bought + {count - 1}) DIV {RUN_LENGTH}))"),
        )
    )
    rate_sql = "range_rate + IF(shelf = 'whole range', 0, bought / total_lines)"
    return (
        preferences.join(best_sellers, ["shelf", "run"])
        .filter(f"running_rows <= bought + {count}")
        .selectExpr("customer_code", "product_code", f"lines * ({rate_sql}) AS score")
    )
