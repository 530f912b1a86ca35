"""Detect likely duplicate customer accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, length, posexplode

from starloom.functions.text import normalize_email, normalize_digits, normalize_text
from starloom.model import DIM_CUSTOMERS
from starloom.operators.components import connected_components
from starloom.operators.partitioning import prepare_for_skew_join
from starloom.operators.typos import find_pairs_one_edit_apart
from starloom.session import checkpoint_dataframe
from starloom.sources.folders import open_tables


def duplicate_account_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customers that are transitively linked by shared tax codes, phones or emails.

    Returns every customer with the smallest id in its cluster and the cluster's size.
    """
    customers = open_tables(spark, folder).read(DIM_CUSTOMERS)
    match_keys = array(
        normalize_digits("tax_code"),
        normalize_digits("mobile"),
        normalize_email("email"),
    )
    customer_keys = customers.select(
        "customer_id", posexplode(match_keys).alias("kind", "detail")
    ).dropna()
    # Link customers that share a match key to the smallest id, to avoid generating every pair.
    shared_keys = (
        customer_keys.groupBy("kind", "detail")
        .agg(F.min("customer_id").alias("first_holder"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    edges = customer_keys.join(
        prepare_for_skew_join(shared_keys), ["kind", "detail"]
    ).filter("customer_id != first_holder")
    members = connected_components(
        edges.select("customer_id", "first_holder").distinct()
    )
    members = members.toDF("customer_id", "cluster_id")
    duplicate_counts = members.groupBy("cluster_id").agg(count("*").alias("others"))
    return (
        customers.join(members, "customer_id", "left")
        .selectExpr("customer_id", "coalesce(cluster_id, customer_id) AS cluster_id")
        .join(prepare_for_skew_join(duplicate_counts), "cluster_id", "left")
        .selectExpr(
            "customer_id", "cluster_id", "zeroifnull(others) + 1 AS cluster_size"
        )
    )


def similar_customer_names(
    spark: SparkSession, folder: str, min_length: int = 8
) -> DataFrame:
    """Return all pairs of account names at edit distance one, with their customer counts.

    Case, accents and punctuation are ignored. Names shorter than `min_length` are excluded, since a
    one-letter difference between short names usually means a different customer.
    """
    name_counts = (
        open_tables(spark, folder)
        .read(DIM_CUSTOMERS)
        .groupBy(normalize_text("customer_name").alias("name"))
        .agg(count("*").alias("customers"))
    )
    long_names = checkpoint_dataframe(name_counts).filter(length("name") >= min_length)
    return find_pairs_one_edit_apart(long_names, "name").selectExpr(
        "a.name AS name_a",
        "b.name AS name_b",
        "a.customers AS customers_a",
        "b.customers AS customers_b",
    )
