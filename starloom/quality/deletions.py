"""Detect stored rows that appear to have been deleted at the source, which loads do not capture."""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, zeroifnull

from starloom import model
from starloom.functions.amounts import sum_or_zero
from starloom.functions.dates import timestamp_literal
from starloom.model import (
    CUSTOMERS,
    FACT_LINES,
    FACT_ORDERS,
    ORDERS,
    PRODUCTS,
    Entity,
    Table,
)
from starloom.operators.merge import delete_matching, union_by_name
from starloom.operators.partitioning import prepare_for_skew_join
from starloom.sources.folders import open_tables, read_pages, shallow_clone
from starloom.sources.pages import parse_pages
from starloom.sources.warehouse import Transaction

SUSPECTED_DELETIONS = Table(
    "suspected_deletions",
    {
        "entity": model.STRING,
        "record_key": model.STRING,
        "modified_date": model.TIMESTAMP,
        "dependent_rows": model.BIGINT,
        "dependent_amount": model.DOUBLE,
        "pages_lost": model.BOOLEAN,
    },
)

# Maps each entity to its dependent fact table and join key.
_DEPENDENTS = {
    CUSTOMERS: (FACT_ORDERS, "customer_code"),
    PRODUCTS: (FACT_LINES, "product_code"),
    ORDERS: (FACT_LINES, "sale_order_id"),
}


def flag_source_deletions(
    spark: SparkSession, folder: str, covered_from: date = date(2026, 3, 16)
) -> DataFrame:
    """Return the stored customers, products and orders unexpectedly missing from the pulled pages."""
    source = open_tables(spark, folder)
    warehouse = shallow_clone(source, *model.STAR_SCHEMA)
    with warehouse.transaction() as txn:
        store_suspected_deletions(txn, read_pages(source), covered_from)
    return warehouse.read(SUSPECTED_DELETIONS)


def store_suspected_deletions(
    txn: Transaction, pages: DataFrame, covered_from: date
) -> None:
    """Overwrite the suspected deletions table with the rows missing from `pages`.

    Each row includes the count and amount of its dependent facts. Rows are flagged, never deleted.

    `pages` must list all products, and the customers and orders changed since `covered_from`. If
    `pages_lost` is set for an entity, a row may be missing only because its page was not fetched.
    """
    page_key = ["entity", "listing_id", "page_no"]
    parsed_pages = parse_pages(
        pages.filter(col("entity").isin([entity.name for entity in _DEPENDENTS]))
    )
    source_keys = txn.spool(
        parsed_pages.select(*page_key, "is_good", "heads.record_key")
    )
    page_status = source_keys.groupBy(page_key).agg(F.max("is_good").alias("came"))
    is_complete = dict(page_status.groupBy("entity").agg(F.min("came")).collect())
    coverage_start = timestamp_literal(datetime.combine(covered_from, time.min))
    is_recent = col("modified_date") >= coverage_start

    def find_suspected_deletions(entity: Entity) -> DataFrame:
        fact_table, join_key = _DEPENDENTS[entity]
        expected = txn.read(entity.table).filter(is_recent | lit(entity is PRODUCTS))
        keys = source_keys.filter(col("entity") == entity.name).select(
            explode("record_key")
        )
        missing = delete_matching(expected, keys.toDF(entity.key.column))
        aggregations = count("*").alias("n"), sum_or_zero("total_amount").alias(
            "amount"
        )
        totals = (
            txn.read_matching(fact_table, missing.select(join_key))
            .groupBy(join_key)
            .agg(*aggregations)
        )
        return missing.join(prepare_for_skew_join(totals), join_key, "left").select(
            lit(entity.name).alias("entity"),
            col(entity.key.column).alias("record_key"),
            "modified_date",
            zeroifnull("n").alias("dependent_rows"),
            zeroifnull("amount").alias("dependent_amount"),
            lit(not is_complete.get(entity.name)).alias("pages_lost"),
        )

    txn.overwrite(
        SUSPECTED_DELETIONS, union_by_name(map(find_suspected_deletions, _DEPENDENTS))
    )
