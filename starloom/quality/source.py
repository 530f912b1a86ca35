"""Data quality checks on the extract: invalid pages and records missed by the watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    asc,
    col,
    count_if,
    desc_nulls_last,
    expr,
    floor,
    greatest,
    lit,
    size,
)

from starloom.functions import casts
from starloom.functions.dates import seconds_between
from starloom.model import (
    BIGINT,
    CUSTOMERS,
    ENTITIES,
    ORDERS,
    PRODUCTS,
    REJECTS,
    STRING,
    TIMESTAMP,
    WATERMARKS,
    Table,
)
from starloom.operators.merge import first_per_key
from starloom.operators.partitioning import prepare_for_skew_join
from starloom.plans.extract import watermark_cutoff
from starloom.plans.watermarks import lookup_watermark
from starloom.session import checkpoint_dataframe, run_concurrently
from starloom.sources.folders import open_tables, read_pages, read_records
from starloom.sources.landing import read_landing
from starloom.sources.pages import PAGE_SIZE, parse_pages, page_reject_reason
from starloom.sources.records import union_entities
from starloom.sources.warehouse import Warehouse

PAGE_AUDIT = Table(
    "page_audit",
    {
        "page_id": BIGINT,
        "entity": STRING,
        "status": STRING,
        "error_message": STRING,
        "element_count": BIGINT,
        "record_count": BIGINT,
        "newest_at": TIMESTAMP,
        "oldest_at": TIMESTAMP,
    },
    key="page_id",
)


def audit_landing(landing_path: str, warehouse: Warehouse) -> DataFrame:
    """Write and return an audit of all landed pages, appending invalid pages to the rejects."""
    audit_df = parse_pages(read_landing(warehouse.spark, landing_path)).select(
        "page_id",
        "entity",
        "status",
        "error_message",
        size("heads").cast("bigint").alias("element_count"),
        size(array_compact("heads")).cast("bigint").alias("record_count"),
        array_max("heads.modified_at").alias("newest_at"),
        array_min("heads.modified_at").alias("oldest_at"),
        page_reject_reason().alias("reason"),
        expr("IF(is_good, NULL, body) AS data"),
    )
    with warehouse.transaction() as txn:
        audit_df = txn.spool(audit_df)
        run_concurrently(
            warehouse.spark,
            lambda: txn.overwrite(PAGE_AUDIT, audit_df),
            lambda: txn.append(
                REJECTS, audit_df.filter("status IN ('failed', 'unreadable')")
            ),
        )
    return warehouse.read(PAGE_AUDIT)


def early_stop_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate, per listing, pagination that stops at the first old record or partial page.

    A record is old if it was modified at or before the watermark cutoff. Stopping early assumes
    the listing is sorted. `missed` counts the new records after the stopping point.
    """
    source = open_tables(spark, folder)
    listing_keys = ["entity", "listing_id"]
    is_incremental = col("entity").isin(
        [entity.name for entity in ENTITIES if entity.incremental]
    )
    is_old_sql = (
        "transform(array_compact(heads), head -> (head.modified_at <= cutoff) IS TRUE)"
    )
    pages = (
        parse_pages(read_pages(source).filter(is_incremental))
        .filter("is_good")
        .withColumn("cutoff", watermark_cutoff(source.read(WATERMARKS)))
        .withColumn("is_old", expr(is_old_sql))
        .selectExpr(
            *listing_keys,
            "page_no",
            "page_id",
            f"array_contains(is_old, true) OR size(heads) < {PAGE_SIZE} AS stops",
            "array_position(array_append(is_old, true), true) - 1 AS leading_new",
            "size(array_remove(is_old, true)) AS all_new",
        )
    )
    pages = checkpoint_dataframe(
        first_per_key(pages, [*listing_keys, "page_no"], [asc("page_id")])
    )
    stop_pages = (
        pages.filter("stops")
        .groupBy(listing_keys)
        .agg(F.min("page_no").alias("last_page"))
    )
    return (
        pages.join(prepare_for_skew_join(stop_pages), listing_keys, "left")
        .withColumn("is_read", expr("last_page IS NULL OR page_no <= last_page"))
        .groupBy(listing_keys)
        .agg(
            count_if("is_read").alias("pages_read"),
            expr("sum(IF(is_read, leading_new, 0)) AS taken"),
            expr("sum(all_new - IF(is_read, leading_new, 0)) AS missed"),
        )
    )


def source_gap_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return source records behind the watermark that are missing or stale in the warehouse.

    Daily runs will never pick them up. The earliest `modified_at` is where a backfill must start.
    """
    source = open_tables(spark, folder)
    entity_dfs = {
        entity: source.read(entity.table) for entity in (CUSTOMERS, PRODUCTS, ORDERS)
    }
    key_columns = ["entity", "record_key"]
    pages = read_pages(source).filter(
        col("entity").isin([entity.name for entity in entity_dfs])
    )
    source_records = (
        parse_pages(pages)
        .selectExpr("entity", "page_id", "posexplode(heads) AS (position, head)")
        .select("entity", "page_id", "position", "head.*")
        .filter("record_key IS NOT NULL")
    )
    newest_first = [desc_nulls_last("modified_at"), asc("page_id"), asc("position")]
    skipped_records = first_per_key(source_records, key_columns, newest_first).filter(
        col("modified_at") <= watermark_cutoff(source.read(WATERMARKS))
    )
    stored_records = union_entities(
        entity_dfs,
        lambda df, entity: df.selectExpr(
            f"{entity.key.column} AS record_key",
            "modified_date AS stored_modified_date",
            "true AS is_stored",
        ),
    )
    return (
        skipped_records.join(stored_records, key_columns, "left")
        .filter(f"NOT stored_modified_date <=> {casts.wall_time('modified_text')}")
        .selectExpr(
            *key_columns,
            "IF(is_stored, 'stale', 'missing') AS problem",
            "modified_at",
            "stored_modified_date",
        )
    )


def late_record_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return late-arriving order versions, first extracted after the watermark had passed them."""
    source = open_tables(spark, folder)
    versions = checkpoint_dataframe(
        read_records(source, ORDERS, [])
        .filter("modified_at IS NOT NULL")
        .groupBy("sale_order_id", "modified_at")
        .agg(F.min("extracted_at").alias("first_extracted_at"))
    )
    # Redeliveries never advance the watermark, so first deliveries are enough to reconstruct it.
    # The unpartitioned window processes only one row per batch.
    prior_batches = Window.orderBy("first_extracted_at").rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermark = lookup_watermark(source.read(WATERMARKS), lit(ORDERS.name))
    batches = versions.groupBy("first_extracted_at").agg(
        greatest(F.max(F.max("modified_at")).over(prior_batches), watermark).alias(
            "watermark_before"
        )
    )
    return (
        versions.join(batches, "first_extracted_at")
        .filter("sale_order_id IS NOT NULL AND modified_at <= watermark_before")
        .select(
            *versions.columns,
            "watermark_before",
            floor(seconds_between("modified_at", "watermark_before"))
            .cast("bigint")
            .alias("late_seconds"),
        )
    )
