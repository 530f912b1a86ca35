"""The extract phase of a run: turn fetched pages into one staged batch per entity.

A *cutoff* is a column expression that gives a timestamp for each row's `entity`. Records modified
at or before it are skipped. Records with a null cutoff or no timestamp are always kept.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    expr,
    lit,
    posexplode_outer,
    when,
)

from starloom.functions.dates import timestamp_literal
from starloom.model import (
    ENTITIES,
    ENTITY_NAMES,
    REJECTS,
    STRING,
    TIMESTAMP,
    Entity,
    Table,
)
from starloom.operators.merge import fill_missing_counts, union_by_name
from starloom.plans.watermarks import lookup_watermark
from starloom.session import run_concurrently
from starloom.sources.pages import extract_element_json, parse_pages, page_reject_reason
from starloom.sources.warehouse import Snapshot, Transaction


def watermark_cutoff(watermarks: DataFrame) -> Column:
    """Return the cutoff for a daily run, which extracts records modified after the watermark."""
    return _cutoff_if_incremental(lookup_watermark(watermarks, col("entity")))


def backfill_cutoff(start_date: date) -> Column:
    """Return the cutoff for a backfill of records modified since midnight UTC on `start_date`."""
    midnight = timestamp_literal(datetime.combine(start_date, time.min))
    return _cutoff_if_incremental(midnight - lit(timedelta(microseconds=1)))


def _cutoff_if_incremental(cutoff: Column) -> Column:
    incremental_entities = [entity.name for entity in ENTITIES if entity.incremental]
    return when(col("entity").isin(incremental_entities), cutoff)


def route_pages(pages: DataFrame, cutoff: Column, extracted_at: datetime) -> DataFrame:
    """Explode `pages` into records and tag each with its `destination` table.

    Records that pass the cutoff go to their entity's staged batch. Invalid pages and malformed
    elements go to the rejects with a `reason`. The cutoff is applied per record, so unlike
    pagination that stops at the first old record, this loses nothing when a listing is unsorted.
    Pages whose records are all at or before the cutoff are not exploded.
    """
    filtered_pages = (
        parse_pages(pages)
        .withColumn("cutoff", cutoff)
        .filter(
            "NOT is_good OR exists(heads, head -> (head.modified_at <= cutoff) IS NOT TRUE)"
        )
    )
    element_array = arrays_zip(
        extract_element_json().alias("text"), col("heads").alias("head")
    )
    elements = (
        filtered_pages.withColumn("bad_body", expr("IF(is_good, NULL, body)"))
        .select(
            "*",
            posexplode_outer(when(col("is_good"), element_array)).alias(
                "position", "item"
            ),
        )
        .select("*", "item.*")
        .filter("(head.modified_at <= cutoff) IS NOT TRUE")
    )
    return elements.select(
        coalesce("text", "bad_body").alias("data"),
        timestamp_literal(extracted_at).alias("extracted_at"),
        "page_id",
        "position",
        "entity",
        "head.record_key",
        "head.modified_at",
        coalesce(
            page_reject_reason(), expr("IF(head IS NULL, 'malformed', NULL)")
        ).alias("reason"),
        expr(f"IF(head IS NULL, '{REJECTS.name}', 'stg_' || entity) AS destination"),
    )


def stage_pages(
    changes: Transaction, pages: DataFrame, cutoff: Column, extracted_at: datetime
) -> None:
    """Overwrite every entity's staged batch and append rejects, in one pass over `pages`.

    An entity without new records gets an empty batch, so that no batch is ever loaded twice.
    """
    routed_df = route_pages(pages, cutoff, extracted_at)
    folders = changes.write_split("staging", routed_df, "destination")
    if REJECTS.name in folders:
        changes.attach(REJECTS, folders[REJECTS.name])

    def overwrite_batch(entity: Entity) -> None:
        staging_table = _routed_batch_table(entity)
        if staging_table.name in folders:
            changes.adopt(staging_table, [folders[staging_table.name]])
        else:
            changes.truncate(staging_table)

    run_concurrently(
        changes.spark, *(partial(overwrite_batch, entity) for entity in ENTITIES)
    )


def staged_records(snapshot: Snapshot) -> DataFrame:
    """Read all batches staged from pages, including their `record_key` and `modified_at`."""
    return union_by_name(
        snapshot.read(_routed_batch_table(entity)) for entity in ENTITIES
    )


def count_staged_records(snapshot: Snapshot) -> DataFrame:
    """Return the `staged` row count for every entity."""
    counts = staged_records(snapshot).groupBy("entity").agg(count("*").alias("staged"))
    return fill_missing_counts(counts, "entity", ENTITY_NAMES)


def _routed_batch_table(entity: Entity) -> Table:
    """Return the entity's staging table with the metadata columns added by `route_pages`."""
    metadata_types = {
        "entity": STRING,
        "record_key": STRING,
        "modified_at": TIMESTAMP,
        "reason": STRING,
    }
    return Table(entity.staged.name, {**entity.staged.types, **metadata_types})
