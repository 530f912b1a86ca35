"""Streaming ingestion that stages pages as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamWriter

from starloom.functions.dates import utc_now
from starloom.model import (
    BIGINT,
    REJECTS,
    STAGED_BATCHES,
    STRING,
    TIMESTAMP,
    WATERMARKS,
    Table,
)
from starloom.operators.partitioning import repartition_small_scan
from starloom.plans.extract import route_pages, count_staged_records, watermark_cutoff
from starloom.plans.watermarks import store_watermarks
from starloom.session import run_concurrently
from starloom.sources.warehouse import Snapshot, Transaction, Warehouse
from starloom.streaming.slices import foreach_micro_batch

STARTING_WATERMARKS = Table("starting_watermarks", WATERMARKS.types)
# Page counts per micro-batch and entity.
LANDED_PAGES = Table("landed_pages", {"entity": STRING, "count": BIGINT})
_STAGED_TIMESTAMPS = Table(
    "staged_instants", {"entity": STRING, "modified_at": TIMESTAMP}
)


def stage_arriving_pages(pages: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append each page's new records to their entity's staging table, and reject invalid pages.

    Pages can arrive out of order, so records are always filtered against the stream's initial
    watermarks, even after a restart, while the stored watermarks continue to advance.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        if not txn.has(LANDED_PAGES):
            txn.adopt(STARTING_WATERMARKS, txn.paths_of(WATERMARKS))
        cutoff = watermark_cutoff(txn.read(STARTING_WATERMARKS))
        routed_df = route_pages(repartition_small_scan(batch_df), cutoff, utc_now())
        partition_paths = txn.write_split("staging", routed_df, "destination")
        for table in (REJECTS, *STAGED_BATCHES):
            if table.name in partition_paths:
                txn.attach(table, partition_paths[table.name])
        timestamps = txn.scan(_STAGED_TIMESTAMPS, list(partition_paths.values()))
        run_concurrently(
            txn.spark,
            lambda: store_watermarks(txn, timestamps),
            lambda: txn.append(LANDED_PAGES, batch_df.groupBy("entity").count()),
        )

    return foreach_micro_batch(pages, warehouse, "page_ingest", process_batch)


def ingest_summary(snapshot: Snapshot) -> DataFrame:
    """Return page counts, the staged record count and the watermark for each entity with pages."""
    page_counts = (
        snapshot.read(LANDED_PAGES).groupBy("entity").agg(F.sum("count").alias("pages"))
    )
    reject_counts = (
        snapshot.read(REJECTS)
        .filter("page_id IS NOT NULL AND position IS NULL")
        .groupBy("entity")
        .agg(count("*").alias("rejected"))
    )
    return (
        page_counts.join(reject_counts, "entity", "left")
        .join(count_staged_records(snapshot), "entity", "left")
        .join(
            snapshot.read(WATERMARKS).withColumnRenamed("table_name", "entity"),
            "entity",
            "left",
        )
        .selectExpr(
            "entity",
            "pages - zeroifnull(rejected) AS good_pages",
            "zeroifnull(rejected) AS rejected_pages",
            "zeroifnull(staged) AS staged_records",
            "last_modified",
        )
    )
