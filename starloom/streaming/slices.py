"""Helpers for streaming files into a warehouse with exactly-once micro-batch processing.

The streams in this package are returned as unstarted writers so that the caller can choose the
trigger: call `run_available_now` from a scheduler, or keep a stream running with
`writer.trigger(processingTime="1 minute").start()`. In identifiers, *slice* means micro-batch.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from starloom.model import Table
from starloom.plans.maintenance import rewrite_tables
from starloom.sources.warehouse import Transaction, Warehouse

log = logging.getLogger(__name__)

# Compaction interval, in micro-batches. Each one adds a directory to the tables it writes.
COMPACT_EVERY = 200

# Called with the batch ID after each micro-batch is committed to the warehouse.
MicroBatchCallback = Callable[[int], None]


def log_slice(number: int) -> None:
    log.info("Committed slice %d", number)


def read_parquet_stream(
    spark: SparkSession, path: str, table: Table, files_per_slice: int = 10_000
) -> DataFrame:
    """Stream existing and new Parquet files at `path` using the schema of `table`."""
    parent, _, name = path.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(table.ddl).option(
        "maxFilesPerTrigger", files_per_slice
    )
    # Use a glob pattern so that the path can be either a single file or a directory.
    return reader.parquet(f"{parent or '.'}/{{{name}}}")


def foreach_micro_batch(
    stream_df: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    process_batch: Callable[[Transaction, DataFrame], None],
    progress: MicroBatchCallback = log_slice,
) -> DataStreamWriter:
    """Run `process_batch` on each micro-batch of `stream_df` in a separate transaction.

    Spark replays a micro-batch if the job stopped between committing and checkpointing it. To keep
    writes idempotent, the transaction also records the batch ID, and replays are skipped.
    No other run may write concurrently, so the stream also periodically compacts its own tables.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= warehouse.snapshot().applied_slices.get(stream_name, -1):
            # A stateful query must still evaluate the replayed batch to update its state store.
            batch_df.write.format("noop").mode("append").save()
            return
        with warehouse.transaction() as txn:
            process_batch(txn, batch_df)
            txn.applied_slices[stream_name] = batch_id
            if (batch_id + 1) % COMPACT_EVERY == 0:
                rewrite_tables(txn, txn.grown)
        progress(batch_id)

    checkpoint = f"{warehouse.root}/_streams/{stream_name}"
    return stream_df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        commit_batch
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Run a stream until it has processed all data that was available when it started."""
    writer.trigger(availableNow=True).start().awaitTermination()
