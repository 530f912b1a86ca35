"""Spark helpers for corpus operators: size-bounded batches, packed shuffles and materialization."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct, xxhash64

from starloom.llm.arrays import (
    to_binary_array,
    from_binary_array,
    slices_by_size,
    run_start_mask,
)
from starloom.session import checkpoint_root, new_scratch_path
from starloom.sources.files import HadoopFileSystem

# Bytes of text a task processes at a time. Its intermediate arrays are tens of times larger.
SLICE_BYTES = 2 << 20
# Schema of the rows returned by `pack`.
PACKED_SCHEMA = "bucket long, records binary"

_MAX_TASKS = 100_000
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def encode_utf8(text: Column | str) -> Column:
    """Encode a string column as UTF-8 bytes, treating null as an empty string."""
    return coalesce(text, lit("")).cast("binary")


def sliced_udf(
    kernel: Callable[..., pa.Array], return_type: str, *columns: Column | str
) -> Column:
    """Apply `kernel` as an Arrow UDF, in slices of about `SLICE_BYTES` of the first column."""
    _limit_arrow_batch_size(SparkSession.active())

    def apply(*batch: pa.Array) -> pa.Array:
        slices = _parts(batch[0])
        return pa.concat_arrays(
            [kernel(*(values[slc] for values in batch)) for slc in slices]
        )

    # Spark would re-evaluate a deterministic UDF in every filter that references its result.
    return arrow_udf(apply, return_type).asNondeterministic()(*columns)


def cache_per_worker[Tool](
    spark: SparkSession, build: Callable[..., Tool], *arguments: object
) -> Callable[[], Tool]:
    """Return a getter that lazily calls `build(*arguments)` and caches it per Python worker.

    The arguments are broadcast, so their size must not depend on the data.
    """
    broadcast_state = spark.sparkContext.broadcast({"arguments": arguments})

    def get_or_create() -> Tool:
        state = broadcast_state.value
        if "tool" not in state:
            state["tool"] = build(*state["arguments"])
        return state["tool"]

    return get_or_create


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about `SLICE_BYTES` in its `text` column."""
    return (batch[slc] for batch in batches for slc in _parts(batch["text"]))


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to `SLICE_BYTES`, unless the session already sets a limit.

    The JVM and Python hold several copies of each batch and its result in memory.
    """
    spark.conf.set(
        _MAX_BATCH_BYTES_CONF, spark.conf.get(_MAX_BATCH_BYTES_CONF, str(SLICE_BYTES))
    )


def _parts(values: pa.Array) -> Iterator[slice]:
    if pa.types.is_list(values.type):
        sizes = np.diff(values.offsets) * values.type.value_type.byte_width
    else:
        sizes = pc.binary_length(values).to_numpy()
    return slices_by_size(sizes, SLICE_BYTES)


def pack(records: np.ndarray, bucket_ids: np.ndarray) -> pa.RecordBatch:
    """Pack the records of each bucket into a single row to reduce per-row shuffle overhead."""
    order = np.argsort(bucket_ids, kind="stable")
    bucket_ids = bucket_ids[order].astype(np.int64)
    bucket_starts = np.flatnonzero(run_start_mask(bucket_ids))
    packed = to_binary_array(records[order], np.append(bucket_starts, len(order)))
    return pa.record_batch({"bucket": bucket_ids[bucket_starts], "records": packed})


def unpack(rows: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Deserialize rows produced by `pack` into a single array of records."""
    return from_binary_array(rows["records"].combine_chunks(), dtype)[0]


def bucket_count(spark: SparkSession, records: int, per_bucket: int) -> int:
    """Return the bucket count for `per_bucket` records each, at least one per shuffle partition."""
    return max(
        -(-records // per_bucket), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def apply_per_bucket(
    packed_df: DataFrame,
    num_buckets: int,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `func` to the rows of each bucket, partitioning by bucket ID to avoid hash skew."""
    rows = packed_df.withColumn("bucket", col("bucket").cast("int"))
    partitioned_df = rows.repartitionById(min(num_buckets, _MAX_TASKS), "bucket")
    return partitioned_df.groupBy("bucket").applyInArrow(func, schema)


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Materialize `frame` as Parquet on shared storage so that it survives executor loss."""
    return _materialize(frame, new_scratch_path(frame.sparkSession, purpose))


@contextmanager
def stored_briefly(
    frame: DataFrame, compression: str | None = None
) -> Iterator[DataFrame]:
    """Materialize `frame` like `stored`, but delete the files when the context exits."""
    root = checkpoint_root(frame.sparkSession)
    with HadoopFileSystem(frame.sparkSession, root).temporary_folder(root) as folder:
        yield _materialize(frame, folder, compression)


def _materialize(
    frame: DataFrame, folder: str, compression: str | None = None
) -> DataFrame:
    """Write `frame` to Parquet and read it back.

    Upstream shuffle files are never read again, so they are deleted immediately to free disk space.
    """
    spark = frame.sparkSession
    _limit_arrow_batch_size(spark)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        frame.write.parquet(folder, compression=compression)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(frame.schema).parquet(folder)


def with_join_keys(documents: DataFrame) -> DataFrame:
    """Wrap each document in a `row` struct and add the join keys `id_key` and `text_key`.

    The keys are never null, and together they distinguish texts that share an ID. The struct
    prevents name collisions between the document's columns and intermediate columns.
    """
    return documents.select(
        xxhash64("doc_id").alias("id_key"),
        xxhash64("text").alias("text_key"),
        struct("*").alias("row"),
    )
