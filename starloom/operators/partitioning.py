"""Partitioning helpers that improve parallelism and mitigate data skew."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Spark's minimum file split size, regardless of how many cores are idle.
_SMALLEST_SPLIT_BYTES = 4 << 20
# Minimum amount of compressed JSON that justifies a separate task.
_BYTES_PER_TASK = 192 << 10


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan of JSON strings whose splits would use at most half of the cores.

    JSON compresses tenfold and is slow to parse, so even a few splits can be expensive for the
    tasks that read them. Large and very small inputs are returned unchanged, without a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = df._jdf.queryExecution().analyzed().stats().sizeInBytes()
    num_partitions = min(num_cores, size_bytes // _BYTES_PER_TASK)
    num_splits = size_bytes // _SMALLEST_SPLIT_BYTES + 1
    return df.repartition(num_partitions) if num_partitions >= 2 * num_splits else df


def prepare_for_skew_join(lookup: DataFrame) -> DataFrame:
    """Rebalance an aggregate before a join in which the other side may have a hot key.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a
    shuffle. An aggregate on the join key does not, because the join reuses its partitioning, so one
    task would get the whole hot key. Reshuffling the smaller, aggregated side enables the split.
    """
    return lookup.hint("rebalance")
