"""List and open files on the executors, for directories too large to list on the driver."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

_ENTRY_SCHEMA = pa.schema(
    {"origin": pa.string(), "path": pa.string(), "is_file": pa.bool_()}
)
_FILESYSTEM_CACHE: dict[str, tuple[FileSystem, str]] = {}


def list_files(spark: SparkSession, root_uris: Sequence[str]) -> DataFrame:
    """Return the `origin` (root URI) and `path` of every file at or under `root_uris`.

    Subdirectories of each root are listed in parallel. Empty files are included. As in Spark's
    readers, names starting with a dot or an underscore are skipped.
    """
    schema = "origin string, path string, is_file boolean"
    num_partitions = spark.sparkContext.defaultParallelism
    roots_df = spark.range(0, 1, numPartitions=1).select(
        explode(lit(list(root_uris)).cast("array<string>")).alias("origin"),
        lit("").alias("path"),
        lit(False).alias("is_file"),
    )
    children_df = roots_df.mapInArrow(
        partial(_expand_directories, recursive=False), schema
    ).repartition(num_partitions)
    entries_df = children_df.mapInArrow(
        partial(_expand_directories, recursive=True), schema
    )
    return entries_df.filter("is_file").drop("is_file")


def open_file(origin: str, path: str) -> pa.NativeFile:
    """Open a file returned by `list_files`."""
    return _resolve_filesystem(origin)[0].open_input_file(path)


def with_row_counts(files_df: DataFrame) -> DataFrame:
    """Add `row_count`, read from each Parquet footer, to the output of `list_files`."""
    repartitioned_df = files_df.repartition(
        files_df.sparkSession.sparkContext.defaultParallelism
    )
    return repartitioned_df.mapInArrow(
        _read_row_counts, "origin string, path string, row_count bigint"
    )


def _read_row_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def read_row_count(origin: str, path: str) -> int:
        with open_file(origin, path) as stream:
            return pq.read_metadata(stream).num_rows if stream.size() else 0

    for batch in batches:
        counts = [read_row_count(**entry) for entry in batch.to_pylist()]
        yield batch.append_column("row_count", pa.array(counts, pa.int64()))


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    if uri not in _FILESYSTEM_CACHE:
        _FILESYSTEM_CACHE[uri] = FileSystem.from_uri(
            quote(re.sub("^s3a:", "s3:", uri), safe=":/@")
        )
    return _FILESYSTEM_CACHE[uri]


def _expand_directories(
    batches: Iterator[pa.RecordBatch], recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Replace directories with their contents and keep files. An empty path means the root URI."""
    for batch in batches:
        yield batch.filter(batch["is_file"]).cast(_ENTRY_SCHEMA)
        for entry in (entry for entry in batch.to_pylist() if not entry["is_file"]):
            fs, root = _resolve_filesystem(entry["origin"])
            file_infos = [fs.get_file_info(entry["path"] or root)]
            if file_infos[0].type != FileType.File:
                file_infos = fs.get_file_info(
                    FileSelector(file_infos[0].path, recursive=recursive)
                )
            visible_infos = (
                info
                for info in file_infos
                if not re.search("/[._]", info.path[len(root) :])
            )
            rows = [
                entry | {"path": info.path, "is_file": info.is_file}
                for info in visible_infos
            ]
            yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)
