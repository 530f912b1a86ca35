"""Read raw CRM responses from the landing zone.

Two layouts are supported: a Parquet table of pages, which scales best, or a directory with one
file per response, named `<page id>-<entity>.json`. Entity names are URL-encoded where needed.
Split large numbers of files across subdirectories so they can be listed in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starloom.model import PAGES
from starloom.operators.partitioning import repartition_small_scan
from starloom.sources.files import HadoopFileSystem
from starloom.sources.listing import list_files, open_file

# Subdirectory holding the partial output of an extraction that failed to fetch a page.
INCOMPLETE_MARKER = "_incomplete"

_PAGE_FILE_PATTERN = r"/(-?\d+)-([^/]*)\.json$"


def read_landing(spark: SparkSession, landing_path: str) -> DataFrame:
    """Read pages in either layout. The result has at least `page_id`, `entity` and `body`."""
    fs = HadoopFileSystem(spark, landing_path)
    if fs.exists(f"{landing_path}/{INCOMPLETE_MARKER}"):
        raise ValueError(
            f"The pull into {landing_path} failed. Loading it would skip records for good."
        )
    if (fs.any_data_file(landing_path) or "").endswith(".json"):
        return _read_page_files(spark, fs.absolute(landing_path))
    return repartition_small_scan(spark.read.schema(PAGES.ddl).parquet(landing_path))


def _read_page_files(spark: SparkSession, landing_path: str) -> DataFrame:
    """Read each page file as one row of text, so a malformed file cannot affect the others.

    Spark's built-in readers are not used because they would silently skip zero-byte pages.
    """

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with open_file(landing_path, path) as stream:
                yield pa.record_batch({"path": [path], "body": [stream.read()]})

    files_df = list_files(spark, [landing_path]).filter(
        f"path RLIKE r'{_PAGE_FILE_PATTERN}'"
    )
    return files_df.mapInArrow(read_files, "path string, body binary").selectExpr(
        f"CAST(regexp_extract(path, r'{_PAGE_FILE_PATTERN}', 1) AS bigint) AS page_id",
        f"url_decode(regexp_extract(path, r'{_PAGE_FILE_PATTERN}', 2)) AS entity",
        "string(body) AS body",
    )
