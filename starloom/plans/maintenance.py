"""Table maintenance operations that run between pipeline runs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from starloom.model import STRING, Table
from starloom.operators.merge import union_by_name
from starloom.plans.calendar import create_calendar
from starloom.session import run_concurrently
from starloom.sources import catalog
from starloom.sources.files import HadoopFileSystem
from starloom.sources.listing import list_files, open_file, with_row_counts
from starloom.sources.warehouse import Transaction, Warehouse

TARGET_FILE_BYTES = 256 << 20
# Uncompressed bytes to sort per task. A file's uncompressed rows are many times its size on disk.
SORT_BYTES = 128 << 20


def publish_catalog(warehouse: Warehouse, namespace: str) -> None:
    """Publish the tables and reporting views under stable names, now and after every commit."""
    catalog.validate_namespace(namespace)
    with warehouse.transaction() as txn:
        create_calendar(txn)
        txn.namespaces = sorted({*txn.namespaces, namespace})


def migrate(warehouse: Warehouse, table: Table) -> set[str]:
    """Rewrite the folders of `table` in which any file lacks a column, and return those columns.

    Only tools that infer the schema from the files need this; loads use the declared schema.
    Up-to-date folders are skipped, so the migration is idempotent.
    """
    expected_columns = set(table.columns)

    def find_missing_columns(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for file in (file for batch in batches for file in batch.to_pylist()):
            with open_file(file["origin"], file["path"]) as stream:
                missing = expected_columns - set(pq.read_schema(stream).names)
            for column in missing:
                yield pa.record_batch({"origin": [file["origin"]], "missing": [column]})

    with warehouse.transaction() as txn:
        files = list_files(warehouse.spark, txn.paths_of(table))
        mismatches = (
            files.mapInArrow(find_missing_columns, "origin string, missing string")
            .distinct()
            .collect()
        )
        if outdated_paths := sorted({row.origin for row in mismatches}):
            txn.append(table, txn.read(table, outdated_paths))
            txn.detach(table, outdated_paths)
    return {row.missing for row in mismatches}


def compact(
    warehouse: Warehouse, tables: Sequence[Table], file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact the current rows of `tables` into files of about `file_bytes`, split by key range.

    Query results are unchanged, but reads no longer have to filter out retired rows. All tables are
    committed atomically, after which the replaced folders that `warehouse` wrote are deleted.
    Folders from earlier runs may still have readers, so they are kept; see `list_unused_folders`.
    """
    with warehouse.transaction() as txn:
        rewrite_tables(txn, tables, file_bytes)
    warehouse.remove_own_leftovers()


def rewrite_tables(
    txn: Transaction, tables: Iterable[Table], file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Run the rewrite step of `compact` in an open transaction, without deleting any files."""

    def rewrite_table(table: Table) -> None:
        rows, paths = txn.read(table), txn.paths_of(table)
        stored_bytes = sum(
            HadoopFileSystem(txn.spark, path).size(path) for path in paths
        )
        stats = txn.scan(table, paths).selectExpr(
            "count(*)", f"sum({_row_size_sql(table)})"
        )
        stored_count, uncompressed_bytes = stats.first()
        max_files = stored_bytes // file_bytes + 1

        def estimate_file_count(count_current_rows: Callable[[], int]) -> int:
            needs_recount = max_files > 1 and txn.has(table.retired)
            current_count = count_current_rows() if needs_recount else stored_count
            return (
                int(current_count / max(stored_count, 1) * stored_bytes / file_bytes)
                + 1
            )

        ranges_per_file = (uncompressed_bytes or 0) // max_files // SORT_BYTES + 1
        if not table.key:
            txn.overwrite(table, rows.repartition(estimate_file_count(rows.count)))
        elif ranges_per_file == 1:
            txn.overwrite(
                table,
                _range_partition_and_sort(table, rows, estimate_file_count(rows.count)),
            )
        else:
            # Observe the row count during the write; a separate count would repeat the anti join.
            sorted_df = _range_partition_and_sort(
                table, rows, max_files * ranges_per_file
            )
            observation = Observation()
            sorted_df = txn.spool(
                sorted_df.observe(observation, F.count("*").alias("rows"))
            )
            _overwrite_sorted(
                txn,
                table,
                sorted_df,
                estimate_file_count(lambda: observation.get["rows"]),
            )

    existing_tables = [table for table in tables if txn.has(table)]
    run_concurrently(
        txn.spark, *(partial(rewrite_table, table) for table in existing_tables)
    )


def _row_size_sql(table: Table) -> str:
    """Return a SQL expression that estimates a row's in-memory size during a sort, in bytes."""
    varlen_columns = [
        name for name, type_ in table.types.items() if type_ in (STRING, "binary")
    ]
    fixed_bytes = 8 * (len(table.columns) + 3)
    return " + ".join(
        [
            f"{fixed_bytes}L",
            *(f"zeroifnull(octet_length(`{name}`))" for name in varlen_columns),
        ]
    )


def _range_partition_and_sort(table: Table, rows: DataFrame, count: int) -> DataFrame:
    """Range-partition `rows` by key into `count` partitions and sort within each."""
    return rows.repartitionByRange(count, table.key).sortWithinPartitions(table.key)


def _overwrite_sorted(
    txn: Transaction, table: Table, sorted_df: DataFrame, num_files: int
) -> None:
    """Stream adjacent spooled key ranges into files whose range counts differ by at most one."""
    # Spark numbers part files in range order, but a multi-file scan would read the largest first.
    paths = sorted(sorted_df.inputFiles(), key=_part_file_sort_key)
    boundaries = sorted({len(paths) * i // num_files for i in range(num_files + 1)})
    groups = (paths[start:end] for start, end in pairwise(boundaries))
    file_dfs = (
        union_by_name(txn.scan(table, [unquote(path)]) for path in group)
        for group in groups
    )
    txn.overwrite_files(table, file_dfs)


def _part_file_sort_key(path: str) -> tuple[int, str]:
    return int(path.rpartition("/")[2].split("-")[1]), path


def list_unused_folders(warehouse: Warehouse) -> list[str]:
    """List the folders that the latest commit does not reference.

    They are safe to delete once no run or reader is active.
    """
    used_paths = [
        path for paths in warehouse.snapshot().paths.values() for path in paths
    ]
    folders = warehouse.files.matching(f"{warehouse.root}/[^_]*/*")
    return [
        folder
        for folder in folders
        if not any(path.startswith(folder) for path in used_paths)
    ]


def summarise(rows: DataFrame, name: str) -> DataFrame:
    """Return one row with the `name`, `row_count`, `total_amount` and `last_modified` of a table."""
    amount_sql = "total_amount" if "total_amount" in rows.columns else "NULL"
    modified_sql = next(
        (c for c in ("modified_date", "last_modified") if c in rows.columns), "NULL"
    )
    return rows.agg(
        lit(name).alias("name"),
        F.count("*").alias("row_count"),
        expr(f"sum(CAST({amount_sql} AS double)) AS total_amount"),
        expr(f"max(CAST({modified_sql} AS timestamp_ntz)) AS last_modified"),
    )


def storage_report(warehouse: Warehouse, tables: Sequence[Table]) -> DataFrame:
    """Summarise each table, adding `file_count` and `file_rows` totals that include unused files."""
    snapshot = warehouse.snapshot()
    root = warehouse.root
    paths = {
        table: {
            *snapshot.paths_of(table),
            *warehouse.files.matching(f"{root}/{table.name}/*"),
        }
        for table in tables
    }
    files = with_row_counts(
        list_files(warehouse.spark, sorted(set().union(*paths.values())))
    )
    aggregations = F.count("*").alias("file_count"), F.sum("row_count").alias(
        "file_rows"
    )
    folder_stats = files.groupBy("origin").agg(*aggregations).collect()

    def build_table_report(table: Table) -> DataFrame:
        table_folders = [
            folder for folder in folder_stats if folder.origin in paths[table]
        ]
        return summarise(snapshot.read(table), table.name).withColumns(
            {
                metric: lit(sum(folder[metric] for folder in table_folders)).cast(
                    "bigint"
                )
                for metric in ("file_count", "file_rows")
            }
        )

    return union_by_name(map(build_table_report, tables)).withColumnRenamed(
        "name", "table_name"
    )
