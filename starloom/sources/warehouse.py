"""Parquet tables with atomic multi-table commits.

Spark cannot update Parquet in place, so a run writes new directories and then publishes a small
JSON commit file that lists the paths of every table:

    <root>/_commits/0000000007.json
    <root>/<table>/<write id>/part-*.parquet

Readers use the latest commit. Files are immutable, so a failed run is invisible to readers, and
a long-running query keeps its snapshot while the next run commits.

Updates are merge-on-read. A merge appends its batch with an increasing load number and records
tombstones for the keys it supersedes in `table.retired`. Reads use a single anti join to drop rows
tombstoned by a later load, until `starloom.plans.maintenance.compact` rewrites the table.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import batched
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from starloom.model import LOAD_NUMBER, Table
from starloom.operators import merge
from starloom.session import checkpoint_root, run_concurrently
from starloom.sources import catalog
from starloom.sources.files import HadoopFileSystem

_COMMIT_FIELDS = ("version", "paths", "loads", "applied_slices", "namespaces")


class ConcurrentRunError(RuntimeError):
    """Another run committed first. This run's writes are not visible, so it is safe to retry.

    Conflict detection is best effort, not a lock: where a rename can overwrite a file, as on a
    local disk or an object store, two simultaneous commits can both succeed, and one is lost.
    """


class Snapshot:
    """A consistent point-in-time view of a set of tables."""

    def __init__(
        self,
        spark: SparkSession,
        paths: Mapping[str, Sequence[str]],
        version: int = 0,
        loads: Mapping[str, int] | None = None,
        applied_slices: Mapping[str, int] | None = None,
        namespaces: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.paths = {name: list(table_paths) for name, table_paths in paths.items()}
        self.version = version
        # The number of the latest load that wrote tombstones, per table.
        self.loads = dict(loads or {})
        # The ID of the latest micro-batch included in this snapshot, per stream.
        self.applied_slices = dict(applied_slices or {})
        # The catalog namespaces that the tables are published to.
        self.namespaces = list(namespaces)

    def state(self) -> dict:
        """Return the metadata stored in a commit file."""
        return {name: getattr(self, name) for name in _COMMIT_FIELDS}

    def paths_of(self, table: Table) -> list[str]:
        """Return the table's Parquet files and directories, which may contain tombstoned rows."""
        return self.paths.get(table.name, [])

    def has(self, table: Table) -> bool:
        return bool(self.paths_of(table))

    def read(self, table: Table, paths: Sequence[str] | None = None) -> DataFrame:
        """Read the current rows of the table or a subset of its `paths`; empty if it doesn't exist.

        Columns are resolved by name, and those missing from older files are filled with nulls.
        """
        df = self.scan(table.stamped, self.paths_of(table) if paths is None else paths)
        return self._without_retired(table, df)

    def read_matching(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Read the current rows that match a row of `keys_df` on all of its columns."""
        df = self.scan(table.stamped, self.paths_of(table))
        return self._without_retired(
            table, df.join(keys_df, keys_df.columns, "left_semi"), keys_df
        )

    def scan(self, table: Table, paths: Sequence[str]) -> DataFrame:
        """Read all rows from the given Parquet paths using the declared schema of `table`."""
        if paths:
            df = self.spark.read.schema(table.ddl).parquet(*paths)
        else:
            df = merge.add_missing_columns(
                self.spark.range(0).limit(0).select(), table.types
            )
        return df.select(table.columns)

    def _without_retired(
        self, table: Table, df: DataFrame, keys_df: DataFrame | None = None
    ) -> DataFrame:
        if self.has(table.retired):
            tombstones = self.scan(table.retired, self.paths_of(table.retired))
            if keys_df and set(keys_df.columns) <= set(table.identity):
                tombstones = tombstones.join(keys_df, keys_df.columns, "left_semi")
            is_tombstoned = expr(table.is_retired_sql)
            df = df.alias("stored").join(
                tombstones.alias("retired"), is_tombstoned, "left_anti"
            )
        return df.select(table.columns)


class Warehouse:
    """The tables under a root directory. Supports a single writer and concurrent readers."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.files = HadoopFileSystem(spark, root)
        self.root = self.files.absolute(root)
        self._written: list[str] = []

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at the given commit version, defaulting to the latest."""
        version = self._last_version() if version is None else version
        if not version:
            return Snapshot(self.spark, {})
        return Snapshot(
            self.spark, **json.loads(self.files.read_text(self._commit_path(version)))
        )

    def read(self, table: Table) -> DataFrame:
        """Read the table as of the latest commit."""
        return self.snapshot().read(table)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits atomically on exit, or aborts if the block raises."""
        checkpoint_dir = checkpoint_root(self.spark)
        with HadoopFileSystem(self.spark, checkpoint_dir).temporary_folder(
            checkpoint_dir
        ) as temp_dir:
            txn = Transaction(self, self.snapshot(), temp_dir)
            yield txn
            txn.flush()
        try:
            self.files.publish_text(
                self._commit_path(txn.version), json.dumps(txn.state())
            )
        except FileExistsError as error:
            raise ConcurrentRunError(
                f"{self.root} changed while this run was writing"
            ) from error
        for namespace in txn.namespaces:
            catalog.publish_tables(
                self.spark, namespace, txn.paths, f"{self.root}/_catalog"
            )

    def write(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Write `df` to a new, uncommitted directory of the table `name` and return its path."""
        output_dir = f"{self.root}/{name}/{uuid.uuid4().hex}"
        df.write.parquet(output_dir, partitionBy=list(partition_by) or None)
        self._written.append(output_dir)
        return output_dir

    def write_files(self, name: str, dfs: Iterable[DataFrame]) -> str:
        """Like `write`, but write one file per DataFrame, preserving row order."""
        output_dir = f"{self.root}/{name}/{uuid.uuid4().hex}"

        def write_file(index: int, df: DataFrame) -> None:
            # Concurrent jobs cannot write to the same directory.
            with self.files.temporary_folder(output_dir) as temp_dir:
                df.coalesce(1).write.parquet(temp_dir)
                while file := self.files.any_data_file(temp_dir):
                    target_name = file.replace("part-00000", f"part-{index:05d}")
                    self.files.move(f"{temp_dir}/{file}", f"{output_dir}/{target_name}")

        tasks = (partial(write_file, index, df) for index, df in enumerate(dfs))
        for task_batch in batched(tasks, self.spark.sparkContext.defaultParallelism):
            run_concurrently(self.spark, *task_batch)
        self._written.append(output_dir)
        return output_dir

    def remove_own_leftovers(self) -> None:
        """Delete directories written by this instance that the latest commit does not reference."""
        referenced_paths = [
            path for paths in self.snapshot().paths.values() for path in paths
        ]
        for directory in list(self._written):
            if not any(path.startswith(directory) for path in referenced_paths):
                self.files.remove(directory)
                self._written.remove(directory)

    def _last_version(self) -> int:
        """Find the latest version. Versions are contiguous, so exponential search avoids a listing."""

        def is_missing(version: int) -> bool:
            return not self.files.exists(self._commit_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/_commits/{version:010d}.json"


class Transaction(Snapshot):
    """The next, uncommitted snapshot of a warehouse, with read-your-writes semantics.

    Multiple threads may write to different tables, or append to the same one.
    """

    def __init__(self, warehouse: Warehouse, base: Snapshot, temp_dir: str) -> None:
        super().__init__(base.spark, **base.state() | {"version": base.version + 1})
        # Tables that received appends or upserts in this transaction.
        self.grown: set[Table] = set()
        self._warehouse = warehouse
        self._base = base
        self._spool_folder = temp_dir
        self._queued: dict[Table, list[DataFrame]] = defaultdict(list)
        self._queue_lock = Lock()

    def read_added(self, table: Table) -> DataFrame:
        """Read the files that this transaction has added to the table."""
        added_paths = set(self.paths_of(table)) - set(self._base.paths_of(table))
        return self.scan(table, sorted(added_paths))

    def spool(self, df: DataFrame) -> DataFrame:
        """Materialize `df` to shared storage for reuse within this transaction.

        Downstream steps get column pruning, and Spark chooses broadcast joins from actual file
        sizes rather than estimates. The files are deleted when the transaction ends.
        """
        path = f"{self._spool_folder}/{uuid.uuid4().hex}"
        df.write.option("parquet.enable.dictionary", False).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def adopt(self, table: Table, paths: Sequence[str]) -> None:
        """Replace the table's contents with existing Parquet files, without copying or editing them."""
        self.paths[table.name] = list(paths)
        self.paths.pop(table.retired.name, None)

    def inherit(self, table: Table, source: Snapshot) -> None:
        """Shallow-clone the table from another warehouse by referencing the same files."""
        self.adopt(table, source.paths_of(table))
        self.paths[table.retired.name] = list(source.paths_of(table.retired))
        self.loads[table.name] = source.loads.get(table.name, 0)

    def attach(self, table: Table, path: str) -> None:
        """Add existing Parquet files to the table."""
        self.paths.setdefault(table.name, []).append(path)

    def detach(self, table: Table, paths: Collection[str]) -> None:
        """Remove `paths` from the table without deleting the files."""
        self.paths[table.name] = [
            path for path in self.paths_of(table) if path not in paths
        ]

    def overwrite(self, table: Table, df: DataFrame) -> None:
        """Overwrite the entire table."""
        self.adopt(table, [self._warehouse.write(table.name, df.select(table.columns))])

    def overwrite_files(self, table: Table, dfs: Iterable[DataFrame]) -> None:
        """Overwrite the table with one file per DataFrame."""
        projected_dfs = (df.select(table.columns) for df in dfs)
        self.adopt(table, [self._warehouse.write_files(table.name, projected_dfs)])

    def truncate(self, table: Table) -> None:
        """Overwrite the table with an empty file that has its declared schema."""
        self.overwrite(table, self.scan(table, []))

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows without modifying existing files. Missing columns are filled with nulls."""
        self.grown.add(table)
        load_number = self.loads[table.name] if self.has(table.retired) else None
        self.attach(
            table,
            self._write(table, merge.add_missing_columns(df, table.types), load_number),
        )

    def append_later(self, table: Table, df: DataFrame) -> None:
        """Buffer a small append, so that `flush` can combine it with others in a single write."""
        aligned_df = merge.add_missing_columns(df, table.types).select(table.columns)
        with self._queue_lock:
            self._queued[table].append(aligned_df)

    def flush(self) -> None:
        """Write the buffered appends, rebalanced to avoid small files. Also runs before commit."""
        with self._queue_lock:
            queued, self._queued = self._queued, defaultdict(list)
        for table, dfs in queued.items():
            self.append(table, merge.union_by_name(dfs).hint("rebalance"))

    def insert_or_ignore(self, table: Table, batch_df: DataFrame) -> None:
        """Append the rows whose key is not in the table. The batch must have one row per key."""
        self.append(table, merge.get_new_rows(self.read(table), batch_df, table.key))

    def upsert(self, table: Table, batch_df: DataFrame) -> DataFrame:
        """Upsert full rows without reading existing data, and return the rows written.

        The batch must be unique on `table.identity`. Its files also serve as its tombstones.
        """
        self.grown.add(table)
        load_number = self._next_load(table) if self.has(table) else None
        output_dir = self._write(table, batch_df, load_number)
        if load_number:
            self.attach(table.retired, output_dir)
        self.attach(table, output_dir)
        return self.scan(table, [output_dir])

    def delete(self, table: Table, *filter_dfs: DataFrame) -> None:
        """Write tombstones for the rows that match any of the single-column `filter_dfs`.

        The table is scanned once, reading only the filter and identity columns.
        """
        if self.has(table):
            existing_df = self.scan(table, self.paths_of(table))
            matched_df = merge.filter_matching_any(existing_df, filter_dfs, table.key)
            self.attach(
                table.retired,
                self._write(table.retired, matched_df, self._next_load(table)),
            )

    def overwrite_partitions(
        self, table: Table, df: DataFrame, column: str, values: Collection[str] = ()
    ) -> None:
        """Overwrite the partitions for `values` in a table partitioned by `column`.

        Partitions left without rows are dropped.
        """
        suffixes = tuple(f"/{column}={value}" for value in values)
        retained_paths = [
            path for path in self.paths_of(table) if not path.endswith(suffixes)
        ]
        new_partitions = self.write_split(
            table.name, df.select(*table.columns, column), column
        )
        self.adopt(table, [*retained_paths, *new_partitions.values()])

    def write_split(self, name: str, df: DataFrame, column: str) -> dict[str, str]:
        """Write `df` partitioned by `column` in one pass; return each value's path for `adopt`."""
        output_dir = self._warehouse.write(name, df, [column])
        partition_paths = self._warehouse.files.matching(f"{output_dir}/{column}=*")
        return {path.rpartition("=")[2]: path for path in partition_paths}

    def _next_load(self, table: Table) -> int:
        self.loads[table.name] = self.loads.get(table.name, 0) + 1
        return self.loads[table.name]

    def _write(self, table: Table, df: DataFrame, load_number: int | None) -> str:
        if load_number:
            df = df.withColumn(LOAD_NUMBER, lit(load_number))
            table = table.stamped
        return self._warehouse.write(table.name, df.select(table.columns))
