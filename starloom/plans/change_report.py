"""Report per-table changes between the snapshots before and after a run."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, row_number, when, zeroifnull

from starloom.model import LOAD_NUMBER, Table
from starloom.operators.merge import fill_missing_counts, union_by_name
from starloom.sources.warehouse import Snapshot

_SIDES = ("before", "after")
# Maps each count column to a predicate on a key's row hashes, `before` and `after`.
_COUNT_CONDITIONS = {
    "keys_added": "before IS NULL AND after IS NOT NULL",
    "keys_removed": "after IS NULL AND before IS NOT NULL",
    "rows_changed": "before != after",
}
# Maps each folder path to whether it is in the `before` snapshot and in the `after` snapshot.
_FolderMembership = dict[str, tuple[bool, bool]]


def compare_snapshots(
    before: Snapshot, after: Snapshot, tables: Sequence[Table]
) -> DataFrame:
    """Count each table's rows before and after, and its added, removed and changed keys.

    Every folder is read once, even if it is in both snapshots. All tables share one shuffle of
    keys and row hashes rather than full rows, which also resolves the tombstones.
    """
    entries = union_by_name(
        _read_diff_entries(before, after, table) for table in tables
    ).repartition("name", "key")
    identity_window = Window.partitionBy("name", "key", "within")
    key_window = Window.partitionBy("name", "key").orderBy("within")
    full_key_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def get_current_hash(side: str) -> Column:
        tombstone_load = F.max(expr(f"IF(in_{side}, retires, NULL)")).over(
            identity_window
        )
        is_current = col(f"in_{side}") & (col("load") >= zeroifnull(tombstone_load))
        return when(is_current, col("fingerprint")).alias(side)

    # The windows share one sort, whereas grouping by key would also hold all keys in memory.
    diff_df = entries.select("*", *map(get_current_hash, _SIDES)).select(
        "name",
        "modified",
        expr("after IS NOT NULL AS is_current"),
        (col("key").isNotNull() & (row_number().over(key_window) == 1)).alias(
            "is_first"
        ),
        *(F.max(side).over(full_key_window).alias(side) for side in _SIDES),
    )
    counts = diff_df.groupBy("name").agg(
        *(
            expr(f"count_if(is_first AND {condition}) AS {name}")
            for name, condition in _COUNT_CONDITIONS.items()
        ),
        expr("count_if(is_current) AS rows_after"),
        expr("max(IF(is_current, modified, NULL)) AS last_modified"),
    )
    return fill_missing_counts(
        counts, "name", [table.name for table in tables]
    ).selectExpr(
        "name AS table_name",
        "rows_after - keys_added + keys_removed AS rows_before",
        *_COUNT_CONDITIONS,
        "rows_after",
        "last_modified",
    )


def _read_diff_entries(before: Snapshot, after: Snapshot, table: Table) -> DataFrame:
    """Read each stored row's hash (`fingerprint`) and each tombstone's load number (`retires`)."""
    # xxhash64 skips nulls, so null flags are needed to detect a value moving between columns.
    row_hash = (
        f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in table.columns)})"
    )
    time_col = next(
        (c for c in ("modified_date", "last_modified") if c in table.columns), "NULL"
    )
    common_exprs = [
        f"'{table.name}' AS name",
        f"CAST({table.key} AS string) AS key",
        f"CAST({table.within or 'NULL'} AS string) AS within",
        *(f"in_{side}" for side in _SIDES),
    ]
    data_folders, tombstone_folders = (
        _get_folder_membership(before, after, part) for part in (table, table.retired)
    )
    # An upsert's folder also serves as its tombstones, so one entry covers the row and tombstone.
    upsert_paths = {
        path
        for path, sides in data_folders.items()
        if tombstone_folders.get(path) == sides
    }
    tombstone_folders = {
        path: sides
        for path, sides in tombstone_folders.items()
        if path not in upsert_paths
    }
    stored_df = _scan_both_snapshots(
        after, table.stamped, data_folders, upsert_paths
    ).selectExpr(
        *common_exprs,
        f"zeroifnull({LOAD_NUMBER}) AS load",
        f"{row_hash} AS fingerprint",
        f"CAST({time_col} AS timestamp_ntz) AS modified",
        f"IF(is_upsert AND {table.key} IS NOT NULL, {LOAD_NUMBER}, NULL) AS retires",
    )
    if not tombstone_folders:
        return stored_df
    tombstones = _scan_both_snapshots(after, table.retired, tombstone_folders).filter(
        f"{table.key} IS NOT NULL"
    )
    tombstones = tombstones.selectExpr(*common_exprs, f"{LOAD_NUMBER} AS retires")
    return stored_df.unionByName(tombstones, allowMissingColumns=True)


def _get_folder_membership(
    before: Snapshot, after: Snapshot, table: Table
) -> _FolderMembership:
    before_paths = set(before.paths_of(table))
    after_paths = set(after.paths_of(table))
    return {
        path: (path in before_paths, path in after_paths)
        for path in sorted(before_paths | after_paths)
    }


def _scan_both_snapshots(
    snapshot: Snapshot,
    table: Table,
    folders: _FolderMembership,
    upsert_paths: Collection[str] = (),
) -> DataFrame:
    """Scan the folders of both snapshots, adding `in_before`, `in_after` and `is_upsert` flags."""
    paths_by_flags = defaultdict(list)
    for path, (in_before, in_after) in folders.items():
        paths_by_flags[in_before, in_after, path in upsert_paths].append(path)
    return union_by_name(
        snapshot.scan(table, paths).selectExpr(
            "*",
            f"{in_before} AS in_before",
            f"{in_after} AS in_after",
            f"{is_upsert} AS is_upsert",
        )
        for (in_before, in_after, is_upsert), paths in (
            paths_by_flags or {(True, True, False): []}
        ).items()
    )
