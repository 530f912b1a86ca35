"""Tests that maintenance jobs do not scan a table just to count its rows."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from starloom.model import BIGINT, STRING, Table
from starloom.plans import maintenance

NOTES = Table("notes", {"id": BIGINT, "text": STRING}, key="id")
ABSENT = Table("absent", NOTES.types, key="id")


@pytest.fixture
def rewritten(spark, warehouse):
    """Return a warehouse with 1000 notes, each with one current and one superseded version."""
    for version in "ab":
        with warehouse.transaction() as txn:
            df = spark.range(1000, numPartitions=1)
            txn.upsert(NOTES, df.selectExpr("id", f"repeat('{version}', 100) AS text"))
    return warehouse


def latest_data_path(warehouse) -> Path:
    return Path(urlparse(warehouse.snapshot().paths_of(NOTES)[-1]).path)


def ids_per_file(warehouse) -> list[list]:
    files = sorted(latest_data_path(warehouse).glob("*.parquet"))
    return [pq.read_table(file)["id"].to_pylist() for file in files]


def test_storage_report_scans_rows_and_tombstones_once(rewritten, scanned):
    report = maintenance.storage_report(rewritten, [NOTES])
    assert report.collect() == [("notes", 1000, None, None, 2, 2000)]
    assert scanned.value == 2000 + 1000


def test_storage_report_counts_unreferenced_and_empty_files(rewritten):
    with rewritten.transaction() as txn:
        txn.truncate(NOTES)
    (latest_data_path(rewritten) / "no-bytes.parquet").touch()
    report = maintenance.storage_report(rewritten, [NOTES, ABSENT])
    assert report.collect() == [
        ("notes", 0, None, None, 4, 2000),
        ("absent", 0, None, None, 0, 0),
    ]


def test_small_table_compaction_applies_tombstones_once(rewritten, scanned):
    maintenance.compact(rewritten, [NOTES])
    # One scan measures the stored rows; a second copies the live rows, applying the tombstones.
    assert scanned.value == 2000 + 2000 + 1000
    assert ids_per_file(rewritten) == [list(range(1000))]


@pytest.mark.parametrize("files", [1, 3])
def test_range_partitioned_compaction_applies_tombstones_once(
    rewritten, scanned, monkeypatch, files
):
    monkeypatch.setattr(maintenance, "SORT_BYTES", 40_000)
    live_bytes = (
        sum(map(rewritten.files.size, rewritten.snapshot().paths_of(NOTES))) // 2
    )
    maintenance.compact(rewritten, [NOTES], file_bytes=live_bytes // files + 1)
    # The stored rows are scanned three times: to measure them, sample range bounds and copy them.
    assert scanned.value == 3 * 2000 + 1000
    written_ids = ids_per_file(rewritten)
    assert len(written_ids) == files
    assert [key for file_ids in written_ids for key in file_ids] == list(range(1000))


def test_compaction_file_count_is_based_on_live_rows(rewritten):
    stored_bytes = sum(map(rewritten.files.size, rewritten.snapshot().paths_of(NOTES)))
    maintenance.compact(rewritten, [NOTES], file_bytes=stored_bytes // 6 + 1)
    assert len(ids_per_file(rewritten)) == 3


@pytest.mark.parametrize("kept", [[], [None, None, 7, 7]])
def test_compaction_handles_empty_table_and_null_or_duplicate_keys(
    spark, rewritten, monkeypatch, kept
):
    monkeypatch.setattr(maintenance, "SORT_BYTES", 40_000)
    with rewritten.transaction() as txn:
        txn.delete(NOTES, spark.range(1000))
        txn.append(
            NOTES, spark.createDataFrame([(key, None) for key in kept], NOTES.ddl)
        )
    maintenance.compact(rewritten, [NOTES], file_bytes=5000)
    assert ids_per_file(rewritten) == [kept]
