"""Test that loads and change reports scan stored rows and staged payloads once per operation."""

from __future__ import annotations

from starloom.model import STRING, Table
from starloom.operators import merge
from starloom.plans.change_report import compare_snapshots
from starloom.sources.records import ARRIVAL_COLUMNS
from starloom.sources.versions import text_hash, with_tie_breaks
from tests.support.metrics import with_row_counter, collect_plan_metric

LINES = Table(
    "lines", {"id": STRING, "sale": STRING, "note": STRING}, key="id", within="sale"
)


def lines(spark, note: str, *keys: tuple):
    return spark.createDataFrame([(*key, note) for key in keys], LINES.ddl)


def test_delete_by_two_columns_scans_once_with_null_and_duplicate_keys(
    spark, warehouse, scanned
):
    retained_keys = [("1", "a"), ("2", None), (None, None), (None, "b")]
    deleted_keys = [
        ("3", "b"),
        ("3", "b"),
        ("4", "b"),
        ("5", "a"),
        ("5", "c"),
        ("6", None),
    ]
    sales_df = spark.sql("SELECT explode(array('b', 'b', NULL, 'z')) AS sale")
    ids_df = spark.sql("SELECT explode(array('4', '5', '5', '6', NULL)) AS id")
    with warehouse.transaction() as txn:
        txn.append(LINES, lines(spark, "old", *retained_keys, *deleted_keys))
        txn.delete(LINES, sales_df, ids_df)
        assert scanned.value == len(retained_keys) + len(deleted_keys)
        txn.delete(LINES, sales_df.limit(0), ids_df.limit(0))
    actual_keys = map(tuple, warehouse.read(LINES).select(LINES.identity).collect())
    assert sorted(actual_keys, key=str) == sorted(retained_keys, key=str)
    tombstones_df = txn.scan(LINES.retired, txn.paths_of(LINES.retired))
    assert tombstones_df.filter("id = '4'").count() == 1


def test_match_by_two_columns_splits_skewed_partition(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    stored_df = spark.range(50_000).selectExpr("id", "IF(id % 10 = 0, id, -1) AS sale")
    matched_df = merge.filter_matching_any(
        stored_df, [spark.range(20).toDF("sale"), spark.range(2)], "id"
    )
    assert collect_plan_metric(
        matched_df, "SortMergeJoin(skew=true)", "numOutputRows"
    ) == [50_000]
    assert sorted(matched_df.collect()) == [(0, 0), (1, -1), (10, 10)]


def test_tie_break_payloads_are_scanned_once_across_actions(spark, warehouse):
    staged_df = spark.range(100).selectExpr(
        "greatest(id, 1) AS id",
        "CAST(id AS string) AS data",
        *(f"0 AS {c}" for c in ARRIVAL_COLUMNS),
    )
    rows_read = spark.sparkContext.accumulator(0)
    with warehouse.transaction() as txn:
        versions_df = txn.spool(staged_df.select("*", text_hash()))
        payloads_df = with_row_counter(
            versions_df.select("text_hash", "data"), rows_read
        )
        ranked_df = with_tie_breaks(txn, versions_df, "id", payloads_df)
        assert sorted(ranked_df.select("id", "data").dropna().collect()) == [
            (1, "0"),
            (1, "1"),
        ]
        assert ranked_df.select("id").distinct().count() == 99
    assert rows_read.value == 100


def test_change_report_scans_upsert_once(spark, warehouse, scanned):
    with warehouse.transaction() as txn:
        txn.append(LINES, lines(spark, "old", ("1", "a"), ("2", None), (None, "a")))
    with warehouse.transaction() as txn:
        txn.upsert(LINES, lines(spark, "new", ("2", None), ("3", "a"), (None, "a")))
    report_df = compare_snapshots(
        warehouse.snapshot(version=1), warehouse.snapshot(), [LINES]
    )
    assert report_df.drop("rows_before").collect() == [("lines", 1, 0, 1, 5, None)]
    assert scanned.value == 6


def test_change_report_counts_detached_upsert_as_delete(spark, warehouse):
    with warehouse.transaction() as txn:
        txn.append(LINES, lines(spark, "old", ("1", "a"), ("2", "a")))
        txn.upsert(LINES, lines(spark, "new", ("2", "a")))
    with warehouse.transaction() as txn:
        txn.detach(LINES, txn.paths_of(LINES)[-1:])
    report_df = compare_snapshots(
        warehouse.snapshot(version=1), warehouse.snapshot(), [LINES]
    )
    assert report_df.collect() == [("lines", 2, 0, 1, 0, 1, None)]
