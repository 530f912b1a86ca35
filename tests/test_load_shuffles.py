"""Test that version ranking and change reports shuffle keys and hashes rather than full rows."""

from __future__ import annotations

from datetime import datetime

from starloom.model import BIGINT, STRING, TIMESTAMP, Table
from starloom.plans.change_report import compare_snapshots
from starloom.sources.versions import text_hash, with_tie_breaks
from tests.support.metrics import collect_plan_metric

NOTES = Table("notes", {"id": BIGINT, "text": STRING}, key="id")
LINES = Table(
    "lines", {"id": STRING, "sale": STRING, "modified_date": TIMESTAMP}, "id", "sale"
)
TEXT_BYTES = 2048


def make_long_notes(spark, ids: range, salt: str):
    text_expr = f"repeat(md5('{salt}' || id), {TEXT_BYTES // 32}) AS text"
    return spark.range(ids.start, ids.stop).selectExpr("id", text_expr)


def test_change_report_does_not_shuffle_full_rows(spark, warehouse, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for ids, salt in ((range(1000), "old"), (range(900, 1050), "new")):
        with warehouse.transaction() as txn:
            txn.upsert(NOTES, make_long_notes(spark, ids, salt))
    report_df = compare_snapshots(
        warehouse.snapshot(version=1), warehouse.snapshot(), [NOTES]
    )
    assert (
        0
        < sum(collect_plan_metric(report_df, "Exchange", "dataSize"))
        < 1000 * TEXT_BYTES / 10
    )
    assert report_df.collect() == [("notes", 1000, 50, 0, 100, 1050, None)]


def test_change_report_handles_duplicate_null_and_previously_deleted_keys(
    spark, warehouse
):
    def make_lines_df(*rows):
        timestamped_rows = [
            (key, sale, datetime(2026, 1, day)) for key, sale, day in rows
        ]
        return spark.createDataFrame(timestamped_rows, LINES.ddl)

    with warehouse.transaction() as txn:
        txn.append(
            LINES,
            make_lines_df(("early", "a", 20), ("back", "a", 1), ("gone", "b", 30)),
        )
        txn.append(
            LINES, make_lines_df(("same", None, 1), ("moved", "b", 1), (None, "b", 1))
        )
        txn.append(LINES, make_lines_df(("twice", "a", 1), ("twice", "a", 1)))
        txn.delete(LINES, spark.sql("SELECT explode(array('early', 'back')) AS id"))
    with warehouse.transaction() as txn:
        txn.delete(LINES, spark.sql("SELECT 'b' AS sale"))
        upsert_rows = (
            ("back", "a", 1),
            ("same", None, 1),
            ("moved", "c", 1),
            ("twice", "a", 2),
        )
        txn.upsert(LINES, make_lines_df(*upsert_rows))
    report_df = compare_snapshots(
        warehouse.snapshot(version=1), warehouse.snapshot(), [LINES]
    )
    assert report_df.drop("rows_before").collect() == [
        ("lines", 1, 1, 2, 5, datetime(2026, 1, 2))
    ]


def test_tie_detection_shuffles_only_tied_versions(spark, warehouse, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    staged_df = make_long_notes(spark, range(5000), "any").selectExpr(
        "greatest(id, 1) AS id",
        "text",
        "CAST(id AS string) AS data",
        *(
            f"0 AS {name}"
            for name in ("extracted_at", "modified_at", "page_id", "position")
        ),
    )
    with warehouse.transaction() as txn:
        versions_df = txn.spool(staged_df.select("*", text_hash()))
        shuffle_sizes, original_spool = [], txn.spool

        def spool_with_metrics(df):
            shuffle_sizes.extend(collect_plan_metric(df, "Exchange", "dataSize"))
            return original_spool(df)

        txn.spool = spool_with_metrics
        ranked_df = with_tie_breaks(
            txn, versions_df, "id", versions_df.select("text_hash", "data")
        )
        assert sorted(ranked_df.select("id", "data").dropna().collect()) == [
            (1, "0"),
            (1, "1"),
        ]
    assert 0 < sum(shuffle_sizes) < 5000 * TEXT_BYTES / 10
