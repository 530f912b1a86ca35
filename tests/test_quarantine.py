"""Tests that loads quarantine invalid data in the rejects table. All records are synthetic."""

from __future__ import annotations

import json

import pytest

from starloom.functions.dates import DEFAULT_CALENDAR
from starloom.model import CUSTOMERS, ENTITIES, ORDERS, REJECTS
from starloom.plans.dimensions import load_dimension
from starloom.plans.facts import load_order_headers
from starloom.quality.source import audit_landing
from starloom.streaming import merges
from starloom.streaming.slices import run_available_now, read_parquet_stream
from tests.support.tables import make_page, staged, write_table

OUT_OF_CALENDAR_ORDER = json.dumps(
    {"id": 1, "async_id": 1, "sale_order_date": "2031-01-01"}
)
BATCH = staged(
    1,
    "{",
    "{}",
    OUT_OF_CALENDAR_ORDER,
    {"id": 2, "async_id": 2, "modified_date": "soon"},
)
PARSE_REJECTS = [("malformed", "{"), ("no_key", "{}"), ("unreadable_value", "soon")]
ORDER_REJECTS = sorted([*PARSE_REJECTS, ("outside_calendar", OUT_OF_CALENDAR_ORDER)])


def collect_rejects(warehouse) -> list[tuple]:
    return sorted(
        warehouse.read(REJECTS).selectExpr("reason", "coalesce(data, value)").collect()
    )


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda entity: entity.name)
def test_batch_load_quarantines_invalid_data(spark, warehouse, entity):
    batch_df = spark.createDataFrame(BATCH, entity.staged.ddl)
    with warehouse.transaction() as txn:
        if entity is ORDERS:
            load_order_headers(txn, batch_df, DEFAULT_CALENDAR)
        else:
            load_dimension(txn, entity, batch_df)
    assert collect_rejects(warehouse) == (
        ORDER_REJECTS if entity is ORDERS else PARSE_REJECTS
    )


@pytest.mark.parametrize(
    ("stream", "entity", "expected"),
    [
        (merges.upsert_orders, ORDERS, ORDER_REJECTS),
        (merges.upsert_customers, CUSTOMERS, PARSE_REJECTS),
    ],
)
def test_stream_quarantines_invalid_data(
    spark, warehouse, tmp_path, stream, entity, expected
):
    write_table(tmp_path / "inbox" / "0.parquet", entity.staged.name, BATCH)
    run_available_now(
        stream(
            read_parquet_stream(spark, str(tmp_path / "inbox"), entity.staged),
            warehouse,
        )
    )
    assert collect_rejects(warehouse) == expected


def test_audit_quarantines_failed_and_unreadable_pages(warehouse, tmp_path):
    bodies = {
        "failed_page": '{"success": false}',
        "unreadable_page": "<html>",
        None: "{}",
    }
    pages = [
        make_page(n, "products") | {"body": body}
        for n, body in enumerate(bodies.values())
    ]
    write_table(tmp_path / "pages.parquet", "api_pages", pages)
    audit_landing(str(tmp_path / "pages.parquet"), warehouse)
    assert collect_rejects(warehouse) == list(bodies.items())[:2]
