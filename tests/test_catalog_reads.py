"""Test that queries on the published catalog join only the necessary rows. All data is synthetic."""

from __future__ import annotations

import pytest

from starloom.model import DIM_CUSTOMERS, FACT_LINES, FACT_ORDERS, Table
from starloom.operators.merge import add_missing_columns
from starloom.plans import views
from starloom.plans.maintenance import publish_catalog
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.metrics import collect_plan_metric


def make_table_df(spark, table: Table, columns: list[str], rows: list[tuple]):
    df = spark.createDataFrame(
        rows, ", ".join(f"{column} string" for column in columns)
    )
    return add_missing_columns(df.coalesce(1), table.types)


def customers(spark, name: str, *ids: str | None):
    rows = [(key, "shared", name) for key in ids]
    return make_table_df(
        spark, DIM_CUSTOMERS, ["customer_id", "customer_code", "customer_name"], rows
    )


def test_latest_upsert_skips_tombstone_join(spark, warehouse):
    with warehouse.transaction() as txn:
        txn.append(
            DIM_CUSTOMERS, customers(spark, "old", "1", "1", "2", "2", "3", None)
        )
        txn.upsert(DIM_CUSTOMERS, customers(spark, "newer", "2", "3"))
        txn.upsert(DIM_CUSTOMERS, customers(spark, "newest", "3", "4", None))
    publish_catalog(warehouse, "upserted")
    published_df = spark.newSession().table("upserted.dim_customers")
    assert (
        sum(collect_plan_metric(published_df, "BroadcastHashJoin", "numOutputRows"))
        == 4
    )
    assert_same_rows(published_df, collect_rows(warehouse.read(DIM_CUSTOMERS)))

    with warehouse.transaction() as txn:
        txn.delete(DIM_CUSTOMERS, spark.sql("SELECT '4' AS customer_id"))
    published_df = spark.newSession().table("upserted.dim_customers")
    ids = sorted((row.customer_id for row in published_df.collect()), key=str)
    assert ids == ["1", "1", "2", "3", None, None]


def test_item_view_joins_customers_at_order_grain(spark, warehouse):
    orders = [("1", "shared"), ("2", None), ("2", "unknown"), (None, "shared")]
    lines = [
        *((str(line_id), "1") for line_id in range(50)),
        ("0", "2"),
        (None, None),
        ("9", "9"),
    ]
    with warehouse.transaction() as txn:
        txn.append(DIM_CUSTOMERS, customers(spark, "any", "1", "2"))
        for table, columns, rows in (
            (FACT_ORDERS, ["sale_order_id", "customer_code"], orders),
            (FACT_LINES, FACT_LINES.identity, lines),
        ):
            txn.append(table, make_table_df(spark, table, columns, rows))
    publish_catalog(warehouse, "described")
    published_df = spark.newSession().table("described.v_item_analysis")
    join_row_counts = collect_plan_metric(
        published_df, ("BroadcastHashJoin", "SortMergeJoin"), "numOutputRows"
    )
    assert [count for count in join_row_counts if count > 2 * len(orders)] == [
        2 * 50 + 2
    ]
    assert_same_rows(published_df, collect_rows(views.item_view(warehouse.snapshot())))
