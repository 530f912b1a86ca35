"""End-to-end tests for successive pipeline runs on one warehouse. All records are synthetic."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from starloom import model
from starloom.model import (
    FACT_LINES,
    FACT_ORDERS,
    LINE_ITEMS_FIELD,
    REJECTS,
    WATERMARKS,
)
from starloom.plans import drills, facts, maintenance, runs, views
from starloom.plans.calendar import extend_date_dimension
from starloom.plans.extract import count_staged_records
from starloom.reports import monthly_summary
from starloom.sources.folders import shallow_clone
from starloom.sources.warehouse import Warehouse
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import make_page, staged, write_table


def order(order_id, modified_date, lines=(), day="2026-06-01", **extra_fields):
    line_items = [{"id": line_id, "product_code": code} for line_id, code in lines]
    header = {"id": order_id, "sale_order_date": day, "modified_date": modified_date}
    return {**header, LINE_ITEMS_FIELD: line_items, **extra_fields}


def write_landing(directory, *pages) -> str:
    write_table(directory / "pages.parquet", "api_pages", list(pages))
    return str(directory / "pages.parquet")


def load_batch(warehouse: Warehouse, *orders, products=(), **options) -> None:
    """Load one staged batch into the warehouse."""
    batches = {model.ORDERS: orders} | ({model.PRODUCTS: products} if products else {})
    staged_dfs = {
        entity: warehouse.spark.createDataFrame(staged(1, *records), entity.staged.ddl)
        for entity, records in batches.items()
    }
    runs.run_load(staged_dfs, warehouse, **options)


FIRST_PULL = [
    make_page(
        1, "products", {"id": 1, "product_code": "A"}, {"product_code": "keyless"}, None
    ),
    make_page(
        2, "products", {"id": 2, "product_code": "B"}, {"id": 3, "product_code": "B"}
    ),
    make_page(
        3,
        "sale_orders",
        order(
            1, "2026-06-10T07:00:00+07:00", [(11, "A"), (12, "A")], total_summary="n/a"
        ),
        order(2, "2026-06-09", [(21, "A"), (22, "B")], day="2026-05-01"),
        order(3, "2026-06-08", day="2031-01-01"),
    ),
    make_page(4, "customers") | {"body": '{"success": false}'},
    make_page(5, "customers") | {"body": "<html>"},
    make_page(6, "invoices"),
]


@pytest.fixture(scope="module")
def first_run(spark, tmp_path_factory):
    directory = tmp_path_factory.mktemp("first")
    return runs.run_daily(
        spark, write_landing(directory, *FIRST_PULL), str(directory / "warehouse")
    )


@pytest.fixture
def loaded(first_run) -> Warehouse:
    """Return a shallow clone of the warehouse after the first run."""
    return shallow_clone(
        first_run, *model.STAR_SCHEMA, *model.STAGED_BATCHES, WATERMARKS, REJECTS
    )


def test_first_run_creates_all_tables(spark, first_run):
    for table in (*model.STAR_SCHEMA, WATERMARKS):
        assert spark.read.parquet(*first_run.paths_of(table)).dtypes == list(
            table.types.items()
        )
    assert first_run.read(model.DIM_DATE).count() == 4018
    assert first_run.read(WATERMARKS).collect() == [
        ("sale_orders", datetime(2026, 6, 10))
    ]


def test_rejects_are_recorded_with_source_page_and_position(first_run):
    rejects = first_run.read(REJECTS).select("reason", "page_id", "position", "value")
    assert Counter(rejects.collect()) == Counter(
        [
            ("no_key", 1, 1, None),
            ("malformed", 1, 2, None),
            ("contested_code", 2, 0, "B"),
            ("contested_code", 2, 1, "B"),
            ("unreadable_value", 3, 0, "n/a"),
            ("unknown_product", 3, 1, "B"),
            ("outside_calendar", 3, 2, "2031-01-01"),
            ("failed_page", 4, None, None),
            ("unreadable_page", 5, None, None),
            ("unknown_entity", 6, None, None),
        ]
    )


def test_incremental_run_loads_only_orders_after_watermark_and_replaces_lines(
    spark, loaded, tmp_path
):
    at_watermark = order(2, "2026-06-09T19:00:00-05:00")
    after_watermark = order(1, "2026-06-10T00:00:00.000001", [(12, "A"), (13, None)])
    landing_path = write_landing(
        tmp_path, make_page(1, "sale_orders", at_watermark, after_watermark)
    )

    tables = runs.run_daily(spark, landing_path, loaded.root, strict=True)

    lines = spark.table(views.ITEM_VIEW.name).select("order_item_id", "sale_order_id")
    assert sorted(lines.collect()) == [("12", "1"), ("13", "1"), ("21", "2")]
    assert count_staged_records(tables).filter("staged > 0").collect() == [
        ("sale_orders", 1)
    ]
    batches = [
        spark.read.parquet(*tables.paths_of(batch)) for batch in model.STAGED_BATCHES
    ]
    assert len({batch.schema.simpleString() for batch in batches}) == 1


def test_strict_run_commits_nothing_on_invalid_value(spark, loaded, tmp_path):
    landing_path = write_landing(
        tmp_path,
        make_page(1, "sale_orders", order(1, "2026-07-01", total_summary="1,5")),
    )
    before = loaded.snapshot()
    with pytest.raises(runs.StrictLoadError, match="unreadable_value"):
        runs.run_daily(spark, landing_path, loaded.root, strict=True)
    assert loaded.snapshot().paths == before.paths


def test_backfill_loads_rejected_orders_without_rewinding_watermark(
    spark, loaded, tmp_path
):
    with loaded.transaction() as txn:
        extend_date_dimension(txn, spark.sql("SELECT DATE '2031-05-05' AS day"), "day")
    orders = order(3, "2026-06-08", [(31, "A")], "2031-01-01"), order(
        4, "2026-06-07T23:59:59.9"
    )
    landing_path = write_landing(tmp_path, make_page(1, "sale_orders", *orders))

    tables = runs.run_backfill(spark, landing_path, loaded.root, "2026-06-08")

    years = dict(
        spark.table(views.SALES_VIEW.name).select("sale_order_id", "year").collect()
    )
    assert years == {"1": 2026, "2": 2026, "3": 2031}
    assert tables.read(FACT_LINES).count() == 4
    assert tables.read(WATERMARKS).first().last_modified == datetime(2026, 6, 10)


@pytest.mark.parametrize(
    "text", ["20260601", "2026-6-1", "2026-02-30", "2026-W23-1", "", "9999-01-01"]
)
def test_invalid_start_date_raises(text):
    with pytest.raises(ValueError):
        runs.parse_start_date(text)


def test_yesterday_is_a_valid_start_date():
    yesterday = date.today() - timedelta(days=1)
    assert runs.parse_start_date(str(yesterday)) == yesterday


def test_each_run_logs_rejects_with_its_extraction_timestamp(
    spark, first_run, loaded, tmp_path
):
    second_run = runs.run_daily(
        spark, write_landing(tmp_path, *FIRST_PULL), loaded.root
    )
    assert all(
        second_run.read(t).count() == first_run.read(t).count()
        for t in model.STAR_SCHEMA
    )
    rejected_page_counts = (
        second_run.read(REJECTS)
        .filter("position IS NULL")
        .groupBy("extracted_at")
        .count()
    )
    assert [row["count"] for row in rejected_page_counts.collect()] == [3, 3]


def test_export_overwrites_previous_output(spark, loaded, tmp_path):
    views.export_views(loaded.snapshot(), str(tmp_path))
    load_batch(loaded, order(2, "2026-06-11", [(21, "A")], day="2026-07-01"))
    views.export_views(loaded.snapshot(), str(tmp_path))

    exported = spark.read.parquet(str(tmp_path / "v_sales_analysis"))
    assert sorted(exported.select("sale_order_id", "month").collect()) == [
        ("1", 6),
        ("2", 7),
    ]
    assert spark.read.parquet(str(tmp_path / "v_item_analysis")).count() == 3
    assert not list(tmp_path.glob("v_*/year=2026/month=5"))


def test_catalog_views_reflect_latest_committed_load(spark, loaded):
    def get_published_line_ids() -> list[str]:
        lines = spark.newSession().table("sales.v_item_analysis")
        return sorted(row.order_item_id for row in lines.collect())

    maintenance.publish_catalog(loaded, "sales")
    with pytest.raises(drills.RehearsedFailure):
        load_batch(loaded, order(1, "2026-06-11"), progress=drills.fail_after_orders)
    assert get_published_line_ids() == ["11", "12", "21"]
    load_batch(loaded, order(1, "2026-06-11", [(13, "A")]))
    assert get_published_line_ids() == ["13", "21"]
    for view, build_view in views.VIEWS.items():
        published = spark.newSession().table(f"sales.{view.name}")
        assert published.dtypes == list(view.types.items())
        assert_same_rows(published, collect_rows(build_view(loaded.snapshot())))
    maintenance.compact(loaded, model.STAR_SCHEMA)
    assert get_published_line_ids() == ["13", "21"]
    maintenance.publish_catalog(loaded, "sales")
    assert get_published_line_ids() == ["13", "21"]


def test_quarantined_lines_are_released_once_and_only_if_current(spark, loaded):
    def release_lines() -> list[tuple]:
        with loaded.transaction() as txn:
            facts.release_quarantined_lines(txn)
        return sorted(txn.read_added(FACT_LINES).select(FACT_LINES.identity).collect())

    modified_dates = {
        "same time": "2026-06-11",
        "undated": None,
        "left": "2026-06-11",
        "untouched": None,
    }
    load_batch(
        loaded,
        *(
            order(key, modified, [(f"of {key}", "C")])
            for key, modified in modified_dates.items()
        ),
    )
    load_batch(loaded, order("same time", "2026-06-11"), order("undated", None))
    load_batch(loaded, order("new home", "2026-06-01", [("of left", "C")]))
    assert release_lines() == []

    load_batch(loaded, products=[{"id": 9, "product_code": "C"}])
    assert release_lines() == [("of left", "new home"), ("of untouched", "untouched")]
    assert release_lines() == []
    load_batch(loaded, order("taker", "2026-06-12", [("of untouched", "C")]))
    load_batch(loaded, order("taker", "2026-06-13"))
    assert release_lines() == []


def test_summary_refresh_rewrites_only_affected_months(loaded):
    summary = monthly_summary.MONTHLY_SALES
    with loaded.transaction() as txn:
        monthly_summary.write_summary(txn)
    may_path, june_path = txn.paths_of(summary)
    updated_order = loaded.read(FACT_ORDERS).filter("sale_order_id = '2'")
    updated_order = updated_order.selectExpr(
        "* EXCEPT (order_date)", "DATE '2026-07-01' AS order_date"
    )
    with loaded.transaction() as txn:
        assert sorted(monthly_summary.refresh_summary(txn, updated_order)) == [
            "2026-05",
            "2026-07",
        ]

    assert june_path in txn.paths_of(summary) and may_path not in txn.paths_of(summary)
    assert sorted(loaded.read(summary).select("month", "order_count").collect()) == [
        (6, 1),
        (7, 1),
    ]
