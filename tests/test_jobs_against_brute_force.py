"""Compare each job that has an exact result and no SQL file with its pure-Python reference."""

from __future__ import annotations

import json

import pytest

from starloom.history import bookings, deliveries, feeds, timelines
from starloom.plans import jobs
from starloom.quality import deletions, duplicates, profiles, source, staged
from starloom.reports import customers, monthly_summary, products
from starloom.sources.warehouse import Warehouse
from starloom.streaming import jobs as stream_jobs
from tests.brute_force import history, loads, quality, reports, streams
from tests.brute_force.records import index_by
from tests.support.columns import run_job
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.dirty import DirtyTableGenerator
from tests.support.tables import read_folder, write_table

JOBS = {
    loads: [
        jobs.daily_incremental_run,
        jobs.backfill_from_date,
        jobs.first_full_load,
        jobs.transform_staged_batches,
        jobs.resume_failed_run,
        jobs.rerun_same_pages,
        jobs.publish_sales_view,
        jobs.publish_item_view,
        jobs.preview_sales_view,
        jobs.publish_warehouse_catalog,
        jobs.load_dim_customers,
        jobs.load_dim_contacts,
        jobs.load_dim_products,
        jobs.load_dim_stocks,
        jobs.load_dim_employees,
        jobs.load_fact_sale_orders,
        jobs.load_fact_sale_order_items,
        jobs.release_held_lines,
        jobs.advance_watermarks,
        jobs.insert_new_customers_only,
        jobs.update_order_status_only,
        jobs.upsert_orders_if_newer,
        jobs.extend_calendar,
    ],
    quality: [
        source.early_stop_extract,
        source.source_gap_audit,
        source.late_record_report,
        profiles.staged_batch_log,
        profiles.customers_as_json_text,
        profiles.normalise_modified_dates,
        profiles.field_drift_profile,
        staged.malformed_records,
        staged.cast_rejects,
        staged.primary_key_violations,
        staged.product_code_conflicts,
        staged.foreign_key_violations,
        staged.strict_load_gate,
        staged.late_arriving_products,
        deletions.flag_source_deletions,
        duplicates.duplicate_account_clusters,
        duplicates.similar_customer_names,
    ],
    history: [
        deliveries.distinct_contact_versions,
        deliveries.flatten_order_lines,
        bookings.sales_as_booked,
        feeds.order_change_feed,
        feeds.line_change_feed,
        timelines.status_backlog_by_batch,
        timelines.customer_history,
        timelines.order_status_transitions,
    ],
    reports: [
        monthly_summary.refresh_monthly_sales,
        products.price_against_catalog,
        customers.account_contact_coverage,
    ],
    streams: [
        stream_jobs.stream_pages_to_staging,
        stream_jobs.stream_order_upsert,
        stream_jobs.stream_order_lines_replace,
        stream_jobs.stream_employee_latest,
        stream_jobs.stream_drop_redelivered,
        stream_jobs.stream_hourly_order_changes,
        stream_jobs.stream_province_sales,
    ],
}


@pytest.mark.parametrize(
    ("job", "brute_force"),
    [
        pytest.param(job, getattr(module, job.__name__), id=job.__name__)
        for module, module_jobs in JOBS.items()
        for job in module_jobs
    ],
)
def test_job_matches_brute_force(spark, folder, tables, job, brute_force):
    assert_same_rows(run_job(job, spark, folder), brute_force(tables))


def test_staged_payload_is_json_equivalent_to_source_record(spark, folder, tables):
    def parse_payloads(rows):
        return [row | {"data": json.loads(row["data"])} for row in rows]

    staged_rows = collect_rows(run_job(jobs.extract_to_staging, spark, folder))
    assert_same_rows(
        parse_payloads(staged_rows), parse_payloads(loads.extract_to_staging(tables))
    )


def test_compaction_removes_superseded_rows_and_preserves_live_rows(
    spark, folder, tables
):
    report_df = run_job(jobs.compact_warehouse, spark, folder)
    rows_by_phase = index_by(collect_rows(report_df.orderBy("table_name")), "phase")
    for loaded, compacted in zip(
        rows_by_phase["loaded"], rows_by_phase["compacted"], strict=True
    ):
        assert (
            loaded.pop("file_rows")
            >= compacted.pop("file_rows")
            == compacted["row_count"]
        )
        assert loaded.pop("file_count") > compacted.pop("file_count") == 1
    expected = loads.loaded_month_by_month(tables)
    for phase in ("loaded", "compacted"):
        assert_same_rows(
            rows_by_phase[phase], [row | {"phase": phase} for row in expected]
        )


@pytest.mark.parametrize(
    "job", [jobs.load_fact_sale_orders, jobs.load_fact_sale_order_items]
)
def test_fact_loads_handle_multi_file_tables(spark, tmp_path, job):
    tables = DirtyTableGenerator(3).build()
    for name, rows in tables.items():
        num_files = 40 if name in ("wh_sale_orders", "wh_order_items") else 1
        for part in range(num_files):
            write_table(
                tmp_path / f"{name}.parquet" / f"{part}.parquet",
                name,
                rows[part::num_files],
            )
    expected = getattr(loads, job.__name__)(read_folder(str(tmp_path)))
    assert_same_rows(job(spark, str(tmp_path)), expected)


def test_page_audit(spark, folder, tables, tmp_path):
    audit_df = source.audit_landing(
        f"{folder}/api_pages.parquet", Warehouse(spark, str(tmp_path))
    )
    assert_same_rows(audit_df, quality.page_audit(tables))
