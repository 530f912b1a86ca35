"""Tests that streams match batch results regardless of micro-batching, crashes and restarts."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from starloom import model
from starloom.functions.amounts import combine_amount_parts
from starloom.sources.folders import import_tables
from starloom.streaming import ingest, merges, monitors, slices
from starloom.streaming.drills import simulate_restart
from tests.brute_force import streams
from tests.support.compare import assert_same_rows
from tests.support.dirty import DirtyTableGenerator
from tests.support.tables import read_folder, staged, write_input_tables, write_table


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    return write_input_tables(
        tmp_path_factory.mktemp("source"), **DirtyTableGenerator(2).build()
    )


@pytest.fixture
def deliver(spark, source, warehouse, tmp_path):
    """Return a helper that randomly splits a table into three files and streams one per micro-batch."""
    import_tables(spark, source, warehouse.root)

    def make_input_stream(table: model.Table):
        rows = read_folder(source)[table.name]
        rows = Random(0).sample(rows, len(rows))
        for part in range(3):
            write_table(
                tmp_path / "inbox" / f"{part}.parquet", table.name, rows[part::3]
            )
        return slices.read_parquet_stream(
            spark, str(tmp_path / "inbox"), table, files_per_slice=1
        )

    return make_input_stream


@pytest.fixture
def run_with_crash(deliver, warehouse, monkeypatch):
    """Crash a stream right after it commits and compacts its second micro-batch, then restart it."""
    monkeypatch.setattr(slices, "COMPACT_EVERY", 2)

    def inject_failure(message, batch_id):
        assert batch_id != 1, "crashed on purpose"

    def run(stream, table=model.ORDERS.staged):
        input_stream = deliver(table)
        with monkeypatch.context() as patch:
            patch.setattr(slices.log, "info", inject_failure)
            with pytest.raises(StreamingQueryException, match="crashed on purpose"):
                slices.run_available_now(stream(input_stream, warehouse))
        assert list(warehouse.snapshot().applied_slices.values()) == [1]
        slices.run_available_now(stream(input_stream, warehouse))
        return warehouse.snapshot()

    return run


@pytest.mark.parametrize(
    ("stream", "table", "brute_force"),
    [
        (merges.upsert_orders, model.FACT_ORDERS, streams.stream_order_upsert),
        (
            merges.replace_order_lines,
            model.FACT_LINES,
            streams.stream_order_lines_replace,
        ),
        (
            monitors.track_employees,
            monitors.EMPLOYEE_ACTIVITY,
            streams.stream_employee_latest,
        ),
        (
            monitors.pass_versions_once,
            monitors.ORDER_VERSIONS,
            streams.stream_drop_redelivered,
        ),
        (
            monitors.count_hourly_changes,
            monitors.HOURLY_CHANGES,
            streams.stream_hourly_order_changes,
        ),
    ],
)
def test_sink_table_matches_reference_after_crash(
    run_with_crash, source, stream, table, brute_force
):
    assert_same_rows(
        run_with_crash(stream).read(table), brute_force(read_folder(source))
    )


def test_stream_compacts_output_directories(run_with_crash):
    tables = run_with_crash(monitors.count_hourly_changes)
    assert len(tables.paths_of(monitors.HOURLY_CHANGES)) == 2


def test_ties_across_micro_batches_keep_max_payload_and_store_it_once(
    spark, warehouse, tmp_path
):
    input_stream = slices.read_parquet_stream(
        spark, str(tmp_path / "inbox"), model.ORDERS.staged
    )
    for batch_id, status in enumerate("bdacd"):
        rows = staged(1, {"id": 1, "approved_status": status})
        write_table(
            tmp_path / "inbox" / f"{batch_id}.parquet", model.ORDERS.staged.name, rows
        )
        slices.run_available_now(merges.upsert_orders(input_stream, warehouse))
        assert warehouse.read(model.FACT_ORDERS).first().status == "bdddd"[batch_id]
    assert "data" not in merges.ORDER_LEDGER.columns
    assert spark.read.parquet(f"{warehouse.root}/order_ledger_texts/*").count() == 2


def test_province_totals_retract_superseded_values(run_with_crash, source):
    totals = run_with_crash(merges.total_province_sales).read(merges.PROVINCE_SALES)
    amount = combine_amount_parts().alias("total_amount")
    assert_same_rows(
        totals.select("province", "status", "order_count", amount),
        streams.stream_province_sales(read_folder(source)),
    )


def test_page_ingestion_uses_initial_watermarks(run_with_crash, source):
    summary = ingest.ingest_summary(
        run_with_crash(ingest.stage_arriving_pages, model.PAGES)
    )
    assert_same_rows(summary, streams.stream_pages_to_staging(read_folder(source)))


def test_customer_records_are_processed_exactly_once_across_restart(
    deliver, source, warehouse
):
    customers = simulate_restart(deliver(model.CUSTOMERS.staged), warehouse)
    assert_same_rows(
        customers, streams.customers_with_records_seen(read_folder(source))
    )
