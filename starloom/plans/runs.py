"""Pipeline entry points. Each run commits its tables and watermarks in one atomic transaction.

A failed run leaves the watermarks unchanged, so the next run reprocesses the same records. Runs are
idempotent with respect to the star schema: a rerun creates no duplicate rows. The rejects table is
a log to which each run appends under its own `extracted_at`.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession

from starloom.functions.dates import utc_now
from starloom.model import REJECTS, WATERMARKS
from starloom.plans import extract
from starloom.plans.transform import ProgressCallback, load_staged, log_progress
from starloom.plans.views import publish_all
from starloom.plans.watermarks import store_watermarks
from starloom.session import run_concurrently
from starloom.sources.folders import read_all_staged
from starloom.sources.landing import read_landing
from starloom.sources.records import StagedFrames
from starloom.sources.warehouse import Snapshot, Transaction, Warehouse

log = logging.getLogger(__name__)

DEFAULT_BACKFILL_START = "2026-06-01"


class StrictLoadError(RuntimeError):
    """Raised when a strict run encounters invalid input. Nothing is committed."""


def run_daily(
    spark: SparkSession, landing: str, warehouse: str, strict: bool = False
) -> Snapshot:
    """Merge the landed records that are newer than the watermarks into the warehouse.

    If the `warehouse` folder is empty, this performs the initial full load. A `strict` run fails on
    invalid input instead of logging rejects. Returns the committed tables, which are also
    registered in the session along with the reporting views.
    """

    def get_cutoff(tables: Snapshot) -> Column:
        return extract.watermark_cutoff(tables.read(WATERMARKS))

    return _run_pipeline(
        read_landing(spark, landing), Warehouse(spark, warehouse), get_cutoff, strict
    )


def run_backfill(
    spark: SparkSession,
    landing: str,
    warehouse: str,
    start_date: str = DEFAULT_BACKFILL_START,
    strict: bool = False,
) -> Snapshot:
    """Like `run_daily`, but load every record modified on or after `start_date` (UTC).

    Watermarks are ignored when selecting records, and never move backwards.
    """
    cutoff = extract.backfill_cutoff(parse_start_date(start_date))
    return _run_pipeline(
        read_landing(spark, landing),
        Warehouse(spark, warehouse),
        lambda _: cutoff,
        strict,
    )


def run_extract(pages: DataFrame, warehouse: Warehouse) -> dict[str, int]:
    """Stage new records without advancing the watermarks, and return the count per entity."""
    with warehouse.transaction() as txn:
        cutoff = extract.watermark_cutoff(txn.read(WATERMARKS))
        extract.stage_pages(txn, pages, cutoff, utc_now())
    return _report_staged_counts(txn)


def run_load(
    staged: StagedFrames,
    warehouse: Warehouse,
    progress: ProgressCallback = log_progress,
) -> Snapshot:
    """Load batches that are already staged, and advance the watermarks."""
    with warehouse.transaction() as txn:
        store_watermarks(txn, load_staged(txn, staged, progress))
    return warehouse.snapshot(txn.version)


def parse_start_date(text: str) -> date:
    """Parse a backfill start date, which must be in YYYY-MM-DD format and not in the future."""
    if not re.fullmatch(r"\d{4}-\d\d-\d\d", text):
        raise ValueError(f"Expected a start date like 2026-06-01, got {text!r}")
    start = date.fromisoformat(text)
    if start > utc_now().date():
        raise ValueError(
            f"There is nothing to backfill yet from {text}, which is still to come"
        )
    return start


def _run_pipeline(
    pages: DataFrame,
    warehouse: Warehouse,
    get_cutoff: Callable[[Snapshot], Column],
    strict: bool,
) -> Snapshot:
    with warehouse.transaction() as txn:
        extract.stage_pages(txn, pages, get_cutoff(txn), utc_now())
        modified_times, _ = run_concurrently(
            warehouse.spark,
            lambda: load_staged(txn, read_all_staged(txn), from_pages=True),
            lambda: _report_staged_counts(txn),
        )
        if strict:
            _raise_on_rejects(txn)
        store_watermarks(txn, modified_times)
    committed = warehouse.snapshot(txn.version)
    publish_all(committed)
    return committed


def _raise_on_rejects(txn: Transaction) -> None:
    """Raise if this run has rejects, ignoring keyless records, which no table could store."""
    txn.flush()
    rejects = txn.read_added(REJECTS).filter("reason != 'no_key'")
    if counts := dict(rejects.groupBy("reason").count().collect()):
        raise StrictLoadError(f"The input has faults: {counts}")


def _report_staged_counts(tables: Snapshot) -> dict[str, int]:
    counts = dict(extract.count_staged_records(tables).collect())
    log.info("Staged records per entity: %s", counts)
    return counts
