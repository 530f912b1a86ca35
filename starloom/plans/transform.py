"""Transform staged batches and load them into the star schema."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from starloom.model import LINE_COLUMNS, ORDERS
from starloom.plans import dimensions, facts
from starloom.plans.calendar import create_calendar, read_calendar
from starloom.session import run_concurrently
from starloom.sources.records import StagedFrames, union_entities, parse_records
from starloom.sources.warehouse import Transaction

log = logging.getLogger(__name__)

# Called with the name of each step once it is written: "dimensions", "orders", then "lines".
ProgressCallback = Callable[[str], None]


def log_progress(step: str) -> None:
    log.info("Wrote the %s", step)


def load_staged(
    txn: Transaction,
    staged: StagedFrames,
    progress: ProgressCallback = log_progress,
    from_pages: bool = False,
) -> DataFrame:
    """Load the staged orders and any staged dimensions, in dependency order.

    Each batch is parsed once. Schema constraints are enforced during the load: one row per primary
    key, unique product codes, order dates in the calendar and known products on lines. Employees
    and lines are derived from the order records, so they are always consistent with the orders.
    With `from_pages`, all records come from pages and cannot tie, so tie-breaking is skipped.

    Returns the `entity` and `modified_at` of all staged rows, including quarantined ones, for
    advancing the watermarks.
    """
    calendar = read_calendar(txn)
    parsed_orders = parse_records(staged[ORDERS], ORDERS, line_columns=LINE_COLUMNS)
    raw_orders = None if from_pages else staged[ORDERS]
    dim_entities = [entity for entity in staged if entity is not ORDERS]
    orders, _, *dim_records = run_concurrently(
        txn.spark,
        partial(facts.read_orders, txn, parsed_orders, calendar, raw_orders),
        partial(create_calendar, txn, calendar),
        *(
            partial(dimensions.load_dimension, txn, entity, staged[entity])
            for entity in dim_entities
        ),
    )
    progress("dimensions")
    lines, *_ = run_concurrently(
        txn.spark,
        partial(facts.list_lines, txn, orders),
        partial(dimensions.load_employees, txn, orders.records),
        partial(facts.store_headers, txn, orders),
    )
    progress("orders")
    facts.replace_lines(txn, orders, lines)
    progress("lines")

    records = {
        ORDERS: orders.records,
        **dict(zip(dim_entities, dim_records, strict=True)),
    }
    return union_entities(records, lambda df, _: df.select("modified_at"))
