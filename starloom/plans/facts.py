"""Fact table loads: order headers and their nested order lines."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc

from starloom.functions.dates import Calendar
from starloom.model import (
    DIM_PRODUCTS,
    FACT_LINES,
    FACT_ORDERS,
    QUARANTINED_LINES,
    ORDERS,
)
from starloom.operators import constraints
from starloom.operators.merge import first_per_key
from starloom.plans import rejects
from starloom.session import run_concurrently
from starloom.sources.records import (
    identified_lines,
    filter_loadable_orders,
    newest_first,
    get_latest_records,
    parse_records,
)
from starloom.sources.versions import PRECEDENCE_COLUMNS, text_hash, with_tie_breaks
from starloom.sources.warehouse import Transaction


@dataclass(frozen=True)
class OrderBatch:
    """Staged orders, parsed once and shared by the steps of a load.

    `records` holds all of them, and `versions` the loadable ones, ready for ranking. Both omit the
    raw JSON where it is not needed; `with_tie_breaks` looks it up in `texts`.
    `order_ids` holds the IDs of the orders being reloaded and may contain duplicates.
    """

    records: DataFrame
    versions: DataFrame
    texts: DataFrame | None
    order_ids: DataFrame


def read_orders(
    changes: Transaction,
    parsed: DataFrame,
    calendar: Calendar,
    staged: DataFrame | None,
) -> OrderBatch:
    """Materialise parsed orders for reuse in a load, and append validation errors to the rejects.

    Pass the `staged` rows that they were parsed from, unless those were extracted from pages.
    """
    pruned_df = parsed.withColumns(
        {"text_hash": text_hash(), "data": rejects.rejected_order_text(calendar)}
    )
    records = changes.spool(pruned_df)
    rejects.append_rejects(changes, rejects.find_order_rejects(records, calendar))
    text_lookup = staged and staged.select(text_hash(), "data")
    loadable_orders = filter_loadable_orders(records, calendar)
    versions = with_tie_breaks(changes, loadable_orders, "sale_order_id", text_lookup)
    return OrderBatch(
        records, versions, text_lookup, loadable_orders.select("sale_order_id")
    )


def load_order_headers(
    changes: Transaction, staged: DataFrame, calendar: Calendar
) -> None:
    """Upsert only the headers of staged orders, without parsing their lines."""
    batch = read_orders(changes, parse_records(staged, ORDERS), calendar, staged)
    run_concurrently(
        changes.spark, lambda: store_headers(changes, batch), changes.flush
    )


def store_headers(changes: Transaction, batch: OrderBatch) -> None:
    """Upsert the latest version of each order."""
    changes.upsert(FACT_ORDERS, get_latest_records(batch.versions, ORDERS))


def list_lines(changes: Transaction, batch: OrderBatch) -> DataFrame:
    """Return the lines of each order's latest version, flagging unknown products as `is_orphan`."""
    lines = identified_lines(
        get_latest_records(batch.versions, ORDERS), *PRECEDENCE_COLUMNS
    )
    products = changes.read(DIM_PRODUCTS)
    return changes.spool(constraints.flag_orphans(lines, products, "product_code"))


def replace_lines(changes: Transaction, batch: OrderBatch, lines: DataFrame) -> None:
    """Replace the lines of every order in the batch with `lines`, quarantining the orphans.

    The source does not report deleted lines, so all previous lines of these orders are deleted
    from both the fact table and the quarantine. A line that moved is removed from its old order.
    Lines are deduplicated by ID, preferring the latest order record, then the lowest position.
    """
    order_ids = batch.order_ids
    orphan_lines = lines.filter("is_orphan")
    rejects.append_rejects(changes, rejects.to_unknown_product_rejects(orphan_lines))

    def write_valid_lines() -> None:
        valid_lines = lines.filter("NOT is_orphan")
        candidates, _ = run_concurrently(
            changes.spark,
            lambda: with_tie_breaks(changes, valid_lines, "order_item_id", batch.texts),
            lambda: changes.delete(
                FACT_LINES, order_ids, valid_lines.select("order_item_id")
            ),
        )
        sort_order = [*newest_first(), asc("line_position")]
        changes.append(
            FACT_LINES, first_per_key(candidates, ["order_item_id"], sort_order)
        )

    def quarantine_orphans() -> None:
        changes.delete(QUARANTINED_LINES, order_ids, lines.select("order_item_id"))
        changes.append(QUARANTINED_LINES, orphan_lines.hint("rebalance"))

    run_concurrently(
        changes.spark, write_valid_lines, quarantine_orphans, changes.flush
    )


def release_quarantined_lines(changes: Transaction) -> None:
    """Move quarantined lines to the fact table once their late-arriving product exists.

    Their orders are behind the watermark, so no daily run would re-extract them. A line also
    leaves quarantine when its order or ID is reloaded. It stays while a fact row has the same ID.
    """
    matched_lines = changes.read_matching(
        QUARANTINED_LINES, changes.read(DIM_PRODUCTS).select("product_code")
    )
    sort_order = [
        *map(desc, ("extracted_at", "modified_date")),
        *map(asc, ("sale_order_id", "line_position")),
    ]
    changes.insert_or_ignore(
        FACT_LINES, first_per_key(matched_lines, ["order_item_id"], sort_order)
    )
    released_lines = changes.scan(FACT_LINES, changes.paths_of(FACT_LINES)[-1:])
    changes.delete(QUARANTINED_LINES, released_lines.select("order_item_id"))
