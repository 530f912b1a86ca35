"""Streaming upserts that keep the latest version of each record, regardless of arrival order.

Each stream maintains a *ledger*, a state table of the last applied version per key. A record is
applied only if it supersedes that version. Keys never expire, so there is no limit on lateness.
The ledger holds little beyond the precedence columns. Raw payloads are appended once to a separate
table and read only to break ties.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, lit
from pyspark.sql.streaming import DataStreamWriter

from starloom.functions.amounts import (
    ORDER_TOTALS_SCHEMA,
    sum_order_totals,
    signed_order_totals,
)
from starloom.model import (
    BIGINT,
    CUSTOMERS,
    DIM_CUSTOMERS,
    DOUBLE,
    FACT_LINES,
    FACT_ORDERS,
    QUARANTINED_LINES,
    LINE_COLUMNS,
    ORDERS,
    STRING,
    Table,
)
from starloom.operators.merge import delete_matching, first_per_key, union_by_name
from starloom.operators.partitioning import repartition_small_scan
from starloom.plans import rejects
from starloom.plans.calendar import read_calendar
from starloom.reports.star import with_customer
from starloom.session import run_concurrently
from starloom.sources.records import (
    distinct_lines,
    filter_keyed_records,
    newest_first,
    get_latest_records,
    parse_records,
    get_latest_orders,
)
from starloom.sources.versions import PRECEDENCE_COLUMNS, text_hash, with_tie_breaks
from starloom.sources.warehouse import Transaction, Warehouse
from starloom.streaming.slices import MicroBatchCallback, foreach_micro_batch, log_slice


def _ledger_table(name: str, **types: str) -> Table:
    """Define a ledger table with the given columns, using the first as its key."""
    return Table(
        f"{name}_ledger", {**types, **PRECEDENCE_COLUMNS}, key=next(iter(types))
    )


def _ledger_text_table(ledger: Table) -> Table:
    return Table(
        f"{ledger.name}_texts",
        {"text_hash": PRECEDENCE_COLUMNS["text_hash"], "data": STRING},
    )


ORDER_LEDGER = _ledger_table("order", sale_order_id=STRING)
CUSTOMER_LEDGER = _ledger_table("customer", customer_id=STRING)
LINE_LEDGER = _ledger_table("line", sale_order_id=STRING)
SALES_LEDGER = _ledger_table(
    "sales", sale_order_id=STRING, province=STRING, status=STRING, total_amount=DOUBLE
)

# Record counts per micro-batch and customer.
CUSTOMER_DELIVERIES = Table(
    "customer_deliveries", {"customer_id": STRING, "count": BIGINT}
)
PROVINCE_SALES = Table(
    "province_sales", {"province": STRING, "status": STRING, **ORDER_TOTALS_SCHEMA}
)

# Tables that accumulate one directory per micro-batch until they are compacted.
_LEDGERS = (ORDER_LEDGER, CUSTOMER_LEDGER, LINE_LEDGER, SALES_LEDGER)
GROWING_TABLES = (*_LEDGERS, *map(_ledger_text_table, _LEDGERS), CUSTOMER_DELIVERIES)


def upsert_orders(staged: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert order headers into the fact table, rejecting those dated outside the calendar."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        calendar = read_calendar(txn)
        records = txn.spool(parse_records(repartition_small_scan(batch_df), ORDERS))
        rejects.append_rejects(txn, rejects.find_order_rejects(records, calendar))
        updates, _ = _upsert_ledger(
            txn, ORDER_LEDGER, get_latest_orders(records, calendar)
        )
        run_concurrently(txn.spark, lambda: txn.upsert(FACT_ORDERS, updates), txn.flush)

    return foreach_micro_batch(staged, warehouse, "order_upsert", process_batch)


def replace_order_lines(staged: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Replace all lines of an order whenever a newer version of it arrives.

    Products may arrive on a separate stream, so the lines are not validated against them.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        records = parse_records(
            repartition_small_scan(batch_df), ORDERS, ["order_date"], LINE_COLUMNS
        )
        orders = get_latest_orders(records, read_calendar(txn))
        updates, _ = _upsert_ledger(txn, LINE_LEDGER, orders)
        for table in (FACT_LINES, QUARANTINED_LINES):
            txn.delete(table, updates.select("sale_order_id"))
        txn.append(FACT_LINES, distinct_lines(updates))

    return foreach_micro_batch(staged, warehouse, "order_lines", process_batch)


def upsert_customers(
    staged: DataFrame, warehouse: Warehouse, progress: MicroBatchCallback = log_slice
) -> DataStreamWriter:
    """Upsert the customer dimension, and count the records received per customer."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        records = txn.spool(parse_records(repartition_small_scan(batch_df), CUSTOMERS))
        rejects.append_rejects(txn, rejects.find_parse_rejects(records, CUSTOMERS))
        customers = filter_keyed_records(records, CUSTOMERS)
        updates, _ = _upsert_ledger(
            txn, CUSTOMER_LEDGER, get_latest_records(customers, CUSTOMERS)
        )
        run_concurrently(
            txn.spark,
            lambda: txn.upsert(DIM_CUSTOMERS, updates),
            lambda: txn.append(
                CUSTOMER_DELIVERIES, customers.groupBy("customer_id").count()
            ),
            txn.flush,
        )

    return foreach_micro_batch(
        staged, warehouse, "customer_upsert", process_batch, progress
    )


def total_province_sales(staged: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain sales totals by province and status, using the latest version of each order.

    The ledger records each version's contribution, so that it can be retracted exactly when the
    order changes, even if the customer's province has changed since.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        columns = ["order_date", "customer_code", "status", "total_amount"]
        records = parse_records(repartition_small_scan(batch_df), ORDERS, columns)
        orders = get_latest_orders(records, read_calendar(txn))
        enriched_orders = with_customer(orders, txn, "province")
        updates, superseded = _upsert_ledger(txn, SALES_LEDGER, enriched_orders)
        deltas = [
            versions.select(
                "province", "status", *signed_order_totals("total_amount", sign)
            )
            for versions, sign in ((updates, "1"), (superseded, "-1"))
        ]
        totals = (
            union_by_name([txn.read(PROVINCE_SALES), *deltas])
            .groupBy("province", "status")
            .agg(*sum_order_totals())
        )
        txn.overwrite(PROVINCE_SALES, totals.filter("order_count > 0"))

    return foreach_micro_batch(staged, warehouse, "province_sales", process_batch)


def _upsert_ledger(
    txn: Transaction, ledger: Table, latest_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Upsert a micro-batch's latest version of each key if it supersedes the ledger entry.

    Returns the upserted versions and the ledger entries that they replace.
    """
    key = ledger.key
    payload_table = _ledger_text_table(ledger)
    updates = txn.spool(latest_df.select("*", text_hash()))
    existing_df = txn.read_matching(ledger, updates.select(key))
    if txn.has(ledger):
        existing_df = txn.spool(existing_df)
        candidates = union_by_name(
            versions.select(
                key, *PRECEDENCE_COLUMNS, lit(versions is updates).alias("is_new")
            )
            for versions in (updates, existing_df)
        )
        payloads = txn.read(payload_table).unionByName(
            updates.select(payload_table.columns)
        )
        candidates = with_tie_breaks(txn, candidates, key, payloads)
        top_ranked = first_per_key(candidates, [key], [*newest_first(), asc("is_new")])
        updates = delete_matching(
            updates, txn.spool(top_ranked.filter("NOT is_new").select(key))
        )
    run_concurrently(
        txn.spark,
        lambda: txn.upsert(ledger, updates),
        lambda: txn.append(payload_table, updates),
    )
    return updates, existing_df.join(updates, key, "left_semi")
