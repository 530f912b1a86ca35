"""Expected output of each streaming job after it has processed all of its input."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta

from starloom.model import CUSTOMERS, ORDERS
from tests.brute_force import loads
from tests.brute_force.records import (
    index_by,
    group_by,
    is_good,
    keyed_records,
    to_dicts,
    staged_records,
    total,
    latest_by_key,
)

stream_order_upsert = loads.load_fact_sale_orders


def stream_pages_to_staging(tables):
    new_records = loads.get_new_records(tables)
    watermarks = loads.compute_watermarks(tables, new_records)
    for entity_name, pages in index_by(tables["api_pages"], "entity").items():
        valid_page_count = sum(map(is_good, pages))
        yield {
            "entity": entity_name,
            "good_pages": valid_page_count,
            "rejected_pages": len(pages) - valid_page_count,
            "staged_records": sum(
                record.entity.name == entity_name for record in new_records
            ),
            "last_modified": watermarks.get(entity_name),
        }


def stream_order_lines_replace(tables):
    orders = latest_by_key(keyed_records(tables, ORDERS))
    yield from (
        line for line in tables["wh_order_items"] if line["sale_order_id"] not in orders
    )
    for order in orders.values():
        yield from order.distinct_lines.values()


def customers_with_records_seen(tables):
    record_counts = Counter(record.key for record in keyed_records(tables, CUSTOMERS))
    for customer in loads.load_dim_customers(tables):
        yield customer | {"records_seen": record_counts[customer["customer_id"]]}


def stream_employee_latest(tables):
    for code, orders in index_by(
        staged_records(tables, ORDERS), "employee_code"
    ).items():
        yield loads.build_employee_row(code, orders) | {"record_count": len(orders)}


def stream_drop_redelivered(tables):
    orders = keyed_records(tables, ORDERS)
    versions = {(r.key, r.instant, r["status"], r["total_amount"]) for r in orders}
    return to_dicts("sale_order_id modified_at status total_amount", versions)


def stream_hourly_order_changes(tables):
    def get_hour_and_status(record):
        return (
            record.instant.replace(minute=0, second=0, microsecond=0),
            record["status"],
        )

    timestamped = [record for record in keyed_records(tables, ORDERS) if record.instant]
    for (hour, status), records in group_by(timestamped, get_hour_and_status).items():
        delays = [record.extracted_at - record.instant for record in records]
        yield {
            "window_start": hour,
            "status": status,
            "record_count": len(records),
            "late_records": sum(delay > timedelta(hours=48) for delay in delays),
            "max_delay_seconds": max(delays) // timedelta(seconds=1),
        }


def first_customer_by_code(tables) -> dict[str, dict]:
    """Return the customer with the smallest ID for each customer code."""
    customers_by_code = index_by(tables["wh_customers"], "customer_code")
    return {
        code: min(rows, key=lambda row: row["customer_id"])
        for code, rows in customers_by_code.items()
    }


def stream_province_sales(tables):
    customers = first_customer_by_code(tables)
    groups = group_by(
        latest_by_key(keyed_records(tables, ORDERS)).values(),
        lambda order: (
            customers.get(order["customer_code"], {}).get("province"),
            order["status"],
        ),
    )
    rows = (
        (*key, len(orders), total(orders, "total_amount"))
        for key, orders in groups.items()
    )
    return to_dicts("province status order_count total_amount", rows)
