"""Reference implementations of the audit trails, change feeds and timelines."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import cache
from itertools import groupby, pairwise
from statistics import mean

from starloom.model import (
    CONTACTS,
    CUSTOMERS,
    DIM_CUSTOMERS,
    FACT_ORDERS,
    LINE_COLUMNS,
    ORDERS,
)
from tests.brute_force.loads import load_fact_sale_orders, stored
from tests.brute_force.records import (
    index_by,
    group_by,
    keyed_records,
    parse_staged_rows,
    total,
    latest_by_key,
)


def distinct_contact_versions(tables):
    for duplicates in group_by(
        keyed_records(tables, CONTACTS), lambda r: tuple(r.row.values())
    ).values():
        timestamps = [record.extracted_at for record in duplicates]
        time_range = {
            "first_extracted_at": min(timestamps),
            "last_extracted_at": max(timestamps),
        }
        yield duplicates[0].row | time_range | {"deliveries": len(duplicates)}


def flatten_order_lines(tables):
    for order in keyed_records(tables, ORDERS):
        for position, line in order.lines.items():
            yield line | {"position": position, "extracted_at": order.extracted_at}


def order_change_feed(tables):
    orders = stored(tables, FACT_ORDERS)
    for key, new in latest_by_key(keyed_records(tables, ORDERS)).items():
        old = orders.get(key, {})
        changed_columns = sorted(column for column in old if old[column] != new[column])
        yield {
            "sale_order_id": key,
            "change": "update" if changed_columns else "unchanged" if old else "insert",
            "changed_columns": ",".join(changed_columns),
            "old_status": old.get("status"),
            "new_status": new["status"],
            "amount_delta": (new["total_amount"] or 0) - (old.get("total_amount") or 0),
        }


def line_change_feed(tables):
    stored_lines = index_by(tables["wh_order_items"], "sale_order_id")
    for key, order in latest_by_key(keyed_records(tables, ORDERS)).items():
        before = {line["order_item_id"]: line for line in stored_lines[key]}
        after = order.distinct_lines
        for line_id in before | after:
            old, new = before.get(line_id, {}), after.get(line_id, {})
            if any(old.get(column) != new.get(column) for column in LINE_COLUMNS):
                yield {
                    "sale_order_id": key,
                    "order_item_id": line_id,
                    "change": (
                        "changed" if old and new else "added" if new else "removed"
                    ),
                    "old_product_code": old.get("product_code"),
                    "new_product_code": new.get("product_code"),
                    "old_total": old.get("total_amount"),
                    "new_total": new.get("total_amount"),
                }


def status_backlog_by_batch(tables):
    orders = stored(tables, FACT_ORDERS)
    for extracted_at, rows in sorted(
        index_by(tables["stg_sale_orders"], "extracted_at").items()
    ):
        orders |= latest_by_key(parse_staged_rows(rows, ORDERS))
        for status, group in group_by(
            orders.values(), lambda order: order["status"]
        ).items():
            metrics = {
                "order_count": len(group),
                "total_amount": total(group, "total_amount"),
            }
            yield {"extracted_at": extracted_at, "status": status} | metrics


def customer_history(tables):
    def get_tracked_attributes(change):
        return {
            column: change[1][column]
            for column in ("province", "account_type", "owner_name")
        }

    changes = [(None, row) for row in stored(tables, DIM_CUSTOMERS).values()]
    for extracted_at, rows in sorted(
        index_by(tables["stg_customers"], "extracted_at").items()
    ):
        changes += [
            (extracted_at, record)
            for record in latest_by_key(parse_staged_rows(rows, CUSTOMERS)).values()
        ]
    for key, customer_changes in group_by(
        changes, lambda change: change[1]["customer_id"]
    ).items():
        versions = [
            next(group)
            for _, group in groupby(customer_changes, get_tracked_attributes)
        ]
        for version_no, (start, end) in enumerate(
            pairwise([*versions, (None, None)]), 1
        ):
            validity = {"valid_from": start[0], "valid_to": end[0]}
            yield {
                "customer_id": key,
                "version_no": version_no,
            } | get_tracked_attributes(start) | validity


def order_status_transitions(tables):
    records = sorted(keyed_records(tables, ORDERS), key=lambda record: record.recency)
    versions = {
        (record.key, record.instant): record for record in records if record.instant
    }
    sorted_versions = [versions[version] for version in sorted(versions)]
    status_starts = [
        next(group)
        for _, group in groupby(sorted_versions, lambda r: (r.key, r["status"]))
    ]
    transitions = [
        (prev, curr) for prev, curr in pairwise(status_starts) if prev.key == curr.key
    ]
    for (old, new), pairs in group_by(
        transitions, lambda t: (t[0]["status"], t[1]["status"])
    ).items():
        hours = [
            (curr.instant - prev.instant) / timedelta(hours=1) for prev, curr in pairs
        ]
        yield {
            "from_status": old,
            "to_status": new,
            "transition_count": len(pairs),
            "order_count": len({prev.key for prev, _ in pairs}),
            "avg_hours": mean(hours),
            "max_hours": max(hours),
        }


def sales_as_booked(tables):
    customers = keyed_records(tables, CUSTOMERS)
    orders = index_by(
        (o for o in keyed_records(tables, ORDERS) if not o.is_outside), "sale_order_id"
    )
    existing_orders = stored(tables, FACT_ORDERS)

    @cache
    def get_attribution(as_of: datetime) -> dict:
        latest = latest_by_key(
            record for record in customers if record.extracted_at <= as_of
        )
        rows = stored(tables, DIM_CUSTOMERS) | {key: r.row for key, r in latest.items()}
        sorted_rows = (row for _, row in sorted(rows.items(), reverse=True))
        attribution = {
            row["customer_code"]: (row["province"], row["owner_name"])
            for row in sorted_rows
        }
        return attribution | {None: (None, None)}

    for order in load_fact_sale_orders(tables):
        key, code = order["sale_order_id"], order["customer_code"]
        booked_at = (
            None
            if key in existing_orders
            else min(record.extracted_at for record in orders[key])
        )
        timestamps = booked_at or datetime.min, datetime.max
        booked, current = (
            get_attribution(as_of).get(code, (None, None)) for as_of in timestamps
        )
        yield (
            {
                c: order[c]
                for c in (
                    "sale_order_id",
                    "order_date",
                    "customer_code",
                    "total_amount",
                )
            }
            | dict(
                zip(
                    ["province_then", "owner_then", "province_now", "owner_now"],
                    booked + current,
                )
            )
            | {"booked_at": booked_at, "restated": booked != current}
        )
