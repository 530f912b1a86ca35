"""Brute-force data quality checks for API pages, staged batches and customers."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from datetime import datetime, timedelta
from itertools import takewhile

from starloom.model import CUSTOMERS, DIM_PRODUCTS, ENTITIES, ORDERS, PRODUCTS
from tests.brute_force.loads import (
    all_staged_records,
    is_new,
    load_dim_products,
    stored,
    compute_watermarks,
)
from tests.brute_force.records import (
    JsonNumber,
    as_utc_timestamp,
    as_string,
    index_by,
    compact,
    group_by,
    is_good,
    keyed_records,
    max_or_none,
    to_dicts,
    parse_page,
    page_records,
    parse_json,
    parse_staged_rows,
    split_timestamp,
    staged_records,
    total,
    latest_by_key,
)


def page_audit(tables):
    for page in tables["api_pages"]:
        status, elements = parse_page(page)
        records = [element for element in elements if isinstance(element, dict)]
        timestamps = [
            as_utc_timestamp(as_string(record.get("modified_date")))
            for record in records
        ]
        message = (
            parse_json(page["body"]).get("error_message")
            if status == "failed"
            else None
        )
        yield {
            "page_id": page["page_id"],
            "entity": page["entity"],
            "status": status,
            "error_message": as_string(message),
            "element_count": len(elements),
            "record_count": len(records),
            "newest_at": max_or_none(timestamps),
            "oldest_at": min(filter(None, timestamps), default=None),
        }


def early_stop_extract(tables):
    watermarks = compute_watermarks(tables)
    pages = [
        page
        for page in tables["api_pages"]
        if is_good(page) and page["entity"] != "stocks"
    ]
    pages.sort(key=lambda page: -page["page_id"])
    rows = []
    for listing_key, listing_pages in group_by(
        pages, lambda page: (page["entity"], page["listing_id"])
    ).items():
        pages_by_number = {page["page_no"]: page for page in listing_pages}
        pages_read = extracted_count = 0
        for _, page in sorted(pages_by_number.items()):
            records = page_records([page])
            leading_new_count = len(
                list(takewhile(lambda record: is_new(record, watermarks), records))
            )
            pages_read = pages_read + 1
            extracted_count = extracted_count + leading_new_count
            if leading_new_count < len(records) or len(parse_page(page)[1]) < 100:
                break
        new_count = sum(
            is_new(record, watermarks)
            for record in page_records(pages_by_number.values())
        )
        rows.append(
            (*listing_key, pages_read, extracted_count, new_count - extracted_count)
        )
    return to_dicts("entity listing_id pages_read taken missed", rows)


def staged_batch_log(tables):
    for entity in ENTITIES:
        watermark = compute_watermarks(tables).get(entity.name)
        for extracted_at, rows in sorted(
            index_by(tables[entity.staged.name], "extracted_at").items()
        ):
            records = parse_staged_rows(rows, entity)
            batch_watermark = max_or_none(record.instant for record in records)
            watermark = max_or_none([watermark, batch_watermark])
            yield {
                "entity": entity.name,
                "extracted_at": extracted_at,
                "row_count": len(rows),
                "record_count": len(records),
                "key_count": len({record.key for record in records} - {None}),
                "undated_count": sum(record.instant is None for record in records),
                "batch_watermark": batch_watermark,
                "watermark_after": watermark,
            }


def customers_as_json_text(tables):
    fields = ["id", "account_number", "account_name", "billing_province", "tax_code"]
    return to_dicts(
        "customer_id customer_code customer_name province tax_code",
        {
            tuple(
                compact(r.members[field]) if field in r.members else None
                for field in fields
            )
            for r in staged_records(tables, CUSTOMERS)
            if "id" in r.members
        },
    )


def normalise_modified_dates(tables):
    records = all_staged_records(tables)
    counts = Counter(
        (r.entity.name, as_string(r.members.get("modified_date"))) for r in records
    )
    return to_dicts(
        "entity modified_text wall_time offset_minutes utc_time record_count",
        (
            (e, text, *split_timestamp(text), as_utc_timestamp(text), n)
            for (e, text), n in counts.items()
        ),
    )


def malformed_records(tables):
    for entity in ENTITIES:
        for row in tables[entity.staged.name]:
            match parse_staged_rows([row], entity):
                case []:
                    yield row | {"entity": entity.name, "reason": "malformed"}
                case [record] if record.key is None:
                    yield row | {"entity": entity.name, "reason": "no_key"}
                case [record] if record.has_bad_line_list:
                    yield row | {"entity": entity.name, "reason": "bad_line_list"}


def cast_rejects(tables):
    return to_dicts(
        "entity extracted_at record_key line_position field raw_value",
        (
            (record.entity.name, record.extracted_at, record.key, *failure)
            for record in all_staged_records(tables)
            if record.key is not None
            for failure in record.unreadable_values
        ),
    )


def primary_key_violations(tables):
    key_rows = []
    for r in all_staged_records(tables):
        key_rows.append((r.entity.name, r.extracted_at, r.key, r.data))
        for line in r.lines.values():
            key_rows.append(
                ("order_lines", r.extracted_at, line["order_item_id"], r.data)
            )
    return to_dicts(
        "entity extracted_at record_key occurrences variants",
        (
            (*key, len(occurrences), len(set(occurrences)))
            for key, occurrences in group_by(key_rows, lambda row: row[:3]).items()
            if len(occurrences) > 1 or key[2] is None
        ),
    )


def product_code_conflicts(tables):
    existing = stored(tables, DIM_PRODUCTS)
    merged = existing | latest_by_key(staged_records(tables, PRODUCTS))
    for code, products in index_by(merged.values(), "product_code").items():
        for product in products if len(products) > 1 else []:
            yield {
                "product_id": product["product_id"],
                "product_code": code,
                "product_name": product["product_name"],
                "holder_count": len(products),
                "held_before": existing.get(product["product_id"], {}).get(
                    "product_code"
                )
                == code,
            }


def foreign_key_violations(tables):
    orders = keyed_records(tables, ORDERS)
    known_codes = {None, *index_by(load_dim_products(tables), "product_code")}
    date_violations = [
        (
            "order_date",
            order.key,
            order.extracted_at,
            None,
            None,
            str(order["order_date"]),
        )
        for order in orders
        if order.is_outside
    ]
    product_violations = [
        (
            "product_code",
            key,
            order.extracted_at,
            position,
            line["order_item_id"],
            line["product_code"],
        )
        for key, order in latest_by_key(orders).items()
        for position, line in order.identified_lines.items()
        if line["product_code"] not in known_codes
    ]
    columns = "check_name sale_order_id extracted_at line_position order_item_id value"
    return to_dicts(columns, date_violations + product_violations)


def _lines_with_unknown_product(tables) -> list[dict]:
    """Return staged order lines whose product was unknown when their batch was extracted."""
    known_codes = {None, *index_by(tables["wh_products"], "product_code")}
    products = index_by(keyed_records(tables, PRODUCTS), "product_code")
    first_seen_at = {
        code: min(r.extracted_at for r in records) for code, records in products.items()
    }
    return [
        line | {"extracted_at": order.extracted_at, "known_at": first_seen_at.get(code)}
        for order in keyed_records(tables, ORDERS)
        for line in order.identified_lines.values()
        if (code := line["product_code"]) not in known_codes
        and first_seen_at.get(code, datetime.max) > order.extracted_at
    ]


def strict_load_gate(tables):
    unmatched_lines = index_by(_lines_with_unknown_product(tables), "extracted_at")
    for extracted_at, rows in index_by(
        tables["stg_sale_orders"], "extracted_at"
    ).items():
        records = parse_staged_rows(rows, ORDERS)
        keyed = [record for record in records if record.key is not None]
        invalid = [r for r in keyed if r.has_bad_line_list or r.unreadable_values]
        counts = {
            "malformed_rows": len(rows) - len(records),
            "unreadable_records": len(invalid),
            "outside_calendar": sum(record.is_outside for record in keyed),
            "unknown_product_lines": len(unmatched_lines[extracted_at]),
        }
        yield counts | {
            "extracted_at": extracted_at,
            "accepted": not any(counts.values()),
        }


def late_arriving_products(tables):
    for code, lines in index_by(
        _lines_with_unknown_product(tables), "product_code"
    ).items():
        yield {
            "product_code": code,
            "first_needed_at": min(index_by(lines, "extracted_at")),
            "known_at": lines[0]["known_at"],
            "waiting_lines": len(index_by(lines, "order_item_id")),
            "waiting_orders": len(index_by(lines, "sale_order_id")),
        }


def field_drift_profile(tables):
    json_types = {
        str: "string",
        JsonNumber: "number",
        bool: "boolean",
        dict: "object",
        list: "array",
    }
    observed_fields = [
        (
            record.entity.name,
            name,
            json_types.get(type(value), "null"),
            record.extracted_at,
        )
        for record in all_staged_records(tables)
        for name, value in record.members.items()
    ]
    return to_dicts(
        "entity field json_type record_count first_extracted_at last_extracted_at",
        (
            (*key, len(occurrences), min(occurrences)[3], max(occurrences)[3])
            for key, occurrences in group_by(
                observed_fields, lambda field: field[:3]
            ).items()
        ),
    )


def source_gap_audit(tables):
    watermarks = compute_watermarks(tables)
    source_records = sorted(
        page_records(tables["api_pages"]), key=lambda record: record.recency
    )
    for entity in (CUSTOMERS, PRODUCTS, ORDERS):
        stored_dates = {
            key: row["modified_date"]
            for key, row in stored(tables, entity.table).items()
        }
        latest_records = {
            r.key: r for r in source_records if r.entity is entity and r.key is not None
        }
        for key, record in latest_records.items():
            if (
                not is_new(record, watermarks)
                and stored_dates.get(key) != record["modified_date"]
            ):
                yield {
                    "entity": entity.name,
                    "record_key": key,
                    "problem": "stale" if key in stored_dates else "missing",
                    "modified_at": record.instant,
                    "stored_modified_date": stored_dates.get(key),
                }


def late_record_report(tables):
    watermark = compute_watermarks(tables).get("sale_orders")
    seen = set()
    rows = []
    timestamped = [
        record for record in staged_records(tables, ORDERS) if record.instant
    ]
    for extracted_at, batch in sorted(
        group_by(timestamped, lambda record: record.extracted_at).items()
    ):
        versions = {
            (record.key, record.instant) for record in batch if record.key is not None
        }
        for key, modified_at in versions - seen:
            if watermark and modified_at <= watermark:
                rows.append(
                    (
                        key,
                        modified_at,
                        extracted_at,
                        watermark,
                        (watermark - modified_at) // timedelta(seconds=1),
                    )
                )
        seen |= versions
        watermark = max_or_none([watermark, *(record.instant for record in batch)])
    return to_dicts(
        "sale_order_id modified_at first_extracted_at watermark_before late_seconds",
        rows,
    )


def duplicate_account_clusters(tables):
    def iter_match_keys(customer):
        for field in ("tax_code", "mobile"):
            if (digits := re.sub("[^0-9]", "", customer[field] or "")).strip("0"):
                yield field, digits
        if "@" in (customer["email"] or ""):
            yield "email", customer["email"].strip(" ").encode().lower()

    clusters, first_id_by_match_key = {}, {}
    for customer in tables["wh_customers"]:
        customer_id = customer["customer_id"]
        clusters[customer_id] = {customer_id}
        for match_key in iter_match_keys(customer):
            merged = (
                clusters[customer_id]
                | clusters[first_id_by_match_key.setdefault(match_key, customer_id)]
            )
            clusters |= dict.fromkeys(merged, merged)
    rows = (
        (customer_id, min(cluster), len(cluster))
        for customer_id, cluster in clusters.items()
    )
    return to_dicts("customer_id cluster_id cluster_size", rows)


def normalise_name(name: str) -> str:
    base_chars = [
        c
        for c in unicodedata.normalize("NFD", name)
        if unicodedata.category(c)[0] != "M"
    ]
    return re.sub(
        "[^a-z0-9]+", " ", "".join(base_chars).lower().replace("đ", "d")
    ).strip()


def similar_customer_names(tables):
    normalised_names = (
        normalise_name(customer["customer_name"] or "")
        for customer in tables["wh_customers"]
    )
    counts = Counter(name for name in normalised_names if len(name) >= 8)
    alphabet = ["", *set("".join(counts))]
    pairs = {
        (min(name, candidate), max(name, candidate))
        for name in counts
        for i in range(len(name))
        for character in alphabet
        if (candidate := name[:i] + character + name[i + 1 :]) in counts
        and candidate != name
    }
    rows = ((a, b, counts[a], counts[b]) for a, b in pairs)
    return to_dicts("name_a name_b customers_a customers_b", rows)


def flag_source_deletions(tables):
    dependents = {
        CUSTOMERS: ("wh_sale_orders", "customer_code"),
        PRODUCTS: ("wh_order_items", "product_code"),
        ORDERS: ("wh_order_items", "sale_order_id"),
    }
    for entity, (fact_table, join_key) in dependents.items():
        pages = [page for page in tables["api_pages"] if page["entity"] == entity.name]
        source_keys = {record.key for record in page_records(pages)}
        attempts = group_by(
            pages, lambda page: (page["listing_id"], page["page_no"])
        ).values()
        facts = index_by(tables[fact_table], join_key)
        for key, row in stored(tables, entity.table).items():
            is_recent = (row["modified_date"] or datetime.min) >= datetime(2026, 3, 16)
            if key not in source_keys and (is_recent or entity is PRODUCTS):
                yield {
                    "entity": entity.name,
                    "record_key": key,
                    "modified_date": row["modified_date"],
                    "dependent_rows": len(facts[row[join_key]]),
                    "dependent_amount": total(facts[row[join_key]], "total_amount"),
                    "pages_lost": not (
                        pages and all(any(map(is_good, a)) for a in attempts)
                    ),
                }
