"""Brute-force reference implementations of reports that read both warehouse and staging tables."""

from __future__ import annotations

from statistics import median

from starloom.model import CONTACTS, FACT_ORDERS, ORDER_AMOUNTS, ORDERS, PRODUCTS
from tests.brute_force.loads import calendar_parts, stored
from tests.brute_force.records import (
    index_by,
    group_by,
    keyed_records,
    max_or_none,
    total,
    latest_by_key,
)


def refresh_monthly_sales(tables):
    def get_year_month(order):
        parts = calendar_parts(order["order_date"])
        return parts["year"], parts["month"]

    existing = stored(tables, FACT_ORDERS)
    updates = latest_by_key(keyed_records(tables, ORDERS))
    replaced = [existing[key] for key in updates if key in existing]
    affected_months = set(map(get_year_month, [*updates.values(), *replaced]))
    for key, orders in group_by((existing | updates).values(), get_year_month).items():
        period = {"year": key[0], "month": key[1], "touched": key in affected_months}
        yield period | {"order_count": len(orders)} | {
            a: total(orders, a) for a in ORDER_AMOUNTS
        }


def price_against_catalog(tables):
    non_promo_lines = [
        line for line in tables["wh_order_items"] if not line["is_promotion"]
    ]
    lines = index_by(
        (line for line in non_promo_lines if line["unit_price"] is not None),
        "product_code",
    )
    for code, records in index_by(
        keyed_records(tables, PRODUCTS), "product_code"
    ).items():
        catalog_price = max(records, key=lambda record: record.recency)["unit_price"]
        if prices := [line["unit_price"] for line in lines[code]]:
            yield {
                "product_code": code,
                "catalog_price": catalog_price,
                "line_count": len(prices),
                "min_price": min(prices),
                "median_price": median(prices),
                "max_price": max(prices),
                "lines_below_catalog": (
                    None
                    if catalog_price is None
                    else sum(p < catalog_price for p in prices)
                ),
            }


def account_contact_coverage(tables):
    contacts = index_by(
        latest_by_key(keyed_records(tables, CONTACTS)).values(), "account_code"
    )
    orders = index_by(tables["wh_sale_orders"], "customer_code")
    for customer in tables["wh_customers"]:
        code = customer["customer_code"]
        contact_details = [
            (row["email"] or "") + (row["mobile"] or "") for row in contacts[code]
        ]
        yield {
            "customer_id": customer["customer_id"],
            "customer_code": code,
            "contact_count": len(contact_details),
            "reachable_contacts": sum(
                bool(detail.strip(" ")) for detail in contact_details
            ),
            "order_count": len(orders[code]),
            "total_amount": total(orders[code], "total_amount"),
            "last_order_date": max_or_none(
                order["order_date"] for order in orders[code]
            ),
        }
