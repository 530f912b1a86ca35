"""Brute-force reference implementations of the pipeline runs, warehouse loads and views."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from starloom import model
from starloom.model import (
    CONTACTS,
    CUSTOMERS,
    ENTITIES,
    ORDERS,
    PRODUCTS,
    STOCKS,
    Table,
)
from starloom.plans.views import VIEWS
from starloom.sources.folders import EXPORT_NAMES
from tests.brute_force.records import (
    Record,
    index_by,
    compact,
    group_by,
    in_calendar,
    keyed_records,
    max_or_none,
    to_dicts,
    page_records,
    staged_records,
    total,
    latest_by_key,
)


def stored(tables: dict, table: Table) -> dict[str, dict]:
    rows = tables.get(EXPORT_NAMES.get(table.name), [])
    return {row[table.key]: dict.fromkeys(table.columns) | row for row in rows}


def compute_watermarks(
    tables: dict, records: list[Record] = ()
) -> dict[str, datetime | None]:
    watermarks = {
        row["table_name"]: row["last_modified"] for row in tables["etl_metadata"]
    }
    for record in records:
        if record.instant:
            watermarks[record.entity.name] = max_or_none(
                [watermarks.get(record.entity.name), record.instant]
            )
    return watermarks


def is_new(record: Record, watermarks: dict) -> bool:
    watermark = watermarks.get(record.entity.name)
    return (
        record.entity is STOCKS
        or not record.instant
        or not watermark
        or record.instant > watermark
    )


def get_new_records(tables: dict, watermarks: dict | None = None) -> list[Record]:
    watermarks = watermarks or compute_watermarks(tables)
    return [
        record
        for record in page_records(tables["api_pages"])
        if is_new(record, watermarks)
    ]


def all_staged_records(tables: dict) -> list[Record]:
    return [record for entity in ENTITIES for record in staged_records(tables, entity)]


def load(tables: dict, records: list[Record]) -> dict[str, dict[str, dict]]:
    """Return the star schema after loading `records`, as {table name: {primary key: row}}."""
    by_entity = group_by(records, lambda record: record.entity)
    star = {table.name: stored(tables, table) for table in model.STAR_SCHEMA}
    star["dim_date"] = {
        day: {} for year in range(2020, 2031) for day in days_in_year(year)
    }
    for entity in (CUSTOMERS, CONTACTS, STOCKS, ORDERS):
        star[entity.table_name] |= {
            key: r.row for key, r in latest_by_key(by_entity[entity]).items()
        }

    existing_products = dict(star["dim_products"])
    product_updates = latest_by_key(by_entity[PRODUCTS])
    products_by_code = index_by(
        [*existing_products.values(), *product_updates.values()], "product_code"
    )
    for key, update in product_updates.items():
        code_changed = (
            existing_products.get(key, {}).get("product_code") != update["product_code"]
        )
        if not (
            code_changed
            and any(
                row["product_id"] != key
                for row in products_by_code[update["product_code"]]
            )
        ):
            star["dim_products"][key] = update.row

    for code, orders in index_by(by_entity[ORDERS], "employee_code").items():
        batches = group_by(orders, lambda order: order.extracted_at)
        star["dim_employees"][code] = build_employee_row(code, batches[max(batches)])

    reloaded_orders = latest_by_key(by_entity[ORDERS])
    known_codes = {
        None,
        *(row["product_code"] for row in star["dim_products"].values()),
    }
    existing_lines = star["fact_sale_order_items"].items()
    lines = {
        key: line
        for key, line in existing_lines
        if line["sale_order_id"] not in reloaded_orders
    }
    for order in sorted(reloaded_orders.values(), key=lambda order: order.recency):
        for line in reversed(order.identified_lines.values()):
            if line["product_code"] in known_codes:
                lines[line["order_item_id"]] = line
    return star | {"fact_sale_order_items": lines}


def build_employee_row(code: str, orders: list[Record]) -> dict:
    name_versions = [
        (order["modified_date"], order["employee_name"]) for order in orders
    ]
    return {
        "employee_code": code,
        "employee_name": max(
            (pair for pair in name_versions if None not in pair), default=(0, None)
        )[1],
        "modified_date": max_or_none(
            modified_date for modified_date, _ in name_versions
        ),
    }


def days_in_year(year: int) -> list[date]:
    first = date(year, 1, 1).toordinal()
    last = date(year, 12, 31).toordinal()
    return [date.fromordinal(ordinal) for ordinal in range(first, last + 1)]


def calendar_parts(day: date | None) -> dict:
    if not in_calendar(day):
        return dict.fromkeys(["year", "month", "quarter"])
    return {"year": day.year, "month": day.month, "quarter": (day.month + 2) // 3}


def sales_view(star: dict) -> list[dict]:
    customers = index_by(
        (row for _, row in sorted(star["dim_customers"].items())), "customer_code"
    )
    return [
        order
        | calendar_parts(order["order_date"])
        | {
            "customer_name": customer.get("customer_name"),
            "customer_address": customer.get("address"),
            "customer_province": customer.get("province"),
            "account_type": customer.get("account_type"),
            "employee_name": employee.get("employee_name"),
        }
        for order in star["fact_sale_orders"].values()
        for employee in [star["dim_employees"].get(order["employee_code"], {})]
        for customer in customers[order["customer_code"]] or [{}]
    ]


def item_view(star: dict) -> list[dict]:
    orders = index_by(sales_view(star), "sale_order_id")
    products = index_by(star["dim_products"].values(), "product_code")
    order_columns = (
        "sale_order_no order_date customer_name customer_province employee_name".split()
    )
    return [
        line
        | {
            column: order[column]
            for column in [*order_columns, "year", "month", "quarter"]
        }
        | {
            "product_name": product.get("product_name"),
            "product_category": product.get("category"),
        }
        for line in star["fact_sale_order_items"].values()
        for order in orders[line["sale_order_id"]]
        for product in products[line["product_code"]] or [{}]
    ]


def daily_incremental_run(tables):
    return item_view(load(tables, get_new_records(tables)))


def backfill_from_date(tables):
    watermarks = dict.fromkeys(
        model.ENTITY_NAMES, datetime(2026, 6, 1) - timedelta(microseconds=1)
    )
    return sales_view(load(tables, get_new_records(tables, watermarks)))


def first_full_load(tables):
    records = page_records(tables["api_pages"])
    star = load({}, records)
    del star["dim_date"]
    rows = [
        (name, key, row["modified_date"])
        for name in star
        for key, row in star[name].items()
    ]
    rows += [
        ("etl_metadata", *entry)
        for entry in compute_watermarks({"etl_metadata": []}, records).items()
    ]
    return to_dicts("table_name row_key modified_date", rows)


def extract_to_staging(tables):
    return to_dicts(
        "entity page_id position record_key modified_at data",
        (
            (r.entity.name, r.page_id, r.position, r.key, r.instant, compact(r.members))
            for r in get_new_records(tables)
        ),
    )


def transform_staged_batches(tables):
    star = load(tables, all_staged_records(tables))
    for table in model.STAR_SCHEMA:
        before, after = stored(tables, table), star[table.name]
        yield {
            "table_name": table.name,
            "rows_before": len(before),
            "keys_added": len(after.keys() - before.keys()),
            "keys_removed": len(before.keys() - after.keys()),
            "rows_changed": sum(
                before[key] != after[key] for key in before.keys() & after.keys()
            ),
            "rows_after": len(after),
            "last_modified": max_or_none(
                row.get("modified_date") for row in after.values()
            ),
        }


def resume_failed_run(tables):
    for phase, records in (("stopped", []), ("resumed", all_staged_records(tables))):
        star = load(tables, records)
        watermarks = compute_watermarks(tables, records)
        lines = index_by(star["fact_sale_order_items"].values(), "sale_order_id")
        for key, order in star["fact_sale_orders"].items():
            yield {
                "phase": phase,
                "sale_order_id": key,
                "status": order["status"],
                "modified_date": order["modified_date"],
                "line_count": len(lines[key]),
                "line_total": total(lines[key], "total_amount", empty=None),
                "watermark": watermarks.get("sale_orders"),
            }


def rerun_same_pages(tables):
    first_run = get_new_records(tables)
    watermarks = compute_watermarks(tables, first_run)
    second_run = get_new_records(tables, watermarks)
    for entity in ENTITIES:
        yield {
            "entity": entity.name,
            "first_staged": sum(record.entity is entity for record in first_run),
            "second_staged": sum(record.entity is entity for record in second_run),
            "last_modified": watermarks.get(entity.name),
        }


def publish_sales_view(tables):
    return sales_view(load(tables, []))


def publish_item_view(tables):
    return item_view(load(tables, []))


def preview_sales_view(tables):
    rows = sorted(publish_sales_view(tables), key=lambda row: row["sale_order_id"])
    rows.sort(key=lambda row: row["modified_date"] or datetime.min, reverse=True)
    return [{"row_no": row_number} | row for row_number, row in enumerate(rows[:10], 1)]


def summary(rows) -> dict:
    timestamps = (row.get("modified_date", row.get("last_modified")) for row in rows)
    rows_with_amount = [row for row in rows if "total_amount" in row]
    return {
        "row_count": len(rows),
        "total_amount": total(rows_with_amount, "total_amount", empty=None),
        "last_modified": max_or_none(timestamps),
    }


def publish_warehouse_catalog(tables):
    columns = {
        t.name: t.columns for t in (*model.STAR_SCHEMA, model.WATERMARKS, *VIEWS)
    }
    for phase, records in (("stored", []), ("loaded", all_staged_records(tables))):
        star = load(tables, records)
        objects = {name: rows.values() for name, rows in star.items()}
        objects |= {
            "v_sales_analysis": sales_view(star),
            "v_item_analysis": item_view(star),
        }
        objects["etl_metadata"] = to_dicts(
            "name last_modified", compute_watermarks(tables, records).items()
        )
        if phase == "loaded":
            objects |= {
                batch.name: tables[batch.name] for batch in model.STAGED_BATCHES
            }
        for name, rows in objects.items():
            column_names = ",".join(columns.get(name, ["data", "extracted_at"]))
            yield {
                "phase": phase,
                "object_name": name,
                "column_names": column_names,
            } | summary(rows)


def loaded_month_by_month(tables):
    target_tables = (
        model.DIM_PRODUCTS,
        model.DIM_EMPLOYEES,
        model.FACT_ORDERS,
        model.FACT_LINES,
    )
    orders_by_month = group_by(
        staged_records(tables, ORDERS), lambda order: f"{order.extracted_at:%Y-%m}"
    )
    for records in (
        staged_records(tables, PRODUCTS),
        *map(orders_by_month.get, sorted(orders_by_month)),
    ):
        star = load(tables, records)
        tables = tables | {
            EXPORT_NAMES[t.name]: list(star[t.name].values()) for t in target_tables
        }
    return [
        {"table_name": t.name} | summary(star[t.name].values()) for t in target_tables
    ]


def _make_table_loader(table_name: str):
    return lambda tables: load(tables, all_staged_records(tables))[table_name].values()


load_dim_customers = _make_table_loader("dim_customers")
load_dim_contacts = _make_table_loader("dim_contacts")
load_dim_products = _make_table_loader("dim_products")
load_dim_stocks = _make_table_loader("dim_stocks")
load_dim_employees = _make_table_loader("dim_employees")
load_fact_sale_orders = _make_table_loader("fact_sale_orders")
load_fact_sale_order_items = _make_table_loader("fact_sale_order_items")


def release_held_lines(tables):
    orders = staged_records(tables, ORDERS)
    loaded_line_ids = set(load(tables, orders)["fact_sale_order_items"])
    existing_codes = index_by(tables["wh_products"], "product_code").keys()
    new_codes = (
        index_by(load_dim_products(tables), "product_code").keys() - existing_codes
    )
    ranked_orders = [order for _, order in sorted(latest_by_key(orders).items())]
    ranked_orders.sort(
        key=lambda o: (o.extracted_at, o["modified_date"] or datetime.min), reverse=True
    )
    for line in (
        line for order in ranked_orders for line in order.identified_lines.values()
    ):
        if (
            line["product_code"] in new_codes
            and line["order_item_id"] not in loaded_line_ids
        ):
            loaded_line_ids.add(line["order_item_id"])
            yield line


def advance_watermarks(tables):
    return to_dicts(
        "table_name last_modified",
        compute_watermarks(tables, all_staged_records(tables)).items(),
    )


def insert_new_customers_only(tables):
    rows = stored(tables, model.DIM_CUSTOMERS)
    batches = group_by(
        staged_records(tables, CUSTOMERS), lambda record: record.extracted_at
    )
    for extracted_at in sorted(batches):
        rows = {
            key: record.row
            for key, record in latest_by_key(batches[extracted_at]).items()
        } | rows
    return rows.values()


def update_order_status_only(tables):
    rows = stored(tables, model.FACT_ORDERS)
    for key, order in latest_by_key(staged_records(tables, ORDERS)).items():
        rows[key] = rows.get(key, order.row) | {
            c: order[c] for c in ("status", "modified_date")
        }
    return rows.values()


def upsert_orders_if_newer(tables):
    def get_modified_date(row):
        return row["modified_date"] or datetime.min

    rows = stored(tables, model.FACT_ORDERS)
    for key, order in latest_by_key(
        staged_records(tables, ORDERS), lambda r: (get_modified_date(r), r.data)
    ).items():
        if key not in rows or get_modified_date(order) > get_modified_date(rows[key]):
            rows[key] = order.row
    return rows.values()


def extend_calendar(tables):
    order_years = {
        day.year for day in index_by(keyed_records(tables, ORDERS), "order_date")
    }
    for year in order_years | set(range(2020, 2031)):
        for day in days_in_year(year):
            yield {
                "date_key": day,
                "day": day.day,
                "month": day.month,
                "year": year,
                "day_of_week": int(day.strftime("%w")),
                "iso_dw": day.isoweekday(),
                "week_of_year": day.isocalendar().week,
                "quarter": (day.month + 2) // 3,
                "is_added": not in_calendar(day),
            }
