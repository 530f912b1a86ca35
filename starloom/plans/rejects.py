"""Validate staged records and build rows for the rejects table.

One bad value must not fail a load of billions of rows, nor go unreported. The reject reasons are:

    malformed          the text is not exactly one JSON object; the row is skipped
    no_key             the record has no key; it is skipped
    bad_line_list      an order's lines are not an array; it is loaded without lines
    unreadable_value   a value cannot be cast to its type; it is loaded as null
    outside_calendar   an order's date is not in the calendar; the record is quarantined
    contested_code     a product uses another product's code; the record is quarantined
    unknown_product    a line's product is not in the dimension; the line is quarantined

A *check* is a SQL expression that returns an array of a row's validation errors, so any number of
checks can share one scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from starloom.functions.dates import Calendar
from starloom.model import FACT_LINES, ORDERS, REJECTS, Entity
from starloom.sources.warehouse import Transaction

# Staging columns that trace a rejected row back to its source.
LINEAGE_COLUMNS = ("extracted_at", "page_id", "position")

_DETAIL_COLUMNS = ("reason", "line_position", "order_item_id", "field", "value", "data")
_JSON_TIMESTAMP_OPTIONS = "map('timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS')"


def find_rejects(df: DataFrame, entity: Entity, *checks: str) -> DataFrame:
    """Run `checks` on parsed records or lines and return one reject row per validation error."""
    return df.selectExpr(
        f"'{entity.name}' AS entity",
        *LINEAGE_COLUMNS,
        f"{entity.key.column} AS record_key",
        f"inline(concat({', '.join(checks)}))",
    )


def append_rejects(txn: Transaction, rejects: DataFrame) -> None:
    """Queue rows for the rejects table. Rejects are rare, so each run writes them in one batch."""
    txn.append_later(REJECTS, rejects)


def find_parse_rejects(records: DataFrame, entity: Entity) -> DataFrame:
    """Return the rejects from parsing an entity's records."""
    return find_rejects(records, entity, faulty_row(entity), unreadable_values(entity))


def find_order_rejects(orders: DataFrame, calendar: Calendar) -> DataFrame:
    """Return rejects for order records with parse errors or dates outside the calendar."""
    checks = faulty_row(ORDERS), unreadable_values(ORDERS), outside_calendar(calendar)
    return find_rejects(orders, ORDERS, *checks)


def rejected_order_text(calendar: Calendar) -> Column:
    """Return an order's raw text if `find_order_rejects` will include it, and null otherwise."""
    needs_raw_text = expr("sale_order_id IS NULL OR bad_line_list") | calendar.excludes(
        "order_date"
    )
    return when(needs_raw_text, col("data"))


def faulty_row(entity: Entity) -> str:
    """Build the check for a row that is malformed, lacks a key or has an invalid line list."""
    reason = f"""CASE
        WHEN NOT is_record THEN 'malformed'
        WHEN {entity.key.column} IS NULL THEN 'no_key'
        WHEN bad_line_list THEN 'bad_line_list' END"""
    return _reject_if(f"{reason} IS NOT NULL", reason=reason, data="data")


def unreadable_values(entity: Entity) -> str:
    """Build the check for unparseable values in a keyed record or its lines."""
    reject_sql = _reject_struct(
        reason="'unreadable_value'",
        line_position="bad.line",
        field="bad.field",
        value="bad.text",
    )
    return f"IF({entity.key.column} IS NULL, array(), transform(unreadable, bad -> {reject_sql}))"


def outside_calendar(calendar: Calendar) -> str:
    """Build the check for a keyed order record dated outside the calendar."""
    return _reject_if(
        f"sale_order_id IS NOT NULL AND NOT {calendar.contains_sql('order_date')}",
        reason="'outside_calendar'",
        field="'order_date'",
        value="order_date",
        data="data",
    )


def contested_code() -> str:
    """Build the check for a product code conflict, as flagged by `is_contested`."""
    return _reject_if(
        "is_contested",
        reason="'contested_code'",
        field="'product_code'",
        value="product_code",
        data="data",
    )


def to_unknown_product_rejects(lines: DataFrame) -> DataFrame:
    """Convert order lines to `unknown_product` rejects. `data` is the typed line, not its order."""
    columns = [column for column in lines.columns if column in FACT_LINES.types]
    reject_sql = _reject_struct(
        reason="'unknown_product'",
        line_position="line_position",
        order_item_id="order_item_id",
        field="'product_code'",
        value="product_code",
        data=f"to_json(struct({', '.join(columns)}), {_JSON_TIMESTAMP_OPTIONS})",
    )
    return find_rejects(lines, ORDERS, f"array({reject_sql})")


def _reject_struct(**details: str) -> str:
    fields = (
        f"CAST({details.get(c, 'NULL')} AS {REJECTS.types[c]}) AS {c}"
        for c in _DETAIL_COLUMNS
    )
    return f"struct({', '.join(fields)})"


def _reject_if(condition: str, **details: str) -> str:
    return f"IF({condition}, array({_reject_struct(**details)}), array())"
