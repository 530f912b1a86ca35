"""Helpers for reading and writing folders of Parquet tables without Spark."""

from __future__ import annotations

import json
from datetime import datetime
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starloom import model
from starloom.sources.folders import EXPORT_NAMES

ARROW_TYPES = {
    model.STRING: pa.string(),
    model.DOUBLE: pa.float64(),
    model.BOOLEAN: pa.bool_(),
    model.INT: pa.int32(),
    model.BIGINT: pa.int64(),
    model.DATE: pa.date32(),
    model.TIMESTAMP: pa.timestamp("us"),
}


def _schema(table: model.Table, without: tuple[str, ...] = ()) -> tuple[str, pa.Schema]:
    types = {
        name: ARROW_TYPES[type_]
        for name, type_ in table.types.items()
        if name not in without
    }
    return EXPORT_NAMES[table.name], pa.schema(types)


SCHEMAS = dict(
    [
        _schema(model.PAGES),
        _schema(model.WATERMARKS),
        _schema(model.DIM_CUSTOMERS),
        _schema(model.DIM_PRODUCTS, without=("unit_price", "product_properties")),
        _schema(model.DIM_EMPLOYEES),
        _schema(model.FACT_ORDERS),
        _schema(model.FACT_LINES),
        *(
            _schema(entity.staged, without=("page_id", "position"))
            for entity in model.ENTITIES
        ),
    ]
)


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    """Write rows to Parquet using the schema of table `name`. Missing columns are set to null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, SCHEMAS[name]), path, row_group_size=1000)


def write_input_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to `folder` and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


@cache
def read_folder(folder: str) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(f"{folder}/{name}.parquet").to_pylist() for name in SCHEMAS
    }


def staged(day: int, *records: dict | str) -> list[dict]:
    """Build a staging batch extracted on `day` of July 2026. Strings are staged verbatim."""
    payloads = [
        record if isinstance(record, str) else json.dumps(record) for record in records
    ]
    return [
        {"data": payload, "extracted_at": datetime(2026, 7, day)}
        for payload in payloads
    ]


def make_page(
    page_id: int, entity: str, *records: dict | None, page_no: int = 0
) -> dict:
    """Build a successful API response page containing `records`."""
    return {
        "page_id": page_id,
        "listing_id": 1,
        "entity": entity,
        "page_no": page_no,
        "fetched_at": datetime(2026, 6, 22),
        "body": json.dumps({"success": True, "error_message": None, "data": records}),
    }
