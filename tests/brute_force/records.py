"""Helpers for parsing records and API pages."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import cached_property

from starloom import model
from starloom.model import Entity, Field

ENTITY_BY_NAME = {entity.name: entity for entity in model.ENTITIES}
INVALID_JSON = object()


@dataclass(frozen=True)
class JsonNumber:
    """A JSON number that preserves its original text."""

    text: str


def parse_json(text: str | None) -> object:
    try:
        return json.loads(
            text or "", parse_int=JsonNumber, parse_float=JsonNumber, parse_constant=int
        )
    except ValueError:
        return INVALID_JSON


def compact(value: object) -> str:
    if isinstance(value, dict):
        return (
            "{" + ",".join(f"{compact(k)}:{compact(v)}" for k, v in value.items()) + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    return (
        value.text
        if isinstance(value, JsonNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def as_string(value: object) -> str | None:
    return value if value is None or isinstance(value, str) else compact(value)


def split_timestamp(text: str | None) -> tuple[datetime | None, int | None]:
    """Parse a timestamp into its wall-clock time and UTC offset in minutes."""
    pattern = (
        r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?)?"
    )
    try:
        parsed = datetime.fromisoformat(
            text if re.fullmatch(pattern, text or "") else ""
        )
    except ValueError:
        return None, None
    return parsed.replace(
        tzinfo=None
    ), parsed.tzinfo and parsed.utcoffset() // timedelta(minutes=1)


def as_utc_timestamp(text: str | None) -> datetime | None:
    wall_time, offset = split_timestamp(text)
    return wall_time and wall_time - timedelta(minutes=offset or 0)


def read(payload: dict, field: Field) -> object:
    text = as_string(payload.get(field.source))
    if text is None or field.type == model.STRING:
        return text
    if field.type == model.DOUBLE:
        return float(text) if parse_json(text) == JsonNumber(text) else None
    if field.type == model.BOOLEAN:
        return {"true": True, "1": True, "false": False, "0": False}.get(text)
    wall_time, _ = split_timestamp(text)
    return wall_time.date() if wall_time and field.type == model.DATE else wall_time


def unreadable(payload: dict, fields: Iterable[Field]) -> list[tuple[str, str]]:
    raw_values = [(field, as_string(payload.get(field.source))) for field in fields]
    return [
        (f.source, text)
        for f, text in raw_values
        if text is not None and read(payload, f) is None
    ]


def in_calendar(day: date | None) -> bool:
    return day is not None and date(2020, 1, 1) <= day <= date(2030, 12, 31)


@dataclass
class Record:
    entity: Entity
    members: dict
    data: str = ""
    extracted_at: datetime = datetime.min
    page_id: int = 0
    position: int = 0

    @cached_property
    def values(self) -> dict:
        return {
            field.column: read(self.members, field)
            for field in self.entity.source_fields
        }

    def __getitem__(self, column: str) -> object:
        return self.values[column]

    @property
    def row(self) -> dict:
        return {field.column: self[field.column] for field in self.entity.fields}

    @property
    def key(self) -> str | None:
        return self[self.entity.key.column]

    @cached_property
    def instant(self) -> datetime | None:
        return as_utc_timestamp(as_string(self.members.get("modified_date")))

    @property
    def recency(self) -> tuple:
        modified_at = self.instant or datetime.min
        return self.extracted_at, modified_at, -self.page_id, -self.position, self.data

    @property
    def is_outside(self) -> bool:
        order_date = self.values.get("order_date")
        return order_date is not None and not in_calendar(order_date)

    @property
    def has_bad_line_list(self) -> bool:
        line_items = self.members.get(model.LINE_ITEMS_FIELD)
        return self.entity is model.ORDERS and not isinstance(line_items, list | None)

    @property
    def line_members(self) -> list[tuple[int, dict]]:
        line_items = self.members.get(model.LINE_ITEMS_FIELD)
        elements = (
            line_items
            if isinstance(line_items, list) and self.entity is model.ORDERS
            else []
        )
        return [
            (position, line)
            for position, line in enumerate(elements)
            if isinstance(line, dict)
        ]

    @cached_property
    def lines(self) -> dict[int, dict]:
        """Order lines cast to their column types, keyed by array position."""
        order_values = {
            "sale_order_id": self.key,
            "modified_date": self["modified_date"],
        }
        return {
            position: order_values
            | {field.column: read(line, field) for field in model.LINE_FIELDS}
            for position, line in self.line_members
        }

    @property
    def identified_lines(self) -> dict[int, dict]:
        return {
            position: line
            for position, line in self.lines.items()
            if line["order_item_id"] is not None
        }

    @property
    def distinct_lines(self) -> dict[str, dict]:
        return {
            line["order_item_id"]: line
            for line in reversed(self.identified_lines.values())
        }

    @property
    def unreadable_values(self) -> list[tuple]:
        cast_failures = [
            (None, *failure) for failure in unreadable(self.members, self.entity.fields)
        ]
        for position, line in self.line_members:
            cast_failures += [
                (position, *failure) for failure in unreadable(line, model.LINE_FIELDS)
            ]
        return cast_failures


def parse_staged_rows(rows: list[dict], entity: Entity) -> list[Record]:
    records = (Record(entity, parse_json(row["data"]), **row) for row in rows)
    return [record for record in records if isinstance(record.members, dict)]


def staged_records(tables: dict, entity: Entity) -> list[Record]:
    return parse_staged_rows(tables[entity.staged.name], entity)


def keyed_records(tables: dict, entity: Entity) -> list[Record]:
    return [
        record for record in staged_records(tables, entity) if record.key is not None
    ]


def latest_by_key(
    records: Iterable[Record], sort_key: Callable = lambda r: r.recency
) -> dict[str, Record]:
    """Return the latest record per key, ignoring orders dated outside the calendar range."""
    return {
        r.key: r
        for r in sorted(records, key=sort_key)
        if r.key is not None and not r.is_outside
    }


def parse_page(page: dict) -> tuple[str, list]:
    """Return an API page's status and the elements of its data array."""
    envelope = parse_json(page["body"])
    if not isinstance(envelope, dict):
        return "unreadable", []
    if envelope.get("success") is False:
        return "failed", []
    if not isinstance(envelope.get("data"), list | None):
        return "unreadable", []
    return ("ok", envelope["data"]) if envelope.get("data") else ("empty", [])


def is_good(page: dict) -> bool:
    return page["entity"] in ENTITY_BY_NAME and parse_page(page)[0] in ("ok", "empty")


def page_records(pages: Iterable[dict]) -> list[Record]:
    return [
        Record(
            ENTITY_BY_NAME[page["entity"]],
            element,
            page_id=page["page_id"],
            position=position,
        )
        for page in filter(is_good, pages)
        for position, element in enumerate(parse_page(page)[1])
        if isinstance(element, dict)
    ]


def group_by(items: Iterable, key: Callable) -> dict[object, list]:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def index_by(rows: Iterable, column: str) -> dict[object, list]:
    """Group rows by a join key, dropping null keys because they never match in a join."""
    return group_by(
        (row for row in rows if row[column] is not None), lambda row: row[column]
    )


def max_or_none(values: Iterable) -> object:
    return max((value for value in values if value is not None), default=None)


def total(rows: Iterable, column: str, empty: float | None = 0.0) -> float | None:
    values = [row[column] for row in rows if row[column] is not None]
    return sum(values) if values else empty


def to_dicts(columns: str, rows: Iterable[tuple]) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]
