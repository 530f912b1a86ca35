"""Generate small input tables with far more data quality issues than real data has.

All data is synthetic, and much of the JSON is deliberately malformed. Keys, codes and timestamps
are drawn from small pools so that key collisions and ties are common.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from random import Random

from starloom import model

WATERMARK = datetime(2026, 6, 14, 4, 0, 0, 250000)
BATCH_TIMES = [datetime(2026, 6, day, 5, 0, 0, 578) for day in (13, 16, 17, 23, 30)]

NAMES = [
    *(
        "Đặng Văn Trading",
        "dang van trading",
        " DANG  VAN, TRADING ",
        "Dang Van Tradin",
    ),
    *(
        "Da\u0323\u0306ng Va\u0306n Treading",
        "Dang Ven Trading",
        "Dang Vann Trading",
        "Dang Vo",
    ),
    *("Dang Vu", "ang van trading", "İang van trading", "Dang Ван Trading", "", None),
]
STATUSES = ["Draft", "Approved", "Approved", "Rejected", "approved ", "", None]
DAYS = [
    *(
        date(2019, 12, 31),
        date(2020, 1, 1),
        date(2024, 2, 29),
        date(2025, 2, 1),
        date(2025, 3, 30),
    ),
    *(date(2025, 12, 31), date(2026, 1, 1), date(2026, 1, 28), date(2026, 1, 29)),
    *(date(2026, 2, 3), date(2026, 3, 31), date(2030, 12, 31), date(2031, 1, 1), None),
]

# Raw JSON values, grouped by target column type.
EDGE_CASE_TEXTS = [
    *(
        '""',
        '" x "',
        "null",
        "true",
        "7",
        "-0",
        "1.50",
        "12345678.0",
        "1e3",
        "1" + "0" * 25,
    ),
    *(
        r'"H\u00e0"',
        '"Hà"',
        r'"a\"b\\c\/d\n\t"',
        r'"\ud83d\ude00"',
        '"😀"',
        '"1.5"',
        '"a|b"',
    ),
    *(
        '"null"',
        '"{}"',
        '"[1]"',
        '"|"',
        '"x: 1.0,"',
        r'"\\uD83D"',
        "[]",
        "{ }",
        '[1.0, "a", null]',
    ),
    *('{"b": 1.10, "a": {"c": [true, "é😀"]}}', r'{"k\"": "\u00e9\\", "n": -2}'),
]
NUMBERS = [
    *(
        "100",
        "250.5",
        "-3",
        "0",
        '"12.5"',
        "1e2",
        '"-1.5E+3"',
        "12345678.25",
        "null",
        '""',
    ),
    *(
        '"12,5"',
        '"1d"',
        '" 1"',
        '"+1"',
        '".5"',
        '"01"',
        '"NaN"',
        '"Infinity"',
        "true",
        "[1]",
    ),
]
FLAGS = [
    "true",
    "false",
    "1",
    "0",
    '"true"',
    '"0"',
    "null",
    '"yes"',
    '"TRUE"',
    "2",
    "1.0",
    '""',
]
TIMES = [
    *('"2026-06-14T04:00:00.25"', '"2026-06-14T11:00:00.250+07:00"'),
    '"2026-06-14 04:00:00.250001Z"',
    *('"2026-06-01T07:00:00+07:00"', '"2026-05-31T23:59:59.9999999Z"', '"2026-06-15"'),
    *(
        '"2026-06-15T00:30:00-00:30"',
        '"2026-06-15T01:20:00Z"',
        '"2026-06-15T08:10:00+07:00"',
    ),
    *(
        '"2026-06-15T01:40:00.000000000001"',
        '"2026-03-08T02:30:00"',
        '"2026-11-01T01:30:00-23:59"',
    ),
]
BAD_TIMES = [
    *(
        "null",
        '""',
        '"2026"',
        '"2026-02-30"',
        '"2026-06-15T24:00:00"',
        '"2026-06-15T10:00"',
    ),
    *(
        '"2026-06-15Z"',
        '"2026-06-15T10:00:00+0700"',
        '"15/06/2026 10:00"',
        "20260615.50",
    ),
    *(r'"2026-06-15\n"', '" 2026-06-15"', '"2026-6-5"', '"2026-06-15T10:00:60"'),
]
DATES = [
    *(f'"{day}"' for day in DAYS if day),
    '"2030-12-31T23:00:00-05:00"',
    '"1582-10-10"',
]
NON_OBJECT_JSON = [
    "null",
    "7",
    '"{}"',
    r'"{\"id\": 1}"',
    "[]",
    '[{"id": 1}]',
    "true",
    '""',
]
MALFORMED_JSON = [
    *(
        "",
        " ",
        "Bad gateway",
        '{"id": 1} x',
        '{"id": 1}{"id": 2}',
        '{"id": 1},{"id": 2}',
    ),
    *(
        "{'id': 1}",
        '{"id": NaN}',
        '{"id": 01}',
        '{"id": 1,}',
        '{"id": 1, "x": "a\tb"}',
        "{id: 1}",
    ),
    *('{"id": 1}]', '{"id": 1, 2: 3}', r'{"id": 1, "x": "\q"}', '{"id": 1} // note'),
    '{"id":3},null],"frame_closed":true} junk',
]


class DirtyTableGenerator:
    def __init__(self, seed: int) -> None:
        self.random = Random(seed)
        self.pick = self.random.choice

    def build(self) -> dict[str, list[dict]]:
        watermarks = {
            "sale_orders": WATERMARK,
            "customers": WATERMARK,
            "stocks": WATERMARK,
        }
        watermarks |= {"products": None, "invoices": WATERMARK}
        return {
            "api_pages": self.pages(),
            "etl_metadata": [
                {"table_name": n, "last_modified": t} for n, t in watermarks.items()
            ],
            "wh_customers": [self.customer(row_id) for row_id in range(5, 45)],
            "wh_products": [self.product(row_id) for row_id in range(10, 30)],
            "wh_employees": [
                {"employee_code": f"E{n}", "employee_name": f"N{n}"} for n in "129"
            ],
            "wh_sale_orders": [self.order(row_id) for row_id in range(15, 150)],
            "wh_order_items": [self.line(row_id) for row_id in range(40, 700)],
            **{entity.staged.name: self.staged(entity) for entity in model.ENTITIES},
        }

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def code(self, prefix: str, cardinality: int) -> str | None:
        if self.chance(0.15):
            return self.pick([None, None, "", f"{prefix.lower()}1", f"{prefix}1 "])
        return (
            f"{prefix}{0 if self.chance(0.2) else self.random.randrange(cardinality)}"
        )

    def amount(self) -> float | None:
        return self.pick([None, 0.0, -40.0, 100.0, 100.0, 100.5, 250.5, 12.5, 3e9])

    def stored_time(self) -> datetime | None:
        return self.pick(
            [None, WATERMARK, WATERMARK + timedelta(hours=7), datetime(2026, 6, 15)]
        )

    def customer(self, customer_id: int) -> dict:
        rand = self.random.randrange
        return {
            "customer_id": str(customer_id),
            "customer_code": self.code("C", 30),
            "customer_name": self.pick(NAMES),
            "province": self.code("P", 3),
            "mobile": self.pick([None, "000", f"0{rand(40)}", f"(0) {rand(40)}"]),
            "email": self.pick(
                [None, "n/a", f"a{rand(30)}@x.test", f" A{rand(30)}@X.test"]
            ),
            "account_type": self.code("T", 2),
            "tax_code": self.pick([None, "N/A", "", f"0{rand(40)}", f"{rand(40)}-"]),
            "organization_unit": self.code("B", 3),
            "modified_date": self.pick(
                [datetime(2024, 12, 31, 23), self.stored_time()]
            ),
        }

    def product(self, product_id: int) -> dict:
        return {
            "product_id": str(product_id),
            "product_code": self.code("S", 25),
            "product_name": self.pick(NAMES),
            "category": self.code("K", 2),
            "modified_date": self.stored_time(),
        }

    def order(self, order_id: int) -> dict:
        return {
            "sale_order_id": str(order_id),
            "order_date": self.pick(DAYS),
            "customer_code": self.code("C", 35),
            "employee_code": self.code("E", 4),
            "status": self.pick(STATUSES),
            "modified_date": self.stored_time(),
            **{column: self.amount() for column in model.ORDER_AMOUNTS},
        }

    def line(self, line_id: int) -> dict:
        return {
            **{field.column: self.amount() for field in model.LINE_FIELDS},
            "order_item_id": str(line_id),
            "sale_order_id": self.pick(
                [None, "20", *[str(self.random.randrange(120))] * 8]
            ),
            "product_code": self.code("S", 18),
            "is_promotion": self.pick([None, True, False, False]),
        }

    def value(self, field: model.Field, is_key: bool) -> str:
        if field.type == model.DOUBLE:
            return self.pick(NUMBERS if self.chance(0.3) else NUMBERS[:8])
        if field.type == model.BOOLEAN:
            return self.pick(FLAGS)
        if field.type != model.STRING:
            valid_values = DATES if field.type == model.DATE else TIMES
            return self.pick(BAD_TIMES if self.chance(0.2) else valid_values)
        if self.chance(0.08):
            return self.pick(["null", *EDGE_CASE_TEXTS])
        if is_key:
            key = self.random.randrange(90 if field.column == "order_item_id" else 30)
            return self.pick([f"{key}", f"{key}", f'"{key}"', "20"])
        if field.column == "status":
            return json.dumps(self.pick(STATUSES))
        pools = {
            "product_code": ("S", 60),
            "account_code": ("C", 30),
            "employee_code": ("E", 8),
        }
        pools |= {"account_number": ("C", 30), "billing_province": ("P", 2)}
        return json.dumps(self.code(*pools.get(field.source, ("T", 2))))

    def record(self, fields: tuple[model.Field, ...], line_fields: tuple = ()) -> str:
        members = [
            (field.source, self.value(field, field is fields[0]))
            for field in fields
            for _ in range(self.pick([0, 2, *[1] * 20]))
        ]
        if line_fields and self.chance(0.95):
            lines = [self.element(line_fields) for _ in range(self.random.randrange(5))]
            edge_case = self.pick(["null", '{"id": 1}', '"[]"', '""', "0", "[[]]"])
            members.append(
                (
                    model.LINE_ITEMS_FIELD,
                    edge_case if self.chance(0.1) else f"[{', '.join(lines)}]",
                )
            )
        if self.chance(0.2):
            members.append(
                (
                    self.pick(["ID", "", r"a\"b", "fault", " x"]),
                    self.pick(EDGE_CASE_TEXTS),
                )
            )
        self.random.shuffle(members)
        pad = self.pick(["", " ", " \n\t"])
        return (
            "{"
            + ",".join(f'{pad}"{name}"{pad}:{pad}{value}' for name, value in members)
            + "}"
        )

    def element(self, fields: tuple[model.Field, ...], line_fields: tuple = ()) -> str:
        return (
            self.pick(NON_OBJECT_JSON)
            if self.chance(0.04)
            else self.record(fields, line_fields)
        )

    def staged(self, entity: model.Entity) -> list[dict]:
        payloads = [
            self.element(entity.source_fields, entity.line_fields) for _ in range(250)
        ]
        payloads += [
            *MALFORMED_JSON,
            "{}",
            f"\n {payloads[0]} \r\n",
            payloads[1][:-1],
            payloads[2][:40],
            *payloads[:30],
        ]
        rows = [
            {"data": payload, "extracted_at": self.pick(BATCH_TIMES)}
            for payload in payloads
        ]
        rows += [*rows[:10], {"data": "", "extracted_at": datetime(2026, 6, 20)}]
        rows.append({"data": '{"id": 3}', "extracted_at": datetime(2026, 6, 1)})
        self.random.shuffle(rows)
        return rows

    def body(self, entity: model.Entity) -> str | None:
        page_size = self.pick([1, 1, 2, 3, 8, 100])
        elements = [
            self.element(entity.source_fields, entity.line_fields)
            for _ in range(page_size)
        ]
        if page_size == 100 and self.chance(0.7):
            elements = [
                f'{{"id": {n}, "modified_date": "2026-06-14T05:00:00"}}'
                for n in range(99)
            ]
            elements.append("null")
        data = f"[{', '.join(elements)}]"
        valid_body = f'{{"success": true, "error_message": null, "data": {data}}}'
        edge_cases = [
            *(
                None,
                "",
                "<html>502</html>",
                "null",
                data,
                valid_body[:-1],
                valid_body + "}",
                "{}",
            ),
            *(
                '{"data": []}',
                '{"success": true, "data": null}',
                '{"data": {}}',
                '{"data": "[]"}',
            ),
            *(
                f'{{"success": "false", "data": {data}}}',
                f'{{"data": 1, "data": {data}}}',
            ),
            f'{{"success": false, "error_message": "Busy", "data": {data}}}',
            '{"success": false, "error_message": {"code": 4.0}, "data": 7}',
        ]
        return self.pick(edge_cases) if self.chance(0.4) else valid_body

    def pages(self) -> list[dict]:
        entities = [
            *((entity.name, entity) for entity in model.ENTITIES),
            ("notes", model.ORDERS),
        ]
        return [
            {
                "page_id": page_id,
                "listing_id": self.random.randrange(4),
                "entity": name,
                "page_no": self.pick([0, 1, 2, 5]),
                "fetched_at": datetime(2026, 6, 22),
                "body": self.body(entity),
            }
            for page_id, (name, entity) in enumerate(entities * 20)
        ]
