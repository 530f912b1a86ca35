"""Tests for parsing staged JSON. All inputs are synthetic, and many are deliberately malformed."""

from __future__ import annotations

import json
import math
from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starloom import model
from starloom.model import (
    CUSTOMERS,
    LINE_COLUMNS,
    LINE_ITEMS_FIELD,
    ORDERS,
    PRODUCTS,
    Entity,
)
from starloom.quality.profiles import fields_as_json_text
from starloom.sources.pages import extract_element_json, parse_pages
from starloom.sources.records import explode_lines, parse_records
from tests.brute_force.records import Record, parse_json
from tests.support.dirty import MALFORMED_JSON, NON_OBJECT_JSON

# Expected mappings for renamed CRM fields (source>column), defined independently of the model.
RENAMED_FIELDS = {
    model.CONTACTS: "id>contact_id title>job_title organization_unit_name>organization_unit",
    CUSTOMERS: """id>customer_id account_number>customer_code account_name>customer_name
        billing_address>address billing_province>province office_tel>mobile office_email>email
        organization_unit_name>organization_unit""",
    PRODUCTS: "id>product_id product_category>category usage_unit>unit",
    ORDERS: """id>sale_order_id sale_order_date>order_date account_code>customer_code
        approved_status>status total_summary>total_amount discount_summary>total_discount
        tax_summary>total_vat recorded_sale_users_name>employee_name
        id>order_item_id amount>quantity price>unit_price discount>discount_amount tax>tax_amount
        total>total_amount""",
    model.STOCKS: "async_id>stock_id",
}


def make_staged_df(spark, payloads):
    rows = [
        (payload, datetime(2026, 7, 1), None, position)
        for position, payload in enumerate(payloads)
    ]
    return spark.createDataFrame(rows, ORDERS.staged.ddl).coalesce(1)


def parse_field_values(
    spark, entity: Entity, field_name: str, json_values, *columns: str
) -> dict:
    """Map each JSON value to the `columns` parsed from a record with `field_name` set to that value."""
    records = parse_records(
        make_staged_df(
            spark, [f'{{"{field_name}": {value}}}' for value in json_values]
        ),
        entity,
    )
    rows = [
        row if len(row) > 1 else row[0] for row in records.select(*columns).collect()
    ]
    return dict(zip(json_values, rows, strict=True))


def test_record_must_be_single_json_object(spark):
    payloads = ["{}", ' {"id": 1}\n', *MALFORMED_JSON, *NON_OBJECT_JSON]
    records = parse_records(make_staged_df(spark, payloads), ORDERS).filter("is_record")
    assert [row.data for row in records.collect()] == payloads[:2]


def test_strings_are_unquoted_and_other_literals_are_preserved(spark):
    expected = {
        r'" Hà "': " Hà ",
        "null": None,
        '"null"': "null",
        "7": "7",
        "12345678.0": "12345678.0",
        "-0": "-0",
        "1e999": "1e999",
        "true": "true",
        '{"b": 1.50, "a": [-0, "😀"]}': '{"b":1.50,"a":[-0,"😀"]}',
    }
    assert (
        parse_field_values(spark, CUSTOMERS, "tax_code", expected, "tax_code")
        == expected
    )


def test_numbers_may_be_quoted_but_must_be_json_numbers(spark):
    expected = {"12": 12.0, '"12.5"': 12.5, '"-1E3"': -1000.0}
    expected |= dict.fromkeys(
        ['""', '"12,5"', '"1d"', '"NaN"', '" 1"', '"0x10"', "true", "[1]"]
    )
    assert (
        parse_field_values(spark, PRODUCTS, "unit_price", expected, "unit_price")
        == expected
    )


def test_double_overflow_parses_as_infinity_quoted_or_unquoted(spark):
    expected = {
        "1e999": (math.inf, []),
        '"1e999"': (math.inf, []),
        "-1e999": (-math.inf, []),
    }
    actual = parse_field_values(
        spark, PRODUCTS, "unit_price", expected, "unit_price", "unreadable"
    )
    assert actual == expected
    staged_df = make_staged_df(
        spark, [f'{{"{LINE_ITEMS_FIELD}": [{{"total": 1e999}}]}}']
    )
    orders = parse_records(staged_df, ORDERS, [], ["total_amount"])
    assert explode_lines(orders).first().total_amount == math.inf


@pytest.mark.parametrize(
    "number", ["0.12345678901234567890123", "1e999", "[ -1E-999]", "0.1"]
)
def test_staging_preserves_numeric_precision_in_unmapped_fields(spark, number):
    record = f'{{"id": 1, "unread": {number}}}'
    pages = spark.createDataFrame(
        [("products", f'{{"data": [{record}]}}')], ["entity", "body"]
    )
    (payload,) = parse_pages(pages).select(extract_element_json()).first()[0]
    assert json.loads(payload, parse_float=Decimal) == json.loads(
        record, parse_float=Decimal
    )


@pytest.mark.parametrize(
    ("entity", "renamed"), RENAMED_FIELDS.items(), ids=model.ENTITY_NAMES
)
def test_source_fields_map_to_expected_columns(entity, renamed):
    fields = (*entity.source_fields, *entity.line_fields)
    assert [
        f"{f.source}>{f.column}" for f in fields if f.source != f.column
    ] == renamed.split()


def test_timestamps_are_parsed_as_local_time_and_utc(spark):
    local_time = datetime(2024, 1, 2, 3, 4, 5)
    expected = {
        '"2024-01-02T03:04:05+07:00"': (local_time, datetime(2024, 1, 1, 20, 4, 5)),
        '"2024-01-02 03:04:05-00:30"': (local_time, datetime(2024, 1, 2, 3, 34, 5)),
        '"2024-01-02T03:04:05.0000009Z"': (local_time, local_time),
        '"2024-01-02"': (datetime(2024, 1, 2), datetime(2024, 1, 2)),
        '"2023-02-29"': (None, None),
        '"2024"': (None, None),
    }
    actual = parse_field_values(
        spark, ORDERS, "modified_date", expected, "modified_date", "modified_at"
    )
    assert actual == expected


def test_duplicate_json_keys_use_last_value(spark):
    records = parse_records(
        make_staged_df(spark, ['{"id": 1, "id": 2}', '{"id": 1, "id": null}']), ORDERS
    )
    assert [row.sale_order_id for row in records.collect()] == ["2", None]


def test_line_items_must_be_objects_in_an_array(spark):
    line_item_values = [
        [None, 7, {"id": 1, "amount": "x"}, "{}"],
        [],
        None,
        {"id": 2},
        "[]",
    ]
    staged_df = make_staged_df(
        spark,
        [json.dumps({"id": 9, LINE_ITEMS_FIELD: lines}) for lines in line_item_values],
    )
    orders = parse_records(staged_df, ORDERS, line_columns=LINE_COLUMNS)
    rows = orders.collect()
    assert [row.bad_line_list for row in rows] == [False, False, False, True, True]
    assert rows[0].unreadable == [(2, "amount", "x")]
    assert explode_lines(orders).select("line_position", "order_item_id").collect() == [
        (2, "1")
    ]


def test_json_text_preserves_quotes_and_null_literals(spark):
    staged_df = make_staged_df(
        spark, [r'{"id": null, "account_name": "Hà\u000a\"", "tax_code": 7}']
    )
    columns = ["customer_id", "customer_name", "province", "tax_code"]
    row = fields_as_json_text(staged_df, CUSTOMERS, columns).first()
    assert row == ("null", r'"Hà\n\""', None, "7")


scalars = st.none() | st.booleans() | st.integers() | st.floats(-1e30, 1e30) | st.text()
values = st.recursive(
    scalars, lambda children: st.lists(children) | st.dictionaries(st.text(), children)
)
products = st.fixed_dictionaries(
    {}, optional={field.source: values for field in PRODUCTS.fields}
)
indents = st.sampled_from([None, 1])
spellings = st.builds(json.dumps, products, ensure_ascii=st.booleans(), indent=indents)


@settings(
    max_examples=10,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(texts=st.lists(spellings, min_size=20, max_size=40))
def test_json_parsing_matches_python_reference(spark, texts):
    rows = (
        parse_records(make_staged_df(spark, texts), PRODUCTS)
        .select(PRODUCTS.table.columns)
        .collect()
    )
    assert [row.asDict() for row in rows] == [
        Record(PRODUCTS, parse_json(text)).row for text in texts
    ]
