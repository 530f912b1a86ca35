"""Helpers for comparing results as multisets of rows."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame


def collect_rows(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def assert_same_rows(actual: DataFrame | list[dict], expected: Iterable[dict]) -> None:
    """Assert that rows match in any order, tolerating rounding errors in floating-point sums."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        differences = {
            c: (actual_row[c], expected_row[c])
            for c in actual_row
            if not _is_close(actual_row[c], expected_row[c])
        }
        assert (
            not differences
        ), f"{differences} in {actual_row}; {len(actual)} rows for {len(expected)}"
    assert len(actual) == len(expected), (
        actual[len(expected) :] or expected[len(actual) :]
    )[:3]


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, int | float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7)
    return actual == expected


def _sort_key(row: dict) -> tuple:
    values = [row[column] for column in sorted(row)]
    is_number = [isinstance(value, int | float) for value in values]
    return (
        [
            _format_value(value)
            for value, numeric in zip(values, is_number)
            if not numeric
        ],
        is_number,
        [round(value, 4) for value, numeric in zip(values, is_number) if numeric],
    )


def _format_value(value: object) -> str:
    return value.isoformat() if isinstance(value, datetime) else repr(value)
