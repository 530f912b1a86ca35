"""Aggregation helpers for monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

# Running order count and amount, supporting both additions and retractions.
ORDER_TOTALS_SCHEMA = {
    "order_count": "bigint",
    "amount_exact": "decimal(38, 6)",
    "amount_rest": "double",
}


def sum_or_zero(column: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(column), lit(0.0))


def signed_order_totals(amount: str, sign: str) -> list[Column]:
    """Return one order's deltas for `ORDER_TOTALS_SCHEMA`. `sign` is SQL evaluating to 1 or -1.

    A running total of doubles accumulates rounding error as amounts are added and retracted, and
    one huge mistyped amount causes permanent precision loss. The amount is therefore split into a
    decimal and a remainder (usually 0) that the decimal cannot hold, which are summed separately.
    """
    decimal_sql = f"zeroifnull(try_cast({sign} * {amount} AS decimal(24, 6)))"
    return [
        expr(sign).alias("order_count"),
        expr(f"{decimal_sql} AS amount_exact"),
        expr(
            f"zeroifnull({sign} * {amount}) - CAST({decimal_sql} AS double) AS amount_rest"
        ),
    ]


def sum_order_totals() -> list[Column]:
    """Return aggregate expressions that sum each `ORDER_TOTALS_SCHEMA` column."""
    return [
        F.sum(column).cast(type_).alias(column)
        for column, type_ in ORDER_TOTALS_SCHEMA.items()
    ]


def combine_amount_parts() -> Column:
    """Combine the decimal part and the remainder into the total amount."""
    return expr("CAST(amount_exact AS double) + amount_rest")
