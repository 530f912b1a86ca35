"""Dimension loads (SCD type 1). Newer records overwrite existing rows; nothing is deleted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from starloom.model import DIM_EMPLOYEES, DIM_PRODUCTS, PRODUCTS, Entity
from starloom.operators.merge import first_per_key
from starloom.operators.partitioning import prepare_for_skew_join
from starloom.plans import rejects
from starloom.session import run_concurrently
from starloom.sources.records import get_latest_records, parse_records
from starloom.sources.warehouse import Transaction

EMPLOYEE_COLUMNS = ("employee_code", "employee_name")


def load_dimension(
    changes: Transaction, entity: Entity, staged: DataFrame
) -> DataFrame:
    """Upsert the latest record for each key, and append parse failures to the rejects.

    Returns the parsed records, which are computed only once.
    """
    records = _read_staged_records(changes, entity, staged)
    _upsert_latest(changes, entity, records)
    return records


def load_dimension_alone(
    changes: Transaction, entity: Entity, staged: DataFrame
) -> None:
    """Like `load_dimension`, but flush rejects concurrently. Use when no other load adds any."""
    records = _read_staged_records(changes, entity, staged)
    run_concurrently(
        changes.spark, lambda: _upsert_latest(changes, entity, records), changes.flush
    )


def _read_staged_records(
    changes: Transaction, entity: Entity, staged: DataFrame
) -> DataFrame:
    records = changes.spool(parse_records(staged, entity))
    rejects.append_rejects(changes, rejects.find_parse_rejects(records, entity))
    return records


def _upsert_latest(changes: Transaction, entity: Entity, records: DataFrame) -> None:
    latest_df = get_latest_records(records, entity)
    if entity is PRODUCTS:
        _upsert_products(changes, latest_df)
    else:
        changes.upsert(entity.table, latest_df)


def _upsert_products(changes: Transaction, incoming_df: DataFrame) -> None:
    """Upsert products, rejecting code conflicts because order lines join on the product code."""
    flagged_df = changes.spool(
        flag_code_conflicts(changes.read(DIM_PRODUCTS), incoming_df)
    )
    rejects.append_rejects(
        changes, rejects.find_rejects(flagged_df, PRODUCTS, rejects.contested_code())
    )
    changes.upsert(DIM_PRODUCTS, flagged_df.filter("NOT is_contested"))


def flag_code_conflicts(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Add `is_contested`: the product's new code is used by another existing or incoming one."""
    key_cols = ["product_id", "product_code"]
    duplicate_codes = (
        existing_df.select(key_cols)
        .union(incoming_df.select(key_cols))
        .groupBy("product_code")
        .agg(expr("min(product_id) != max(product_id) AS is_shared"))
        .filter("is_shared")
    )
    return (
        incoming_df.join(
            existing_df.selectExpr("product_id", "product_code AS held"),
            "product_id",
            "left",
        )
        .join(prepare_for_skew_join(duplicate_codes), "product_code", "left")
        .selectExpr(
            *incoming_df.columns,
            "is_shared IS TRUE AND NOT product_code <=> held AS is_contested",
        )
    )


def employee_aggregates() -> list[Column]:
    """Return aggregates for the latest employee name and `modified_date` in a group of orders.

    The name ignores records with a null name or timestamp. Ties resolve to the greatest name.
    """
    has_name_and_time = "employee_name IS NOT NULL AND modified_date IS NOT NULL"
    latest_expr = (
        f"max(IF({has_name_and_time}, struct(modified_date, employee_name), NULL))"
    )
    return [
        expr(f"{latest_expr}.employee_name AS employee_name"),
        F.max("modified_date").alias("modified_date"),
    ]


def derive_employees(orders: DataFrame) -> DataFrame:
    """Derive one row per employee from parsed orders, using the latest batch each appears in."""
    per_batch_df = (
        orders.filter("employee_code IS NOT NULL")
        .groupBy("employee_code", "extracted_at")
        .agg(*employee_aggregates())
    )
    latest_df = first_per_key(per_batch_df, ["employee_code"], [desc("extracted_at")])
    return latest_df.select(DIM_EMPLOYEES.columns)


def load_employees(changes: Transaction, orders: DataFrame) -> None:
    """Upsert employees derived from parsed orders, since the CRM has no employee listing."""
    changes.upsert(DIM_EMPLOYEES, derive_employees(orders))
