"""Audit trails of all record versions delivered by the source, before deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from starloom.model import CONTACTS, DIM_CONTACTS, FACT_LINES, LINE_COLUMNS, ORDERS
from starloom.sources.folders import open_tables, read_records
from starloom.sources.records import explode_lines, filter_keyed_records


def distinct_contact_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return distinct typed versions of staged contacts, with delivery counts and time ranges."""
    contacts_df = filter_keyed_records(
        read_records(open_tables(spark, folder), CONTACTS), CONTACTS
    )
    return contacts_df.groupBy(DIM_CONTACTS.columns).agg(
        count("*").alias("deliveries"),
        F.min("extracted_at").alias("first_extracted_at"),
        F.max("extracted_at").alias("last_extracted_at"),
    )


def flatten_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each staged order version into one typed row per line, with its array position."""
    orders_df = filter_keyed_records(
        read_records(open_tables(spark, folder), ORDERS, [], LINE_COLUMNS), ORDERS
    )
    lines_df = explode_lines(
        orders_df, "sale_order_id", "modified_date", "extracted_at"
    )
    return lines_df.selectExpr(
        *FACT_LINES.columns, "line_position AS position", "extracted_at"
    )
