"""Row-level change feeds that compare staged orders with the stored fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.model import FACT_LINES, FACT_ORDERS, LINE_COLUMNS, ORDERS
from starloom.operators.merge import join_versions_by_key
from starloom.plans.calendar import read_calendar
from starloom.session import checkpoint_dataframe
from starloom.sources.folders import open_tables, read_records
from starloom.sources.records import distinct_lines, get_latest_orders


def order_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each staged order as inserted, updated or unchanged and list its changed columns."""
    source = open_tables(spark, folder)
    latest_df = get_latest_orders(read_records(source, ORDERS), read_calendar(source))
    joined_df = join_versions_by_key(
        source.read(FACT_ORDERS), latest_df, ["sale_order_id"], "right"
    )
    changed_cols_sql = ", ".join(
        f"IF(old.{column} <=> new.{column}, NULL, '{column}')"
        for column in sorted(FACT_ORDERS.columns)
    )
    return joined_df.selectExpr(
        "sale_order_id",
        """CASE WHEN old IS NULL THEN 'insert'
                WHEN old = new THEN 'unchanged'
                ELSE 'update' END AS change""",
        f"IF(old IS NULL, '', concat_ws(',', {changed_cols_sql})) AS changed_columns",
        "old.status AS old_status",
        "new.status AS new_status",
        "zeroifnull(new.total_amount) - zeroifnull(old.total_amount) AS amount_delta",
    )


def line_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order lines added, changed or removed by the staged orders.

    The source sends no delete events: a removed line is just absent from the order's next version.
    """
    source = open_tables(spark, folder)
    records_df = read_records(source, ORDERS, ["order_date"], LINE_COLUMNS)
    latest_df = get_latest_orders(records_df, read_calendar(source))
    latest_df = checkpoint_dataframe(
        latest_df.select("sale_order_id", "modified_date", "lines")
    )
    stored_lines_df = (
        source.read(FACT_LINES)
        .select("sale_order_id", *LINE_COLUMNS)
        .join(latest_df, "sale_order_id", "left_semi")
    )
    join_keys = ["sale_order_id", "order_item_id"]
    return (
        join_versions_by_key(stored_lines_df, distinct_lines(latest_df), join_keys)
        .filter("NOT old <=> new")
        .selectExpr(
            *join_keys,
            """CASE WHEN old IS NULL THEN 'added'
                    WHEN new IS NULL THEN 'removed'
                    ELSE 'changed' END AS change""",
            "old.product_code AS old_product_code",
            "new.product_code AS new_product_code",
            "old.total_amount AS old_total",
            "new.total_amount AS new_total",
        )
    )
