"""Point-in-time sales attribution, compared with attribution by current customer attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, first, lead, struct

from starloom.history.timelines import states_by_batch
from starloom.model import CUSTOMERS, DIM_CUSTOMERS, FACT_ORDERS, ORDERS
from starloom.operators.partitioning import prepare_for_skew_join
from starloom.plans.calendar import read_calendar
from starloom.session import checkpoint_dataframe, run_concurrently
from starloom.sources.folders import open_tables, read_records
from starloom.sources.records import filter_keyed_records, filter_loadable_orders

_ATTRIBUTION_COLUMNS = ["province", "owner_name"]


def sales_as_booked(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order with its customer's province and owner, both as of booking and current.

    `booked_at` is the time of the first batch containing the order. It is null for already stored
    orders, which are attributed using the stored customers. An order is `restated` if later
    customer updates changed its province or owner. If customers share a code, the lowest id is used.
    """
    source = open_tables(spark, folder)
    order_cols = ["order_date", "customer_code", "total_amount"]
    tracked_cols = ["customer_code", *_ATTRIBUTION_COLUMNS]
    order_states_df = states_by_batch(
        source.read(FACT_ORDERS).select("sale_order_id", *order_cols),
        filter_loadable_orders(
            read_records(source, ORDERS, order_cols), read_calendar(source)
        ),
        "sale_order_id",
    )
    customer_states_df = states_by_batch(
        source.read(DIM_CUSTOMERS).select("customer_id", *tracked_cols),
        filter_keyed_records(read_records(source, CUSTOMERS, tracked_cols), CUSTOMERS),
        "customer_id",
    )
    orders_df, customers_df = run_concurrently(
        spark,
        lambda: checkpoint_dataframe(
            _add_validity_periods(order_states_df, "sale_order_id").filter(
                "valid_to IS NULL"
            )
        ),
        lambda: checkpoint_dataframe(
            _add_validity_periods(customer_states_df, "customer_id")
        ),
    )
    orders_df = orders_df.selectExpr(
        "sale_order_id", *order_cols, "first_at AS booked_at"
    )

    lowest_id_customer = F.min(struct("customer_id", *_ATTRIBUTION_COLUMNS))
    # Run the as-of lookup once per customer code and batch rather than once per order.
    as_of_df = (
        orders_df.select("customer_code", "booked_at")
        .distinct()
        .join(customers_df, "customer_code")
        .filter("extracted_at IS NULL OR extracted_at <= booked_at")
        .filter("(valid_to <= booked_at) IS NOT TRUE")
        .groupBy(col("customer_code").alias("code"), col("booked_at").alias("time"))
        .agg(lowest_id_customer.alias("past"))
    )
    current_df = (
        customers_df.filter("valid_to IS NULL")
        .groupBy("customer_code")
        .agg(lowest_id_customer.alias("present"))
    )
    return (
        orders_df.join(
            prepare_for_skew_join(as_of_df),
            expr("customer_code = code AND booked_at <=> time"),
            "left",
        )
        .join(prepare_for_skew_join(current_df), "customer_code", "left")
        .selectExpr(
            *orders_df.columns,
            "past.province AS province_then",
            "past.owner_name AS owner_then",
            "present.province AS province_now",
            "present.owner_name AS owner_now",
            "NOT (province_then <=> province_now AND owner_then <=> owner_now) AS restated",
        )
    )


def _add_validity_periods(states_df: DataFrame, key: str) -> DataFrame:
    """Add `valid_to` for each state and `first_at` for each key (null if already stored)."""
    history_window = Window.partitionBy(key).orderBy("extracted_at")
    return states_df.withColumns(
        {
            "valid_to": lead("extracted_at").over(history_window),
            "first_at": first("extracted_at").over(history_window),
        }
    )
