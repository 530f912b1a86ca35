"""Customer and order change history across batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lag,
    lead,
    row_number,
    sequence,
    struct,
)

from starloom.functions.amounts import (
    ORDER_TOTALS_SCHEMA,
    sum_order_totals,
    combine_amount_parts,
    signed_order_totals,
)
from starloom.functions.dates import seconds_between
from starloom.model import CUSTOMERS, DIM_CUSTOMERS, FACT_ORDERS, ORDERS
from starloom.operators.merge import first_per_key
from starloom.operators.stays import collapse_consecutive_states
from starloom.plans.calendar import read_calendar
from starloom.sources.folders import open_tables, read_records
from starloom.sources.records import (
    filter_keyed_records,
    filter_loadable_orders,
    newest_first,
    latest_in_batch_first,
)


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 history of each customer's province, account type and owner.

    The regular load overwrites these attributes. `valid_from` is null for the stored version, and
    `valid_to` is null for the current one.
    """
    source = open_tables(spark, folder)
    tracked_cols = ["province", "account_type", "owner_name"]
    states_df = states_by_batch(
        source.read(DIM_CUSTOMERS).select("customer_id", *tracked_cols),
        filter_keyed_records(read_records(source, CUSTOMERS, tracked_cols), CUSTOMERS),
        "customer_id",
    )
    history_window = Window.partitionBy("customer_id").orderBy("extracted_at")
    state = struct(*tracked_cols)
    return (
        states_df.withColumn(
            "repeats", state.eqNullSafe(lag(state).over(history_window))
        )
        .filter("NOT repeats")
        .select(
            "customer_id",
            row_number().over(history_window).alias("version_no"),
            *tracked_cols,
            col("extracted_at").alias("valid_from"),
            lead("extracted_at").over(history_window).alias("valid_to"),
        )
    )


def status_backlog_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order count and total amount per status after each staged batch.

    To avoid rebuilding the order table per batch, each order state emits a positive delta when it
    begins and a negative delta when it ends. The backlog is the running sum of these deltas.
    """
    source = open_tables(spark, folder)
    records_df = read_records(source, ORDERS, ["order_date", "status", "total_amount"])
    states_df = states_by_batch(
        source.read(FACT_ORDERS).select("sale_order_id", "status", "total_amount"),
        filter_loadable_orders(records_df, read_calendar(source)),
        "sale_order_id",
    )
    history_window = Window.partitionBy("sale_order_id").orderBy("extracted_at")
    deltas_df = (
        states_df.withColumn("until", lead("extracted_at").over(history_window))
        .selectExpr(
            "status",
            "total_amount",
            "stack(2, extracted_at, 1, until, -1) AS (at, sign)",
        )
        .filter("sign = 1 OR at IS NOT NULL")
        .select(
            "status",
            col("at").alias("extracted_at"),
            *signed_order_totals("total_amount", "sign"),
        )
        .groupBy("status", "extracted_at")
        .agg(*sum_order_totals())
    )

    # From here on there is at most one row per status and batch. The stored state is batch 0.
    batches_df = source.read(ORDERS.staged).select("extracted_at").distinct()
    batches_df = batches_df.withColumn(
        "batch", row_number().over(Window.orderBy("extracted_at"))
    )
    status_window = Window.partitionBy("status").orderBy("batch")
    last_batch = batches_df.select(count("*")).scalar()
    running_totals_df = (
        deltas_df.join(batches_df, "extracted_at", "left")
        .fillna({"batch": 0})
        .select(
            "status",
            "batch",
            coalesce(lead("batch").over(status_window) - 1, last_batch).alias(
                "holds_until"
            ),
            *(
                F.sum(column).over(status_window).alias(column)
                for column in ORDER_TOTALS_SCHEMA
            ),
        )
    )
    return (
        running_totals_df.filter("order_count > 0")
        .withColumn("batch", explode(sequence("batch", "holds_until")))
        .join(batches_df, "batch")
        .select(
            "extracted_at",
            "status",
            "order_count",
            combine_amount_parts().alias("total_amount"),
        )
    )


def order_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the frequency and duration in hours of each order status transition.

    Versions are ordered by modification time, not arrival time.
    """
    records_df = filter_keyed_records(
        read_records(open_tables(spark, folder), ORDERS, ["status"]), ORDERS
    )
    versions_df = first_per_key(
        records_df.filter("modified_at IS NOT NULL"),
        ["sale_order_id", "modified_at"],
        newest_first(),
    )
    hours = (
        seconds_between("stay.modified_at", "next_stay.modified_at").cast("double")
        / 3600
    )
    return (
        collapse_consecutive_states(
            versions_df, "sale_order_id", "modified_at", "status"
        )
        .filter("next_stay IS NOT NULL")
        .groupBy(
            expr("stay.status AS from_status"), expr("next_stay.status AS to_status")
        )
        .agg(
            count("*").alias("transition_count"),
            count_distinct("sale_order_id").alias("order_count"),
            avg(hours).alias("avg_hours"),
            F.max(hours).alias("max_hours"),
        )
    )


def states_by_batch(stored_df: DataFrame, records_df: DataFrame, key: str) -> DataFrame:
    """Union the stored rows (with a null `extracted_at`) with the latest record per key and batch.

    This bounds the rows per key by the number of batches, regardless of how many versions it has.
    """
    latest_df = first_per_key(
        records_df, [key, "extracted_at"], latest_in_batch_first()
    )
    return latest_df.select(*stored_df.columns, "extracted_at").unionByName(
        stored_df, allowMissingColumns=True
    )
