"""Simulations on real data that show runs are atomic and idempotent, and maintenance lossless."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, year

from starloom import model
from starloom.model import FACT_LINES, FACT_ORDERS, ORDERS, PRODUCTS, WATERMARKS
from starloom.operators.merge import union_by_name
from starloom.plans import maintenance
from starloom.plans.dimensions import load_dimension
from starloom.plans.extract import count_staged_records
from starloom.plans.runs import run_daily, run_load
from starloom.plans.transform import load_staged
from starloom.plans.watermarks import store_watermarks, lookup_watermark
from starloom.session import checkpoint_dataframe
from starloom.sources.folders import read_all_staged
from starloom.sources.records import StagedFrames
from starloom.sources.warehouse import Snapshot, Warehouse

_CATALOG_SUMMARY_SCHEMA = (
    "phase string, object_name string, column_names string, row_count bigint, total_amount double,"
    " last_modified timestamp_ntz"
)


class RehearsedFailure(Exception):
    """Raised to abort a run deliberately."""


def fail_after_orders(step: str) -> None:
    """Inject a worst-case failure: after the new orders are written, but before their lines."""
    if step == "orders":
        raise RehearsedFailure


def simulate_failure(
    spark: SparkSession, staged: StagedFrames, warehouse_path: str
) -> DataFrame:
    """Fail a load midway, retry it, and return the orders visible to a reader in each `phase`."""
    with suppress(RehearsedFailure):
        run_load(staged, Warehouse(spark, warehouse_path), fail_after_orders)
    warehouse = Warehouse(spark, warehouse_path)
    failure_summary = _summarise_visible_orders(warehouse.snapshot(), "stopped")
    return failure_summary.unionByName(
        _summarise_visible_orders(run_load(staged, warehouse), "resumed")
    )


def simulate_rerun(
    spark: SparkSession, landing_path: str, warehouse_path: str
) -> DataFrame:
    """Run the daily job twice on the same pages, and return each run's staged count per entity."""
    first_counts = count_staged_records(run_daily(spark, landing_path, warehouse_path))
    second_snapshot = run_daily(spark, landing_path, warehouse_path)
    return (
        first_counts.withColumnRenamed("staged", "first_staged")
        .join(
            count_staged_records(second_snapshot).withColumnRenamed(
                "staged", "second_staged"
            ),
            "entity",
        )
        .withColumn(
            "last_modified",
            lookup_watermark(second_snapshot.read(WATERMARKS), col("entity")),
        )
    )


def simulate_publication(
    source: Snapshot, warehouse: Warehouse, namespace: str
) -> DataFrame:
    """Publish a warehouse, then load the batches staged in `source` without republishing.

    Returns a summary of every catalog object visible to a new session in each `phase`.
    """
    maintenance.publish_catalog(warehouse, namespace)
    initial_summary = _summarise_visible_catalog(warehouse.spark, namespace, "stored")
    with warehouse.transaction() as changes:
        for batch in model.STAGED_BATCHES:
            changes.inherit(batch, source)
        store_watermarks(changes, load_staged(changes, read_all_staged(changes)))
    return initial_summary.unionByName(
        _summarise_visible_catalog(warehouse.spark, namespace, "loaded")
    )


def simulate_compaction(staged: StagedFrames, warehouse: Warehouse) -> DataFrame:
    """Load the products, load the orders in one run per extraction month, then compact.

    Returns content and storage statistics for the affected tables in each `phase`.
    """
    tables = (model.DIM_PRODUCTS, model.DIM_EMPLOYEES, FACT_ORDERS, FACT_LINES)

    def build_report(phase: str) -> DataFrame:
        storage_df = maintenance.storage_report(warehouse, tables)
        return checkpoint_dataframe(storage_df.select(lit(phase).alias("phase"), "*"))

    with warehouse.transaction() as changes:
        load_dimension(changes, PRODUCTS, staged[PRODUCTS])
    month_expr = year("extracted_at") * 12 + F.month("extracted_at")
    for (month,) in sorted(staged[ORDERS].select(month_expr).distinct().collect()):
        with warehouse.transaction() as changes:
            load_staged(changes, {ORDERS: staged[ORDERS].filter(month_expr == month)})
    pre_compaction_report = build_report("loaded")
    maintenance.compact(warehouse, tables)
    return pre_compaction_report.unionByName(build_report("compacted"))


def _summarise_visible_catalog(
    spark: SparkSession, namespace: str, phase: str
) -> DataFrame:
    reader_session = spark.newSession()

    def summarise_view(name: str) -> DataFrame:
        df = reader_session.table(f"{namespace}.{name}")
        return maintenance.summarise(df, name).selectExpr(
            f"'{phase}' AS phase",
            "name AS object_name",
            f"'{','.join(df.columns)}' AS column_names",
            "* EXCEPT (name)",
        )

    view_names = [
        row.viewName
        for row in reader_session.sql(f"SHOW VIEWS IN {namespace}").collect()
    ]
    # Collect now, before the next commit changes the data. There is only one row per view.
    return spark.createDataFrame(
        union_by_name(map(summarise_view, view_names)).toArrow(),
        _CATALOG_SUMMARY_SCHEMA,
    )


def _summarise_visible_orders(snapshot: Snapshot, phase: str) -> DataFrame:
    line_totals = (
        snapshot.read(FACT_LINES)
        .groupBy("sale_order_id")
        .agg(count("*").alias("line_count"), F.sum("total_amount").alias("line_total"))
    )
    orders = snapshot.read(FACT_ORDERS).join(line_totals, "sale_order_id", "left")
    return orders.select(
        lit(phase).alias("phase"),
        "sale_order_id",
        "status",
        "modified_date",
        coalesce("line_count", lit(0)).alias("line_count"),
        "line_total",
        lookup_watermark(snapshot.read(WATERMARKS), lit(ORDERS.name)).alias(
            "watermark"
        ),
    )
