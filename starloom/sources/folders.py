"""Read job inputs from a live warehouse or a plain directory of Parquet tables."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from starloom import model
from starloom.model import ENTITIES, Entity, Table
from starloom.operators.partitioning import repartition_small_scan
from starloom.session import new_scratch_path
from starloom.sources.files import HadoopFileSystem
from starloom.sources.records import StagedFrames, parse_records
from starloom.sources.warehouse import Snapshot, Warehouse

# Export name of each table. In a plain directory, the table is stored at `<name>.parquet`.
EXPORT_NAMES = {
    model.DIM_CUSTOMERS.name: "wh_customers",
    model.DIM_PRODUCTS.name: "wh_products",
    model.DIM_EMPLOYEES.name: "wh_employees",
    model.FACT_ORDERS.name: "wh_sale_orders",
    model.FACT_LINES.name: "wh_order_items",
    model.WATERMARKS.name: "etl_metadata",
    model.PAGES.name: "api_pages",
    **{entity.staged.name: entity.staged.name for entity in ENTITIES},
}


def open_tables(spark: SparkSession, folder: str) -> Snapshot:
    """Return a snapshot of the tables in `folder`. Only the tables a job reads need to exist."""
    warehouse = Warehouse(spark, folder)
    snapshot = warehouse.snapshot()
    if snapshot.version:
        return snapshot
    paths = {
        table: [f"{warehouse.root}/{name}.parquet"]
        for table, name in EXPORT_NAMES.items()
    }
    return Snapshot(spark, paths)


def shallow_clone(source: Snapshot, *tables: Table) -> Warehouse:
    """Create a warehouse on shared storage, initialized with `tables` from `source`.

    No data is copied, and writes to the clone do not affect `source`.
    """
    warehouse = Warehouse(source.spark, new_scratch_path(source.spark, "warehouse"))
    if tables:
        with warehouse.transaction() as txn:
            for table in tables:
                txn.inherit(table, source)
    return warehouse


def import_tables(spark: SparkSession, folder: str, warehouse: str) -> None:
    """Initialize a warehouse from Parquet tables, which are referenced in place and not modified.

    Tables missing from `folder` are created by the first run.
    """
    source = open_tables(spark, folder)
    fs = HadoopFileSystem(spark, folder)
    with Warehouse(spark, warehouse).transaction() as txn:
        if txn.paths:
            raise FileExistsError(f"{warehouse} already holds a warehouse")
        for table in (*model.STAR_SCHEMA, model.WATERMARKS):
            txn.adopt(
                table, [path for path in source.paths_of(table) if fs.exists(path)]
            )


def read_staged(source: Snapshot, entity: Entity) -> DataFrame:
    """Read an entity's staging table, repartitioning small scans for parsing."""
    return repartition_small_scan(source.read(entity.staged))


def read_records(
    source: Snapshot,
    entity: Entity,
    columns: Collection[str] | None = None,
    line_columns: Collection[str] = (),
) -> DataFrame:
    """Read an entity's staging table and parse it with `parse_records`."""
    return parse_records(read_staged(source, entity), entity, columns, line_columns)


def read_all_staged(source: Snapshot) -> StagedFrames:
    """Read the staging table of every entity."""
    return {entity: read_staged(source, entity) for entity in ENTITIES}


def get_landing_path(source: Snapshot) -> str:
    """Return the path of the raw API pages table."""
    if not source.has(model.PAGES):
        raise FileNotFoundError(
            f"This job needs a folder that holds {model.PAGES.name}.parquet"
        )
    return source.paths_of(model.PAGES)[0]


def read_pages(source: Snapshot) -> DataFrame:
    """Read the raw API pages table, repartitioning small scans for parsing."""
    return repartition_small_scan(source.read(model.PAGES))
