"""Job entry points that run pipelines and loads against a folder of tables.

These jobs never modify `folder`. Each loads into a shallow clone on shared storage and returns
what it wrote there. To update a warehouse in place, use `starloom.plans.runs`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starloom import model
from starloom.model import (
    CUSTOMERS,
    ORDERS,
    PRODUCTS,
    STAR_SCHEMA,
    WATERMARKS,
    Entity,
    Table,
)
from starloom.operators.merge import union_by_name
from starloom.plans import dimensions, drills, extract, facts, merge_modes, runs, views
from starloom.plans.calendar import (
    extend_date_dimension,
    create_calendar,
    read_calendar,
)
from starloom.plans.change_report import compare_snapshots
from starloom.plans.transform import load_staged
from starloom.plans.watermarks import store_watermarks
from starloom.session import run_concurrently, new_scratch_path
from starloom.sources.folders import (
    get_landing_path,
    open_tables,
    read_all_staged,
    read_pages,
    read_records,
    read_staged,
    shallow_clone,
)
from starloom.sources.records import (
    union_entities,
    filter_keyed_records,
    filter_loadable_orders,
    parse_records,
)
from starloom.sources.warehouse import Snapshot


def daily_incremental_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily pipeline from fetched pages to published views. Returns the line-level view."""
    source = open_tables(spark, folder)
    warehouse = shallow_clone(source, *STAR_SCHEMA, WATERMARKS)
    runs.run_daily(spark, get_landing_path(source), warehouse.root)
    return spark.table(views.ITEM_VIEW.name)


def backfill_from_date(
    spark: SparkSession, folder: str, start_date: str = runs.DEFAULT_BACKFILL_START
) -> DataFrame:
    """Backfill all changes since `start_date`, and return the order-level view."""
    source = open_tables(spark, folder)
    warehouse = shallow_clone(source, *STAR_SCHEMA, WATERMARKS)
    runs.run_backfill(spark, get_landing_path(source), warehouse.root, start_date)
    return spark.table(views.SALES_VIEW.name)


def first_full_load(spark: SparkSession, folder: str) -> DataFrame:
    """Build a new warehouse from the pages. Returns the key and timestamp of each row written."""
    source = open_tables(spark, folder)
    snapshot = runs.run_daily(
        spark, get_landing_path(source), shallow_clone(source).root
    )
    time_cols = {
        table: "modified_date" for table in STAR_SCHEMA if table is not model.DIM_DATE
    }
    return union_by_name(
        snapshot.read(table).selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.key} AS row_key",
            f"{time_col} AS modified_date",
        )
        for table, time_col in {**time_cols, WATERMARKS: "last_modified"}.items()
    )


def extract_to_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the records that are newer than the watermarks, and return the staged rows."""
    source = open_tables(spark, folder)
    warehouse = shallow_clone(source, WATERMARKS)
    runs.run_extract(read_pages(source), warehouse)
    return extract.staged_records(warehouse.snapshot()).select(
        "entity", "page_id", "position", "record_key", "modified_at", "data"
    )


def transform_staged_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Load all staged batches into the star schema, and return a per-table change report."""
    source = open_tables(spark, folder)
    warehouse = shallow_clone(source, *STAR_SCHEMA, *model.STAGED_BATCHES)
    with warehouse.transaction() as changes:
        load_staged(changes, read_all_staged(changes))
    snapshot = warehouse.snapshot()
    views.publish_all(snapshot)
    return compare_snapshots(source, snapshot, STAR_SCHEMA)


def resume_failed_run(spark: SparkSession, folder: str) -> DataFrame:
    """Fail a load between orders and lines, retry it, and return the orders after each attempt."""
    source = open_tables(spark, folder)
    staged = {entity: read_staged(source, entity) for entity in (PRODUCTS, ORDERS)}
    warehouse = shallow_clone(source, *STAR_SCHEMA, WATERMARKS)
    return drills.simulate_failure(spark, staged, warehouse.root)


def rerun_same_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily job twice on the same pages, and count the records each run staged."""
    source = open_tables(spark, folder)
    warehouse = shallow_clone(source, *STAR_SCHEMA, WATERMARKS)
    return drills.simulate_rerun(spark, get_landing_path(source), warehouse.root)


def publish_sales_view(spark: SparkSession, folder: str) -> DataFrame:
    """Register and return `v_sales_analysis`: orders with customer, employee and calendar."""
    return views.publish_view(open_tables(spark, folder), views.SALES_VIEW)


def publish_item_view(spark: SparkSession, folder: str) -> DataFrame:
    """Register and return `v_item_analysis`: lines with their order, product and customer."""
    return views.publish_view(open_tables(spark, folder), views.ITEM_VIEW)


def preview_sales_view(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most recently modified rows of the order-level view."""
    return views.get_latest_sales(open_tables(spark, folder))


def publish_bi_extract(
    spark: SparkSession, folder: str, destination: str | None = None
) -> DataFrame:
    """Export both reporting views partitioned by month, and return the export manifest.

    Overwrites any existing extract at `destination`, which defaults to a new scratch folder.
    """
    destination = destination or new_scratch_path(spark, "extract")
    views.export_views(open_tables(spark, folder), destination)
    return views.export_manifest(spark, destination)


def publish_warehouse_catalog(
    spark: SparkSession, folder: str, namespace: str = "starloom_trial"
) -> DataFrame:
    """Publish the catalog, and summarise it before and after loading the staged batches."""
    source = open_tables(spark, folder)
    warehouse = shallow_clone(source, *STAR_SCHEMA, WATERMARKS)
    return drills.simulate_publication(source, warehouse, namespace)


def compact_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load the staged orders month by month, and report storage before and after compaction."""
    source = open_tables(spark, folder)
    staged = {entity: read_staged(source, entity) for entity in (PRODUCTS, ORDERS)}
    return drills.simulate_compaction(staged, shallow_clone(source, *STAR_SCHEMA))


def load_dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the staged customers, and return the customer dimension."""
    return _load_and_read_dimension(open_tables(spark, folder), CUSTOMERS)


def load_dim_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the staged contacts, and return the contact dimension."""
    return _load_and_read_dimension(open_tables(spark, folder), model.CONTACTS)


def load_dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the staged products, except those with a code conflict, and return the dimension."""
    return _load_and_read_dimension(open_tables(spark, folder), PRODUCTS)


def load_dim_stocks(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert stock location snapshots, retaining absent locations, and return the dimension."""
    return _load_and_read_dimension(open_tables(spark, folder), model.STOCKS)


def load_dim_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the employees derived from staged orders, and return the employee dimension."""
    source = open_tables(spark, folder)
    orders = read_records(source, ORDERS, dimensions.EMPLOYEE_COLUMNS)
    return _load_and_read(
        source, model.DIM_EMPLOYEES, dimensions.load_employees, orders
    )


def load_fact_sale_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the staged order headers dated within the calendar, and return the order table."""
    source = open_tables(spark, folder)
    staged = read_staged(source, ORDERS)
    calendar = read_calendar(source)
    return _load_and_read(
        source, model.FACT_ORDERS, facts.load_order_headers, staged, calendar
    )


def load_fact_sale_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the lines of every staged order, and return the line table."""
    source = open_tables(spark, folder)
    staged = read_staged(source, ORDERS)
    parsed = parse_records(staged, ORDERS, ["order_date"], model.LINE_COLUMNS)
    warehouse = shallow_clone(source, model.DIM_PRODUCTS, model.FACT_LINES)
    with warehouse.transaction() as changes:
        batch, _ = run_concurrently(
            spark,
            lambda: facts.read_orders(changes, parsed, read_calendar(source), staged),
            lambda: dimensions.load_dimension(
                changes, PRODUCTS, read_staged(source, PRODUCTS)
            ),
        )
        facts.replace_lines(changes, batch, facts.list_lines(changes, batch))
    return warehouse.read(model.FACT_LINES)


def release_held_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Load staged orders before staged products, and return the lines released from quarantine."""
    source = open_tables(spark, folder)
    warehouse = shallow_clone(source, *STAR_SCHEMA, model.QUARANTINED_LINES)
    with warehouse.transaction() as changes:
        load_staged(changes, {ORDERS: read_staged(source, ORDERS)})
    with warehouse.transaction() as changes:
        dimensions.load_dimension(changes, PRODUCTS, read_staged(source, PRODUCTS))
        facts.release_quarantined_lines(changes)
    return changes.read_added(model.FACT_LINES)


def advance_watermarks(spark: SparkSession, folder: str) -> DataFrame:
    """Advance each watermark to the latest staged `modified_at`, and return the watermarks."""
    source = open_tables(spark, folder)
    timestamps = union_entities(
        read_all_staged(source),
        lambda staged, entity: parse_records(staged, entity, []).select("modified_at"),
    )
    return _load_and_read(source, WATERMARKS, store_watermarks, timestamps)


def insert_new_customers_only(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new staged customers without updating existing ones, and return the dimension."""
    source = open_tables(spark, folder)
    records = read_records(source, CUSTOMERS)
    return _load_and_read(
        source, model.DIM_CUSTOMERS, merge_modes.insert_unseen, CUSTOMERS, records
    )


def update_order_status_only(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert orders, updating only `status` and `modified_date`, and return the order table."""
    source = open_tables(spark, folder)
    records = _get_loadable_orders(source)
    columns = ["status", "modified_date"]
    return _load_and_read(
        source, model.FACT_ORDERS, merge_modes.update_columns, ORDERS, records, columns
    )


def upsert_orders_if_newer(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert staged orders, overwriting only older rows, and return the order table."""
    source = open_tables(spark, folder)
    records = _get_loadable_orders(source)
    return _load_and_read(
        source, model.FACT_ORDERS, merge_modes.upsert_newer, ORDERS, records
    )


def extend_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Extend the date dimension to the staged orders' years, and return it with `is_added`."""
    source = open_tables(spark, folder)
    orders = filter_keyed_records(read_records(source, ORDERS, ["order_date"]), ORDERS)
    warehouse = shallow_clone(source, model.DIM_DATE)
    with warehouse.transaction() as changes:
        create_calendar(changes)
        extend_date_dimension(changes, orders, "order_date")
    is_added = read_calendar(source).excludes("date_key")
    return warehouse.read(model.DIM_DATE).withColumn("is_added", is_added)


def _load_and_read(
    source: Snapshot, table: Table, load_fn: Callable, *args: object
) -> DataFrame:
    """Run `load_fn(transaction, *args)` on a shallow clone of `table`, and read the table back."""
    warehouse = shallow_clone(source, table)
    with warehouse.transaction() as changes:
        load_fn(changes, *args)
    return warehouse.read(table)


def _load_and_read_dimension(source: Snapshot, entity: Entity) -> DataFrame:
    staged = read_staged(source, entity)
    return _load_and_read(
        source, entity.table, dimensions.load_dimension_alone, entity, staged
    )


def _get_loadable_orders(source: Snapshot) -> DataFrame:
    records = read_records(source, ORDERS)
    return filter_loadable_orders(records, read_calendar(source))
