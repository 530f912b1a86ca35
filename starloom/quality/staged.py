"""Data quality checks on staged batches: records a load would skip, quarantine or deduplicate."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    greatest,
    posexplode_outer,
    when,
)

from starloom.model import (
    DIM_PRODUCTS,
    ENTITIES,
    LINE_COLUMNS,
    ORDERS,
    PRODUCTS,
    REJECTS,
    STRING,
    Entity,
)
from starloom.operators import constraints
from starloom.operators.merge import join_versions_by_key, union_by_name
from starloom.operators.partitioning import prepare_for_skew_join
from starloom.plans import rejects
from starloom.plans.calendar import read_calendar
from starloom.plans.dimensions import load_dimension
from starloom.session import checkpoint_dataframe, run_concurrently
from starloom.sources.folders import (
    open_tables,
    read_all_staged,
    read_records,
    read_staged,
    shallow_clone,
)
from starloom.sources.records import (
    union_entities,
    identified_lines,
    filter_keyed_records,
    get_latest_records,
    parse_records,
    get_latest_orders,
)
from starloom.sources.warehouse import Snapshot

# For a staged line joined to `get_product_arrivals`: whether its product was known as of its batch.
_PRODUCT_IS_KNOWN_SQL = "((is_stored OR known_at <= extracted_at) IS TRUE)"


def malformed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return rejects for staged rows with malformed JSON, no key or a bad line list."""
    rejects_df = _check_all_staged(
        open_tables(spark, folder), rejects.faulty_row, ["order_item_id"]
    )
    return rejects_df.select("entity", "extracted_at", "reason", "data")


def cast_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return rejects for staged values that cannot be cast to their column's type."""
    fields = [
        field for entity in ENTITIES for field in entity.fields + entity.line_fields
    ]
    cast_columns = [field.column for field in fields if field.type != STRING]
    rejects_df = _check_all_staged(
        open_tables(spark, folder), rejects.unreadable_values, cast_columns
    )
    return rejects_df.selectExpr(
        "entity",
        "extracted_at",
        "record_key",
        "line_position",
        "field",
        "value AS raw_value",
    )


def primary_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return keys that are null or duplicated within a batch, for every entity and order lines.

    `variants` counts the distinct raw payloads for a key, so 1 means a harmless redelivery.
    """

    def extract_keys(staged_df: DataFrame, entity: Entity) -> DataFrame:
        keys_sql = f"array(struct(false AS is_line, {entity.key.column} AS record_key))"
        if entity is ORDERS:
            lines_sql = "array_compact(coalesce(lines, array()))"
            line_key_sql = "struct(true AS is_line, line.order_item_id AS record_key)"
            keys_sql = (
                f"concat({keys_sql}, transform({lines_sql}, line -> {line_key_sql}))"
            )
        return (
            parse_records(staged_df, entity, [], ["order_item_id"])
            .filter("is_record")
            .selectExpr("*", "unhex(md5(data)) AS digest")
            .selectExpr("extracted_at", "digest", f"inline({keys_sql})")
        )

    group_keys = ["entity", "extracted_at", "record_key"]
    return (
        union_entities(read_all_staged(open_tables(spark, folder)), extract_keys)
        .withColumn("entity", expr("IF(is_line, 'order_lines', entity)"))
        .groupBy(group_keys)
        .agg(
            count("*").alias("occurrences"), count_distinct("digest").alias("variants")
        )
        .filter("occurrences > 1 OR record_key IS NULL")
    )


def product_code_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return products that would share a code if staged products were merged without validation."""
    source = open_tables(spark, folder)
    columns = ["product_id", "product_code", "product_name"]
    latest_products = get_latest_records(
        read_records(source, PRODUCTS, columns), PRODUCTS
    )
    merged = checkpoint_dataframe(
        join_versions_by_key(
            source.read(DIM_PRODUCTS).select(columns), latest_products, ["product_id"]
        )
        .selectExpr("coalesce(new, old) AS merged", "old")
        .selectExpr(
            "merged.*", "merged.product_code <=> old.product_code AS held_before"
        )
    )
    duplicate_codes = constraints.find_duplicate_values(merged, "product_code")
    return merged.join(duplicate_codes, "product_code").select(
        *columns, "holder_count", "held_before"
    )


def foreign_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine and return the rows that fail the foreign key checks of the fact loads.

    These are order records dated outside the calendar, and lines of the latest order versions
    whose product is still unknown after the staged products are loaded.
    """
    source = open_tables(spark, folder)
    calendar = read_calendar(source)
    parsed_orders = read_records(
        source, ORDERS, ["order_date"], ["order_item_id", "product_code"]
    )
    warehouse = shallow_clone(source, DIM_PRODUCTS)
    with warehouse.transaction() as txn:
        orders, _ = run_concurrently(
            spark,
            lambda: txn.spool(parsed_orders),
            lambda: load_dimension(txn, PRODUCTS, read_staged(source, PRODUCTS)),
        )
        lines = identified_lines(
            get_latest_orders(orders, calendar), *rejects.LINEAGE_COLUMNS
        )
        flagged_lines = constraints.flag_orphans(
            lines, txn.read(DIM_PRODUCTS), "product_code"
        )
        rejects.append_rejects(
            txn, rejects.to_unknown_product_rejects(flagged_lines.filter("is_orphan"))
        )
        rejects.append_rejects(
            txn,
            rejects.find_rejects(orders, ORDERS, rejects.outside_calendar(calendar)),
        )
    quarantined = warehouse.read(REJECTS).filter(
        "reason IN ('outside_calendar', 'unknown_product')"
    )
    return quarantined.selectExpr(
        "field AS check_name",
        "record_key AS sale_order_id",
        "extracted_at",
        "line_position",
        "order_item_id",
        "value",
    )


def strict_load_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Count violations by type for each order batch, and mark it `accepted` if there are none.

    A product counts as known if it is stored, or was staged no later than the batch.
    """
    source = open_tables(spark, folder)
    orders = read_records(source, ORDERS, line_columns=LINE_COLUMNS)
    has_key = col("sale_order_id").isNotNull()
    record_checks = {
        "malformed_rows": ~col("is_record"),
        "unreadable_records": has_key & expr("bad_line_list OR size(unreadable) > 0"),
        "outside_calendar": has_key & read_calendar(source).excludes("order_date"),
    }
    codes = expr("filter(lines, line -> line.order_item_id IS NOT NULL).product_code")
    # Count record-level violations on the first line only, so one pass computes all four counts.
    product_counts = (
        orders.withColumns(record_checks)
        .select(
            "*", posexplode_outer(when(has_key, codes)).alias("place", "product_code")
        )
        .groupBy("extracted_at", "product_code")
        .agg(
            count("product_code").alias("lines"),
            *(
                expr(f"count_if({check} AND coalesce(place, 0) = 0) AS {check}")
                for check in record_checks
            ),
        )
    )
    return (
        product_counts.join(
            prepare_for_skew_join(get_product_arrivals(source)), "product_code", "left"
        )
        .groupBy("extracted_at")
        .agg(
            *(F.sum(check).alias(check) for check in record_checks),
            expr(
                f"sum(IF({_PRODUCT_IS_KNOWN_SQL}, 0, lines)) AS unknown_product_lines"
            ),
        )
        .withColumn("accepted", greatest(*record_checks, "unknown_product_lines") == 0)
    )


def late_arriving_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return product codes referenced by order lines before the product was staged, if it ever was.

    `known_at` is the first batch in which the pending lines can be loaded.
    """
    source = open_tables(spark, folder)
    orders = filter_keyed_records(
        read_records(source, ORDERS, [], ["order_item_id", "product_code"]), ORDERS
    )
    return (
        identified_lines(orders, "extracted_at")
        .filter("product_code IS NOT NULL")
        .join(
            prepare_for_skew_join(get_product_arrivals(source)), "product_code", "left"
        )
        .filter(f"NOT {_PRODUCT_IS_KNOWN_SQL}")
        .groupBy("product_code")
        .agg(
            F.min("extracted_at").alias("first_needed_at"),
            F.min("known_at").alias("known_at"),
            count_distinct("order_item_id").alias("waiting_lines"),
            count_distinct("sale_order_id").alias("waiting_orders"),
        )
    )


def get_product_arrivals(source: Snapshot) -> DataFrame:
    """Return each product code with an `is_stored` flag and its first staged batch, `known_at`."""
    staged_df = filter_keyed_records(
        read_records(source, PRODUCTS, ["product_code"]), PRODUCTS
    )
    stored_df = source.read(DIM_PRODUCTS)
    return (
        staged_df.selectExpr("product_code", "extracted_at", "false AS is_stored")
        .union(stored_df.selectExpr("product_code", "NULL", "true"))
        .groupBy("product_code")
        .agg(
            F.max("is_stored").alias("is_stored"),
            F.min("extracted_at").alias("known_at"),
        )
    )


def _check_all_staged(
    source: Snapshot, check: Callable[[Entity], str], columns: Collection[str]
) -> DataFrame:
    """Write and return the rejects that `check` finds, parsing only `columns` and the keys."""
    rejects_df = union_by_name(
        rejects.find_rejects(
            read_records(source, entity, columns, columns), entity, check(entity)
        )
        for entity in ENTITIES
    )
    warehouse = shallow_clone(source)
    with warehouse.transaction() as txn:
        rejects.append_rejects(txn, rejects_df)
    return warehouse.read(REJECTS)
