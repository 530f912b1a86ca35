"""Register the warehouse in the Spark catalog so it can be queried by name instead of by path.

Each table directory is registered as an external table in an auxiliary namespace, and the table is
exposed as a persistent view over them. Replacing a view is atomic, so each view always reflects a
single commit. Entries outlive the application with a shared metastore, and are otherwise
session-scoped.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from hashlib import sha256

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from starloom.model import STAGED_BATCHES, STAR_SCHEMA, WATERMARKS, Table

# SQL definitions of the views in `starloom.plans.views`; {0} is the namespace. The second builds on
# the first, so the customer, employee and date dimensions are joined per order rather than per line.
_REPORTING_VIEWS = {
    "v_sales_analysis": """
        SELECT sale.*, customer_name, address AS customer_address, province AS customer_province,
               account_type, employee_name, year, month, quarter
        FROM {0}.fact_sale_orders AS sale
        LEFT JOIN {0}.dim_employees AS employee ON employee.employee_code = sale.employee_code
        LEFT JOIN {0}.dim_customers AS customer ON customer.customer_code = sale.customer_code
        LEFT JOIN {0}.dim_date AS calendar ON calendar.date_key = sale.order_date""",
    "v_item_analysis": """
        SELECT line.*, sale_order_no, order_date, product_name, category AS product_category,
               customer_name, customer_province, employee_name, year, month, quarter
        FROM {0}.fact_sale_order_items AS line
        LEFT JOIN {0}.dim_products AS product ON product.product_code = line.product_code
        JOIN {0}.v_sales_analysis AS sale ON sale.sale_order_id = line.sale_order_id""",
}


def validate_namespace(namespace: str) -> None:
    if not re.fullmatch(r"[a-z]\w*", namespace, re.ASCII | re.IGNORECASE):
        raise ValueError(
            f"A namespace is a plain word such as 'sales', not {namespace!r}"
        )


def publish_tables(
    spark: SparkSession,
    namespace: str,
    paths: Mapping[str, Sequence[str]],
    base_dir: str,
) -> None:
    """Create or replace the views in `namespace` over `paths`, without modifying any data files.

    Staged batches are only published if they exist. New namespaces get empty directories under
    `base_dir`.
    """
    validate_namespace(namespace)
    parts_namespace = f"{namespace}_parts"
    for name in (namespace, parts_namespace):
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {name} LOCATION :at",
            {"at": f"{base_dir}/{name}"},
        )
    table_names = (
        row.tableName
        for row in spark.sql(f"SHOW TABLES IN {parts_namespace}").collect()
    )
    existing_parts = {
        name for name in table_names if re.fullmatch("part_[0-9a-f]{20}", name)
    }
    used_parts: set[str] = set()

    def register_and_union_parts(table: Table, part_paths: Sequence[str]) -> str:
        queries = []
        for path in part_paths:
            part = f"part_{sha256(f'{path} {table.ddl}'.encode()).hexdigest()[:20]}"
            if part not in existing_parts | used_parts:
                schema = StructType.fromDDL(table.ddl)
                spark.catalog.createTable(
                    f"{parts_namespace}.{part}", path, "parquet", schema
                )
            used_parts.add(part)
            queries.append(
                f"SELECT {', '.join(table.columns)} FROM {parts_namespace}.{part}"
            )
        nulls = ", ".join(
            f"CAST(NULL AS {type_}) AS {name}" for name, type_ in table.types.items()
        )
        return " UNION ALL ".join(queries) or f"SELECT {nulls} WHERE false"

    def build_snapshot_query(table: Table) -> str:
        data_paths = paths.get(table.name, [])
        tombstone_paths = paths.get(table.retired.name, [])
        # Tombstones only apply to earlier loads, so if the last load was an upsert, keep all its rows.
        latest_paths = [path for path in data_paths if path in tombstone_paths[-1:]]
        earlier_paths = [path for path in data_paths if path not in latest_paths]
        columns = ", ".join(table.columns)
        query = f"SELECT {columns} FROM ({register_and_union_parts(table.stamped, earlier_paths)}) AS stored"
        if tombstone_paths:
            tombstones_sql = f"({register_and_union_parts(table.retired, tombstone_paths)}) AS retired"
            query += f" LEFT ANTI JOIN {tombstones_sql} ON {table.is_retired_sql}"
        if latest_paths:
            query += f" UNION ALL SELECT {columns} FROM ({register_and_union_parts(table.stamped, latest_paths)})"
        return query

    staging_tables = [
        Table(
            batch.name, {name: batch.types[name] for name in ("data", "extracted_at")}
        )
        for batch in STAGED_BATCHES
        if paths.get(batch.name)
    ]
    tables = (*STAR_SCHEMA, WATERMARKS, *staging_tables)
    view_queries = {table.name: build_snapshot_query(table) for table in tables}
    for name, query in _REPORTING_VIEWS.items():
        view_queries[name] = query.format(namespace)

    for name, query in view_queries.items():
        spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{name} AS {query}")
    for name in {batch.name for batch in STAGED_BATCHES} - view_queries.keys():
        spark.sql(f"DROP VIEW IF EXISTS {namespace}.{name}")
    for part in existing_parts - used_parts:
        spark.sql(f"DROP TABLE IF EXISTS {parts_namespace}.{part}")
