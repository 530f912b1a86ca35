"""Compare each job that has a companion `.sql` file with the result of that SQL in DuckDB."""

from __future__ import annotations

import inspect
from pathlib import Path

import duckdb
import pytest

import starloom
from starloom.plans import jobs
from starloom.quality import stored
from starloom.reports import customers, orders, products
from tests.support.columns import run_job
from tests.support.compare import assert_same_rows
from tests.support.tables import SCHEMAS, write_input_tables

JOBS = [
    jobs.publish_bi_extract,
    stored.stored_integrity_audit,
    stored.customer_code_fanout,
    stored.order_total_reconciliation,
    orders.sales_dashboard_rollup,
    orders.province_sales_map,
    orders.sales_rep_performance,
    orders.daily_sales_calendar,
    products.monthly_time_intelligence,
    products.top_products_per_category,
    products.sku_abc_classes,
    products.promotion_share_by_category,
    products.products_bought_together,
    customers.customer_cohort_retention,
]


def sql_file(job) -> Path:
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job(spark, folder, job):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        result = connection.sql(sql_file(job).read_text(encoding="utf-8"))
        expected = [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]
    assert_same_rows(run_job(job, spark, folder), expected)


def test_sku_abc_classes_handles_extreme_revenue_outliers(spark, tmp_path):
    amounts = {"giant": 1e37, "large": 2e36, "small": 5.0}
    items = [
        {"product_code": code, "total_amount": amount}
        for code, amount in amounts.items()
    ]
    test_job(
        spark,
        write_input_tables(tmp_path, wh_order_items=items),
        products.sku_abc_classes,
    )


def test_jobs_cover_all_sql_files():
    assert set(Path(starloom.__file__).parent.rglob("*.sql")) == set(
        map(sql_file, JOBS)
    )
