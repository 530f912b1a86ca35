"""Tests for physical plan properties that matter at scale but do not show up in small results."""

from __future__ import annotations

import re
from datetime import date
from itertools import combinations

import pytest

from starloom.functions.dates import DEFAULT_CALENDAR
from starloom.history.deliveries import flatten_order_lines
from starloom.history.feeds import order_change_feed
from starloom.learning.recommendations import product_recommendations
from starloom.model import (
    DIM_PRODUCTS,
    FACT_LINES,
    FACT_ORDERS,
    LINE_COLUMNS,
    LINE_ITEMS_FIELD,
    ORDERS,
    STAR_SCHEMA,
)
from starloom.operators.baskets import frequent_pairs
from starloom.operators.constraints import flag_orphans
from starloom.plans import jobs
from starloom.plans.runs import run_load
from starloom.quality.staged import late_arriving_products
from starloom.reports.estimates import approx_active_customers
from starloom.reports.monthly_summary import period_filter
from starloom.reports.products import monthly_time_intelligence
from starloom.reports.star import orders_with_calendar, with_customer
from starloom.sources.folders import open_tables, read_records, shallow_clone
from starloom.sources.warehouse import Warehouse
from tests.support.metrics import collect_plan_metric
from tests.support.tables import staged, write_input_tables


def final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def sample(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture
def skewed(configure, tmp_path) -> str:
    """Write tables with one hot key in every join column and disable automatic broadcast joins."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
            "spark.sql.files.maxPartitionBytes": "16k",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )
    keys = [str(number) for number in range(6000)]
    codes = {key: key if int(key) % 3 else "0" for key in keys}
    orders = (
        {
            "id": key,
            LINE_ITEMS_FIELD: [
                {"id": key, "product_code": c} for c in (code, f"new {key}")
            ],
        }
        for key, code in codes.items()
    )
    return write_input_tables(
        tmp_path,
        stg_sale_orders=staged(1, *orders),
        wh_customers=[{"customer_id": key, "customer_code": key} for key in keys],
        wh_products=[{"product_id": key, "product_code": key} for key in keys],
        wh_employees=[{"employee_code": key} for key in keys],
        wh_sale_orders=[
            {"sale_order_id": key, "customer_code": code, "employee_code": code}
            | {"order_date": date(2026, 1, 1)}
            for key, code in codes.items()
        ],
        wh_order_items=[
            {"order_item_id": key, "sale_order_id": code, "product_code": product}
            for (key, code), product in zip(codes.items(), reversed(codes.values()))
        ],
    )


def test_all_item_view_joins_are_skew_joins(spark, skewed):
    plan = final_plan(jobs.publish_item_view(spark, skewed))
    assert plan.count("SortMergeJoin(skew=true)") == plan.count("SortMergeJoin") == 4


def test_join_to_aggregate_uses_skew_join(spark, skewed):
    tables = open_tables(spark, skewed)
    assert "skew=true" in final_plan(
        with_customer(orders_with_calendar(tables), tables, "province")
    )


@pytest.mark.parametrize("job", [approx_active_customers, late_arriving_products])
def test_job_uses_skew_join_for_hot_product(spark, skewed, job):
    assert "SortMergeJoin(skew=true) [product_code" in final_plan(job(spark, skewed))


def test_flag_orphans_uses_skew_join_for_hot_product(spark, skewed):
    lines, products = map(open_tables(spark, skewed).read, (FACT_LINES, DIM_PRODUCTS))
    assert "skew=true" in final_plan(flag_orphans(lines, products, "product_code"))


def test_frequent_pairs_uses_skew_join_for_hot_item(spark, skewed):
    basket_items = spark.range(30_000).selectExpr(
        "id DIV 3", "IF(id % 3 = 0, 0, id % 2000)"
    )
    assert "SortMergeJoin(skew=true) [item" in final_plan(
        frequent_pairs(basket_items, min_count=2)
    )


def test_infrequent_pairs_from_large_baskets_are_pruned_before_joins(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    baskets = [*combinations(range(40), 2), (0, 100, 101), *[range(100, 110)] * 4]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    pairs = frequent_pairs(spark.createDataFrame(rows), min_count=5, block_size=4)
    high_join_rows, low_join_rows, *_ = collect_plan_metric(
        pairs, "SortMergeJoin", "numOutputRows"
    )
    assert high_join_rows == low_join_rows == 1
    assert [(row.a.item, row.b.item, row.together) for row in pairs.collect()] == [
        (100, 101, 5)
    ]


@pytest.mark.parametrize(("baskets", "tasks"), [(30, 6), (90, 18)])
def test_partition_count_scales_with_pair_count(spark, monkeypatch, baskets, tasks):
    monkeypatch.setattr(
        "starloom.operators.baskets.PAIRS_PER_TASK", 1000, raising=False
    )
    pairs = frequent_pairs(
        spark.range(baskets * 20).selectExpr("id DIV 20", "id % 20"), 5
    )
    assert re.search(
        rf"hashpartitioning\(basket\S+ row\S+ col\S+ {tasks}\)", final_plan(pairs)
    )
    assert [row.together for row in pairs.collect()] == [baskets] * 190


def test_recommendations_use_skew_join_for_shared_shelf_key(spark, skewed):
    recommendations = product_recommendations(spark, skewed, before=date(2027, 1, 1))
    assert "SortMergeJoin(skew=true) [shelf" in final_plan(recommendations)


def test_existing_rows_are_shuffled_once_on_read_and_not_on_merge(
    spark, skewed, monkeypatch
):
    write_plans, original_write = [], Warehouse.write

    def capture_plan(warehouse, name, rows, *options):
        write_plans.append(final_plan(rows))
        return original_write(warehouse, name, rows, *options)

    monkeypatch.setattr(Warehouse, "write", capture_plan)
    read_plan = final_plan(jobs.load_fact_sale_order_items(spark, skewed))
    read_schemas = re.findall(
        r"wh_order_items.*ReadSchema: struct<(.*)>", "".join(write_plans)
    )
    assert set(read_schemas) == {"order_item_id:string,sale_order_id:string"}
    assert read_plan.count("SortMergeJoin") == 1 and read_plan.count("Exchange") == 2

    jobs.load_fact_sale_orders(spark, skewed)
    assert "wh_sale_orders" not in "".join(write_plans)
    jobs.update_order_status_only(spark, skewed)
    jobs.upsert_orders_if_newer(spark, skewed)
    assert "FullOuter" not in "".join(write_plans)


def test_small_batch_has_low_write_amplification(spark, data_dir):
    source = open_tables(spark, str(data_dir / "sf0.1"))
    warehouse = shallow_clone(source, *STAR_SCHEMA)
    batch = source.read(ORDERS.staged).limit(source.read(FACT_ORDERS).count() // 100)
    run_load({ORDERS: batch}, warehouse)
    bytes_written = sum(
        map(warehouse.files.size, warehouse.files.matching(f"{warehouse.root}/fact_*"))
    )
    existing_paths = [*source.paths_of(FACT_ORDERS), *source.paths_of(FACT_LINES)]
    assert bytes_written < 0.03 * sum(map(warehouse.files.size, existing_paths))


def test_period_filter_is_pushed_down(spark, sample, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    orders = open_tables(spark, sample).read(FACT_ORDERS)
    plan = final_plan(
        orders.filter(period_filter(["2026-05", "undated"], DEFAULT_CALENDAR))
    )
    assert re.search(r"PushedFilters: \[[^\]]*LessThan\(order_date,2026-06-01\)", plan)


def test_change_feed_applies_window_group_limit_before_shuffle(spark, sample):
    assert re.search(
        r"WindowGroupLimit .* Partial", final_plan(order_change_feed(spark, sample))
    )


def test_filters_do_not_duplicate_json_parsing(spark, sample):
    baseline_plan = final_plan(
        read_records(open_tables(spark, sample), ORDERS, [], LINE_COLUMNS)
    )
    plan = final_plan(flatten_order_lines(spark, sample))
    assert plan.count("from_json") == baseline_plan.count("from_json")
    assert plan.count("FileScan") == 1
    assert "Python" not in plan


def test_report_prunes_unused_columns(spark, sample, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = final_plan(monthly_time_intelligence(spark, sample))
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan)) == [
        "product_code:string,category:string",
        "sale_order_id:string,order_date:date",
        "sale_order_id:string,product_code:string,total_amount:double",
    ]
