"""Compare sketch-based approximate reports with exact results."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from starloom.reports import estimates
from tests.brute_force.loads import calendar_parts, publish_item_view
from tests.brute_force.records import group_by
from tests.support.columns import run_job


def test_active_customers_are_within_five_percent(spark, folder, tables):
    customer_by_order = {
        order["sale_order_id"]: order["customer_code"]
        for order in tables["wh_sale_orders"]
    }
    customers_by_group = defaultdict(set)
    for line in publish_item_view(tables):
        if (
            line["year"]
            and (code := customer_by_order[line["sale_order_id"]]) is not None
        ):
            for period in (
                (line["year"], line["month"]),
                (line["year"], None),
                (None, None),
            ):
                customers_by_group[line["product_category"], *period].add(code)

    rows = run_job(estimates.approx_active_customers, spark, folder).collect()

    assert Counter(row[:3] for row in rows) == Counter(customers_by_group.keys())
    for row in rows:
        exact_count = len(customers_by_group[row[:3]])
        assert row.customers >= 1
        assert abs(row.customers - exact_count) <= max(3, 0.05 * exact_count)


def test_quantile_rank_error_is_within_half_a_percent(spark, folder, tables):
    orders_with_amount = [
        order for order in tables["wh_sale_orders"] if order["total_amount"] is not None
    ]
    groups = group_by(
        orders_with_amount,
        lambda o: (calendar_parts(o["order_date"])["year"], o["status"]),
    )

    rows = run_job(estimates.approx_order_value_quantiles, spark, folder).collect()

    assert Counter(row[:2] for row in rows) == Counter(groups.keys())
    for row in rows:
        amounts = sorted(order["total_amount"] for order in groups[row[:2]])
        group_size = len(amounts)
        assert row.order_count == group_size
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = max(math.floor((quantile - 0.005) * group_size), 1)
            max_rank = min(math.ceil((quantile + 0.005) * group_size) + 1, group_size)
            assert amounts[min_rank - 1] <= estimate <= amounts[max_rank - 1]


def test_hot_keys_are_codes_with_at_least_one_percent_of_rows(spark, folder, tables):
    columns = [("wh_sale_orders", "customer_code"), ("wh_sale_orders", "employee_code")]
    expected = []
    for table, column in [*columns, ("wh_order_items", "product_code")]:
        counts = Counter(
            row[column] for row in tables[table] if row[column] is not None
        )
        total = counts.total()
        expected += [
            (column, code, n, total) for code, n in counts.items() if 100 * n >= total
        ]

    assert sorted(
        run_job(estimates.approx_hot_keys, spark, folder).collect()
    ) == sorted(expected)
