"""Test the ML models' output structure on arbitrary inputs and their accuracy on held-out data."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from starloom.learning.categories import fill_product_category
from starloom.learning.forecast import daily_orders_forecast
from starloom.learning.recommendations import product_recommendations
from starloom.learning.rejection import order_rejection_model
from starloom.learning.segments import customer_segments
from starloom.model import PRODUCTS
from tests.brute_force.records import index_by, keyed_records, total, latest_by_key
from tests.brute_force.streams import first_customer_by_code
from tests.support.columns import run_job
from tests.support.compare import assert_same_rows
from tests.support.tables import read_folder, staged, write_input_tables

NEW_YEAR = date(2026, 1, 1)
APRIL = date(2026, 4, 1)


@pytest.fixture
def large(data_dir) -> str:
    """Return the path to a dataset large enough to measure model accuracy."""
    return str(data_dir / "sf0.1")


def dated_orders(tables) -> list[dict]:
    return [order for order in tables["wh_sale_orders"] if order["order_date"]]


def test_segments_include_rfm_metrics_per_customer(spark, folder, tables):
    orders_by_customer = index_by(dated_orders(tables), "customer_code")
    last_order_dates = {
        code: max(index_by(orders, "order_date"))
        for code, orders in orders_by_customer.items()
    }
    expected = [
        {
            "customer_code": code,
            "recency_days": (
                max(last_order_dates.values()) - last_order_dates[code]
            ).days,
            "order_count": len(orders),
            "total_amount": total(orders, "total_amount"),
        }
        for code, orders in orders_by_customer.items()
    ]
    segments_df = run_job(customer_segments, spark, folder)
    assert_same_rows(
        segments_df.where("segment BETWEEN 0 AND 4").drop("segment"), expected
    )


@pytest.fixture
def many_customers(tmp_path) -> str:
    rng = np.random.default_rng(0)
    codes = (60_000 * rng.random(60_000) ** 2).astype(int)
    samples = zip(
        codes, rng.exponential(200, len(codes)), rng.lognormal(8, 1.5, len(codes))
    )
    orders = [
        {
            "customer_code": str(code),
            "order_date": APRIL - timedelta(days_ago),
            "total_amount": amount,
        }
        for code, days_ago, amount in samples
    ]
    return write_input_tables(tmp_path, wh_sale_orders=orders)


@pytest.mark.parametrize("customers", ["large", "many_customers"])
def test_segment_cost_is_close_to_best_kmeans_restart(spark, request, customers):
    rows = customer_segments(spark, request.getfixturevalue(customers)).collect()
    points = np.log1p(np.maximum([row[1:4] for row in rows], 0))
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def squared_distances(labels):
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def compute_kmeans_cost(seed):
        initial_centroids = np.random.default_rng(seed).choice(points, 5, replace=False)
        labels = ((points[:, None] - initial_centroids) ** 2).sum(axis=2).argmin(axis=1)
        while (
            (new_labels := squared_distances(labels).argmin(axis=1)) != labels
        ).any():
            labels = new_labels
        return squared_distances(labels).min(axis=1).sum()

    segments = np.array([row.segment for row in rows])
    assert set(segments) == set(range(5))
    assert (squared_distances(segments).argmin(axis=1) == segments).mean() >= 0.98
    cost = squared_distances(segments)[np.arange(len(rows)), segments].sum()
    assert cost <= 1.1 * min(map(compute_kmeans_cost, range(20)))


def test_every_recent_order_has_a_rejection_probability(spark, folder, tables):
    rows = run_job(order_rejection_model, spark, folder).collect()
    recent_ids = [
        o["sale_order_id"] for o in dated_orders(tables) if o["order_date"] >= NEW_YEAR
    ]
    assert sorted(row.sale_order_id for row in rows) == sorted(recent_ids)
    assert all(0 <= row.p_rejected <= 1 for row in rows)


def test_single_class_training_data_yields_default_probability(spark, tmp_path):
    orders = [
        {"sale_order_id": "1", "order_date": date(2025, 5, 1), "status": "Approved"},
        {"sale_order_id": "2", "order_date": NEW_YEAR, "status": "Rejected"},
    ]
    scores_df = order_rejection_model(
        spark, write_input_tables(tmp_path, wh_sale_orders=orders)
    )
    assert_same_rows(scores_df, [{"sale_order_id": "2", "p_rejected": 0.5}])


def test_rejection_auc_meets_discount_baseline(spark, large, tmp_path):
    model_path = str(tmp_path / "model")
    scores = dict(
        order_rejection_model(spark, large, model_folder=model_path).collect()
    )
    orders = pd.DataFrame(read_folder(large)["wh_sale_orders"])
    is_labeled = orders.status.isin(["Approved", "Rejected"])
    orders = orders[orders.sale_order_id.isin(scores) & is_labeled]
    is_rejected = orders.status == "Rejected"

    def compute_auc(score):
        return (score.rank()[is_rejected].mean() - (is_rejected.sum() + 1) / 2) / (
            ~is_rejected
        ).sum()

    predicted = orders.sale_order_id.map(scores)
    discount_rate = (
        orders.eval("total_discount / total_amount")
        .where(orders.total_amount > 0)
        .fillna(0)
    )
    assert compute_auc(predicted) >= compute_auc(discount_rate) - 0.005
    assert predicted.mean() == pytest.approx(is_rejected.mean(), abs=0.02)
    assert PipelineModel.load(model_path).stages


def orders_per_branch_and_day(tables) -> Counter:
    customers = first_customer_by_code(tables)
    return Counter(
        (
            customers.get(order["customer_code"], {}).get("organization_unit"),
            order["order_date"],
        )
        for order in dated_orders(tables)
    )


def test_forecast_covers_every_branch_with_order_history(spark, folder, tables):
    branches = {
        branch for branch, day in orders_per_branch_and_day(tables) if day < APRIL
    }
    rows = run_job(daily_orders_forecast, spark, folder).collect()
    expected = [
        (branch, APRIL + timedelta(offset))
        for branch in branches
        for offset in range(28)
    ]
    assert Counter(row[:2] for row in rows) == Counter(expected)
    assert all(0 <= row.forecast_orders < np.inf for row in rows)


def test_forecast_outperforms_trailing_mean_baseline(spark, large):
    actual = orders_per_branch_and_day(read_folder(large))
    error = baseline_error = 0
    for branch, day, forecast in daily_orders_forecast(spark, large).collect():
        trailing_mean = (
            sum(actual[branch, APRIL - timedelta(lag)] for lag in range(1, 29)) / 28
        )
        error += (forecast - actual[branch, day]) ** 2
        baseline_error += (trailing_mean - actual[branch, day]) ** 2
    assert error <= 0.85 * baseline_error


def split_purchases(tables) -> tuple[dict, dict]:
    """Split each customer's purchased products into training (before NEW_YEAR) and holdout sets."""
    orders = {order["sale_order_id"]: order for order in dated_orders(tables)}
    train = defaultdict(set)
    holdout = defaultdict(set)
    for line in tables["wh_order_items"]:
        order = orders.get(line["sale_order_id"], {})
        if order.get("customer_code") is not None and line["product_code"] is not None:
            split = train if order["order_date"] < NEW_YEAR else holdout
            split[order["customer_code"]].add(line["product_code"])
    return train, holdout


def test_recommends_up_to_ten_unpurchased_products_per_customer(spark, folder, tables):
    train, _ = split_purchases(tables)
    candidates = set().union(*train.values())
    recs = index_by(
        run_job(product_recommendations, spark, folder).collect(), "customer_code"
    )
    assert recs.keys() <= train.keys()
    for code, purchased in train.items():
        expected = min(10, len(candidates - purchased))
        assert sorted(row.place for row in recs[code]) == list(range(1, expected + 1))
        assert (
            len({row.product_code for row in recs[code]} & (candidates - purchased))
            == expected
        )


def test_recommendations_match_brute_force_scoring(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    tables = read_folder(folder)
    train, _ = split_purchases(tables)
    orders_by_customer = index_by(
        (o for o in dated_orders(tables) if o["order_date"] < NEW_YEAR), "customer_code"
    )
    train_order_ids = {
        order["sale_order_id"]
        for orders in orders_by_customer.values()
        for order in orders
    }
    train_lines = (
        line
        for line in tables["wh_order_items"]
        if line["sale_order_id"] in train_order_ids
    )
    line_counts = {
        code: len(lines)
        for code, lines in index_by(train_lines, "product_code").items()
    }
    products = index_by(tables["wh_products"], "product_code")
    categories = {
        code: min(index_by(products[code], "category"), default=None)
        for code in line_counts
    }
    category_line_counts = Counter(
        categories[code] for code in Counter(line_counts).elements()
    )

    recs = index_by(product_recommendations(spark, folder).collect(), "customer_code")
    for customer, purchased in train.items():
        affinity = Counter(
            categories[code] for code in purchased if categories[code] is not None
        )
        rates = {
            name: affinity[name] / count for name, count in category_line_counts.items()
        }
        base_rate = (2 + 0.5 * len(purchased)) / category_line_counts.total()
        ranked = sorted(
            (-n * (base_rate + rates[categories[c]]), c) for c, n in line_counts.items()
        )
        top_products = [code for _, code in ranked if code not in purchased][:10]
        assert [row.product_code for row in sorted(recs[customer])] == top_products


def test_recommendations_outperform_popularity_baseline(spark, large):
    train, holdout = split_purchases(read_folder(large))
    buyer_counts = Counter(
        product for purchased in train.values() for product in purchased
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    recs = index_by(product_recommendations(spark, large).collect(), "customer_code")
    hits = baseline_hits = 0
    for code, purchased in train.items():
        hits += any(row.product_code in holdout[code] for row in recs[code])
        unpurchased = (product for product in best_sellers if product not in purchased)
        baseline_hits += any(
            product in holdout[code] for product in islice(unpurchased, 10)
        )
    assert hits > 1.05 * baseline_hits


@pytest.mark.parametrize(
    ("job", "cutoff"),
    [(daily_orders_forecast, APRIL), (product_recommendations, NEW_YEAR)],
)
def test_holdout_orders_do_not_leak_into_training(
    spark, folder, tables, tmp_path, job, cutoff
):
    train_orders = [
        order for order in dated_orders(tables) if order["order_date"] < cutoff
    ]
    train_folder = write_input_tables(
        tmp_path, **tables | {"wh_sale_orders": train_orders}
    )
    assert_same_rows(
        job(spark, folder), [row.asDict() for row in job(spark, train_folder).collect()]
    )


def new_products(tables) -> dict:
    stored = index_by(tables["wh_products"], "product_id")
    return {
        k: r
        for k, r in latest_by_key(keyed_records(tables, PRODUCTS)).items()
        if k not in stored
    }


def test_uncategorized_and_new_products_get_a_known_category(spark, folder, tables):
    uncategorized = [
        product for product in tables["wh_products"] if product["category"] is None
    ]
    by_origin = {"stored": uncategorized, "new": new_products(tables).values()}
    expected = [
        (p["product_id"], o, p["product_name"]) for o in by_origin for p in by_origin[o]
    ]
    by_category = index_by(
        (p for p in tables["wh_products"] if p["product_name"] is not None), "category"
    )
    rows = run_job(fill_product_category, spark, folder).collect()
    assert Counter(row[:3] for row in rows) == Counter(expected)
    assert {row.predicted_category for row in rows} <= by_category.keys()


def test_category_accuracy_on_new_products_meets_threshold(spark, large):
    predictions = {
        row.product_id: row[3] for row in fill_product_category(spark, large).collect()
    }
    is_correct = [
        predictions[key] == product["category"]
        for key, product in new_products(read_folder(large)).items()
        if product["category"] is not None and product["product_name"] is not None
    ]
    assert np.mean(is_correct) >= 0.7


@pytest.mark.parametrize(
    ("examples", "expected"),
    [
        ({}, None),
        ({"": "Tools"}, "Tools"),
        (
            {"steel nail": "Fasteners", "steel saw": "Tools", "wood saw": "Tools"},
            "Fasteners",
        ),
    ],
)
def test_category_prediction_ignores_case_and_surrounding_spaces(
    spark, tmp_path, examples, expected
):
    stored = [
        {"product_id": n, "product_name": n, "category": c} for n, c in examples.items()
    ]
    batch = staged(
        1,
        {"id": 1, "product_name": "big nail"},
        {"id": 2, "product_name": " BIG Nail "},
    )
    folder = write_input_tables(tmp_path, wh_products=stored, stg_products=batch)
    assert [row[3] for row in fill_product_category(spark, folder).collect()] == [
        expected
    ] * 2
