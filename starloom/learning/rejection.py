"""Predict each order's rejection probability, so that approvers see the risky ones first."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, lower, trim

from starloom.model import FACT_ORDERS
from starloom.reports.star import with_customer
from starloom.session import checkpoint_dataframe, new_scratch_path
from starloom.sources.folders import open_tables
from starloom.sources.warehouse import Snapshot

# Numeric features are clamped so that a mistyped amount cannot dominate the fit.
NUMERIC_FEATURES = {
    "discount_rate": (
        "IF(total_amount > 0, least(greatest(total_discount / total_amount, 0), 2), 0)"
    ),
    "magnitude": "round(log10(least(greatest(total_amount, 1), 1e12)))",
    "has_contact": "IF(contact_code IS NULL, 0D, 1D)",
}


def order_rejection_model(
    spark: SparkSession,
    folder: str,
    score_from: date = date(2026, 1, 1),
    model_folder: str | None = None,
) -> DataFrame:
    """Train on decided orders dated before `score_from` and predict `p_rejected` from then on.

    The model is saved, to `model_folder` if given, and reloaded for scoring. If the training data
    lacks either class, no model is fitted and every scored order gets 0.5.
    """
    orders = build_order_features(open_tables(spark, folder))
    orders_to_score = orders.filter(col("order_date") >= score_from)
    model = fit_rejection_model(orders.filter(col("order_date") < score_from))
    if model is None:
        return orders_to_score.select("sale_order_id", lit(0.5).alias("p_rejected"))
    model_folder = model_folder or new_scratch_path(spark, "rejection-model")
    model.save(model_folder)
    return score_orders(orders_to_score, PipelineModel.load(model_folder))


def build_order_features(tables: Snapshot) -> DataFrame:
    """Return all orders with the model's features, which are known before an order is decided."""
    orders = with_customer(tables.read(FACT_ORDERS), tables, "account_type")
    features = {name: expr(expression) for name, expression in NUMERIC_FEATURES.items()}
    return orders.withColumns({**features, "account_type": lower(trim("account_type"))})


def fit_rejection_model(orders: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression on the approved and rejected `orders`.

    Returns None if either class is absent. Orders with nearly equal features are aggregated into
    one weighted row, so the orders are scanned once however many iterations the fit takes.
    """
    training_df = checkpoint_dataframe(
        orders.filter("status IN ('Approved', 'Rejected')")
        .groupBy(
            expr("IF(status = 'Rejected', 1D, 0D) AS label"),
            "account_type",
            *(F.round(name, 2).alias(name) for name in NUMERIC_FEATURES),
        )
        .count()
    )
    if training_df.select("label").distinct().count() < 2:
        return None
    stages = [
        FeatureHasher(inputCols=["account_type"], outputCol="account", numFeatures=64),
        VectorAssembler(inputCols=[*NUMERIC_FEATURES, "account"], outputCol="features"),
        LogisticRegression(weightCol="count", regParam=0.001, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(training_df)


def score_orders(orders: DataFrame, model: PipelineModel) -> DataFrame:
    """Predict `p_rejected` for each row produced by `build_order_features`."""
    p_rejected = vector_to_array(col("probability"))[1]
    return model.transform(orders).select(
        "sale_order_id", p_rejected.alias("p_rejected")
    )
