"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
    unix_date,
)

from starloom.functions.amounts import sum_or_zero
from starloom.model import FACT_ORDERS
from starloom.session import checkpoint_dataframe, run_concurrently
from starloom.sources.folders import open_tables

# k-means finds a local optimum, so it is started from several seeds and the best fit is kept.
KMEANS_RESTARTS = 4
# Points whose z-scores match when rounded to this many decimals are fitted as one weighted point.
GRID_DECIMALS = 1


def customer_segments(spark: SparkSession, folder: str, segments: int = 5) -> DataFrame:
    """Return each customer's recency, order count, total amount and k-means `segment`.

    The three features are log-transformed and standardised, so that neither the feature with the
    largest scale nor the walk-in customer dominates the clustering.
    """
    customers = checkpoint_dataframe(
        open_tables(spark, folder)
        .read(FACT_ORDERS)
        .filter("customer_code IS NOT NULL AND order_date IS NOT NULL")
        .groupBy("customer_code")
        .agg(
            F.max("order_date").alias("last_order"),
            count("*").alias("order_count"),
            sum_or_zero("total_amount").alias("total_amount"),
        )
    )
    customer_count, latest_day = customers.agg(
        count("*"), F.max(unix_date("last_order"))
    ).first()
    recency = lit(latest_day) - unix_date("last_order")
    rfm_df = customers.select(
        "customer_code", recency.alias("recency_days"), "order_count", "total_amount"
    )
    if not customer_count:
        return rfm_df.withColumn("segment", lit(0))
    points = _with_standardised_logs(
        rfm_df, ["recency_days", "order_count", "total_amount"]
    )
    model = _fit_best_kmeans(points, segments)
    return model.transform(points.withColumn("point", array_to_vector("point"))).drop(
        "point"
    )


def _with_standardised_logs(df: DataFrame, columns: list[str]) -> DataFrame:
    logs = [log1p(greatest(column, lit(0))) for column in columns]
    moments = df.agg(*(struct(avg(log), stddev_pop(log)) for log in logs)).first()
    scaled = [
        (log - mean) / (sd or 1) for log, (mean, sd) in zip(logs, moments, strict=True)
    ]
    return df.withColumn("point", array(*scaled))


def _fit_best_kmeans(points: DataFrame, segments: int) -> KMeansModel:
    """Fit k-means from several seeds and return the model with the lowest training cost.

    Trains on weighted grid cell centroids to avoid scanning all customers on every iteration.
    """
    coordinates = [col("point")[axis] for axis in range(3)]
    cells = checkpoint_dataframe(
        points.groupBy(
            *(F.round(coordinate, GRID_DECIMALS) for coordinate in coordinates)
        ).agg(
            array_to_vector(array(*map(avg, coordinates))).alias("point"),
            count("*").alias("customers"),
        )
    )
    kmeans = KMeans(
        featuresCol="point",
        weightCol="customers",
        predictionCol="segment",
        k=segments,
        maxIter=100,
        tol=0.005,
    )
    fit_tasks = (
        partial(kmeans.copy().setSeed(seed).fit, cells)
        for seed in range(KMEANS_RESTARTS)
    )
    return min(
        run_concurrently(points.sparkSession, *fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
