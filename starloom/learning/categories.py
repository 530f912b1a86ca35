"""Predict product categories from product names."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, regexp_extract_all

from starloom.functions.text import ascii_lower
from starloom.model import DIM_PRODUCTS, PRODUCTS
from starloom.operators.merge import union_by_name, get_new_rows
from starloom.sources.folders import open_tables, read_records
from starloom.sources.records import get_latest_records

# Words are hashed into this many features, which fixes the model's size per category.
NUM_HASH_FEATURES = 1 << 14


def fill_product_category(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a category for each new product and each stored product that lacks one."""
    tables = open_tables(spark, folder)
    stored_df = tables.read(DIM_PRODUCTS)
    product_cols = ["product_id", "product_name"]
    staged_df = get_latest_records(
        read_records(tables, PRODUCTS, product_cols), PRODUCTS
    )
    products_by_origin = {
        "stored": stored_df.filter("category IS NULL"),
        "new": get_new_rows(stored_df.select(product_cols), staged_df, "product_id"),
    }
    unlabelled_df = union_by_name(
        df.select("product_id", lit(origin).alias("origin"), "product_name")
        for origin, df in products_by_origin.items()
    )
    return predict_categories(
        stored_df.dropna(subset=["product_name", "category"]), unlabelled_df
    )


def predict_categories(training_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Add `predicted_category` using a naive Bayes classifier on the words of `product_name`.

    Unnamed products get the most common category. If `training_df` is empty, predictions are null.
    """
    if training_df.isEmpty():
        return products_df.withColumn("predicted_category", lit(None).cast("string"))
    name = ascii_lower(coalesce("product_name", lit("")))
    words = regexp_extract_all(name, lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    stages = [
        StringIndexer(inputCol="category", outputCol="label"),
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=NUM_HASH_FEATURES,
            binary=True,
        ),
        NaiveBayes(probabilityCol="", rawPredictionCol=""),
    ]
    model = Pipeline(stages=stages).fit(training_df.withColumn("words", words))
    label_decoder = IndexToString(
        inputCol="prediction",
        outputCol="predicted_category",
        labels=model.stages[0].labels,
    )
    predictions_df = label_decoder.transform(
        model.transform(products_df.withColumn("words", words))
    )
    return predictions_df.select(*products_df.columns, "predicted_category")
