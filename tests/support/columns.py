"""Schema checks for job output: column names, order and types."""

from __future__ import annotations

from collections.abc import Callable
from configparser import ConfigParser
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

_schema_config = ConfigParser()
_schema_config.read(Path(__file__).with_name("result_columns.ini"))
RESULT_SCHEMAS = dict(_schema_config["jobs"])


def assert_schema(df: DataFrame, expected_schema: str) -> None:
    assert df.dtypes == [tuple(column.split()) for column in expected_schema.split(",")]


def run_job(
    job: Callable[..., DataFrame], spark: SparkSession, folder: str
) -> DataFrame:
    """Run a job, assert that its output matches the declared schema, and return the output."""
    result_df = job(spark, folder)
    assert_schema(result_df, RESULT_SCHEMAS[job.__name__])
    return result_df
