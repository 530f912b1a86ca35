"""Unique and foreign key constraint checks. Nulls never violate a constraint."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from starloom.operators.partitioning import prepare_for_skew_join


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the duplicated non-null values of `column`, with their row count as `holder_count`."""
    counts = df.groupBy(column).agg(count("*").alias("holder_count"))
    return prepare_for_skew_join(
        counts.filter(f"{column} IS NOT NULL AND holder_count > 1")
    )


def flag_orphans(df: DataFrame, parent_df: DataFrame, column: str) -> DataFrame:
    """Add `is_orphan`, which is true where a non-null `column` has no match in `parent_df`."""
    parent_keys = prepare_for_skew_join(
        parent_df.selectExpr(f"{column} AS _known").distinct()
    )
    is_orphan_sql = f"{column} IS NOT NULL AND _known IS NULL AS is_orphan"
    return df.join(parent_keys, expr(f"{column} = _known"), "left").selectExpr(
        *df.columns, is_orphan_sql
    )
