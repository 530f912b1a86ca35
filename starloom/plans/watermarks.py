"""High watermarks: the latest modification time ingested for each entity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from starloom.model import ENTITY_NAMES, WATERMARKS
from starloom.sources.warehouse import Transaction


def lookup_watermark(watermarks: DataFrame, entity: Column) -> Column:
    """Return the stored watermark for each row's entity, or NULL if it has none.

    The watermarks, at most one per entity, are collected eagerly and inlined as literals.
    """
    stored = watermarks.filter(col("table_name").isin(ENTITY_NAMES))
    watermark = lit(None).cast("timestamp_ntz")
    for name, timestamp in stored.selectExpr(
        "table_name", "CAST(last_modified AS string)"
    ).collect():
        watermark = when(
            entity == name, lit(timestamp).cast("timestamp_ntz")
        ).otherwise(watermark)
    return watermark


def compute_next_watermarks(watermarks: DataFrame, instants: DataFrame) -> DataFrame:
    """Advance each entity's watermark to its latest `modified_at` in `instants`, if that is newer."""
    candidates = instants.filter("modified_at IS NOT NULL").selectExpr(
        "entity AS table_name", "modified_at AS last_modified"
    )
    return (
        watermarks.unionByName(candidates)
        .groupBy("table_name")
        .agg(F.max("last_modified").alias("last_modified"))
    )


def store_watermarks(changes: Transaction, instants: DataFrame) -> None:
    """Advance the stored watermarks using the modification times in `instants`."""
    changes.overwrite(
        WATERMARKS, compute_next_watermarks(changes.read(WATERMARKS), instants)
    )
