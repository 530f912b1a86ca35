"""Collapse consecutive equal states in a key's history (gaps and islands)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, expr, lag, lead, row_number, struct

from starloom.functions.dates import truncate_to_hour


def collapse_consecutive_states(
    versions: DataFrame, key_col: str, time_col: str, state_col: str
) -> DataFrame:
    """Collapse each key's consecutive versions with the same state into one interval.

    Returns the key, the interval (`stay`) and the following interval (`next_stay`), each a struct
    of its start time and state. `next_stay` is null for the last interval. A key must have at most
    one version per timestamp.

    To avoid sorting all versions of a key in one task, intervals are first computed per hour. Only
    those at the hour's boundaries (at most three) are then compared across hours.
    """
    hour_window = Window.partitionBy(key_col, "hour").orderBy(time_col)
    interval = struct(time_col, state_col)
    hourly_intervals = (
        versions.select(
            key_col, time_col, state_col, truncate_to_hour(time_col).alias("hour")
        )
        .withColumn("previous", lag(interval).over(hour_window))
        .filter(f"previous IS NULL OR NOT previous.{state_col} <=> {state_col}")
        .withColumns(
            {
                "place": row_number().over(hour_window),
                "next": lead(interval).over(hour_window),
            }
        )
        .withColumn(
            "inside_hour", expr("IF(place > 2 AND next IS NOT NULL, hour, NULL)")
        )
    )
    cross_hour_window = Window.partitionBy(key_col, "inside_hour").orderBy(time_col)
    return (
        hourly_intervals.withColumn("previous", lag(interval).over(cross_hour_window))
        .filter(
            f"place > 1 OR previous IS NULL OR NOT previous.{state_col} <=> {state_col}"
        )
        .select(
            key_col,
            interval.alias("stay"),
            coalesce("next", lead(interval).over(cross_hour_window)).alias("next_stay"),
        )
    )
