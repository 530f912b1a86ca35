"""Running totals and ranks over groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    spark_partition_id,
    struct,
    zeroifnull,
)

from starloom.session import checkpoint_dataframe


def add_running_totals(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add `running_<name>` and `total_<name>` for each of the named non-null `values`.

    `running_<name>` is the group's cumulative sum through the current row in `order`, which must
    have no ties. `total_<name>` is the group total. An empty `group` means the whole table.

    A plain window would sort each group in one task. Instead, rows are range-partitioned and
    summed in parallel, so the group-wide window sees only one subtotal per partition and group.
    """
    partitioned_df = df.repartitionByRange(*group, *order).select(
        "*", struct(spark_partition_id().alias("_number"), *group).alias("_range")
    )
    # Range bounds are sampled, so checkpoint to give both reads below the same partitioning.
    partitioned_df = checkpoint_dataframe(partitioned_df)

    group_window = Window.partitionBy(*(f"_range.{column}" for column in group))
    preceding_window = group_window.orderBy("_range._number").rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals = partitioned_df.groupBy("_range").agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    offsets = subtotals.select(
        "_range",
        *(
            F.sum(name).over(preceding_window).alias(f"_before_{name}")
            for name in values
        ),
        *(F.sum(name).over(group_window).alias(f"total_{name}") for name in values),
    )

    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = [
        (zeroifnull(f"_before_{name}") + F.sum(value).over(running_window)).alias(
            f"running_{name}"
        )
        for name, value in values.items()
    ]
    return partitioned_df.join(offsets, "_range").select(
        *df.columns, *running_totals, *(f"total_{name}" for name in values)
    )


def rank_descending(df: DataFrame, group: Sequence[str], score: Column) -> DataFrame:
    """Add `rank`: 1 plus the number of rows in the group with a greater `score`.

    The group columns and the score must be non-null. Tied rows are counted to avoid sorting them.
    """
    scored_df = checkpoint_dataframe(df.withColumn("_score", score))
    score_counts = scored_df.groupBy(*group, "_score").agg(count("*").alias("tied"))
    ranks = add_running_totals(
        score_counts, group, [desc("_score")], {"tied": col("tied")}
    ).selectExpr(*group, "_score", "running_tied - tied + 1 AS rank")
    return scored_df.join(ranks, [*group, "_score"]).select(*df.columns, "rank")
