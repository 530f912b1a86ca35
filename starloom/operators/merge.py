"""Merge operations expressed as transformations of a target table and an incoming batch.

Where possible, only the batch keys are joined to the target, using an anti or semi join. Spark
broadcasts those keys when their measured size is small, so the target streams from scan to write
without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, struct

from starloom.operators.partitioning import prepare_for_skew_join


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def fill_missing_counts(
    counts: DataFrame, column: str, expected_values: Sequence[str]
) -> DataFrame:
    """Return the counts for each of `expected_values` in `column`, filling missing ones with 0."""
    expected_df = counts.sparkSession.range(0, 1, numPartitions=1).select(
        explode(lit(list(expected_values)))
    )
    return expected_df.toDF(column).join(counts, column, "left").fillna(0)


def top_n_per_key(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first `n` rows per key in the given order, with a 1-based rank in `place`.

    Spark applies the limit both before and after the shuffle, so each input partition sends at
    most `n` rows per key, regardless of skew.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*key_columns).orderBy(*order_by)
    )
    return df.withColumn("place", row_number).filter(f"place <= {n}")


def first_per_key(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order."""
    return top_n_per_key(df, key_columns, order_by, 1).drop("place")


def delete_matching(target: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop target rows that match a row of `keys` on all of its columns. Nulls never match."""
    return target.join(keys, keys.columns, "left_anti").select(target.columns)


def filter_matching_any(
    target: DataFrame, filter_dfs: Sequence[DataFrame], key: str
) -> DataFrame:
    """Return target rows that match any of the single-column `filter_dfs`, in one scan.

    Multiple matches do not duplicate a row. Nulls never match.
    """
    if len(filter_dfs) == 1:
        return target.join(filter_dfs[0], filter_dfs[0].columns, "left_semi").select(
            target.columns
        )
    joined, is_match = target, lit(False)
    for index, filter_df in enumerate(filter_dfs):
        column = filter_df.columns[0]
        match_column = f"_found_{index}"
        if column == key:
            is_match |= col(key).isin(filter_df)
        else:
            # Non-key columns can be skewed. Spark handles skew in an outer join, but not for IN.
            lookup = prepare_for_skew_join(filter_df.toDF(match_column).distinct())
            joined = joined.join(lookup, col(column) == col(match_column), "left")
            is_match |= col(match_column).isNotNull()
    return joined.filter(is_match).select(target.columns)


def upsert(target: DataFrame, batch: DataFrame, *key_columns: str) -> DataFrame:
    """Upsert `batch` into `target`, replacing rows with matching keys and inserting the rest.

    The batch must have one row per key. Key comparison is null-safe, as in GROUP BY.
    """
    batch_keys = batch.selectExpr(*(f"{column} AS _{column}" for column in key_columns))
    keys_match = expr(" AND ".join(f"{column} <=> _{column}" for column in key_columns))
    return target.join(batch_keys, keys_match, "left_anti").unionByName(
        batch.select(target.columns)
    )


def get_new_rows(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return batch rows whose key is not in `target`, as an insert-or-ignore would add."""
    return delete_matching(batch.select(target.columns), target.select(key))


def build_partial_upsert(
    target: DataFrame, batch: DataFrame, key: str, update_columns: Sequence[str]
) -> DataFrame:
    """Build upsert rows that set only `update_columns` for existing keys and insert new keys."""

    def build_merge_expr(column: str) -> str:
        use_batch_sql = "true" if column in update_columns else "old IS NULL"
        return f"IF({use_batch_sql}, new.`{column}`, old.`{column}`) AS `{column}`"

    return join_versions_by_key(target, batch, [key], "right").selectExpr(
        *map(build_merge_expr, target.columns)
    )


def get_newer_rows(
    target: DataFrame, batch: DataFrame, key: str, version_column: str
) -> DataFrame:
    """Return batch rows with a new key or a strictly higher version, treating null as lowest."""
    old = f"old.`{version_column}`"
    new = f"new.`{version_column}`"
    is_newer_sql = (
        f"old IS NULL OR {new} > {old} OR ({new} IS NOT NULL AND {old} IS NULL)"
    )
    return (
        join_versions_by_key(target, batch, [key], "right")
        .filter(is_newer_sql)
        .select("new.*")
    )


def join_versions_by_key(
    old: DataFrame, new: DataFrame, key_columns: list[str], how: str = "full"
) -> DataFrame:
    """Join two versions of a table, returning the key and the rows as structs `old` and `new`.

    A struct is null where its side has no row for the key. Both structs use the columns of `old`.
    """
    row = struct(*old.columns)
    return old.select(*key_columns, row.alias("old")).join(
        new.select(*key_columns, row.alias("new")), key_columns, how
    )


def add_missing_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Append the columns in `types` that are missing from `df` as typed nulls."""
    existing = set(df.columns)
    missing = [name for name in types if name not in existing]
    return df.selectExpr(
        "*", *(f"CAST(NULL AS {types[name]}) AS `{name}`" for name in missing)
    )
