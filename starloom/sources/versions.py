"""Rank record versions without shuffling their JSON payloads.

The payload makes up most of a row's size but is only the final tie-breaker. Each version therefore
stores a payload hash, and the payload is joined back only for the few versions that tie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, md5, unhex, xxhash64

from starloom.sources.records import ARRIVAL_COLUMNS
from starloom.sources.warehouse import Transaction

# Columns used to rank a version without its payload.
PRECEDENCE_COLUMNS = {**ARRIVAL_COLUMNS, "text_hash": "binary"}


def text_hash() -> Column:
    """Return the binary MD5 hash of the `data` payload."""
    return unhex(md5("data")).alias("text_hash")


def with_tie_breaks(
    txn: Transaction,
    versions_df: DataFrame,
    key_column: str,
    payloads_df: DataFrame | None,
) -> DataFrame:
    """Prepare `versions_df` for deduplication by key, with `data` as the final tie-breaker.

    Versions that tie with different payloads are appended again with `data` populated, so they
    sort ahead of their copies with null `data`. `payloads_df` maps every `text_hash` to its `data`.
    It is scanned once, however often the result is evaluated, and not at all if there are no ties.
    Pass None for records read from pages, since each has a unique page and position.
    """
    if payloads_df is None:
        return versions_df.withColumn("data", F.hex("text_hash"))
    tie_key = xxhash64(key_column, *ARRIVAL_COLUMNS).alias("tie")
    short_hash = xxhash64("text_hash")
    tie_keys_df = versions_df.groupBy(tie_key).agg(
        (F.min(short_hash) != F.max(short_hash)).alias("is_real")
    )
    # Materialize the tie keys so Spark knows they are few and avoids shuffling all versions to join.
    tie_keys_df = txn.spool(tie_keys_df.filter("is_real").select("tie"))
    null_payload_df = versions_df.withColumn("data", lit(None).cast("string"))
    if tie_keys_df.isEmpty():
        return null_payload_df
    tied_df = versions_df.select("*", tie_key).join(tie_keys_df, "tie", "left_semi")
    tied_df = txn.spool(tied_df.drop("tie", "data").distinct())
    return null_payload_df.unionByName(
        txn.spool(payloads_df.join(tied_df, "text_hash"))
    )
