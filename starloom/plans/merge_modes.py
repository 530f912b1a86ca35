"""Conservative merge strategies, as alternatives to the default last-write-wins upsert."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc, desc_nulls_last

from starloom.model import Entity
from starloom.operators import merge
from starloom.sources.records import (
    filter_keyed_records,
    latest_in_batch_first,
    get_latest_records,
)
from starloom.sources.warehouse import Transaction


def insert_unseen(changes: Transaction, entity: Entity, records: DataFrame) -> None:
    """Insert each new key from its earliest batch, leaving existing rows unchanged."""
    table = entity.table
    earliest_batch_first = [asc("extracted_at"), *latest_in_batch_first()]
    changes.insert_or_ignore(
        table,
        merge.first_per_key(
            filter_keyed_records(records, entity), [table.key], earliest_batch_first
        ),
    )


def update_columns(
    changes: Transaction, entity: Entity, records: DataFrame, columns: Sequence[str]
) -> None:
    """Upsert the latest records, updating only `columns` of existing rows and inserting new rows."""
    table = entity.table
    latest = changes.spool(get_latest_records(records, entity).select(table.columns))
    existing = changes.read_matching(table, latest.select(table.key))
    changes.upsert(
        table, merge.build_partial_upsert(existing, latest, table.key, columns)
    )


def upsert_newer(changes: Transaction, entity: Entity, records: DataFrame) -> None:
    """Upsert by `modified_date` alone, so that a replayed version never replaces a newer row."""
    table = entity.table
    latest_first = [desc_nulls_last("modified_date"), desc("data")]
    latest = merge.first_per_key(
        filter_keyed_records(records, entity), [table.key], latest_first
    )
    latest = changes.spool(latest.select(table.columns))
    existing = changes.read_matching(table, latest.select(table.key))
    changes.upsert(
        table, merge.get_newer_rows(existing, latest, table.key, "modified_date")
    )
