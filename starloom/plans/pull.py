"""Fetch pages from the CRM into a landing folder.

A *listing* is one pagination pass over an entity, newest first. Each response determines whether
another page is needed, so a listing is fetched sequentially by one task, while separate listings
run in parallel. Executors write the pages directly to storage.
"""

from __future__ import annotations

import json
import re
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace
from datetime import UTC, datetime
from itertools import count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id, posexplode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.functions.dates import utc_now
from starloom.model import (
    BIGINT,
    ENTITIES,
    ENTITY_NAMES,
    INT,
    PAGES,
    STRING,
    Entity,
    Table,
)
from starloom.session import checkpoint_root, checkpoint_dataframe
from starloom.sources.crm import CrmError, CrmSession, RequestSender
from starloom.sources.files import HadoopFileSystem
from starloom.sources.landing import INCOMPLETE_MARKER
from starloom.sources.pages import PAGE_SIZE

# Each page is a very large row. Small row groups keep a read batch from exhausting the heap.
_ROW_GROUP_BYTES = 8 << 20
_LISTING_KEY = ("entity", "listing_id")
_REQUEST_LOG = Table(
    "requests",
    {**PAGES.types, "attempts": INT, "element_count": BIGINT, "outcome": STRING},
)
_TIMESTAMP_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?)?", re.ASCII
)


class IncompletePullError(CrmError):
    """Raised when a page cannot be fetched. `log` holds the request log from `pull_pages`."""

    def __init__(self, log: DataFrame) -> None:
        failure = log.where("outcome = 'failed'").first()
        super().__init__(
            f"Page {failure.page_no} of {failure.entity} failed {failure.attempts} times"
        )
        self.log = log


def pull_pages(
    spark: SparkSession,
    session: CrmSession,
    landing: str,
    cutoff: Column,
    listings: DataFrame | None = None,
    sender_factory: Callable[[Iterator[dict]], RequestSender] | None = None,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Fetch every listing back to `cutoff` into `landing`, which must not exist yet.

    Returns a request log with each page's `attempts`, `element_count` and `outcome`: failed,
    snapshot (non-incremental entity), watermark (the page reached the cutoff), last, or more.

    If any page fails, the others are written to a folder that runs ignore and `IncompletePullError`
    is raised. Loading only the newest pages would advance the watermark past the missing ones.

    `listings` identifies each listing by `entity` and `listing_id`, and defaults to one per entity.
    `sender_factory` optionally overrides the session's request sender for each listing. It receives
    a lazy iterator over that listing's rows (there may be any number), sorted by `order_by`.
    """
    num_partitions = max(spark.sparkContext.defaultParallelism, len(ENTITIES))
    if listings is None:
        listing_columns = posexplode(lit(ENTITY_NAMES)).alias("listing_id", "entity")
        partitioned = spark.range(1).select(listing_columns).repartition(num_partitions)
    else:
        partitioned = listings.where(col("entity").isin(ENTITY_NAMES)).repartition(
            num_partitions, *_LISTING_KEY
        )
    schema = to_arrow_schema(StructType.fromDDL(_REQUEST_LOG.ddl))

    def fetch_listings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            batch[i : i + 1].to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        for (name, listing_id, since), listing_rows in groupby(
            rows, itemgetter(*_LISTING_KEY, "cutoff")
        ):
            crm = (
                replace(session.crm, send=sender_factory(listing_rows))
                if sender_factory
                else session.crm
            )
            entity = ENTITIES[ENTITY_NAMES.index(name)]
            listing = {"entity": name, "listing_id": listing_id}
            for request in _paginate(replace(session, crm=crm), entity, since):
                yield pa.RecordBatch.from_pylist([listing | request], schema)

    sorted_listings = partitioned.sortWithinPartitions(
        *_LISTING_KEY, *order_by
    ).withColumn("cutoff", cutoff)
    requests = sorted_listings.mapInArrow(fetch_listings, _REQUEST_LOG.ddl)
    checkpoint_dir = checkpoint_root(spark)
    with HadoopFileSystem(spark, checkpoint_dir).temporary_folder(
        checkpoint_dir
    ) as folder:
        _write_pages(
            requests.withColumn("page_id", monotonically_increasing_id()), folder
        )
        responses = spark.read.schema(_REQUEST_LOG.ddl).parquet(folder)
        request_log = checkpoint_dataframe(
            responses.drop("page_id", "fetched_at", "body")
        )
        is_complete = request_log.where("outcome = 'failed'").isEmpty()
        pages = responses.where("outcome != 'failed'").select(PAGES.columns)
        _write_pages(
            pages, landing if is_complete else f"{landing}/{INCOMPLETE_MARKER}"
        )
    if not is_complete:
        raise IncompletePullError(request_log)
    return request_log


def _write_pages(pages: DataFrame, folder: str) -> None:
    pages.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(folder)


def _paginate(
    session: CrmSession, entity: Entity, cutoff: datetime | None
) -> Iterator[dict]:
    for page_no in count():
        time.sleep(session.crm.page_seconds if page_no else 0)
        attempts, body = session.fetch_page(
            entity, page_no, lambda b: _parse_elements(b) is not None
        )
        elements = _parse_elements(body) if body else []
        if body is None:
            outcome = "failed"
        elif not entity.incremental:
            outcome = "snapshot"
        elif cutoff and any(
            _is_at_or_before_cutoff(element, cutoff) for element in elements
        ):
            outcome = "watermark"
        else:
            outcome = "last" if len(elements) < PAGE_SIZE else "more"
        page = {"page_no": page_no, "fetched_at": utc_now(), "body": body}
        yield page | {
            "attempts": attempts,
            "element_count": len(elements),
            "outcome": outcome,
        }
        if outcome != "more":
            return


def _parse_elements(body: str) -> list | None:
    """Return a page's elements, or None if the response is malformed or unsuccessful."""
    try:
        # Python accepts NaN and Infinity, which are invalid JSON; `parse_constant=int` rejects them.
        envelope = json.loads(body, parse_int=float, parse_constant=int)
    except (ValueError, RecursionError):
        return None
    if not isinstance(envelope, dict) or envelope.get("success") is False:
        return None
    data = envelope.get("data")
    return data or [] if isinstance(data, list | None) else None


def _is_at_or_before_cutoff(element: object, cutoff: datetime) -> bool:
    """Return whether `element` has a valid `modified_date` at or before `cutoff` (UTC)."""
    modified_text = element.get("modified_date") if isinstance(element, dict) else None
    try:
        modified = datetime.fromisoformat(
            _TIMESTAMP_PATTERN.fullmatch(modified_text)[0]
        )
    except (TypeError, ValueError):
        return False
    return modified.replace(tzinfo=modified.tzinfo or UTC) <= cutoff.replace(tzinfo=UTC)
