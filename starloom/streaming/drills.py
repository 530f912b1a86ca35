"""Fault injection to verify on real data that a stream is safe to stop and restart."""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from starloom.model import DIM_CUSTOMERS
from starloom.plans.drills import RehearsedFailure
from starloom.sources.warehouse import Warehouse
from starloom.streaming.merges import CUSTOMER_DELIVERIES, upsert_customers
from starloom.streaming.slices import run_available_now


def fail_after_commit(number: int) -> None:
    """Fail after a micro-batch is committed but before Spark checkpoints it, forcing a replay."""
    raise RehearsedFailure(f"Stopped on purpose after slice {number}")


def simulate_restart(staged: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Fail the customer stream after its first micro-batch, then restart it from its checkpoint.

    Returns the customer dimension with `records_seen`, which exposes lost or duplicated batches.
    """
    try:
        run_available_now(upsert_customers(staged, warehouse, fail_after_commit))
    except StreamingQueryException as error:
        if RehearsedFailure.__name__ not in str(error):
            raise
    run_available_now(upsert_customers(staged, warehouse))
    counts = (
        warehouse.read(CUSTOMER_DELIVERIES)
        .groupBy("customer_id")
        .agg(F.sum("count").alias("n"))
    )
    customers = warehouse.read(DIM_CUSTOMERS).join(counts, "customer_id", "left")
    return customers.select(
        *DIM_CUSTOMERS.columns, zeroifnull("n").alias("records_seen")
    )
