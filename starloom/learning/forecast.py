"""Forecast daily order counts per branch."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_add,
    datediff,
    explode,
    lit,
    sequence,
    zeroifnull,
)

from starloom.model import FACT_ORDERS
from starloom.reports.star import with_customer
from starloom.session import checkpoint_dataframe
from starloom.sources.folders import open_tables

HORIZON_DAYS = 28
# 52 whole weeks, so that weekdays line up from one year to the next.
YEAR_DAYS = 364
# Smoothing weight: the order count at which observed data and the prior are weighted equally.
PRIOR_ORDERS = 500


def daily_orders_forecast(
    spark: SparkSession, folder: str, start: date = date(2026, 4, 1)
) -> DataFrame:
    """Forecast each branch's daily order count for the 28 days from `start`.

    The forecast is the product of three factors, all estimated only from orders before `start`:

    - the branch's average weekly orders over the last 28 days;
    - the weekday's share of weekly orders, shrunk toward the company share for small branches;
    - seasonality: the change in company-wide orders between the same two periods a year ago.
    """
    tables = open_tables(spark, folder)
    history_df = tables.read(FACT_ORDERS).filter(col("order_date") < start)
    age_days = datediff(lit(start), "order_date")
    weekday_cols = [f"weekday_{weekday}" for weekday in range(7)]
    period_filters = {
        "recent": age_days <= HORIZON_DAYS,
        "recent_last_year": age_days.between(YEAR_DAYS + 1, YEAR_DAYS + HORIZON_DAYS),
        "ahead_last_year": age_days.between(YEAR_DAYS - HORIZON_DAYS + 1, YEAR_DAYS),
        "past_year": age_days <= YEAR_DAYS,
        **{
            name: (age_days <= YEAR_DAYS) & (F.weekday("order_date") == weekday)
            for weekday, name in enumerate(weekday_cols)
        },
    }
    customer_counts_df = history_df.groupBy("customer_code").agg(
        *(count_if(condition).alias(name) for name, condition in period_filters.items())
    )
    sum_exprs = [zeroifnull(F.sum(name)).alias(name) for name in period_filters]
    branch_counts_df = checkpoint_dataframe(
        with_customer(customer_counts_df, tables, "organization_unit")
        .groupBy("organization_unit")
        .agg(*sum_exprs)
    )
    company_counts = branch_counts_df.agg(*sum_exprs).first()

    def estimate_weekday_share(weekday_col: str) -> Column:
        company_share = (company_counts[weekday_col] + 1) / (
            company_counts.past_year + 7
        )
        return (col(weekday_col) + PRIOR_ORDERS * company_share) / (
            col("past_year") + PRIOR_ORDERS
        )

    weekday_share = array(*map(estimate_weekday_share, weekday_cols))[
        F.weekday("date_key")
    ]
    weekly_orders = col("recent") * 7 / HORIZON_DAYS
    seasonality = _seasonal_factor(
        company_counts.recent_last_year, company_counts.ahead_last_year
    )
    return (
        branch_counts_df.withColumn(
            "ahead", explode(sequence(lit(0), lit(HORIZON_DAYS - 1)))
        )
        .withColumn("date_key", date_add(lit(start), "ahead"))
        .select(
            "organization_unit",
            "date_key",
            (weekly_orders * weekday_share * seasonality).alias("forecast_orders"),
        )
    )


def _seasonal_factor(count_before: int, count_after: int) -> float:
    """Return the smoothed ratio of order counts between two consecutive periods.

    A count that at least doubles or halves is treated as a structural break and yields 1.0.
    """
    factor = (count_after + PRIOR_ORDERS) / (count_before + PRIOR_ORDERS)
    return factor if count_before / 2 < count_after < count_before * 2 else 1.0
