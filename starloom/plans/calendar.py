"""Build, read and extend the date dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import dayofmonth, month, quarter, weekofyear, year

from starloom.functions.dates import DEFAULT_CALENDAR, Calendar, iso_weekday
from starloom.model import DIM_DATE
from starloom.sources.warehouse import Snapshot, Transaction


def build_date_dimension(years: DataFrame) -> DataFrame:
    """Build the date dimension rows for every distinct non-null `year`."""
    days = years.distinct().selectExpr(
        "make_date(year, 1, 1) AS new_year",
        "explode(sequence(0, dayofyear(make_date(year, 12, 31)) - 1)) AS elapsed",
    )
    return days.selectExpr("date_add(new_year, elapsed) AS date_key").select(
        "date_key",
        dayofmonth("date_key").alias("day"),
        month("date_key").alias("month"),
        year("date_key").alias("year"),
        (iso_weekday("date_key") % 7).alias("day_of_week"),
        iso_weekday("date_key").alias("iso_dw"),
        weekofyear("date_key").alias("week_of_year"),
        quarter("date_key").alias("quarter"),
    )


def read_calendar(snapshot: Snapshot) -> Calendar:
    """Return the warehouse's calendar, or the default if it has no date dimension yet."""
    if not snapshot.has(DIM_DATE):
        return DEFAULT_CALENDAR
    years = (
        snapshot.read(DIM_DATE).filter("month = 1 AND day = 1").select("year").collect()
    )
    return Calendar(tuple(sorted(row.year for row in years)))


def create_calendar(
    changes: Transaction, calendar: Calendar = DEFAULT_CALENDAR
) -> None:
    """Create and populate the date dimension if it does not exist."""
    if not changes.has(DIM_DATE):
        years = changes.spark.sql(f"SELECT explode(array{calendar.years_sql}) AS year")
        changes.overwrite(DIM_DATE, build_date_dimension(years))


def extend_date_dimension(changes: Transaction, df: DataFrame, date_col: str) -> None:
    """Insert the missing dates of every year that occurs in `date_col`.

    Later loads and the reporting views then accept orders from those years.
    """
    changes.insert_or_ignore(
        DIM_DATE, build_date_dimension(df.select(year(date_col).alias("year")))
    )
