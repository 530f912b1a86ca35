"""Reporting calendar and date/time helpers that are independent of the session time zone."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, weekday


@dataclass(frozen=True)
class Calendar:
    """The full calendar years covered by the date dimension.

    A date's membership in the dimension, and its year, month and quarter, can be derived from the
    date itself, so neither loads nor reports need to join the dimension.
    """

    years: tuple[int, ...] = tuple(range(2020, 2031))

    @property
    def years_sql(self) -> str:
        """The years as a parenthesised SQL list."""
        return f"({', '.join(map(str, self.years))})"

    def contains_sql(self, date_col: str) -> str:
        """Build a SQL predicate for whether `date_col` is in the calendar; NULL for a null date."""
        return f"(year({date_col}) IN {self.years_sql})"

    def excludes(self, date_col: str) -> Column:
        """Check whether `date_col` is outside the calendar; false for a null date."""
        return expr(f"{self.contains_sql(date_col)} IS FALSE")

    def parts(self, date_col: str, *parts: str) -> list[Column]:
        """Extract `parts` (year, quarter, month) from `date_col`; NULL outside the calendar."""
        in_calendar = self.contains_sql(date_col)
        return [
            expr(f"IF({in_calendar}, {part}({date_col}), NULL) AS {part}")
            for part in parts
        ]


DEFAULT_CALENDAR = Calendar()


def iso_weekday(date_col: str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(date_col) + 1


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the exact seconds between two `timestamp_ntz` columns, as a decimal."""
    return expr(
        f"CAST(CAST({end_col} - {start_col} AS INTERVAL SECOND) AS decimal(20, 6))"
    )


def truncate_to_hour(time_col: str) -> Column:
    """Truncate a `timestamp_ntz` to the hour. `date_trunc` would apply the session time zone."""
    return expr(
        f"timestampadd(HOUR, hour({time_col}), CAST(CAST({time_col} AS date) AS timestamp_ntz))"
    )


def timestamp_literal(value: datetime | None) -> Column:
    """Convert a naive datetime to `timestamp_ntz`. Plain `lit` would apply the system time zone."""
    return lit(value and value.isoformat()).cast("timestamp_ntz")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)
