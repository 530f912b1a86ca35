"""SQL expression builders that parse source strings into typed values.

Spark's own casts accept far more than the CRM may send ("1d", "yes", "2026"), so each parser
validates the format first. A value that fails validation is unparseable and yields NULL. No parser
depends on the session time zone or ANSI mode.
"""

from __future__ import annotations

from starloom.functions.json_sql import NUMBER
from starloom.model import BOOLEAN, DATE, DOUBLE, STRING, TIMESTAMP

_HOUR_AND_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
# YYYY-MM-DD[Thh:mm:ss[.fraction][Z|±hh:mm]]. Group 1 captures everything but the offset.
_ISO_TIMESTAMP = (
    rf"^((?!0000)\d{{4}}-\d\d-\d\d(?:\z|[T ]{_HOUR_AND_MINUTE}:[0-5]\d(?:\.\d++)?))"
    rf"(?:Z|[+-]{_HOUR_AND_MINUTE})?\z"
)


def as_double(text: str) -> str:
    """Parse a quoted or unquoted JSON number as a double."""
    return rf"IF({text} RLIKE r'^{NUMBER}\z', try_cast({text} AS double), NULL)"


def as_boolean(text: str) -> str:
    """Parse true, false, 1 or 0, quoted or unquoted, as a boolean."""
    return f"""CASE
        WHEN {text} IN ('true', '1') THEN true
        WHEN {text} IN ('false', '0') THEN false END"""


def wall_time(text: str) -> str:
    """Parse an ISO timestamp as wall-clock time, truncated to microseconds, ignoring its offset."""
    return f"try_cast(regexp_extract({text}, r'{_ISO_TIMESTAMP}', 1) AS timestamp_ntz)"


def wall_date(text: str) -> str:
    """Parse the date of an ISO timestamp, ignoring its offset."""
    return f"CAST({wall_time(text)} AS date)"


def parse_offset_minutes(text: str) -> str:
    """Return the UTC offset of a valid timestamp in minutes, or NULL if it has none."""
    sign = f"substr({text}, -6, 1)"
    return f"""CASE
        WHEN endswith({text}, 'Z') THEN 0
        WHEN octet_length({text}) > 19 AND {sign} IN ('+', '-')
        THEN try_cast(substr({text}, -6, 3) AS int) * 60
             + try_cast({sign} || substr({text}, -2) AS int) END"""


def parse_utc_timestamp(text: str, wall: str | None = None) -> str:
    """Parse an ISO timestamp and convert it to UTC. A missing offset is treated as UTC.

    Pass `wall` to reuse an already parsed wall-clock time.
    """
    return f"timestampadd(MINUTE, -coalesce({parse_offset_minutes(text)}, 0), {wall or wall_time(text)})"


_PARSERS_BY_TYPE = {
    DOUBLE: as_double,
    BOOLEAN: as_boolean,
    TIMESTAMP: wall_time,
    DATE: wall_date,
}


def parse_as(text: str, type_: str) -> str:
    """Parse `text` as the given column type."""
    return text if type_ == STRING else _PARSERS_BY_TYPE[type_](text)
