"""Parse the envelopes and records of paginated CRM responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from starloom.functions import casts, json_sql
from starloom.model import DOUBLE, ENTITIES, LINE_FIELDS, LINE_ITEMS_FIELD

# Maximum number of records per page.
PAGE_SIZE = 100

# Fields holding a record's key and modification time.
_HEADER_FIELDS = [
    *dict.fromkeys(entity.key.source for entity in ENTITIES),
    "modified_date",
]
_HEADER_SCHEMA = json_sql.struct_of_strings(_HEADER_FIELDS)

ENVELOPE_SCHEMA = (
    f"struct<success: boolean, error_message: string, data: array<{_HEADER_SCHEMA}>>"
)


def parse_pages(pages_df: DataFrame) -> DataFrame:
    """Parse the response envelope in each page's `body`, keeping all rows. Adds these columns:

    - `status`: ok, empty, failed (as reported by the CRM) or unreadable;
    - `error_message`: set for failed pages;
    - `is_good`: true if the page is ok or empty and belongs to a known entity;
    - `heads`: one header per element of `data`, with `record_key`, `modified_text` and
      `modified_at` (UTC), or null if the element is not a record. Empty unless the page is ok.
    """
    entity_names = ", ".join(f"'{entity.name}'" for entity in ENTITIES)
    key_cases = " ".join(
        f"WHEN '{entity.name}' THEN head.{entity.key.source}" for entity in ENTITIES
    )
    header_sql = f"""IF(head IS NULL, NULL, struct(
        CASE entity {key_cases} END AS record_key,
        head.modified_date AS modified_text,
        {casts.parse_utc_timestamp("head.modified_date")} AS modified_at))"""
    status_sql = """CASE
        WHEN envelope.failed THEN 'failed'
        WHEN NOT envelope.readable THEN 'unreadable'
        WHEN size(envelope.data) > 0 THEN 'ok'
        ELSE 'empty' END"""
    return (
        pages_df.selectExpr(
            "*", f"explode(array({_parse_envelope_sql(header_sql)})) AS envelope"
        )
        .selectExpr("*", f"{status_sql} AS status")
        .selectExpr(
            "* EXCEPT (envelope)",
            "IF(status = 'failed', envelope.error_message, NULL) AS error_message",
            f"status IN ('ok', 'empty') AND entity IN ({entity_names}) AS is_good",
            "IF(status = 'ok', envelope.data, array()) AS heads",
        )
    )


def page_reject_reason() -> Column:
    """Return the reject reason for a parsed page, or NULL if the page is valid."""
    return expr("""CASE WHEN status IN ('failed', 'unreadable') THEN status || '_page'
                WHEN NOT is_good THEN 'unknown_entity' END""")


def extract_element_json() -> Column:
    """Extract the JSON text of each `data` element from the `body` of a page with status ok.

    This is several times more expensive than `parse_pages`. The fast path is lossless if every
    element is an object or null, no number loaded as a string gets reformatted, and every other
    number round-trips through a double.
    """
    fields = [field for entity in ENTITIES for field in entity.source_fields]
    line_schema = json_sql.struct_of_strings(
        field.source for field in LINE_FIELDS if field.type != DOUBLE
    )
    record_schema = json_sql.struct_of_strings(
        (field.source for field in fields if field.type != DOUBLE),
        **{LINE_ITEMS_FIELD: f"array<{line_schema}>"},
    )
    tagged_sql = f"from_json({json_sql.tag_scalars('body')}, 'data array<string>').data"
    return expr(
        json_sql.let(
            "spelled",
            f"CAST({json_sql.parse_strict_object('body', f'struct<data: array<{record_schema}>>')} AS string)",
            f"""IF(spelled IS NULL OR {json_sql.may_be_reformatted("body", ["array(spelled)"])}
                       OR {json_sql.has_long_number("body")},
                   transform({tagged_sql}, item -> {json_sql.as_json_text("item")}),
                   from_json(body, 'data array<string>').data)""",
        )
    )


def _parse_envelope_sql(header_sql: str) -> str:
    """Build SQL that parses a page body into a (failed, readable, error_message, data) struct."""
    tagged_schema = json_sql.struct_of_strings(["success", "error_message", "data"])
    fallback_sql = json_sql.let(
        "tagged",
        json_sql.parse_strict_object(json_sql.tag_scalars("body"), tagged_schema),
        f"""named_struct(
            'failed', tagged.success <=> 'false',
            'readable', tagged IS NOT NULL AND {json_sql.is_array_or_absent("tagged.data")},
            'error_message', {json_sql.as_string("tagged.error_message")},
            'data', transform({json_sql.parse_object_array("tagged.data", _HEADER_FIELDS)}, head -> {header_sql}))""",
    )
    maybe_reformatted = json_sql.may_be_reformatted(
        "body", [f"quick.data.{name}" for name in _HEADER_FIELDS]
    )
    return json_sql.let(
        "quick",
        json_sql.parse_strict_object("body", ENVELOPE_SCHEMA),
        f"""IF(quick IS NULL OR quick.success IS FALSE OR {maybe_reformatted},
               {fallback_sql},
               named_struct('failed', false, 'readable', true, 'error_message', NULL,
                            'data', transform(quick.data, head -> {header_sql})))""",
    )
