"""Parse staged JSON into typed records and order lines."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, desc, desc_nulls_last

from starloom.functions import casts, json_sql
from starloom.functions.dates import DEFAULT_CALENDAR, Calendar
from starloom.model import (
    BIGINT,
    DOUBLE,
    INT,
    LINE_ITEMS_FIELD,
    MODIFIED_DATE,
    ORDERS,
    STRING,
    TIMESTAMP,
    Entity,
    Field,
)
from starloom.operators.merge import first_per_key, union_by_name

# Staged DataFrames keyed by entity.
StagedFrames = Mapping[Entity, DataFrame]

# Columns that rank a record's versions before the JSON text tie-breaker; see `newest_first`.
ARRIVAL_COLUMNS = {
    "extracted_at": TIMESTAMP,
    "modified_at": TIMESTAMP,
    "page_id": BIGINT,
    "position": INT,
}


def parse_records(
    staged_df: DataFrame,
    entity: Entity,
    columns: Collection[str] | None = None,
    line_columns: Collection[str] = (),
) -> DataFrame:
    """Parse the JSON in the staged `data` column, keeping all rows.

    `columns` and `line_columns` select the fields to parse; the key and modification time are
    always included. Adds these columns:

    - `is_record`: false if the text is not exactly one JSON object;
    - the entity's typed columns: null where a value is missing or cannot be cast;
    - `modified_text` and `modified_at`: the raw modification time and its UTC timestamp;
    - `lines` (if requested): a typed struct per array element, or null for non-objects;
    - `bad_line_list`: true if lines were requested and the field is present but not an array;
    - `unreadable`: the `line`, `field` and `text` of each value that failed to cast.
    """
    fields = [
        field
        for field in entity.source_fields
        if columns is None
        or field.column in columns
        or field in (entity.key, MODIFIED_DATE)
    ]
    line_fields = [
        field for field in entity.line_fields if field.column in line_columns
    ]
    cast_exprs = _cast_expressions("record", fields)
    if line_fields:
        line_sql = f"IF(raw IS NULL, NULL, struct({', '.join(_cast_expressions('raw', line_fields))}))"
        cast_exprs.append(
            f"transform(record.{LINE_ITEMS_FIELD}, raw -> {line_sql}) AS lines"
        )
    return (
        # The generator blocks predicate pushdown, so downstream filters do not re-parse the JSON.
        staged_df.selectExpr(
            "*", f"inline(array({_parse_record_sql(fields, line_fields)}))"
        )
        .selectExpr("*", *cast_exprs)
        .selectExpr(
            "* EXCEPT (record)",
            "record IS NOT NULL AS is_record",
            "record.modified_date AS modified_text",
            f"{casts.parse_utc_timestamp('record.modified_date', wall='modified_date')} AS modified_at",
            f"{_cast_failures_sql(fields, line_fields)} AS unreadable",
        )
    )


def explode_lines(orders_df: DataFrame, *order_columns: str) -> DataFrame:
    """Explode parsed orders into one row per line, keeping `order_columns`.

    `line_position` is the index in the original array, including null elements.
    """
    # With a non-outer explode, Spark adds a filter on empty arrays that evaluates them twice.
    exploded_df = orders_df.selectExpr(
        *order_columns, "posexplode_outer(lines) AS (line_position, line)"
    )
    return exploded_df.filter("line IS NOT NULL").select(
        *order_columns, "line_position", "line.*"
    )


def identified_lines(orders_df: DataFrame, *order_columns: str) -> DataFrame:
    """Return order lines with a non-null ID, along with the order's key and modification time."""
    lines_df = explode_lines(
        orders_df, "sale_order_id", "modified_date", *order_columns
    )
    return lines_df.filter("order_item_id IS NOT NULL")


def distinct_lines(latest_orders_df: DataFrame) -> DataFrame:
    """Deduplicate `identified_lines` by key, keeping the first. Expects one version per order."""
    key_columns = ["sale_order_id", "order_item_id"]
    return first_per_key(
        identified_lines(latest_orders_df), key_columns, [asc("line_position")]
    )


def filter_keyed_records(records_df: DataFrame, entity: Entity) -> DataFrame:
    """Return records with a non-null key."""
    return records_df.filter(f"{entity.key.column} IS NOT NULL")


def filter_loadable_orders(
    records_df: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Drop orders with a null key or an order date outside the calendar range."""
    return filter_keyed_records(records_df, ORDERS).filter(
        ~calendar.excludes("order_date")
    )


def newest_first() -> list[Column]:
    """Return the sort order for record versions: latest batch first, then rank within the batch."""
    return [desc("extracted_at"), *latest_in_batch_first()]


def latest_in_batch_first() -> list[Column]:
    """Return the in-batch sort order: latest change, page, position, then JSON text to break ties."""
    return [
        desc_nulls_last("modified_at"),
        asc("page_id"),
        asc("position"),
        desc("data"),
    ]


def get_latest_records(records_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the latest record for each key."""
    return first_per_key(
        filter_keyed_records(records_df, entity), [entity.key.column], newest_first()
    )


def get_latest_orders(
    records_df: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the latest loadable version of each order."""
    return get_latest_records(filter_loadable_orders(records_df, calendar), ORDERS)


def union_entities(
    staged_dfs: StagedFrames, transform: Callable[[DataFrame, Entity], DataFrame]
) -> DataFrame:
    """Apply `transform` to each staged DataFrame, prepend an `entity` column and union the results."""
    return union_by_name(
        transform(df, entity).selectExpr(f"'{entity.name}' AS entity", "*")
        for entity, df in staged_dfs.items()
    )


def _cast_expressions(struct_name: str, fields: Sequence[Field]) -> list[str]:
    return [
        f"{casts.parse_as(f'{struct_name}.{field.source}', field.type)} AS {field.column}"
        for field in fields
    ]


def _cast_failures_sql(fields: Sequence[Field], line_fields: Sequence[Field]) -> str:
    """Build SQL that lists the non-null values in `record` and its lines that failed to cast."""

    def build_failure_array(
        struct_fields: Sequence[Field],
        raw_prefix: str,
        typed_prefix: str,
        line_index: str,
    ) -> str:
        failure_conditions = {
            field.source: f"({typed_prefix}{field.column} IS NULL AND {raw_prefix}{field.source} IS NOT NULL)"
            for field in struct_fields
            if field.type != STRING
        }
        entries_sql = ", ".join(
            f"IF({condition}, struct({line_index} AS line, '{name}' AS field, {raw_prefix}{name} AS text), NULL)"
            for name, condition in failure_conditions.items()
        )
        return f"IF({' OR '.join(failure_conditions.values())}, array_compact(array({entries_sql})), array())"

    record_failures = build_failure_array(fields, "record.", "", "CAST(NULL AS int)")
    if all(field.type == STRING for field in line_fields):
        return record_failures
    line_failures = build_failure_array(
        line_fields, f"record.{LINE_ITEMS_FIELD}[at].", "typed.", "at"
    )
    return f"concat({record_failures}, coalesce(flatten(transform(lines, (typed, at) -> {line_failures})), array()))"


def _parse_record_sql(fields: Sequence[Field], line_fields: Sequence[Field]) -> str:
    """Build SQL for the (record, bad_line_list) struct, using a fast path with a fallback."""
    line_schema = json_sql.struct_of_strings(field.source for field in line_fields)
    nested_types = {LINE_ITEMS_FIELD: f"array<{line_schema}>"} if line_fields else {}
    record_schema = json_sql.struct_of_strings(
        (field.source for field in fields), **nested_types
    )

    def build_value_arrays(is_double: bool) -> list[str]:
        record_values = ", ".join(
            f"quick.{f.source}" for f in fields if (f.type == DOUBLE) == is_double
        )
        line_sources = [
            f.source for f in line_fields if (f.type == DOUBLE) == is_double
        ]
        return [
            f"array({record_values})",
            *(f"quick.{LINE_ITEMS_FIELD}.{source}" for source in line_sources),
        ]

    # Reformatting does not change the value of a DOUBLE field unless it overflows.
    maybe_reformatted = json_sql.may_be_reformatted(
        "data", build_value_arrays(is_double=False)
    )
    return json_sql.let(
        "quick",
        json_sql.parse_strict_object("data", record_schema),
        f"""IF(quick IS NULL OR {maybe_reformatted} OR {json_sql.has_overflowed(build_value_arrays(is_double=True))},
               {_parse_record_fallback_sql(fields, line_fields)},
               named_struct('record', quick, 'bad_line_list', false))""",
    )


def _parse_record_fallback_sql(
    fields: Sequence[Field], line_fields: Sequence[Field]
) -> str:
    field_names = [field.source for field in fields]
    nested_exprs, bad_line_list = {}, "false"
    if line_fields:
        lines_sql = f"tagged.{LINE_ITEMS_FIELD}"
        nested_exprs = {
            LINE_ITEMS_FIELD: json_sql.parse_object_array(
                lines_sql, [field.source for field in line_fields]
            )
        }
        bad_line_list = f"NOT {json_sql.is_array_or_absent(lines_sql)}"
    record_sql = json_sql.fields_as_strings("tagged", field_names, **nested_exprs)
    return json_sql.let(
        "tagged",
        json_sql.parse_strict_object(
            json_sql.tag_scalars("data"),
            json_sql.struct_of_strings([*field_names, *nested_exprs]),
        ),
        f"named_struct('record', {record_sql}, 'bad_line_list', {bad_line_list})",
    )
