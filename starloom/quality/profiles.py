"""Profile the source data: batch sizes, fields, types and timestamp formats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, greatest

from starloom.functions import casts, json_sql
from starloom.model import CUSTOMERS, WATERMARKS, Entity
from starloom.plans.watermarks import lookup_watermark
from starloom.sources.folders import open_tables, read_all_staged, read_staged
from starloom.sources.records import union_entities, parse_records


def staged_batch_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return each staged batch's counts, latest modification time and resulting watermark."""
    source = open_tables(spark, folder)

    def parse_metadata(staged: DataFrame, entity: Entity) -> DataFrame:
        return parse_records(staged, entity, []).selectExpr(
            "extracted_at",
            "is_record",
            f"{entity.key.column} AS record_key",
            "modified_at",
        )

    batches = (
        union_entities(read_all_staged(source), parse_metadata)
        .groupBy("entity", "extracted_at")
        .agg(
            count("*").alias("row_count"),
            count_if("is_record").alias("record_count"),
            count_distinct("record_key").alias("key_count"),
            expr("count_if(is_record AND modified_at IS NULL) AS undated_count"),
            F.max("modified_at").alias("batch_watermark"),
        )
    )
    running_max = F.max("batch_watermark").over(
        Window.partitionBy("entity").orderBy("extracted_at")
    )
    stored_watermark = lookup_watermark(source.read(WATERMARKS), col("entity"))
    return batches.withColumn(
        "watermark_after", greatest(running_max, stored_watermark)
    )


def normalise_modified_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each distinct raw modification timestamp as both wall-clock time and UTC."""

    def select_raw_timestamps(staged: DataFrame, entity: Entity) -> DataFrame:
        return (
            parse_records(staged, entity, [])
            .filter("is_record")
            .select("modified_text")
        )

    raw_timestamps = union_entities(
        read_all_staged(open_tables(spark, folder)), select_raw_timestamps
    )
    timestamp_counts = raw_timestamps.groupBy("entity", "modified_text").count()
    offset_sql = casts.parse_offset_minutes("modified_text")
    return timestamp_counts.selectExpr(
        "entity",
        "modified_text",
        f"{casts.wall_time('modified_text')} AS wall_time",
        f"{casts.parse_utc_timestamp('modified_text')} AS utc_time",
        f"IF({casts.wall_time('modified_text')} IS NULL, NULL, {offset_sql}) AS offset_minutes",
        "count AS record_count",
    )


def field_drift_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count each top-level field and JSON type per entity, with first and last extraction times.

    Use this to detect schema drift, such as a new field or a changed type, before it breaks a load.
    """
    staged = union_entities(
        read_all_staged(open_tables(spark, folder)), lambda df, _: df
    )
    entries = staged.selectExpr("*", f"inline({json_sql.parse_padded_entries('data')})")
    return (
        entries.groupBy(
            "entity", "key", expr(f"{json_sql.padded_value_type('value')} AS json_type")
        )
        .agg(
            count("*").alias("record_count"),
            F.min("extracted_at").alias("first_extracted_at"),
            F.max("extracted_at").alias("last_extracted_at"),
        )
        .selectExpr(
            "entity",
            f"{json_sql.decode_padded_key('key')} AS field",
            "* EXCEPT (entity, key)",
        )
    )


def customers_as_json_text(spark: SparkSession, folder: str) -> DataFrame:
    """Return five identifying columns of the staged customers as JSON text, deduplicated.

    See `fields_as_json_text` for the format.
    """
    staged = read_staged(open_tables(spark, folder), CUSTOMERS)
    columns = ["customer_id", "customer_code", "customer_name", "province", "tax_code"]
    customers = fields_as_json_text(staged, CUSTOMERS, columns)
    return customers.filter("customer_id IS NOT NULL").distinct()


def fields_as_json_text(
    staged: DataFrame, entity: Entity, columns: Sequence[str]
) -> DataFrame:
    """Extract `columns` of staged records as JSON text, keeping string quotes and `null` literals.

    Use this to reconcile with warehouses that were loaded by casting JSON to text. Missing fields,
    and all fields of a malformed row, are SQL NULL.
    """
    fields = [field for field in entity.fields if field.column in columns]
    record_schema = json_sql.struct_of_strings(field.source for field in fields)
    tagged_record = json_sql.parse_strict_object(
        json_sql.tag_scalars("data"), record_schema
    )
    return staged.selectExpr(f"inline(array({tagged_record}))").selectExpr(
        *(
            f"{json_sql.as_json_text(field.source)} AS {field.column}"
            for field in fields
        )
    )
