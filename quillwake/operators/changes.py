"""Parse topic records into change events and lake rows. All functions also support streaming."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, try_validate_utf8
from pyspark.sql.types import StringType, StructType

from quillwake.functions.times import ingest_day
from quillwake.operators.columns import with_json_object
from quillwake.schemas import (
    CHANGE_EVENT,
    EVENT_KEYS,
    LAKE,
    LAKE_FIELDS,
    RECORD_POSITION,
    column_name,
    build_string_struct,
)


def decoded_value() -> Column:
    """Return the record's value as a string, or null if it is not valid UTF-8."""
    return try_validate_utf8(col("value").cast("string"))


def parse_changes(records: DataFrame) -> DataFrame:
    """Return each record's position and full nested event. Malformed events have all-null fields."""
    parsed = with_json_object(records, "event", decoded_value(), CHANGE_EVENT)
    return parsed.select(*RECORD_POSITION, *_flat_columns(EVENT_KEYS))


def with_event_fields(records: DataFrame, *fields: str) -> DataFrame:
    """Parse only the given event fields, such as `wiki` or `meta.id`, into flat string columns.

    `is_event` indicates whether the value is a JSON object. The record's `timestamp` is renamed to
    `sent_at` to avoid colliding with the event field of the same name.
    """
    envelope = records.withColumnRenamed("timestamp", "sent_at")
    parsed = with_json_object(
        envelope, "event", decoded_value(), _build_event_schema(fields)
    )
    is_event = col("event").isNotNull().alias("is_event")
    return parsed.select(*envelope.columns, is_event, *_flat_columns(fields))


def with_lake_columns(
    records: DataFrame, ingest_time: Column | None = None
) -> DataFrame:
    """Add all lake columns via `with_event_fields`.

    `ingest_time` is a timestamp expression over the record columns.
    """
    return with_event_fields(
        records.withColumn("ts", ingest_day(ingest_time)), *LAKE_FIELDS
    )


def flatten_changes(records: DataFrame, ingest_time: Column | None = None) -> DataFrame:
    """Return one lake row per record. For malformed values, every column except `ts` is null."""
    return with_lake_columns(records, ingest_time).select(*LAKE.names)


def _build_event_schema(fields: Sequence[str]) -> StructType:
    subfields_by_key: dict[str, list[str]] = {}
    for field in fields:
        key, *subpath = field.split(".")
        subfields_by_key.setdefault(key, []).extend(subpath)
    schema = StructType()
    for key, subfields in subfields_by_key.items():
        schema.add(key, build_string_struct(*subfields) if subfields else StringType())
    return schema


def _flat_columns(fields: Sequence[str]) -> list[Column]:
    return [col(f"event.{field}").alias(column_name(field)) for field in fields]
