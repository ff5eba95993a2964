"""Helpers for adding expensive columns so that each is evaluated once per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct, when
from pyspark.sql.types import StructType

from quillwake.functions.json import (
    try_parse_object,
    get_parsed_object,
    has_parse_error,
)
from quillwake.schemas import build_string_struct


def with_pushdown_barrier(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that downstream filters will read instead of recomputing.

    The optimizer pushes a filter below a projection by inlining the projected expression into every
    predicate that uses it. It never does this for the output of a generator.
    """
    struct_col = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(struct_col)))


def with_json_object(
    rows: DataFrame, name: str, text: Column, schema: StructType
) -> DataFrame:
    """Parse `text` into the struct column `name`; null unless `text` is exactly one JSON object.

    A nested struct field with a non-object value becomes null without affecting other fields. The
    parser flags this type mismatch the same way as a syntax error, so the few affected rows are
    reparsed with a string-only schema. Any remaining error means the JSON is malformed.
    """
    struct_fields = [
        field.name for field in schema if isinstance(field.dataType, StructType)
    ]
    typed_result = col("_attempt")
    string_result = try_parse_object(text, build_string_struct(*struct_fields))

    parsed = repaired = get_parsed_object(typed_result)
    for key in struct_fields:
        # For duplicate keys, use the last value even if only an earlier one was an object.
        is_object = get_parsed_object(string_result)[key].startswith("{")
        repaired = repaired.withField(key, when(is_object, parsed[key]))
    value = when(~has_parse_error(typed_result) | parsed.isNull(), parsed).when(
        ~has_parse_error(string_result), repaired
    )

    parse_results = with_pushdown_barrier(rows, _attempt=try_parse_object(text, schema))
    return with_pushdown_barrier(parse_results, **{name: value}).drop("_attempt")
