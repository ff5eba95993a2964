"""Strict JSON parsing (RFC 8259) on top of Spark's lenient parsers.

Spark stops reading after the first value, so `{} and more` is accepted as an object. These
functions parse the text as the first element of an array whose second element is a sentinel. The
sentinel appears at the expected index only if the text was exactly one value.

Text is not treated as invalid for exceeding Spark's limits on depth or key, string or number size.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    concat,
    exists,
    expr,
    from_json,
    get,
    lit,
    octet_length,
    regexp_replace,
    replace,
    schema_of_variant,
    substring_index,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
)

# Randomized to avoid collisions with input data.
_SENTINEL_FIELD = f"end{secrets.token_hex(8)}"
_CORRUPT_RECORD_FIELD = "fault"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
    "maxNestingDepth": str(2**31 - 1),
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_FIELD,
}

# Spark can't serialize values nested 1,000 levels deep or parse keys longer than 50,000 bytes.
_DEEP_NESTING_MIN_LENGTH = 1_900
_LONG_KEY_MIN_LENGTH = 50_000
_STRING_CHAR_PATTERN = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})'
_NEXT_STRING_PATTERN = rf'\G([^"]*+"{_STRING_CHAR_PATTERN}{{0,8000}}+)(?:{_STRING_CHAR_PATTERN}*+"(?=\s*+:)|({_STRING_CHAR_PATTERN}*+)")'


def _truncate_long_keys(text: Column) -> Column:
    """Truncate keys that are too long for Spark to parse. Invalid JSON remains invalid."""
    truncated = regexp_replace(text, _NEXT_STRING_PATTERN, '$1$2"')
    return transform(
        array(text),
        lambda raw: when(octet_length(raw) < _LONG_KEY_MIN_LENGTH, raw).otherwise(
            truncated
        ),
    )[0]


def _parse_with_sentinel(text: Column, element_type: DataType, sentinel: str) -> Column:
    wrapper_schema = (
        StructType()
        .add(_SENTINEL_FIELD, ArrayType(element_type))
        .add(_CORRUPT_RECORD_FIELD, StringType())
    )
    wrapped = concat(
        lit(f'{{"{_SENTINEL_FIELD}":['),
        _truncate_long_keys(text),
        lit(f",{sentinel}]}}"),
    )
    return from_json(wrapped, wrapper_schema, _STRICT_JSON_OPTIONS)


def try_parse_object(text: Column, schema: StructType) -> Column:
    """Parse text as one object. Pass the result to `get_parsed_object` and `has_parse_error`."""
    element_type = StructType(
        [*schema.fields, StructField(_SENTINEL_FIELD, BooleanType())]
    )
    return _parse_with_sentinel(text, element_type, f'{{"{_SENTINEL_FIELD}":true}}')


def get_parsed_object(parse_result: Column) -> Column:
    """Return the successfully parsed fields, or null if the text was not a single object."""
    elements = parse_result[_SENTINEL_FIELD]
    return when(get(elements, 1)[_SENTINEL_FIELD], get(elements, 0))


def has_parse_error(parse_result: Column) -> Column:
    """Return whether parsing encountered a syntax error or a schema mismatch."""
    return parse_result[_CORRUPT_RECORD_FIELD].isNotNull()


def is_json(text: Column) -> Column:
    """Return whether text is exactly one JSON value of any type and size; never null."""
    parse_result = _parse_with_sentinel(text, StringType(), f'"{_SENTINEL_FIELD}"')
    is_parsed = exists(
        array(parse_result),
        lambda parsed: ~has_parse_error(parsed)
        & get(parsed[_SENTINEL_FIELD], 1).eqNullSafe(_SENTINEL_FIELD),
    )
    # Skipped fields have no depth limit. Only a single value is valid in both of these wrappers.
    is_valid_when_skipped = _parses_when_wrapped(text, "[", "]") & _parses_when_wrapped(
        text, '{"":', "}"
    )
    return is_parsed | (
        (octet_length(text) >= _DEEP_NESTING_MIN_LENGTH) & is_valid_when_skipped
    )


def _parses_when_wrapped(text: Column, opening: str, closing: str) -> Column:
    wrapper_schema = (
        StructType()
        .add(_SENTINEL_FIELD, BooleanType())
        .add(_CORRUPT_RECORD_FIELD, StringType())
    )
    prefix = lit(f'{{"":{opening}')
    suffix = lit(f'{closing},"{_SENTINEL_FIELD}":true}}')
    parse_result = from_json(
        concat(prefix, _truncate_long_keys(text), suffix),
        wrapper_schema,
        _STRICT_JSON_OPTIONS,
    )
    return exists(
        array(parse_result),
        lambda parsed: ~has_parse_error(parsed) & parsed[_SENTINEL_FIELD].isNotNull(),
    )


def parse_strict_variant(text: Column) -> Column:
    """Parse exactly one JSON value as a variant; null if invalid or not representable as one."""
    parse_result = try_parse_json(concat(lit("["), text, lit(f',"{_SENTINEL_FIELD}"]')))
    return transform(
        array(parse_result),
        lambda parsed: when(
            try_variant_get(parsed, "$[1]", "string") == _SENTINEL_FIELD,
            try_variant_get(parsed, "$[0]", "variant"),
        ),
    )[0]


def variant_json_type(value: Column) -> Column:
    """Return a variant's JSON type: 'object', 'array', 'string', 'number', 'boolean' or 'null'."""
    spark_type = substring_index(schema_of_variant(value), "<", 1)
    type_mapping = expr(
        "map('OBJECT', 'object', 'ARRAY', 'array', 'STRING', 'string', "
        "'BOOLEAN', 'boolean', 'VOID', 'null')"
    )
    return coalesce(try_element_at(type_mapping, spark_type), lit("number"))


def to_single_line(valid_json: Column) -> Column:
    """Remove line breaks and indentation from valid JSON, preserving number formatting.

    Raw line breaks can only occur between tokens, and other Unicode line separators only inside
    strings, so no parsing is needed to drop the former and escape the latter.
    """
    line = btrim(regexp_replace(valid_json, r"[\r\n][ \t\r\n]*", ""), lit(" \t"))
    for separator in "\x85\u2028\u2029":
        line = replace(line, lit(separator), lit(f"\\u{ord(separator):04x}"))
    return line
