"""Strict CSV field parsing (RFC 4180, one record per line).

Spark's CSV parser silently repairs stray and unclosed quotes, which loaders need to reject.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    when,
)

# A field is either fully quoted with inner quotes doubled, or contains no quotes. \G stops
# matching at the first malformed field.
_NEXT_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^",]*+),'


def split_raw_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes and stopping at the first malformed field."""
    return regexp_extract_all(concat(line, lit(",")), lit(_NEXT_FIELD_PATTERN), 1)


def has_valid_quoting(line: Column, fields: Column) -> Column:
    """Return whether the fields from `split_raw_fields` cover the entire line."""
    return array_join(fields, ",") == line


def field_text(raw: Column) -> Column:
    """Unquote and unescape a raw field. Empty fields become null, whether quoted or not."""
    inner_text = raw.substr(lit(2), length(raw) - 2)
    unquoted = when(raw.startswith('"'), replace(inner_text, lit('""'), lit('"')))
    return when(~raw.isin("", '""'), unquoted.otherwise(raw))


def parse_int64(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a long; return null if invalid or on overflow."""
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("long"))
