"""Column expressions for interpreting the string fields of a change event.

Functions without arguments use the flat column names shared by lake rows and decoded records.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sha2,
    unhex,
    when,
)

from quillwake.functions.times import epoch_seconds


def bot_flag(bot: Column) -> Column:
    """Return '0' for exactly 'false' and '1' (bot) for any other value, including null."""
    return when(bot == "false", "0").otherwise("1")


def is_human_event() -> Column:
    """Return whether the event is flagged as non-bot; never null."""
    return col("bot").eqNullSafe("false")


def is_page_change() -> Column:
    """Return whether the event is a page edit or creation, rather than a log or category event."""
    return col("type").isin("edit", "new")


def event_epoch_seconds() -> Column:
    """Return the event time in epoch seconds, or null if it is invalid."""
    return epoch_seconds(col("timestamp"))


def whole_number(text: Column, max_digits: int = 18) -> Column:
    """Parse a string of at most `max_digits` ASCII digits as a long; otherwise return null."""
    return when(text.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), text.cast("long"))


def all_not_null(*col_names: str) -> Column:
    """Return whether all columns are non-null. Unlike `dropna`, this is pushed down to Parquet."""
    return reduce(and_, (col(name).isNotNull() for name in col_names))


def digest(value: Column) -> Column:
    """Return the 32-byte SHA-256 digest, a compact key for shuffles and state; null for null."""
    return unhex(sha2(value, 256))


def page_key() -> Column:
    """Build a composite page key from wiki and title; null if either is null."""
    return concat(octet_length("wiki").cast("string"), lit(":"), "wiki", "title")


def extract_distinct_words(text: Column) -> Column:
    """Extract the distinct lowercase words from the full text, in any Unicode script."""
    return array_distinct(regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}]+"), 0))
