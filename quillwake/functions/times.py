"""Date and time expressions. All results are in UTC, regardless of the session time zone."""

from datetime import datetime
from enum import Enum

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    current_timestamp,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    pmod,
    replace,
    substring,
    substring_index,
    timestamp_seconds,
    try_to_date,
    unix_date,
    unix_seconds,
    when,
)

SECONDS_PER_MINUTE = 60
HOUR = 3_600
DAY = 86_400
MICROS_PER_SECOND = 1_000_000

_EPOCH_PATTERN = r"\A *[+-]?[0-9]{1,10}(\.[0-9]*)? *\z"


class Grain(Enum):
    """Time partition granularity. The value is the length of the key, a prefix of yyyyMMddHH."""

    YEAR = 4
    MONTH = 6
    DAY = 8
    HOUR = 10

    def key(self, timestamp: Column) -> Column:
        """Return the partition key for a timestamp."""
        day = day_key(utc_date(timestamp))
        if self is not Grain.HOUR:
            return substring(day, 1, self.value)
        hour = floor(pmod(unix_seconds(timestamp), lit(DAY)) / HOUR)
        return concat(day, lpad(hour.cast("string"), 2, "0"))

    def check(self, key: str) -> None:
        """Raise ValueError unless `key` is a valid partition key for this grain."""
        if not (len(key) == self.value and key.isascii() and key.isdigit()):
            raise ValueError(f"{key!r} is not of the form {'yyyyMMddHH'[: self.value]}")
        datetime(
            int(key[:4]), int(key[4:6] or 1), int(key[6:8] or 1), int(key[8:] or 0)
        )


def epoch_seconds(text: Column) -> Column:
    """Parse epoch seconds: an optional sign and up to ten digits, ignoring padding and fractions.

    Return null for any other format, including epoch milliseconds.
    """
    return when(text.rlike(_EPOCH_PATTERN), substring_index(text, ".", 1).cast("long"))


def epoch_to_timestamp(text: Column) -> Column:
    """Convert an epoch seconds string to a timestamp, or null if invalid."""
    return timestamp_seconds(epoch_seconds(text))


def floor_epoch_seconds(seconds: Column, interval_seconds: int) -> Column:
    """Round epoch seconds down to a multiple of `interval_seconds`, including times before 1970."""
    return floor(seconds / interval_seconds) * interval_seconds


def floor_timestamp(timestamp: Column, interval_seconds: int) -> Column:
    """Round a timestamp down to a multiple of `interval_seconds`."""
    return timestamp_seconds(
        floor_epoch_seconds(unix_seconds(timestamp), interval_seconds)
    )


def epoch_to_date(seconds: Column) -> Column:
    """Convert epoch seconds to a date."""
    return date_from_unix_date(floor(seconds / DAY).cast("int"))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return epoch_to_date(unix_seconds(timestamp))


def day_key(date: Column) -> Column:
    """Format a date as yyyyMMdd."""
    return replace(date.cast("string"), lit("-"))


def ingest_day(clock: Column | None = None) -> Column:
    """Return a record's ingest day as yyyyMMdd. `clock` defaults to processing time."""
    return day_key(utc_date(current_timestamp() if clock is None else clock))


def day_to_date(day: Column) -> Column:
    """Parse a yyyyMMdd key as a date, or null if invalid."""
    return when(day.rlike(r"\A[0-9]{8}\z"), try_to_date(day, "yyyyMMdd"))


def day_to_timestamp(day: Column) -> Column:
    """Convert a yyyyMMdd key to its start-of-day timestamp, or null if invalid."""
    return timestamp_seconds(unix_date(day_to_date(day)).cast("long") * DAY)
