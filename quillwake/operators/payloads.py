"""Payload parsing and fixed-threshold freshness filters for captured server-sent events feeds."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    is_variant_null,
    lit,
    raise_error,
    schema_of_variant,
    struct,
    substr,
    timestamp_micros,
    timestamp_seconds,
    transform,
    unix_micros,
    when,
)
from pyspark.sql.types import DataType, LongType, StringType, StructType, VariantType

from quillwake.functions.json import (
    try_parse_object,
    get_parsed_object,
    has_parse_error,
)
from quillwake.operators.columns import with_pushdown_barrier
from quillwake.operators.joins import lookup_join
from quillwake.schemas import LINE_POSITION

LOOK_BACK = timedelta(minutes=1)
CONNECTION_KEY = ["feed", "conn"]
EVENT_COLUMNS = [*LINE_POSITION, "event_time", "value"]

_SSE_DATA_PREFIX = "data: "
_MAX_EPOCH_SECONDS = 9_999_999_999


def extract_payload(line: Column) -> Column:
    """Return the text after the 'data: ' prefix unchanged, or null if the prefix is missing."""
    return when(
        line.startswith(_SSE_DATA_PREFIX), substr(line, lit(len(_SSE_DATA_PREFIX) + 1))
    )


def extract_sse_payloads(lines: DataFrame) -> DataFrame:
    """Filter to lines with a payload, replacing `line` with the payload as `value`."""
    line = col("line")
    return (
        lines.filter(line.startswith(_SSE_DATA_PREFIX))
        .withColumn("value", extract_payload(line))
        .drop("line")
    )


def deduplicate_payloads(payloads: DataFrame) -> DataFrame:
    """Deduplicate by position, since a line may have been captured more than once."""
    return payloads.dropDuplicates(LINE_POSITION)


def with_event_time(payloads: DataFrame, strict: bool = False) -> DataFrame:
    """Add `event_time` for valid payloads in `value`, and a rejection `reason` for invalid ones.

    A valid payload is a JSON object whose `timestamp` is an unquoted integer of at most ten digits.
    With `strict`, an invalid payload fails the query.
    """
    parse_results = with_pushdown_barrier(
        payloads, _attempt=_try_parse_timestamp_as(VariantType())
    )
    variant_result = col("_attempt")
    timestamp_info = when(
        has_parse_error(variant_result), _extract_timestamp_fallback()
    ).otherwise(_extract_timestamp(variant_result))
    parsed = with_pushdown_barrier(parse_results, _stamp=timestamp_info)

    is_valid = col("_stamp.integer").between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS)
    reason = (
        when(is_valid, None)
        .when(~col("_stamp.in_object"), "not_object")
        .when(~col("_stamp.present"), "no_timestamp")
        .otherwise("bad_timestamp")
    )
    event_time = when(is_valid, timestamp_seconds("_stamp.integer"))
    if strict:
        event_time = event_time.otherwise(
            raise_error(concat(lit("bad payload: "), reason))
        )
    events = parsed.withColumns({"event_time": event_time, "reason": reason})
    return events.drop("_attempt", "_stamp")


def find_invalid_payloads(lines: DataFrame) -> DataFrame:
    """Return every payload that would make the publisher fail, with its position and the reason."""
    invalid = with_event_time(extract_sse_payloads(lines)).filter(
        col("event_time").isNull()
    )
    errors = invalid.select(*LINE_POSITION, col("value").alias("payload"), "reason")
    return deduplicate_payloads(errors)


def initial_thresholds(runs: DataFrame, look_back: timedelta = LOOK_BACK) -> DataFrame:
    """Return each feed's initial `threshold`. Events before it are stale."""
    micros = unix_micros("started_at") - look_back // timedelta(microseconds=1)
    return runs.select("feed", timestamp_micros(micros).alias("threshold"))


def flag_fresh_payloads(lines: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return payloads of feeds with a threshold, flagging valid ones at or after it as `fresh`."""
    events = lookup_join(
        with_event_time(extract_sse_payloads(lines)), thresholds, ["feed"]
    )
    is_fresh = col("event_time").isNotNull() & (col("event_time") >= col("threshold"))
    return events.withColumn("fresh", is_fresh)


def filter_fresh_events(lines: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return all fresh events. Stale and invalid payloads do not affect other lines."""
    fresh_events = flag_fresh_payloads(lines, thresholds).filter("fresh")
    return deduplicate_payloads(fresh_events.select(*EVENT_COLUMNS))


def find_connection_cutoffs(lines: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return `cut_seq` and `reason` for each connection's first invalid or stale payload.

    Both are null if all its payloads are fresh. The cutoff is a min aggregation, so no sort is needed
    and even a very large connection is processed across all tasks.
    """
    rejected_seq = when(~col("fresh"), col("seq"))
    invalid_seq = when(col("event_time").isNull(), col("seq"))
    reason = when(F.min(invalid_seq) == F.min(rejected_seq), "invalid")
    return (
        flag_fresh_payloads(lines, thresholds)
        .groupBy(*CONNECTION_KEY)
        .agg(
            F.min(rejected_seq).alias("cut_seq"),
            reason.when(F.min(rejected_seq).isNotNull(), "stale").alias("reason"),
        )
    )


def get_events_before_cutoff(lines: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Return the payloads before `cut_seq` for each connection in `cutoffs`, or all if it is null."""
    joined = lookup_join(
        extract_sse_payloads(lines),
        cutoffs.select(*CONNECTION_KEY, "cut_seq"),
        CONNECTION_KEY,
    )
    accepted = joined.filter(is_before_cutoff()).drop("cut_seq")
    return deduplicate_payloads(with_event_time(accepted).drop("reason"))


def is_before_cutoff() -> Column:
    """Return true if the payload precedes its connection's `cut_seq` or there is no cutoff."""
    return col("cut_seq").isNull() | (col("seq") < col("cut_seq"))


def _try_parse_timestamp_as(data_type: DataType) -> Column:
    return try_parse_object(col("value"), StructType().add("timestamp", data_type))


def _extract_timestamp(parse_result: Column) -> Column:
    event = get_parsed_object(parse_result)
    timestamp = event["timestamp"]
    return struct(
        event.isNotNull().alias("in_object"),
        (timestamp.isNotNull() & ~is_variant_null(timestamp)).alias("present"),
        when(schema_of_variant(timestamp) == "BIGINT", timestamp.cast("long")).alias(
            "integer"
        ),
    )


def _extract_timestamp_fallback() -> Column:
    """Build the same struct as `_extract_timestamp` without using a variant.

    Variant parsing also fails on some valid JSON, such as objects with duplicate keys.
    """
    numeric_timestamp = get_parsed_object(_try_parse_timestamp_as(LongType()))[
        "timestamp"
    ]

    def extract_from_string(parse_result: Column) -> Column:
        event = when(~has_parse_error(parse_result), get_parsed_object(parse_result))
        epoch_seconds = event["timestamp"].try_cast("long")
        return struct(
            event.isNotNull().alias("in_object"),
            event["timestamp"].isNotNull().alias("present"),
            when(epoch_seconds == numeric_timestamp, epoch_seconds).alias("integer"),
        )

    return transform(array(_try_parse_timestamp_as(StringType())), extract_from_string)[
        0
    ]
