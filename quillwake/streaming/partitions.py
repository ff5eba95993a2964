"""Jobs that compare each record with the high watermark of its topic partition.

Keyed streaming state would send an entire partition through one task. Instead, each micro-batch is
scanned in parallel blocks, and a small state table persists one value per partition across batches.
Records may be unordered within a batch, but batches must be in offset order, as they are in Kafka.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, greatest, lit, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from quillwake.functions.times import MICROS_PER_SECOND
from quillwake.operators.joins import lookup_join
from quillwake.operators.ordered import counter_block, with_running_aggregate
from quillwake.schemas import RECORD_POSITION
from quillwake.session import cached
from quillwake.sinks.append import LoadId, append_once
from quillwake.sinks.keyed import KeyedTable
from quillwake.streaming.events import timed_events
from quillwake.streaming.run import StreamRun
from quillwake.tables import Table

PARTITION_KEY = ["topic", "partition"]
HIGH_WATERMARK_SCHEMA = "topic string, partition int, mark timestamp"


def start_late_routing(
    records: DataFrame,
    routed: Table,
    run: StreamRun,
    late_after: int = 600,
    max_ahead: int = 60,
) -> StreamingQuery:
    """Classify each record and append it to the matching `route` partition of `routed`.

    - 'bad_time': the event time is missing or more than `max_ahead` seconds after the send time.
    - 'late': the event time is more than `late_after` seconds behind the maximum valid one so far.
    - 'on_time': all other records.
    """
    is_valid_time = (
        _micros_between("sent_at", "event_time") <= max_ahead * MICROS_PER_SECOND
    )
    route = (
        when(col("mark").isNull(), "bad_time")
        .when(
            _micros_between("mark", "high_mark") > late_after * MICROS_PER_SECOND,
            "late",
        )
        .otherwise("on_time")
    )
    columns = [*RECORD_POSITION, "sent_at", "event_time", "value"]
    valid_event_time = when(is_valid_time, col("event_time"))
    stream_df = timed_events(records).select(*columns, valid_event_time.alias("mark"))

    def assign_routes(df: DataFrame) -> DataFrame:
        return df.select(*columns, route.alias("route"))

    return _start_high_watermark_scan(
        stream_df, assign_routes, routed, run, partition_by="route"
    )


def start_partition_stalls(
    records: DataFrame, alerts: Table, run: StreamRun, stalled_after: int = 900
) -> StreamingQuery:
    """Append an alert for each record sent over `stalled_after` seconds past the high watermark."""
    gap_micros = _micros_between("high_mark", "mark")

    def detect_stalls(df: DataFrame) -> DataFrame:
        return df.filter(gap_micros > stalled_after * MICROS_PER_SECOND).select(
            *RECORD_POSITION,
            col("high_mark").alias("silent_since"),
            col("mark").alias("resumed_at"),
            call_function("div", gap_micros, lit(MICROS_PER_SECOND)).alias(
                "silent_seconds"
            ),
        )

    stream_df = records.select(*RECORD_POSITION, col("timestamp").alias("mark"))
    return _start_high_watermark_scan(stream_df, detect_stalls, alerts, run)


def _start_high_watermark_scan(
    stream_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    output: Table,
    run: StreamRun,
    partition_by: str | None = None,
) -> StreamingQuery:
    """Add `high_mark` to each record, apply `transform` and append the result to `output`.

    `high_mark` is the maximum `mark` of the preceding records in the same topic partition.
    """
    watermark_table = KeyedTable(
        run.state_table(output, "marks"),
        HIGH_WATERMARK_SCHEMA,
        PARTITION_KEY,
        newest_by=["mark"],
    )
    schema = transform(stream_df.withColumn("high_mark", col("mark"))).schema
    output.ensure(schema, [partition_by] if partition_by else [])

    def write_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        # Watermarks are committed last, so a batch recorded there is already fully processed.
        if load_id == watermark_table.last_load:
            return
        with cached(batch_df):
            block = counter_block("offset")
            timestamp = col("mark")
            enriched_df = lookup_join(
                with_running_aggregate(
                    batch_df,
                    PARTITION_KEY,
                    ["offset"],
                    block,
                    "in_batch",
                    F.max,
                    timestamp,
                ),
                watermark_table.read().withColumnRenamed("mark", "before_batch"),
                PARTITION_KEY,
                "left",
            ).withColumn("high_mark", greatest("in_batch", "before_batch"))
            append_once(transform(enriched_df), output, load_id, partition_by)
            watermark_table.upsert(
                batch_df.groupBy(*PARTITION_KEY).agg(F.max("mark").alias("mark")),
                load_id,
            )

    return run.start(stream_df, write_batch)


def _micros_between(start_column: str, end_column: str) -> Column:
    return unix_micros(end_column) - unix_micros(start_column)
