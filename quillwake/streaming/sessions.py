"""Incremental sessionization of human editors' change events.

Spark's session windows emit only closed sessions, and shuffle each user's events to one task. Here
the sessions table itself is the state. Events are pre-aggregated to one interval per user and half
hour before being partitioned by user, and these intervals extend or merge the stored sessions.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    timestamp_seconds,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from quillwake.functions.events import all_not_null, is_human_event
from quillwake.functions.times import DAY, epoch_to_date
from quillwake.operators.ordered import preceding_rows_window
from quillwake.session import cached
from quillwake.sinks.append import LoadId, append_once
from quillwake.sinks.keyed import KeyedTable
from quillwake.streaming.events import timely_events
from quillwake.streaming.run import StreamRun
from quillwake.tables import Table

SESSION = (
    "user string, session_start timestamp, session_end timestamp, event_count bigint"
)

_USER_BUCKETS = 64
# A batch that covers more days than this is a backlog, for which a single range works just as well.
_MOST_RANGES = 32


def start_editor_sessions(
    records: DataFrame, sessions: Table, run: StreamRun, max_gap: int = 1800
) -> StreamingQuery:
    """Start a stream that upserts one row per session, including open sessions.

    A gap of more than `max_gap` seconds ends a session. A state table stores user activity by day
    and user bucket, and is used to recount the distinct events of each changed session. Each batch
    reads only the sessions and events in the time ranges it affects.
    """
    events = (
        timely_events(records, "user", "bot", "meta.id")
        .filter(is_human_event() & all_not_null("user", "meta_id"))
        .select("user", "meta_id", unix_seconds("event_time").alias("second"))
        .withColumn("event_day", epoch_to_date(col("second")))
        .withColumn("bucket", _user_bucket())
    )
    activity_table = run.state_table(sessions, "activity").ensure(
        events.schema, ["event_day"]
    )
    sessions_table = KeyedTable(
        sessions, SESSION, ["user", "session_start"], sort_by=["session_end"]
    )

    def write_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        if load_id == sessions_table.last_load:
            return
        with cached(batch_df):
            append_once(
                batch_df,
                activity_table,
                load_id,
                "event_day",
                sort_by=["bucket", "second"],
            )
            candidates_df = sessions_table.read_where(
                _is_extendable_session(batch_df, max_gap)
            )
            with cached(
                _changed_sessions(batch_df, candidates_df, max_gap)
            ) as changed_df:
                activity_df = activity_table.read().filter(
                    _is_in_session_range(changed_df)
                )
                sessions_table.upsert(
                    _aggregate_session_events(changed_df, activity_df, max_gap),
                    load_id,
                    _get_superseded_sessions(changed_df),
                )

    return run.start(events, write_batch)


def _user_bucket() -> Column:
    return pmod(F.hash("user"), _USER_BUCKETS)


def _collect_daily_ranges(
    rows: DataFrame, start: str, end: str
) -> list[tuple[int, int, list[int]]]:
    """Collect the earliest start, latest end and user buckets for each day on which rows start."""
    aggregations = F.min(start), F.max(end), collect_set(_user_bucket())
    daily_ranges = (
        rows.groupBy(floor(col(start) / DAY)).agg(*aggregations).take(_MOST_RANGES + 1)
    )
    return (
        [row[1:] for row in daily_ranges]
        if len(daily_ranges) <= _MOST_RANGES
        else rows.agg(*aggregations).collect()
    )


def _is_extendable_session(events: DataFrame, max_gap: int) -> Column:
    """Build a filter for stored sessions the events may extend. A session's end never decreases."""
    predicates = (
        (col("session_end") >= timestamp_seconds(lit(start - max_gap)))
        & (col("session_start") <= timestamp_seconds(lit(end + max_gap)))
        for start, end, _ in _collect_daily_ranges(events, "second", "second")
    )
    return reduce(or_, predicates, lit(False))


def _is_in_session_range(sessions: DataFrame) -> Column:
    """Build a filter for stored events that may belong to one of the sessions."""
    predicates = (
        col("event_day").between(epoch_to_date(lit(start)), epoch_to_date(lit(end)))
        & col("second").between(start, end)
        & (col("bucket").isin(buckets) | col("bucket").isNull())
        for start, end, buckets in _collect_daily_ranges(sessions, "start", "end")
    )
    return reduce(or_, predicates, lit(False))


def _get_superseded_sessions(changed_df: DataFrame) -> DataFrame:
    return (
        changed_df.withColumn("stored_start", explode("stored_starts"))
        .filter(col("stored_start") != col("start"))
        .select("user", timestamp_seconds("stored_start"), timestamp_seconds("end"))
        .toDF("user", "session_start", "session_end")
    )


def _changed_sessions(events: DataFrame, stored: DataFrame, max_gap: int) -> DataFrame:
    """Return sessions with new events, and the start times of the stored sessions they cover."""
    # A gap within a slot of `max_gap` seconds is too short to end a session.
    new_intervals = events.groupBy(
        "user", floor(col("second") / max_gap).alias("slot")
    ).agg(F.min("second").alias("start"), F.max("second").alias("end"))
    stored_intervals = stored.join(new_intervals, "user", "left_semi").select(
        "user",
        unix_seconds("session_start").alias("start"),
        unix_seconds("session_end").alias("end"),
        unix_seconds("session_start").alias("stored_start"),
    )
    max_previous_end = F.max("end").over(preceding_rows_window(["user"], ["start"]))
    is_session_start = coalesce(col("start") - max_previous_end > max_gap, lit(True))
    return (
        new_intervals.unionByName(stored_intervals, allowMissingColumns=True)
        .withColumn("opening", when(is_session_start, col("start")))
        .withColumn(
            "start", F.max("opening").over(Window.partitionBy("user").orderBy("start"))
        )
        .groupBy("user", "start")
        .agg(
            F.max("end").alias("end"),
            collect_list("stored_start").alias("stored_starts"),
            count("slot").alias("new_slots"),
        )
        .filter(col("new_slots") > 0)
    )


def _aggregate_session_events(
    changed_df: DataFrame, activity_df: DataFrame, max_gap: int
) -> DataFrame:
    events = activity_df.select(
        "user", floor(col("second") / max_gap).alias("slot"), "meta_id"
    )
    # Two sessions of a user never share a slot, so an equi-join finds each event's session.
    slots = sequence(floor(col("start") / max_gap), floor(col("end") / max_gap))
    return (
        changed_df.select("user", "start", "end", explode(slots).alias("slot"))
        .join(events, ["user", "slot"])
        .groupBy(
            "user",
            timestamp_seconds("start").alias("session_start"),
            timestamp_seconds("end").alias("session_end"),
        )
        .agg(count_distinct("meta_id").alias("event_count"))
    )
