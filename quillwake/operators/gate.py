"""Freshness filtering with a threshold that is updated after each connection.

A connection accepts payloads until one is older than its threshold ('stale') or invalid ('failed'),
or until its input ends ('closed'). The event time of its last accepted payload, the cursor, becomes
the next connection's threshold. A failure terminates the whole feed.

Thresholds depend on each other sequentially, but each is bounded by the feed's initial threshold
and the maximum event time of its earlier connections. This allows two optimizations:

- Only a payload that sets a new minimum time, clamped to these bounds, can end a connection. Spark
  finds these boundary payloads in parallel, and only they are scanned in order, without their text.
- A connection with no time below its upper bound accepts every payload, so its cursor is independent
  of earlier state. The segments between such connections (`stretch`) are scanned in parallel.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count_if,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    row_number,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from quillwake.operators.joins import lookup_join
from quillwake.operators.ordered import counter_block, preceding_rows_window
from quillwake.operators.payloads import (
    CONNECTION_KEY,
    is_before_cutoff,
    extract_payload,
    with_event_time,
    deduplicate_payloads,
)
from quillwake.session import materialize

# `last_seq` identifies the last payload read. If a payload ended the connection, it is that one.
CONNECTION_SCHEMA = (
    "feed string, conn bigint, threshold timestamp, accepted bigint, cursor timestamp, "
    "ending string, last_seq bigint"
)

# Connection state during the scan, with timestamps as epoch microseconds.
_CONNECTION_ARROW_SCHEMA = pa.schema(
    {
        "feed": pa.string(),
        "conn": pa.int64(),
        "threshold": pa.int64(),
        "accepted": pa.int64(),
        "cursor": pa.int64(),
        "ending": pa.string(),
        "last_seq": pa.int64(),
    }
)
_TIMESTAMP_COLUMNS = ("threshold", "cursor")
# Sentinel time for invalid payloads; it is below every threshold.
_INVALID_TIME = -(2**63)


def parse_feed_lines(
    lines: DataFrame, resume_from: DataFrame | None = None
) -> DataFrame:
    """Parse `value` and `event_time` from the lines after the positions in `resume_from`."""
    unread = lines if resume_from is None else _filter_unread_lines(lines, resume_from)
    payloads = unread.withColumn("value", extract_payload(col("line")))
    return with_event_time(payloads).drop("line", "reason")


def evaluate_connections(lines: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return one `CONNECTION_SCHEMA` row per connection reached by the feeds in `thresholds`."""
    return _scan_event_times(
        materialize(_select_event_times(parse_feed_lines(lines)), "times"),
        _starts(thresholds, None),
    )


def scan_connections(
    parsed_lines: DataFrame, thresholds: DataFrame, resume_from: DataFrame | None = None
) -> DataFrame:
    """Like `evaluate_connections`, but takes the output of `parse_feed_lines`.

    `parsed_lines` is read twice and should be cached or materialized. `resume_from` holds each
    feed's last connection state from a previous call. The lines must continue from that position.
    """
    return _scan_event_times(
        _select_event_times(parsed_lines), _starts(thresholds, resume_from)
    )


def to_cutoffs(connections: DataFrame) -> DataFrame:
    """Return each connection's `cut_seq`: the `seq` of its first rejected payload, or null."""
    cut_seq = when(col("ending") != "closed", col("last_seq"))
    return connections.select("feed", "conn", cut_seq.alias("cut_seq"))


def get_accepted_events(parsed_lines: DataFrame, connections: DataFrame) -> DataFrame:
    """Return the deduplicated payloads from `parse_feed_lines` that the connections accepted."""
    joined = lookup_join(
        parsed_lines.where(col("value").isNotNull()),
        to_cutoffs(connections),
        CONNECTION_KEY,
    )
    return deduplicate_payloads(joined.where(is_before_cutoff()).drop("cut_seq"))


def _filter_unread_lines(lines: DataFrame, resume_from: DataFrame) -> DataFrame:
    last_position = struct("conn", col("last_seq").alias("seq")).alias("_read")
    return (
        lookup_join(lines, resume_from.select("feed", last_position), ["feed"], "left")
        .where(col("_read").isNull() | (struct("conn", "seq") > col("_read")))
        .drop("_read")
    )


def _select_event_times(parsed_lines: DataFrame) -> DataFrame:
    """Select each line's `seq` and `time`; both are null for lines without a payload."""
    seq = when(col("value").isNotNull(), col("seq"))
    time = when(
        seq.isNotNull(), coalesce(unix_micros("event_time"), lit(_INVALID_TIME))
    )
    return parsed_lines.select(*CONNECTION_KEY, seq.alias("seq"), time.alias("time"))


def _starts(thresholds: DataFrame, resume_from: DataFrame | None) -> DataFrame:
    """Return the initial connection state as `start` for each feed that has not failed."""
    initial_states = thresholds.select(
        "feed", "threshold", col("threshold").alias("cursor")
    )
    if resume_from is None:
        initial_states = initial_states.withColumn("conn", lit(None).cast("bigint"))
    else:
        initial_states = resume_from.where("ending != 'failed'").unionByName(
            initial_states.join(resume_from, "feed", "left_anti"),
            allowMissingColumns=True,
        )
    initial_states = initial_states.withColumns(
        {name: unix_micros(name) for name in _TIMESTAMP_COLUMNS}
    )
    return initial_states.select("feed", struct("*").alias("start"))


def _scan_event_times(event_times: DataFrame, initial_states: DataFrame) -> DataFrame:
    headers = _build_connection_headers(event_times, initial_states)
    bounds = headers.select(*CONNECTION_KEY, "stretch", "low", "high")
    payloads = event_times.where(col("seq").isNotNull()).distinct()
    boundaries = _find_boundary_payloads(lookup_join(payloads, bounds, CONNECTION_KEY))
    prior_failures = count_if(col("ending") == "failed").over(
        preceding_rows_window(["feed"], ["conn"])
    )
    return (
        headers.drop("low", "high")
        .unionByName(boundaries, allowMissingColumns=True)
        .repartition("feed", "stretch")
        .sortWithinPartitions(*CONNECTION_KEY, asc_nulls_first("seq"))
        .mapInArrow(_scan_segments, from_arrow_schema(_CONNECTION_ARROW_SCHEMA))
        .withColumn("_failures", prior_failures)
        .where("_failures = 0")
        .drop("_failures")
        .withColumns({name: timestamp_micros(name) for name in _TIMESTAMP_COLUMNS})
    )


def _build_connection_headers(
    event_times: DataFrame, initial_states: DataFrame
) -> DataFrame:
    """Return each connection's threshold bounds (`low`, `high`) and segment ID (`stretch`).

    The first connection of a feed carries the initial state in `start`. The first connection of
    each later segment carries the previous connection's cursor in `sure_cursor`.
    """
    summaries = event_times.groupBy(*CONNECTION_KEY).agg(
        F.min("time").alias("oldest"),
        F.max("time").alias("newest"),
        max_by("time", "seq").alias("last"),
    )
    feed_window = Window.partitionBy("feed").orderBy("conn")
    preceding_window = preceding_rows_window(["feed"], ["conn"])
    is_independent = (col("oldest") >= col("high")) & ~col("conn").eqNullSafe(
        col("start.conn")
    )
    return (
        lookup_join(summaries, initial_states, ["feed"])
        .withColumn(
            "high", greatest("start.cursor", F.max("newest").over(preceding_window))
        )
        .select(
            *CONNECTION_KEY,
            count_if(is_independent).over(preceding_window).alias("stretch"),
            col("start.threshold").alias("low"),
            "high",
            when(row_number().over(feed_window) == 1, col("start")).alias("start"),
            lag(when(is_independent, col("last")))
            .over(feed_window)
            .alias("sure_cursor"),
        )
    )


def _find_boundary_payloads(payloads: DataFrame) -> DataFrame:
    """Return the payloads that can end a connection or set its cursor.

    The `payloads` column counts the row itself plus the rows filtered out immediately before it.
    """
    # Clamp times: all those beyond the same bound compare identically to any possible threshold.
    clamped_time = least(greatest("time", col("low") - 1), "high")
    block_keys = [*CONNECTION_KEY, "block"]
    block_window = Window.partitionBy(*block_keys).orderBy("seq")
    running_min = F.min(clamped_time).over(preceding_rows_window(block_keys, ["seq"]))
    return (
        payloads.withColumn("block", counter_block("seq"))
        .withColumn("number", row_number().over(block_window))
        .withColumn("may_end", coalesce(clamped_time < running_min, lit(True)))
        .withColumn("may_be_last", lead("may_end", default=True).over(block_window))
        .where(col("may_end") | col("may_be_last"))
        .withColumn(
            "payloads", col("number") - lag("number", default=0).over(block_window)
        )
        .select(*CONNECTION_KEY, "stretch", "seq", "time", "payloads")
    )


@dataclass
class _ConnectionState:
    feed: str
    conn: int | None
    threshold: int
    cursor: int
    accepted: int = 0
    ending: str = "closed"
    last_seq: int | None = None

    def read(self, boundaries: np.ndarray) -> None:
        """Update the state from boundary payloads, given as rows of seq, time and payload count."""
        seq, time, payload_counts = boundaries
        if self.ending != "closed" or not len(seq):
            return
        is_rejected = time < self.threshold
        cutoff_index = is_rejected.argmax() if is_rejected.any() else len(seq)
        self.last_seq = seq[min(cutoff_index, len(seq) - 1)]
        if cutoff_index:
            self.cursor = time[cutoff_index - 1]
            self.accepted += payload_counts[:cutoff_index].sum()
        if cutoff_index < len(seq):
            self.ending = "failed" if time[cutoff_index] == _INVALID_TIME else "stale"


def _scan_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each connection's final state.

    Expects each connection as a header row with a null `seq`, followed by its boundary payloads.
    """
    states: list[_ConnectionState] = []
    for batch in batches:
        boundaries = np.array(
            [batch[name].fill_null(0) for name in ("seq", "time", "payloads")]
        )
        is_header = batch["seq"].is_null()
        offsets = [*np.flatnonzero(is_header).tolist(), len(batch)]
        if states:
            states[-1].read(boundaries[:, : offsets[0]])

        headers = (
            batch.select(["feed", "conn", "start", "sure_cursor"])
            .filter(is_header)
            .to_pydict()
        )
        for (header_index, end_index), feed, conn, initial_state, cursor in zip(
            pairwise(offsets), *headers.values()
        ):
            if initial_state and initial_state["conn"] == conn:
                states.append(_ConnectionState(**initial_state))
            else:
                if cursor is None:
                    cursor = (
                        initial_state["cursor"] if initial_state else states[-1].cursor
                    )
                states.append(
                    _ConnectionState(feed, conn, threshold=cursor, cursor=cursor)
                )
            states[-1].read(boundaries[:, header_index + 1 : end_index])
        yield _to_record_batch(states[:-1])
        states = states[-1:]
    yield _to_record_batch(states)


def _to_record_batch(connections: list[_ConnectionState]) -> pa.RecordBatch:
    columns = [
        [getattr(connection, name) for connection in connections]
        for name in _CONNECTION_ARROW_SCHEMA.names
    ]
    return pa.record_batch(columns, schema=_CONNECTION_ARROW_SCHEMA)
