"""Tests for streaming output tables across micro-batches with out-of-order records."""

import pytest

from quillwake.schemas import LAKE
from quillwake.sources.topic import topic_folder_source
from quillwake.streaming import sessions
from quillwake.streaming.filter_hits import start_filter_hit_edits
from quillwake.streaming.partitions import start_partition_stalls
from quillwake.streaming.redeliveries import start_drop_redeliveries
from quillwake.streaming.run import StreamRun, monitor_query
from quillwake.streaming.sessions import start_editor_sessions
from tests.support.build import (
    T0,
    utc_datetime,
    append_table_file,
    make_event,
    make_record,
)
from tests.support.compare import assert_rows, collect_rows

DAY = 86_400


@pytest.fixture
def send(spark, tmp_path, new_table):
    """Append events (send time = event time), restart the job and return its output table."""
    table = new_table()
    run = StreamRun(str(tmp_path / "checkpoint"))
    offsets = iter(range(100))

    def run_batch(start_query, *events, **kwargs):
        records = [
            make_record(next(offsets), event, sent=event["timestamp"])
            for event in events
        ]
        stream = topic_folder_source(
            spark, append_table_file(tmp_path, "topic_records", records)
        )
        monitor_query(start_query(stream, table, run, **kwargs))
        return table.read()

    return run_batch


def test_late_event_merges_two_sessions(send):
    result_df = send(
        start_editor_sessions, make_event(T0, "a"), make_event(T0 + 3600, "a")
    )
    assert result_df.count() == 2
    result_df = send(
        start_editor_sessions, make_event(T0 + 1800, "b"), make_event(T0 - 1801, "c")
    )
    assert_rows(
        result_df,
        [
            ("Ann", utc_datetime(T0), utc_datetime(T0 + 3600), 2),
            ("Ann", utc_datetime(T0 - 1801), utc_datetime(T0 - 1801), 1),
        ],
    )
    result_df = send(start_editor_sessions, make_event(T0 - 1, "d"))
    assert_rows(
        result_df, [("Ann", utc_datetime(T0 - 1801), utc_datetime(T0 + 3600), 4)]
    )


def test_filter_hit_matches_later_edit_and_stays_matched_on_redelivery(send):
    hit = make_event(T0 + 1, "hit", type="log", log_params={"filter": 1})

    def get_matches(*events):
        return send(start_filter_hit_edits, *events).select("edit_id", "wait_seconds")

    assert_rows(
        get_matches(hit, make_event(T0, "early"), make_event(T0 + 602, "slow")),
        [(None, None)],
    )
    assert_rows(get_matches(make_event(T0 + 601, "edit")), [("edit", 600)])
    assert_rows(get_matches(hit), [("edit", 600)])


def test_stall_across_restarts_is_reported_once(send):
    for event_time in (T0, T0 - 5_000, T0 + 901, T0 + 1_801):
        result_df = send(start_partition_stalls, make_event(event_time))
    assert_rows(
        result_df, [("changes", 0, 2, utc_datetime(T0), utc_datetime(T0 + 901), 901)]
    )


def test_sessionization_skips_unaffected_history(send, tmp_path, monkeypatch):
    send(start_editor_sessions, *(make_event(T0 + day * DAY) for day in (0, 2, 4)))
    # Corrupt this partition so that the batch fails if it is read.
    (unaffected_file,) = tmp_path.glob(
        "checkpoint/activity/event_day=2025-01-11/part-*"
    )
    unaffected_file.write_bytes(b"not Parquet")
    loaded_session_starts = []

    def spy_changed_sessions(
        events, stored, max_gap, original=sessions._changed_sessions
    ):
        loaded_session_starts.extend(collect_rows(stored.select("session_start")))
        return original(events, stored, max_gap)

    monkeypatch.setattr(sessions, "_changed_sessions", spy_changed_sessions)
    result_df = send(
        start_editor_sessions,
        make_event(T0 + 1, "b"),
        make_event(T0 + 4 * DAY + 1, "c"),
    )
    assert_rows(result_df.select("event_count"), [(2,), (1,), (2,)])
    assert sorted(loaded_session_starts) == [
        (utc_datetime(T0),),
        (utc_datetime(T0 + 4 * DAY),),
    ]


def test_deduplication_state_stores_only_keys(spark, send, tmp_path):
    send(start_drop_redeliveries, make_event(comment="first"))
    result_df = send(start_drop_redeliveries, make_event(comment="again"))
    assert_rows(result_df.select("comment"), [("first",)])
    state_df = spark.read.format("statestore").load(str(tmp_path / "checkpoint"))
    assert_rows(state_df.select("key.*"), [("e1", utc_datetime(T0))])
    assert "first" not in str(state_df.collect())
