"""Streams give the same result when they are fed in parts and stopped at awkward moments."""

import random
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from quillwake.files import Location
from quillwake.plans import feed, mart, responses
from quillwake.plans.sql import EVENTS, seconds_to_timestamp
from quillwake.sinks.marts import ParquetMart
from quillwake.sinks.topic import FolderTopic, records_to_events
from quillwake.sources.dataset import read_table, stream_table
from quillwake.streaming import chain, latest, publish
from quillwake.streaming.run import StreamRun
from tests.support import dirty
from tests.support.build import append_table_file
from tests.support.compare import assert_matches_sql, assert_rows

PARTS = 3


class StopsBeforeSavingProgress(StreamRun):
    """Writes a whole batch and stops before Spark has noted that."""

    def start(self, stream, write_batch, output_mode="append"):
        def write_then_stop(rows, load):
            write_batch(rows, load)
            raise RuntimeError("stopped")

        return super().start(stream, write_then_stop, output_mode)


@pytest.fixture
def data_dir(spark, tmp_path):
    for make in (dirty.feed_runs, dirty.lake_changes, dirty.mart_before):
        append_table_file(tmp_path / "data", make.__name__, make(random.Random(2)))
    return str(tmp_path / "data")


@pytest.fixture
def feed_in_parts(spark, data_dir, tmp_path, monkeypatch):
    """Runs `start(stream, run)` after each part. The second stops midway, the third at its end."""

    def touch_then_stop(marker, touch=Location.touch):
        touch(marker)
        raise RuntimeError("stopped")

    def drive(make_rows, start):
        def run(kind=StreamRun):
            stream = stream_table(spark, data_dir, make_rows.__name__)
            start(stream, kind(str(tmp_path / "checkpoint"))).awaitTermination()

        rows = make_rows(random.Random(2))
        size = len(rows) // PARTS + 1
        for part in range(PARTS):
            append_table_file(
                data_dir, make_rows.__name__, rows[part * size : (part + 1) * size]
            )
            if part == 1:
                with monkeypatch.context() as patch:
                    patch.setattr(Location, "touch", touch_then_stop)
                    with pytest.raises(StreamingQueryException, match="stopped"):
                        run()
            if part == 2:
                with pytest.raises(StreamingQueryException, match="stopped"):
                    run(StopsBeforeSavingProgress)
            run()

    return drive


def test_latest_responses(data_dir, feed_in_parts, new_table):
    table = new_table()
    feed_in_parts(
        dirty.api_responses,
        lambda rows, run: latest.start_latest_responses(rows, table, run),
    )
    assert_matches_sql(table.read(), responses.RESPONSE_LATEST_UPSERT_SQL, data_dir)


def test_feed_to_topic_also_with_lines_captured_again_later(
    spark, data_dir, feed_in_parts, new_table, tmp_path
):
    target = FolderTopic(new_table())
    status = new_table()

    def start(lines, run):
        runs = partial(read_table, spark, data_dir, "feed_runs")
        return publish.start_feed_to_topic(lines, runs, target, status, run)

    feed_in_parts(dirty.feed_lines, start)
    append_table_file(data_dir, "feed_lines", dirty.feed_lines(random.Random(2)))
    lines = stream_table(spark, data_dir, "feed_lines")
    start(lines, StreamRun(str(tmp_path / "checkpoint"))).awaitTermination()

    assert_matches_sql(
        records_to_events(target.table.read()), feed.FEED_TO_TOPIC_SQL, data_dir
    )
    last_connections = (
        f"{feed.RESUME_CURSOR_SQL} QUALIFY conn = max(conn) OVER (PARTITION BY feed)"
    )
    assert_matches_sql(status.read().drop("last_seq"), last_connections, data_dir)
    failures = (
        status.read().filter("ending = 'failed'").select("feed", "conn", "last_seq")
    )
    assert failures.count() > 0
    assert_rows(
        failures.subtract(
            feed.feed_payload_audit(spark, data_dir).drop("payload", "reason")
        ),
        [],
    )


def test_feed_to_mart(spark, data_dir, new_table, tmp_path, monkeypatch):
    stages = (
        FolderTopic(new_table()),
        new_table(),
        new_table(),
        ParquetMart(new_table()),
    )

    def run():
        lines = stream_table(spark, data_dir, "feed_lines")
        runs = partial(read_table, spark, data_dir, "feed_runs")
        chain.run_feed_to_mart(lines, runs, *stages, str(tmp_path / "checkpoint"))

    lines = dirty.feed_lines(random.Random(2))
    append_table_file(data_dir, "feed_lines", lines[:150])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(ParquetMart, "overwrite_dynamic")
        run()
    append_table_file(data_dir, "feed_lines", lines[150:])
    run()
    assert_matches_sql(stages[-1].read(), feed.FEED_TO_MART_SQL, data_dir)
