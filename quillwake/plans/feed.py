"""Queries over the captured feed."""

from pyspark.sql import DataFrame, SparkSession

from quillwake.jobs import feed as jobs
from quillwake.operators.payloads import initial_thresholds, find_invalid_payloads
from quillwake.plans import sql
from quillwake.reports.feed import (
    compute_gate_loss,
    compute_reconnect_gaps,
    compute_resume_cursors,
)
from quillwake.sinks.marts import ParquetMart
from quillwake.sinks.topic import FolderTopic, records_to_events
from quillwake.sources.dataset import read_table, stream_table
from quillwake.streaming.chain import run_feed_to_mart
from quillwake.streaming.publish import start_feed_to_topic
from quillwake.streaming.run import StreamRun
from quillwake.tables import Table


def feed_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish fresh feed events, preserving the cursor across reconnects, and return the topic."""
    topic = FolderTopic(Table.scratch(spark, "topic"))
    start_feed_to_topic(
        stream_table(spark, data_dir, "feed_lines"),
        lambda: read_table(spark, data_dir, "feed_runs"),
        topic,
        Table.scratch(spark, "feed_status"),
        StreamRun.scratch(spark),
    ).awaitTermination()
    return records_to_events(topic.table.read())


FEED_TO_TOPIC_SQL = (
    f"{sql.FEED} SELECT feed, conn, seq, event_time, value FROM published"
)


def feed_to_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed through the topic and lake into an empty mart and return the mart."""
    mart = ParquetMart(Table.scratch(spark, "mart"))
    run_feed_to_mart(
        stream_table(spark, data_dir, "feed_lines"),
        lambda: read_table(spark, data_dir, "feed_runs"),
        FolderTopic(Table.scratch(spark, "topic")),
        Table.scratch(spark, "feed_status"),
        Table.scratch(spark, "lake"),
        mart,
        StreamRun.scratch(spark).checkpoint,
    )
    return mart.read()


FEED_TO_MART_SQL = f"""{sql.FEED},
    changes AS (
        SELECT value ->> 'title' AS title, value ->> 'title_url' AS title_url,
               value ->> 'bot' AS bot, value ->> 'comment' AS comment, epoch(event_time) AS sec,
               strftime({sql.to_naive_utc("received_at")}, '%Y%m%d') AS ts
        FROM published)
    {sql.rollup("changes")}"""


def freshness_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all fresh events per feed, skipping stale ones without ending the connection."""
    lines = read_table(spark, data_dir, "feed_lines")
    return jobs.get_fresh_events(lines, read_table(spark, data_dir, "feed_runs"))


FRESHNESS_FILTER_SQL = f"""{sql.FEED}
    SELECT feed, conn, seq, event_time, value
    FROM payloads JOIN runs USING (feed) WHERE event_time >= since"""


def take_while_fresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events before each connection's first stale or invalid one, at a fixed threshold."""
    return jobs.take_while_fresh(
        read_table(spark, data_dir, "feed_lines"),
        read_table(spark, data_dir, "feed_runs"),
        Table.scratch(spark, "connection_cuts"),
    )


TAKE_WHILE_FRESH_SQL = f"""{sql.FEED}
    SELECT feed, conn, seq, event_time, value FROM payloads JOIN runs USING (feed)
    QUALIFY bool_and((event_time >= since) IS TRUE) OVER (PARTITION BY feed, conn ORDER BY seq)"""


def resume_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each connection's freshness threshold, resume cursor and termination reason."""
    thresholds = initial_thresholds(read_table(spark, data_dir, "feed_runs"))
    return compute_resume_cursors(read_table(spark, data_dir, "feed_lines"), thresholds)


RESUME_CURSOR_SQL = f"{sql.FEED} SELECT * EXCLUDE (step) FROM gate WHERE step > 0"


def feed_payload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid payloads that would fail the publisher, with the failure reason."""
    return find_invalid_payloads(read_table(spark, data_dir, "feed_lines"))


FEED_PAYLOAD_AUDIT_SQL = f"""{sql.FEED}
    SELECT feed, conn, seq, value AS payload,
           CASE WHEN kind IS DISTINCT FROM 'OBJECT' THEN 'not_object'
                WHEN coalesce(stamp, 'null') = 'null' THEN 'no_timestamp'
                ELSE 'bad_timestamp' END AS reason
    FROM payloads WHERE event_time IS NULL"""


def feed_gate_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fresh events each feed drops by disconnecting early, and those permanently lost."""
    thresholds = initial_thresholds(read_table(spark, data_dir, "feed_runs"))
    return compute_gate_loss(read_table(spark, data_dir, "feed_lines"), thresholds)


FEED_GATE_LOSS_SQL = f"""{sql.FEED}
    SELECT r.feed, count(f.seq) AS fresh, count(p.seq) AS published,
           count(f.seq) - count(p.seq) AS dropped,
           count(DISTINCT f.value) - count(DISTINCT p.value) AS lost
    FROM runs r LEFT JOIN payloads f ON f.feed = r.feed AND f.event_time >= r.since
    LEFT JOIN published p ON (p.feed, p.conn, p.seq) = (f.feed, f.conn, f.seq)
    GROUP BY r.feed"""


def feed_reconnect_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feed's downtime between connections, during which events are silently missed."""
    return compute_reconnect_gaps(read_table(spark, data_dir, "feed_lines"))


FEED_RECONNECT_GAPS_SQL = """
    SELECT feed, count(*) AS connections, sum(closed - opened)::BIGINT AS connected_ms,
           sum(gap)::BIGINT AS offline_ms, max(gap) AS longest_gap_ms
    FROM (SELECT feed, epoch_us(min(received_at)) // 1000 AS opened,
                 epoch_us(max(received_at)) // 1000 AS closed,
                 greatest(opened - lag(closed) OVER (PARTITION BY feed ORDER BY conn), 0) AS gap
          FROM feed_lines GROUP BY feed, conn)
    GROUP BY feed"""
