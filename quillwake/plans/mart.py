"""Queries that load or audit the comment mart."""

from pyspark.sql import DataFrame, SparkSession

from quillwake.functions.times import Grain
from quillwake.jobs import mart as jobs
from quillwake.jobs.event_day_mart import merge_late_events
from quillwake.operators.comments import ROLLUP_INPUT
from quillwake.plans import sql
from quillwake.plans.scratch import (
    create_scratch_lake,
    register_source_lake,
    create_scratch_mart,
    send_time,
)
from quillwake.reports.lake import reconcile_mart
from quillwake.sources.dataset import read_table, stream_table
from quillwake.streaming.ingest import start_topic_to_mart
from quillwake.streaming.run import StreamRun
from quillwake.tables import Table


def lake_to_mart(
    spark: SparkSession, data_dir: str, day: str = "20250109"
) -> DataFrame:
    """Overwrite one daily mart partition with the lake's comment counts and return the mart."""
    lake = create_scratch_lake(
        read_table(spark, data_dir, "lake_changes").select(*ROLLUP_INPUT)
    )
    mart = create_scratch_mart(spark, data_dir)
    jobs.lake_to_mart(lake, mart, day)
    return mart.read()


LAKE_TO_MART_SQL = f"""
    SELECT * FROM {sql.INITIAL_MART} WHERE ts::DATE <> '2025-01-09'
    UNION ALL {sql.rollup(f"{sql.CHANGES} WHERE ts = '20250109'")}"""


def mart_overwrite_month(
    spark: SparkSession, data_dir: str, month: str = "202501"
) -> DataFrame:
    """Overwrite one partition of a month-partitioned mart and return the mart."""
    mart = create_scratch_mart(spark, data_dir, Grain.MONTH)
    jobs.lake_to_mart(register_source_lake(spark, data_dir), mart, month)
    return mart.read()


MART_OVERWRITE_MONTH_SQL = f"""
    SELECT * FROM {sql.INITIAL_MART} WHERE strftime(ts, '%Y%m') <> '202501'
    UNION ALL {sql.rollup(f"{sql.CHANGES} WHERE ts LIKE '202501%'")}"""


def mart_overwrite_dynamic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each daily mart partition that has rows in the lake and return the mart."""
    mart = create_scratch_mart(spark, data_dir)
    jobs.backfill_mart(register_source_lake(spark, data_dir), mart)
    return mart.read()


MART_OVERWRITE_DYNAMIC_SQL = f"""
    WITH fresh AS ({sql.rollup(sql.CHANGES)})
    SELECT * FROM {sql.INITIAL_MART} ANTI JOIN fresh USING (ts) UNION ALL SELECT * FROM fresh"""


def mart_overwrite_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh of the mart from the lake and return the mart."""
    mart = create_scratch_mart(spark, data_dir)
    jobs.rebuild_mart(register_source_lake(spark, data_dir), mart)
    return mart.read()


MART_OVERWRITE_TABLE_SQL = sql.rollup(sql.CHANGES)


def topic_to_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into the lake, refresh the affected mart partitions and return the mart."""
    mart = create_scratch_mart(spark, data_dir)
    start_topic_to_mart(
        stream_table(spark, data_dir, "topic_records"),
        create_scratch_lake(read_table(spark, data_dir, "lake_changes")),
        mart,
        StreamRun.scratch(spark),
        send_time(),
    ).awaitTermination()
    return mart.read()


TOPIC_TO_MART_REFRESH_SQL = f"""
    WITH arrived AS (SELECT {sql.LAKE_COLUMNS}, sec FROM {sql.EVENTS}),
    touched AS (SELECT * FROM {sql.CHANGES} SEMI JOIN arrived USING (ts) UNION ALL FROM arrived),
    fresh AS ({sql.rollup("touched")})
    SELECT * FROM {sql.INITIAL_MART} ANTI JOIN fresh USING (ts) UNION ALL SELECT * FROM fresh"""


def mart_merge_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the lake into an empty event-day mart one ingest day at a time and return the mart."""
    mart = Table.scratch(spark, "event_day_mart")
    merge_late_events(register_source_lake(spark, data_dir), mart)
    keys = "title", "title_url", "formatted_timestamp", "is_bot"
    return mart.read().select(*keys, "count_comments", "event_day", "last_ts")


MART_MERGE_LATE_EVENTS_SQL = f"""
    SELECT title, title_url, {sql.seconds_to_timestamp("sec")} AS formatted_timestamp, {sql.IS_BOT} AS is_bot,
           count(DISTINCT comment)::INT AS count_comments, {sql.seconds_to_timestamp("sec")}::DATE AS event_day,
           max(ts) AS last_ts
    FROM {sql.CHANGES} WHERE sec IS NOT NULL GROUP BY ALL"""


def mart_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the mart against the lake and return missing, extra or mismatched rows."""
    lake = read_table(spark, data_dir, "lake_changes")
    return reconcile_mart(lake, read_table(spark, data_dir, "mart_before"))


MART_RECONCILE_SQL = f"""
    WITH fresh AS ({sql.rollup(sql.CHANGES)}),
    sides AS (
        SELECT * RENAME (count_comments AS lake_count) FROM fresh
        UNION ALL BY NAME SELECT * RENAME (count_comments AS mart_count) FROM {sql.INITIAL_MART})
    SELECT *, CASE WHEN mart_count IS NULL THEN 'missing'
                   WHEN lake_count IS NULL THEN 'extra' ELSE 'differs' END AS status
    FROM (SELECT title, title_url, formatted_timestamp, is_bot, ts,
                 max(lake_count) AS lake_count, max(mart_count) AS mart_count
          FROM sides GROUP BY ALL)
    WHERE lake_count IS DISTINCT FROM mart_count
      AND ts IN (SELECT ts FROM fresh INTERSECT SELECT ts FROM {sql.INITIAL_MART})"""
