"""Queries that maintain or audit the lake."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from quillwake.jobs.lake import (
    arrival_delays,
    compact_lake,
    merge_new_events,
    repartition_by_event_day,
)
from quillwake.plans import sql
from quillwake.plans.scratch import create_scratch_lake, register_source_lake, send_time
from quillwake.reports.lake import (
    profile_columns,
    audit_redeliveries,
    find_offset_gaps,
    detect_volume_anomalies,
)
from quillwake.schemas import LAKE
from quillwake.sources.dataset import read_table
from quillwake.tables import Table


def lake_merge_new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an insert-only merge of new topic events into the lake and return the lake."""
    lake = create_scratch_lake(read_table(spark, data_dir, "lake_changes"))
    records = read_table(spark, data_dir, "topic_records")
    merge_new_events(records, lake, Table.scratch(spark, "set_aside"), send_time())
    return lake.read()


LAKE_MERGE_NEW_EVENTS_SQL = f"""
    SELECT * FROM lake_changes
    UNION ALL
    SELECT {sql.LAKE_COLUMNS} FROM {sql.EVENTS} ANTI JOIN lake_changes USING (meta_id)
    WHERE meta_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY meta_id ORDER BY sent_at, topic, "partition", "offset")"""


def lake_compact_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered events, compact small files and return the rewritten lake."""
    compacted = Table.scratch(spark, "compacted")
    compact_lake(register_source_lake(spark, data_dir), compacted)
    return compacted.read()


LAKE_COMPACT_REDELIVERIES_SQL = f"""
    SELECT * FROM lake_changes
    QUALIFY meta_id IS NULL OR 1 = row_number() OVER (
        PARTITION BY meta_id ORDER BY ts, {", ".join(f'"{col_name}" NULLS FIRST' for col_name in LAKE.names)})"""


def lake_repartition_event_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition the lake by event day and return each day's arrival delays."""
    repartitioned = Table.scratch(spark, "by_event_day")
    repartition_by_event_day(register_source_lake(spark, data_dir), repartitioned)
    return arrival_delays(repartitioned.read())


LAKE_REPARTITION_EVENT_DAY_SQL = f"""
    SELECT coalesce(strftime(happened, '%Y%m%d'), 'unknown') AS event_day, ts,
           count(*) AS row_count, (try_strptime(ts, '%Y%m%d')::DATE - happened)::INT AS days_late
    FROM (SELECT ts, {sql.seconds_to_timestamp("sec")}::DATE AS happened FROM {sql.CHANGES}) GROUP BY ALL"""


def lake_source_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the upstream offset ranges missing from the lake."""
    return find_offset_gaps(read_table(spark, data_dir, "lake_changes"))


LAKE_SOURCE_GAPS_SQL = f"""
    SELECT meta_topic, meta_partition, n + 1 AS gap_start,
           lead(n) OVER (PARTITION BY meta_topic, meta_partition ORDER BY n) - 1 AS gap_end,
           gap_end - n AS missing
    FROM (SELECT meta_topic, meta_partition, {sql.number("meta_offset")} AS n FROM lake_changes)
    WHERE COLUMNS(*) IS NOT NULL QUALIFY missing > 0"""


def lake_redelivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate events per ingest day to help decide when compaction is worthwhile."""
    return audit_redeliveries(read_table(spark, data_dir, "lake_changes"))


LAKE_REDELIVERY_AUDIT_SQL = """
    SELECT ts, count(*) AS row_count, count(*) - count(meta_id) AS without_id,
           count(meta_id) FILTER (delivery = 1) AS new_events,
           count(meta_id) FILTER (delivery > 1 AND ts = first_ts) AS same_day_repeats,
           count(meta_id) FILTER (ts > first_ts) AS earlier_day_repeats
    FROM (SELECT ts, meta_id, row_number() OVER copies AS delivery, min(ts) OVER copies AS first_ts
          FROM lake_changes WINDOW copies AS (PARTITION BY meta_id ORDER BY ts))
    GROUP BY ts"""


def lake_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column per ingest day: null, empty and distinct counts, and maximum length."""
    return profile_columns(read_table(spark, data_dir, "lake_changes"))


LAKE_COLUMN_PROFILE_SQL = """
    SELECT ts, column_name, count(*) AS row_count, count(*) - count(v) AS null_count,
           count(*) FILTER (v = '') AS empty_count, count(DISTINCT v) AS distinct_count,
           max(length(v))::INT AS max_length
    FROM lake_changes UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (ts))))
    GROUP BY ALL"""


def lake_volume_alerts(
    spark: SparkSession,
    data_dir: str,
    first_hour: datetime = datetime(2025, 1, 8, 0, tzinfo=UTC),
    last_hour: datetime = datetime(2025, 1, 13, 23, tzinfo=UTC),
) -> DataFrame:
    """Detect spikes and drops in each wiki's hourly volume against the prior week's baseline."""
    return detect_volume_anomalies(
        read_table(spark, data_dir, "lake_changes"), first_hour, last_hour
    )


LAKE_VOLUME_ALERTS_SQL = f"""
    WITH events AS (
        SELECT wiki, meta_id, date_trunc('hour', {sql.seconds_to_timestamp("sec")}) AS hour_start
        FROM (SELECT wiki, meta_id, sec FROM {sql.CHANGES}) WHERE COLUMNS(*) IS NOT NULL),
    grid AS (
        SELECT wiki, unnest(range(TIMESTAMP '2025-01-01', '2025-01-14', INTERVAL 1 HOUR)) hour_start
        FROM (SELECT DISTINCT wiki FROM events)),
    judged AS (
        SELECT wiki, hour_start, count(DISTINCT meta_id) AS event_count,
               (median(event_count) OVER (PARTITION BY wiki, hour(hour_start) ORDER BY hour_start
                    ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))::BIGINT AS baseline
        FROM grid LEFT JOIN events USING (wiki, hour_start) GROUP BY wiki, hour_start)
    SELECT *, CASE WHEN event_count > 3 * baseline + 5 THEN 'spike'
                   WHEN baseline > 3 * event_count + 5 THEN 'drop' END AS kind
    FROM judged WHERE hour_start >= '2025-01-08' AND kind IS NOT NULL"""
