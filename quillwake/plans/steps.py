"""Queries that each run a single job step against a dataset so its output can be inspected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, octet_length

from quillwake.functions import events, times
from quillwake.jobs import mart
from quillwake.operators import changes, comments, documents, gate, payloads, staff
from quillwake.plans import sql
from quillwake.plans.scratch import create_scratch_lake, send_time
from quillwake.schemas import LINE_POSITION, RECORD_POSITION
from quillwake.session import cached, materialize
from quillwake.sinks import overwrite
from quillwake.sinks.append import LoadId, append_once
from quillwake.sinks.topic import FolderTopic, records_to_events
from quillwake.sources.dataset import read_table, stream_table, get_table_path
from quillwake.sources.topic import topic_folder_source
from quillwake.streaming.ingest import start_lake_append
from quillwake.streaming.run import StreamRun
from quillwake.tables import Table


def sse_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the payload from each captured SSE data line."""
    lines = read_table(spark, data_dir, "feed_lines")
    return payloads.extract_sse_payloads(lines).select(*LINE_POSITION, "value")


SSE_PAYLOADS_SQL = """
    SELECT feed, conn, seq, line[7:] AS value FROM feed_lines WHERE starts_with(line, 'data: ')"""


def payload_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payload's event time, or null if the payload is invalid."""
    timestamped = payloads.with_event_time(sse_payloads(spark, data_dir))
    return timestamped.select(*LINE_POSITION, "event_time").distinct()


PAYLOAD_EVENT_TIME_SQL = f"{sql.FEED} SELECT feed, conn, seq, event_time FROM payloads"


def cursor_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events the publisher would accept, as a batch dry run."""
    lines = materialize(
        gate.parse_feed_lines(read_table(spark, data_dir, "feed_lines")), "lines"
    )
    thresholds = payloads.initial_thresholds(read_table(spark, data_dir, "feed_runs"))
    accepted = gate.get_accepted_events(lines, gate.scan_connections(lines, thresholds))
    return accepted.select(*payloads.EVENT_COLUMNS)


CURSOR_GATE_SQL = f"{sql.FEED} SELECT feed, conn, seq, event_time, value FROM published"


def topic_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all feed payloads, bypassing the freshness gate, and return the topic's events."""
    raw_payloads = payloads.extract_sse_payloads(
        read_table(spark, data_dir, "feed_lines")
    )
    topic = FolderTopic(Table.scratch(spark, "topic"))
    topic.prepare()
    timestamped = payloads.with_event_time(payloads.deduplicate_payloads(raw_payloads))
    topic.publish(timestamped, LoadId("replay", 0))
    return records_to_events(topic.table.read())


TOPIC_SINK_SQL = f"{sql.FEED} SELECT feed, conn, seq, event_time, value FROM payloads"


def topic_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw topic records into a table and return their positions, timestamps and sizes."""
    records = topic_folder_source(spark, get_table_path(data_dir, "topic_records"))
    raw = Table.scratch(spark, "raw_records").ensure(records.schema)
    run = StreamRun.scratch(spark)
    run.start(
        records, lambda df, load_id: append_once(df, raw, load_id)
    ).awaitTermination()
    return raw.read().select(
        *RECORD_POSITION, "timestamp", octet_length("value").alias("bytes")
    )


TOPIC_SOURCE_SQL = f"""
    SELECT topic, "partition", "offset", sent_at AS "timestamp", octet_length(value)::INT AS bytes
    FROM {sql.EVENTS}"""


def decode_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each record's value to a string, or null if it isn't valid UTF-8."""
    records = read_table(spark, data_dir, "topic_records")
    return records.select(changes.decoded_value().alias("value"))


DECODE_VALUE_SQL = "SELECT try(decode(value)) AS value FROM topic_records"


def ingest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's ingest day, which determines its lake partition."""
    records = read_table(spark, data_dir, "topic_records")
    return records.select(*RECORD_POSITION, times.ingest_day(send_time()).alias("ts"))


INGEST_DAY_SQL = f"""SELECT topic, "partition", "offset", ts FROM {sql.EVENTS}"""


def flatten_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each record into the lake schema, as a batch dry run."""
    return changes.flatten_changes(
        read_table(spark, data_dir, "topic_records"), send_time()
    )


FLATTEN_CHANGES_SQL = f"SELECT {sql.LAKE_COLUMNS} FROM {sql.EVENTS}"


def lake_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream flattened rows into an empty lake partitioned by ingest day and read it back."""
    lake = Table.scratch(spark, "lake")
    stream_df = stream_table(spark, data_dir, "lake_changes")
    start_lake_append(stream_df, lake, StreamRun.scratch(spark)).awaitTermination()
    return lake.read()


LAKE_APPEND_SQL = "SELECT * FROM lake_changes"


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the lake as a catalog table partitioned by ingest day and read it by name."""
    return create_scratch_lake(read_table(spark, data_dir, "lake_changes")).read()


TABLE_SCAN_SQL = "SELECT * FROM lake_changes"


def partition_filter(
    spark: SparkSession, data_dir: str, day: str = "20250109"
) -> DataFrame:
    """Read one ingest day from the lake using partition pruning."""
    return mart.filter_by_periods(table_scan(spark, data_dir), [day])


PARTITION_FILTER_SQL = "SELECT * FROM lake_changes WHERE ts = '20250109'"


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lake row's raw `timestamp` string alongside its parsed value."""
    parsed_ts = times.epoch_to_timestamp(col("timestamp")).alias("formatted_timestamp")
    return read_table(spark, data_dir, "lake_changes").select(
        "meta_id", "timestamp", parsed_ts
    )


EPOCH_TO_TIMESTAMP_SQL = f"""
    SELECT meta_id, "timestamp", {sql.seconds_to_timestamp("sec")} AS formatted_timestamp FROM {sql.CHANGES}"""


def bot_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct `bot` value in the lake with its row count and normalized flag."""
    grouped = read_table(spark, data_dir, "lake_changes").groupBy("bot")
    is_bot = events.bot_flag(col("bot")).alias("is_bot")
    return grouped.agg(count("*").alias("row_count"), is_bot)


BOT_FLAG_SQL = f"SELECT bot, count(*) row_count, {sql.IS_BOT} is_bot FROM lake_changes GROUP BY bot"


def day_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ingest day with its row count and the midnight timestamp used in the mart."""
    grouped = read_table(spark, data_dir, "lake_changes").groupBy("ts")
    midnight = times.day_to_timestamp(col("ts")).alias("midnight")
    return grouped.agg(count("*").alias("row_count"), midnight)


DAY_TO_TIMESTAMP_SQL = """
    SELECT ts, count(*) AS row_count, try_strptime(ts, '%Y%m%d') AS midnight
    FROM lake_changes GROUP BY ts"""


def comment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct comments per page, second, bot flag and ingest day."""
    return comments.comment_counts(read_table(spark, data_dir, "lake_changes"))


COMMENT_COUNTS_SQL = f"""
    SELECT title, title_url, {sql.seconds_to_timestamp("sec")} AS formatted_timestamp, {sql.IS_BOT} AS is_bot, ts,
           count(DISTINCT comment) AS count_comments
    FROM {sql.CHANGES} GROUP BY ALL"""


def mart_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the comment counts onto the mart schema, as a batch dry run."""
    return comments.mart_projection(comment_counts(spark, data_dir))


MART_PROJECTION_SQL = sql.rollup(sql.CHANGES)


def load_truncate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate and load a staging table with each staff export's valid rows, in date order."""
    lines = read_table(spark, data_dir, "staff_csv_lines")
    with cached(staff.select_valid_rows(lines)) as valid_df:
        staging = Table.scratch(spark, "staff").ensure(valid_df.schema)
        for (day,) in sorted(lines.select("export_date").distinct().collect()):
            overwrite.load_truncate(valid_df.filter(col("export_date") == day), staging)
    return staging.read()


LOAD_TRUNCATE_SQL = f"""{sql.STAFF}
    SELECT * FROM staff WHERE export_date = (SELECT max(export_date) FROM staff_csv_lines)"""


def salary_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute salary totals over the valid rows of each export."""
    valid_df = staff.select_valid_rows(read_table(spark, data_dir, "staff_csv_lines"))
    return staff.compute_salary_totals(valid_df, "export_date")


SALARY_TOTALS_SQL = f"""{sql.STAFF}
    SELECT export_date, job_title, department, sum(salary)::BIGINT AS sum_salary
    FROM staff GROUP BY ALL"""

_HEADCOUNTS = (
    "SELECT export_date, department, count(*) AS headcount FROM {} GROUP BY ALL"
)


def replace_table_as(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the staff records (PII), then replace them with headcounts per department."""
    table = Table.scratch(spark, "staff")
    valid_df = staff.select_valid_rows(read_table(spark, data_dir, "staff_csv_lines"))
    overwrite.overwrite_table(valid_df, table)
    overwrite.replace_table_as(spark, table, _HEADCOUNTS.format(table.name))
    return table.read()


REPLACE_TABLE_AS_SQL = f"{sql.STAFF} {_HEADCOUNTS.format('staff')}"


def json_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each response body to single-line JSON, or null if it isn't valid JSON."""
    responses = read_table(spark, data_dir, "api_responses")
    return documents.json_documents(responses).select("doc_id", "document")
