"""Schemas for all job inputs and outputs. Every field is nullable."""

from pyspark.sql.types import LongType, StringType, StructField, StructType


def build_string_struct(*names: str) -> StructType:
    """Build a struct with a string field for each name."""
    return StructType([StructField(name, StringType()) for name in names])


# The top-level keys of a change event, and the keys of its nested objects.
EVENT_KEYS = """
    bot comment id length meta minor namespace parsedcomment patrolled revision log_id log_action
    log_params log_action_comment $schema server_name server_script_path server_url timestamp
    title_url notify_url title type user wiki
""".split()
EVENT_OBJECTS = {
    "length": ["new", "old"],
    "meta": [
        "domain",
        "dt",
        "id",
        "offset",
        "partition",
        "request_id",
        "stream",
        "topic",
        "uri",
    ],
    "revision": ["new", "old"],
    "log_params": ["action", "filter", "actions", "log"],
}

# The event fields stored in the lake, in column order.
LAKE_FIELDS = """
    $schema meta.uri meta.request_id meta.id meta.dt meta.domain meta.stream meta.topic
    meta.partition meta.offset id type namespace title title_url comment timestamp user bot
    notify_url server_url server_name server_script_path wiki parsedcomment
""".split()

# The fields of a staff export, in column order.
STAFF_FIELDS = """
    first_name last_name job_title department email address phone_number salary password
""".split()


def column_name(field: str) -> str:
    """Flatten an event field to a column name: `meta.id` to `meta_id`, `$schema` to `schema`."""
    return field.lstrip("$").replace(".", "_")


CHANGE_EVENT = StructType(
    [
        StructField(
            key,
            (
                build_string_struct(*EVENT_OBJECTS[key])
                if key in EVENT_OBJECTS
                else StringType()
            ),
        )
        for key in EVENT_KEYS
    ]
)

# `ts` is the ingest day as yyyyMMdd, and the lake's partition column.
LAKE = build_string_struct(*map(column_name, LAKE_FIELDS), "ts")

STAFF = StructType(
    [
        StructField(name, LongType() if name == "salary" else StringType())
        for name in STAFF_FIELDS
    ]
)

# The schema of Spark's Kafka source, and the columns that identify a record.
TOPIC_RECORD = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)
RECORD_POSITION = ["topic", "partition", "offset"]

FEED_LINE = "feed string, conn bigint, seq bigint, line string, received_at timestamp"
LINE_POSITION = ["feed", "conn", "seq"]
FEED_RUN = "feed string, started_at timestamp"

MART = (
    "title string, title_url string, formatted_timestamp timestamp, is_bot string, "
    "count_comments int, ts timestamp"
)
MART_KEY = ["title", "title_url", "formatted_timestamp", "is_bot", "ts"]

STAFF_LINE = "file_name string, line_no bigint, export_date date, line string"
API_RESPONSE = "doc_id bigint, endpoint string, fetched_at timestamp, body string"
