"""Tests for Kafka and BigQuery connector options and rows. Hosts and names are placeholders."""

import pytest
from pyspark.sql import DataFrameWriter

from quillwake.functions.times import Grain
from quillwake.sinks.append import LoadId
from quillwake.sinks.marts import BigQueryMart
from quillwake.sinks.topic import FolderTopic, KafkaTopic, records_to_events
from quillwake.sources.topic import build_consumer_options
from tests.support.build import T0, utc_datetime, make_df
from tests.support.compare import assert_rows

EVENT_SCHEMA = (
    "feed string, conn bigint, seq bigint, event_time timestamp, value string, "
    "received_at timestamp"
)


@pytest.fixture
def saved(monkeypatch):
    """Stub DataFrameWriter to capture the format, mode, options and rows without writing."""
    captured = {}

    def make_stub(name):
        return (
            lambda writer, value=None, **options: captured.update(
                {name: value or options}
            )
            or writer
        )

    for name in ("format", "mode", "options"):
        monkeypatch.setattr(DataFrameWriter, name, make_stub(name))
    monkeypatch.setattr(
        DataFrameWriter, "save", lambda writer: captured.update(rows=writer._df)
    )
    return captured


def test_new_consumer_starts_at_earliest_offset():
    options = build_consumer_options(
        "broker.example:9092", "changes", records_per_batch=10
    )
    assert options["kafka.bootstrap.servers"] == "broker.example:9092"
    assert (options["subscribe"], options["startingOffsets"]) == ("changes", "earliest")
    assert options["maxOffsetsPerTrigger"] == "10"


def test_kafka_publishes_keyless_utf8_records_with_acks_all(spark, saved):
    event = ("f", 1, 2, utc_datetime(T0), '{"title":"é"}')
    KafkaTopic("broker.example:9092", "changes").publish(
        make_df(spark, EVENT_SCHEMA, [event]), LoadId("w", 0)
    )
    assert (saved["format"], saved["options"]["topic"]) == ("kafka", "changes")
    assert (saved["options"]["kafka.acks"], saved["options"]["kafka.retries"]) == (
        "all",
        "5",
    )
    assert saved["rows"].columns == ["value", "headers"]
    assert_rows(saved["rows"].select("value"), [(event[-1].encode(),)])
    assert_rows(records_to_events(saved["rows"]), [event])


def test_folder_topic_assigns_unique_offsets_per_partition(spark, new_table):
    topic = FolderTopic(new_table())
    topic.prepare()
    events_df = make_df(
        spark,
        EVENT_SCHEMA,
        [("f", 1, seq, utc_datetime(T0), "{}", utc_datetime(T0)) for seq in range(20)],
    )
    for batch_id in (0, 1):
        topic.publish(events_df.repartition(3), LoadId("w", batch_id))
    records_df = topic.table.read().filter("key IS NULL")
    assert records_df.select("topic", "partition", "offset").distinct().count() == 40


def test_bigquery_overwrites_single_partition_or_full_table(spark, saved):
    mart = BigQueryMart(
        "wiki.comments", "some-project", "some-bucket", grain=Grain.MONTH
    )
    df = make_df(spark, "ts timestamp", [(utc_datetime(T0),)])
    mart.overwrite_partition(df, "202501")
    assert (saved["format"], saved["mode"]) == ("bigquery", "overwrite")
    assert saved["options"] == {
        "table": "wiki.comments",
        "parentProject": "some-project",
        "temporaryGcsBucket": "some-bucket",
        "partitionField": "ts",
        "partitionType": "MONTH",
        "datePartition": "202501",
    }
    assert_rows(saved["rows"], [(utc_datetime(T0),)])
    mart.overwrite_table(df)
    assert "datePartition" not in saved["options"]


def test_bigquery_rejects_rows_outside_target_partition(spark, saved):
    mart = BigQueryMart("wiki.comments", "some-project", "some-bucket")
    mart.overwrite_partition(
        make_df(spark, "ts timestamp", [(utc_datetime(T0 - 1),)]), "20250109"
    )
    with pytest.raises(Exception, match="outside partition"):
        saved["rows"].collect()


def test_bigquery_unpartitioned_table_supports_only_full_overwrite(spark, saved):
    table = BigQueryMart("staff.salaries", "some-project", "some-bucket", field=None)
    df = make_df(spark, "sum_salary bigint", [(1,)])
    table.overwrite_table(df)
    assert saved["options"].keys() == {"table", "parentProject", "temporaryGcsBucket"}
    with pytest.raises(ValueError, match="no partitions"):
        table.overwrite_dynamic(df)
    with pytest.raises(ValueError, match="no partitions"):
        table.overwrite_partition(df, "20250109")
