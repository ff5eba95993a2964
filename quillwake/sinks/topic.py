"""Publish events as keyless UTF-8 records to Kafka or a file-backed topic."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    timestamp_seconds,
    unix_seconds,
)
from pyspark.sql.types import StructType

from quillwake.schemas import TOPIC_RECORD
from quillwake.sinks.append import LoadId, append_once
from quillwake.sources.topic import topic_folder_source, topic_source
from quillwake.tables import Table

_HEADERS_SCHEMA = "headers array<struct<key: string, value: binary>>"
# `monotonically_increasing_id` stores the row index within a task in its lower 33 bits.
_ROWS_PER_TASK = 1 << 33


class Topic(Protocol):
    """A sink for accepted events with columns `feed, conn, seq, event_time, received_at, value`."""

    def prepare(self) -> None:
        """Initialize the topic before the first write."""

    def publish(self, events: DataFrame, load_id: LoadId) -> None:
        """Publish one record per event."""

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream the topic's records, starting from the earliest offset."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once writes. Requires the Spark Kafka connector."""

    servers: str
    name: str

    def options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
            "kafka.retries": "5",
        }

    def prepare(self) -> None:
        """Do nothing: Kafka topics are created by the brokers or their administrators."""

    def publish(self, events: DataFrame, load_id: LoadId) -> None:
        events.select(*build_record_columns()).write.format("kafka").options(
            **self.options()
        ).save()

    def subscribe(self, spark: SparkSession) -> DataFrame:
        return topic_source(spark, self.servers, self.name)


@dataclass(frozen=True)
class FolderTopic:
    """A file-backed topic: a table with the Kafka record schema and exactly-once writes.

    Each write task acts as a topic partition. A record's `timestamp` is when its line was received.
    """

    table: Table

    def prepare(self) -> None:
        self.table.ensure(StructType.fromDDL(f"{TOPIC_RECORD}, {_HEADERS_SCHEMA}"))

    def publish(self, events: DataFrame, load_id: LoadId) -> None:
        row_index = monotonically_increasing_id() % _ROWS_PER_TASK
        records = events.select(
            lit(None).cast("binary").alias("key"),
            *build_record_columns(),
            lit(self.table.name).alias("topic"),
            spark_partition_id().alias("partition"),
            (row_index + load_id.number * _ROWS_PER_TASK).alias("offset"),
            col("received_at").alias("timestamp"),
            lit(0).alias("timestampType"),
        )
        append_once(records, self.table, load_id)

    def subscribe(self, spark: SparkSession) -> DataFrame:
        return topic_folder_source(spark, self.table.location().uri)


def build_record_columns() -> list[Column]:
    """Build the payload `value` and the `headers` that trace a record to its source feed line."""
    lineage = {name: col(name) for name in ("feed", "conn", "seq")}
    lineage["event_time"] = unix_seconds("event_time")
    headers = (
        struct(
            lit(key).alias("key"), value.cast("string").cast("binary").alias("value")
        )
        for key, value in lineage.items()
    )
    return [
        col("value").cast("binary").alias("value"),
        array(*headers).alias("headers"),
    ]


def records_to_events(records: DataFrame) -> DataFrame:
    """Convert published records back to events, restoring lineage columns from their headers."""

    def get_header(key: str) -> Column:
        return map_from_entries("headers")[key].cast("string")

    return records.select(
        get_header("feed").alias("feed"),
        get_header("conn").cast("long").alias("conn"),
        get_header("seq").cast("long").alias("seq"),
        timestamp_seconds(get_header("event_time").cast("long")).alias("event_time"),
        col("value").cast("string").alias("value"),
    )
