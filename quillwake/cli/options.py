"""CLI option definitions and their conversion to job arguments."""

from collections.abc import Callable
from datetime import timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from quillwake.functions.times import Grain
from quillwake.plans.catalog import get_queries
from quillwake.schemas import FEED_RUN, LAKE
from quillwake.sinks.marts import BigQueryMart, Mart, ParquetMart
from quillwake.sinks.topic import FolderTopic, KafkaTopic, Topic
from quillwake.sources.topic import topic_folder_source, topic_source
from quillwake.streaming import (
    counts,
    filter_hits,
    latest,
    newcomers,
    partitions,
    redeliveries,
    sessions,
)
from quillwake.tables import Table

LIVE_JOBS = {
    "comment-counts": counts.start_comment_counts,
    "wiki-windows": counts.start_wiki_windows,
    "page-bursts": counts.start_page_bursts,
    "drop-redeliveries": redeliveries.start_drop_redeliveries,
    "editor-sessions": sessions.start_editor_sessions,
    "page-state": latest.start_page_state,
    "late-routing": partitions.start_late_routing,
    "partition-stalls": partitions.start_partition_stalls,
    "new-editors": newcomers.start_new_editors,
    "filter-hit-edits": filter_hits.start_filter_hit_edits,
}

_KAFKA = "kafka://"
_BIGQUERY = "bigquery://"


class Option:
    """A CLI option: `parsing` holds argparse kwargs and `build` converts the parsed value."""

    def __init__(
        self,
        description: str,
        build: Callable[[SparkSession, Any], Any] = lambda spark, value: value,
        **argparse_kwargs: Any,
    ):
        self.build = build
        self.parsing = {"help": description, **argparse_kwargs}


def table(spark: SparkSession, text: str) -> Table:
    name, _, path = text.partition("=")
    return Table(spark, name, path or None)


def lake(spark: SparkSession, text: str) -> Table:
    """Return the lake table, registering it if its path exists, to support ephemeral catalogs."""
    lake_table = table(spark, text)
    return (
        lake_table.ensure(LAKE, ["ts"])
        if lake_table.path and lake_table.location().exists()
        else lake_table
    )


def mart(spark: SparkSession, text: str) -> Mart:
    if text.startswith(_BIGQUERY):
        project, name, staging_bucket = text.removeprefix(_BIGQUERY).split("/", 2)
        return BigQueryMart(name, project, staging_bucket)
    return ParquetMart(table(spark, text))


def topic_target(spark: SparkSession, text: str) -> Topic:
    if text.startswith(_KAFKA):
        return KafkaTopic(*text.removeprefix(_KAFKA).split("/", 1))
    return FolderTopic(table(spark, text))


def topic_records(spark: SparkSession, text: str, batch_size: int | None) -> DataFrame:
    if text.startswith(_KAFKA):
        servers, topic = text.removeprefix(_KAFKA).split("/", 1)
        return topic_source(spark, servers, topic, records_per_batch=batch_size)
    return topic_folder_source(spark, text, batch_size)


def _ingest_time_column(spark: SparkSession, text: str) -> Column | None:
    return col("timestamp") if text == "sent" else None


def _table_option(description: str) -> Option:
    return Option(description, table, metavar="NAME[=FOLDER]")


OPTIONS = {
    "lines": Option("folder of captured feed lines", metavar="FOLDER"),
    "runs": Option(
        "folder of the feed readers' runs",
        lambda spark, path: lambda: spark.read.schema(FEED_RUN).parquet(path),
        metavar="FOLDER",
    ),
    "look_back": Option(
        "how long before its run began an event is still fresh (default: 60)",
        lambda spark, seconds: timedelta(seconds=seconds),
        type=float,
        metavar="SECONDS",
    ),
    "topic": Option(
        f"{_KAFKA}SERVERS/TOPIC, or NAME[=FOLDER] to stand in for it", topic_target
    ),
    "source": Option(f"{_KAFKA}SERVERS/TOPIC, or a folder of topic records"),
    "records": Option("folder of replayed topic records", metavar="FOLDER"),
    "responses": Option("folder of saved responses", metavar="FOLDER"),
    "files": Option("CSV files, folders or patterns", nargs="+", metavar="PATH"),
    "clock": Option(
        "which time decides the ingest day (default: processing)",
        _ingest_time_column,
        choices=["processing", "sent"],
    ),
    "checkpoint": Option("where the stream saves its progress", metavar="FOLDER"),
    "interval": Option(
        "such as '1 minute'; without it, work off what is there and end"
    ),
    "max_disorder": Option(
        "drop records sent this long before the newest, to bound the state (default: drop none)",
        lambda spark, hours: timedelta(hours=hours),
        type=float,
        metavar="HOURS",
    ),
    "batch_size": Option(
        "most Kafka records, or most files, per micro-batch", type=int
    ),
    "lake": Option("the lake table", lake, metavar="NAME[=FOLDER]"),
    "mart": Option(
        f"NAME[=FOLDER], or {_BIGQUERY}PROJECT/DATASET.TABLE/STAGING_BUCKET", mart
    ),
    "grain": Option(
        "the span of a mart partition (default: day)",
        lambda spark, name: Grain[name.upper()],
        choices=[grain.name.lower() for grain in Grain],
    ),
    "period": Option("the partition to replace, such as the day 20250109"),
    "days": Option("ingest days (default: all)", nargs="+", metavar="yyyyMMdd"),
    "through": Option("the last complete ingest day", metavar="yyyyMMdd"),
    "target": _table_option("the table to write"),
    "status": _table_option("the table of each feed's cursor or failure"),
    "quarantine": _table_option("the table of rejected input"),
    "staging": _table_option("the table of staff rows"),
    "job": Option("the live table to keep", choices=list(LIVE_JOBS)),
    "name": Option(
        "a named query: %(choices)s", choices=list(get_queries()), metavar="NAME"
    ),
    "data": Option("a dataset folder", metavar="FOLDER"),
    "output": Option("the folder to write", metavar="FOLDER"),
}
