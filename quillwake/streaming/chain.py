"""End-to-end pipeline for the three change jobs: feed to topic to lake to mart."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quillwake.operators.payloads import LOOK_BACK
from quillwake.sinks.marts import Mart
from quillwake.sinks.topic import Topic
from quillwake.streaming.ingest import start_topic_to_mart
from quillwake.streaming.publish import start_feed_to_topic
from quillwake.streaming.run import StreamRun
from quillwake.tables import Table


def run_feed_to_mart(
    lines: DataFrame,
    read_runs: Callable[[], DataFrame],
    topic: Topic,
    status_table: Table,
    lake: Table,
    mart: Mart,
    checkpoint: str,
    lookback: timedelta = LOOK_BACK,
) -> None:
    """Process all available feed lines into the mart, deriving dates from record timestamps.

    Each stage has its own checkpoint under `checkpoint`. Rerunning resumes any interrupted work
    and processes new lines.
    """
    publish_run = StreamRun(f"{checkpoint}/publish")
    start_feed_to_topic(
        lines, read_runs, topic, status_table, publish_run, lookback
    ).awaitTermination()

    records = topic.subscribe(lines.sparkSession)
    ingest_run = StreamRun(f"{checkpoint}/ingest")
    start_topic_to_mart(
        records, lake, mart, ingest_run, col("timestamp")
    ).awaitTermination()
