"""CLI commands. Parameter names are keys of `options.OPTIONS`; docstrings are used as help text."""

import inspect
from collections.abc import Callable
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession

from quillwake.cli.options import LIVE_JOBS, topic_records
from quillwake.functions.times import Grain
from quillwake.jobs import event_day_mart, sketches, staff
from quillwake.jobs import lake as lake_jobs
from quillwake.jobs import mart as mart_jobs
from quillwake.jobs import responses as response_jobs
from quillwake.operators.payloads import LOOK_BACK
from quillwake.plans.catalog import get_queries
from quillwake.schemas import API_RESPONSE, FEED_LINE, TOPIC_RECORD
from quillwake.sinks.marts import Mart
from quillwake.sinks.topic import Topic
from quillwake.sources.folders import stream_folder
from quillwake.sources.staff import read_export_files
from quillwake.streaming import chain, ingest, latest, publish
from quillwake.streaming.run import StreamRun, monitor_query
from quillwake.tables import Table

# Exit code for a staff job that completed but rejected at least one export.
EXIT_REJECTED = 3

COMMANDS: list[Callable[..., int | None]] = []


def command(function: Callable[..., int | None]) -> Callable[..., int | None]:
    COMMANDS.append(function)
    return function


@command
def feed_to_topic(
    spark: SparkSession,
    lines: str,
    runs: Callable[[], DataFrame],
    topic: Topic,
    status: Table,
    checkpoint: str,
    look_back: timedelta = LOOK_BACK,
    interval: str | None = None,
    batch_size: int | None = None,
) -> None:
    """Publish captured feed events that fall within the look-back window."""
    stream = stream_folder(spark, lines, FEED_LINE, batch_size)
    run = StreamRun(checkpoint, interval)
    monitor_query(
        publish.start_feed_to_topic(stream, runs, topic, status, run, look_back)
    )


@command
def topic_to_lake(
    spark: SparkSession,
    source: str,
    lake: Table,
    checkpoint: str,
    quarantine: Table | None = None,
    clock: Column | None = None,
    interval: str | None = None,
    batch_size: int | None = None,
) -> None:
    """Append a topic's events to the lake, routing invalid ones to the quarantine table if set."""
    records = topic_records(spark, source, batch_size)
    run = StreamRun(checkpoint, interval)
    if quarantine:
        monitor_query(
            ingest.start_checked_ingest(records, lake, quarantine, run, clock)
        )
    else:
        monitor_query(ingest.start_topic_to_lake(records, lake, run, clock))


@command
def lake_to_mart(
    lake: Table, mart: Mart, period: str, grain: Grain = Grain.DAY
) -> None:
    """Overwrite one mart partition with comment counts from the lake."""
    mart_jobs.lake_to_mart(lake, replace(mart, grain=grain), period)


@command
def topic_to_mart(
    spark: SparkSession,
    source: str,
    lake: Table,
    mart: Mart,
    checkpoint: str,
    clock: Column | None = None,
    interval: str | None = None,
    batch_size: int | None = None,
) -> None:
    """Append a topic's events to the lake and refresh the affected daily mart partitions."""
    records = topic_records(spark, source, batch_size)
    run = StreamRun(checkpoint, interval)
    monitor_query(ingest.start_topic_to_mart(records, lake, mart, run, clock))


@command
def feed_to_mart(
    spark: SparkSession,
    lines: str,
    runs: Callable[[], DataFrame],
    topic: Topic,
    status: Table,
    lake: Table,
    mart: Mart,
    checkpoint: str,
    look_back: timedelta = LOOK_BACK,
) -> None:
    """Process all available feed lines through the topic and lake into the mart."""
    stream = stream_folder(spark, lines, FEED_LINE)
    chain.run_feed_to_mart(
        stream, runs, topic, status, lake, mart, checkpoint, look_back
    )


@command
def backfill_mart(
    lake: Table, mart: Mart, days: list[str] | None = None, grain: Grain = Grain.DAY
) -> None:
    """Overwrite the mart partitions that have source rows in the lake."""
    mart_jobs.backfill_mart(lake, replace(mart, grain=grain), days)


@command
def rebuild_mart(lake: Table, mart: Mart, grain: Grain = Grain.DAY) -> None:
    """Rebuild the entire mart from the lake."""
    mart_jobs.rebuild_mart(lake, replace(mart, grain=grain))


@command
def merge_late_events(lake: Table, target: Table, through: str) -> None:
    """Merge new ingest days into a mart keyed by event day."""
    event_day_mart.merge_late_events(lake, target, through)


@command
def merge_new_events(
    spark: SparkSession,
    records: str,
    lake: Table,
    quarantine: Table,
    clock: Column | None = None,
) -> None:
    """Insert replayed events that are missing from the lake."""
    replay_df = spark.read.schema(TOPIC_RECORD).parquet(records)
    lake_jobs.merge_new_events(replay_df, lake, quarantine, clock)


@command
def compact_lake(lake: Table, target: Table) -> None:
    """Copy the lake, deduplicating redelivered events and compacting small files."""
    lake_jobs.compact_lake(lake, target)


@command
def refile_lake(lake: Table, target: Table) -> None:
    """Copy the lake, repartitioning by event day."""
    lake_jobs.repartition_by_event_day(lake, target)


@command
def user_sketches(lake: Table, target: Table, days: list[str] | None = None) -> None:
    """Store a sketch of each wiki's distinct users per day."""
    sketches.store_user_sketches(lake.read(), target, days)


@command
def csv_to_rollup(files: list[str], staging: Table, target: Table) -> int:
    """Load staff exports and overwrite the salary totals."""
    return _exit_status(staff.csv_to_rollup(files, staging, target))


@command
def staff_quarantine(
    spark: SparkSession, files: list[str], staging: Table, quarantine: Table
) -> None:
    """Load valid rows from staff exports and quarantine invalid ones."""
    staff.load_with_quarantine(read_export_files(spark, files), staging, quarantine)


@command
def staff_history(spark: SparkSession, files: list[str], target: Table) -> int:
    """Merge staff exports into each person's history."""
    return _exit_status(staff.merge_history(read_export_files(spark, files), target))


@command
def staff_totals(spark: SparkSession, files: list[str], target: Table) -> int:
    """Store the salary totals of each staff export."""
    return _exit_status(
        staff.store_daily_totals(read_export_files(spark, files), target)
    )


@command
def responses_to_archive(spark: SparkSession, responses: str, output: str) -> None:
    """Overwrite an archive with the responses that are valid JSON."""
    response_jobs.responses_to_archive(
        spark.read.schema(API_RESPONSE).parquet(responses), output
    )


@command
def live_responses(
    spark: SparkSession,
    responses: str,
    target: Table,
    checkpoint: str,
    interval: str | None = None,
    batch_size: int | None = None,
) -> None:
    """Maintain the latest valid response for each endpoint."""
    stream = stream_folder(spark, responses, API_RESPONSE, batch_size)
    run = StreamRun(checkpoint, interval)
    monitor_query(latest.start_latest_responses(stream, target, run))


@command
def live(
    spark: SparkSession,
    job: str,
    source: str,
    target: Table,
    checkpoint: str,
    lake: Table | None = None,
    max_disorder: timedelta | None = None,
    interval: str | None = None,
    batch_size: int | None = None,
) -> None:
    """Stream updates from a topic into a live table; new-editors also requires the lake."""
    job_params = inspect.signature(LIVE_JOBS[job]).parameters
    if ("lake" in job_params) != bool(lake):
        raise SystemExit("--lake goes with --job new-editors, and only with it")
    job_kwargs = {"lake": lake.read()} if lake else {}
    if max_disorder is not None:
        if "max_disorder" not in job_params:
            raise SystemExit(f"{job} accepts any lateness and takes no --max-disorder")
        job_kwargs["max_disorder"] = max_disorder
    records = topic_records(spark, source, batch_size)
    run = StreamRun(checkpoint, interval)
    monitor_query(LIVE_JOBS[job](records, target, run, **job_kwargs))


@command
def query(spark: SparkSession, name: str, data: str, output: str | None = None) -> None:
    """Run a named query on a dataset; write its result to a new folder, or show the first rows."""
    result = get_queries()[name](spark, data)
    if output:
        result.write.parquet(output)
    else:
        result.show()


def _exit_status(validation_result: staff.ExportValidationResult) -> int:
    return EXIT_REJECTED if validation_result.refused else 0
