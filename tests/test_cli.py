"""Tests that run every CLI command in the test Spark session."""

import random

import pytest

from quillwake.cli import options
from quillwake.cli.commands import EXIT_REJECTED
from quillwake.cli.main import main
from quillwake.plans.feed import FEED_TO_MART_SQL
from quillwake.sinks.marts import BigQueryMart, ParquetMart
from quillwake.sinks.topic import KafkaTopic
from quillwake.tables import Table
from tests.support import dirty
from tests.support.build import append_table_file
from tests.support.compare import assert_matches_sql


def run(command, **cli_options):
    arguments = [command]
    for key, value in cli_options.items():
        text = f"{value.name}={value.path}" if isinstance(value, Table) else str(value)
        arguments += [f"--{key.replace('_', '-')}", text]
    return main(arguments)


@pytest.fixture
def folder_of(spark, tmp_path):
    return lambda generate_rows: append_table_file(
        tmp_path, generate_rows.__name__, generate_rows(random.Random(3))
    )


def test_change_jobs_match_reference_sql_separately_and_chained(
    folder_of, new_table, tmp_path
):
    feed_options = {
        "lines": folder_of(dirty.feed_lines),
        "runs": folder_of(dirty.feed_runs),
        "look_back": 60,
    }
    topic, lake, mart, chained_mart = (new_table() for _ in range(4))
    run(
        "feed-to-topic",
        **feed_options,
        topic=topic,
        status=new_table(),
        checkpoint=tmp_path / "a",
    )
    run(
        "topic-to-lake",
        source=topic.path,
        lake=lake,
        clock="sent",
        checkpoint=tmp_path / "b",
    )
    for day in ("20250108", "20250109"):
        assert (
            run(
                "lake-to-mart",
                lake=f"{new_table().name}={lake.path}",
                mart=mart,
                period=day,
            )
            == 0
        )

    stage_tables = {name: new_table() for name in ("topic", "status", "lake")}
    run(
        "feed-to-mart",
        **feed_options,
        **stage_tables,
        mart=chained_mart,
        checkpoint=tmp_path / "c",
    )
    for table in (mart, chained_mart):
        assert_matches_sql(ParquetMart(table).read(), FEED_TO_MART_SQL, str(tmp_path))


def test_lake_and_mart_maintenance_commands(folder_of, new_table, tmp_path):
    records_dir = folder_of(dirty.topic_records)
    lake = new_table()
    mart = new_table()
    run("merge-new-events", records=records_dir, lake=lake, quarantine=new_table())
    run(
        "topic-to-mart",
        source=records_dir,
        lake=lake,
        mart=mart,
        checkpoint=tmp_path / "a",
        batch_size=1,
    )
    row_count = mart.read().count()
    run("rebuild-mart", lake=lake.name, mart=mart, grain="month")
    run("backfill-mart", lake=lake.name, mart=mart, grain="month")
    assert mart.read().count() == row_count > 0
    for command in (
        "compact-lake",
        "refile-lake",
        "merge-late-events",
        "user-sketches",
    ):
        target = new_table()
        extra_options = (
            {"through": "99991231"} if command == "merge-late-events" else {}
        )
        run(command, lake=lake.name, target=target, **extra_options)
        assert target.read().count() > 0


def test_staff_commands_report_rejected_export_in_exit_code(spark, new_table, tmp_path):
    (tmp_path / "20250101.csv").write_text("header\n,,job,,mail,,,5,\n")
    (tmp_path / "20250102.csv").write_text("header\nbroken\n")
    files, staging = tmp_path / "*.csv", new_table()
    assert (
        run("csv-to-rollup", files=files, staging=new_table(), target=new_table())
        == EXIT_REJECTED
    )
    assert run("staff-history", files=files, target=new_table()) == EXIT_REJECTED
    assert run("staff-totals", files=tmp_path / "20250101.csv", target=new_table()) == 0
    assert (
        run("staff-quarantine", files=files, staging=staging, quarantine=new_table())
        == 0
    )
    assert staging.read().count() == 1


def test_live_archive_and_query_commands(spark, folder_of, new_table, tmp_path):
    responses_dir = folder_of(dirty.api_responses)
    pages = new_table()
    latest_responses = new_table()
    records_dir = folder_of(dirty.topic_records)
    run(
        "live",
        job="page-state",
        source=records_dir,
        target=pages,
        checkpoint=tmp_path / "a",
    )
    run(
        "live-responses",
        responses=responses_dir,
        target=latest_responses,
        checkpoint=tmp_path / "b",
    )
    run("responses-to-archive", responses=responses_dir, output=tmp_path / "archive")
    run(
        "query",
        name="response_latest_upsert",
        data=tmp_path,
        output=tmp_path / "result",
    )
    assert pages.read().count() > 0
    assert (tmp_path / "archive" / "stored=false").is_dir()
    assert (
        spark.read.parquet(str(tmp_path / "result")).count()
        == latest_responses.read().count()
        > 0
    )


def test_parses_kafka_and_bigquery_uris(spark):
    # The hosts and resource names are placeholders.
    topic = options.topic_target(spark, "kafka://a.example:9092,b.example:9092/changes")
    assert topic == KafkaTopic("a.example:9092,b.example:9092", "changes")
    mart = options.mart(spark, "bigquery://project/wiki.comments/bucket/staging")
    assert mart == BigQueryMart("wiki.comments", "project", "bucket/staging")
