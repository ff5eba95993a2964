"""Queries over saved HTTP responses."""

from pyspark.sql import DataFrame, SparkSession

from quillwake.jobs import responses as jobs
from quillwake.plans import sql
from quillwake.reports.responses import profile_json_paths
from quillwake.session import create_scratch_dir
from quillwake.sinks.archive import read_archive
from quillwake.sources.dataset import read_table, stream_table
from quillwake.streaming.latest import start_latest_responses
from quillwake.streaming.run import StreamRun
from quillwake.tables import Table


def responses_to_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive valid JSON bodies and return every response with its stored document, if any."""
    archive_path = f"{create_scratch_dir(spark, 'archive')}/documents"
    jobs.responses_to_archive(
        read_table(spark, data_dir, "api_responses"), archive_path
    )
    return read_archive(spark, archive_path)


def response_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the responses, upsert the latest valid one per endpoint and return the table."""
    latest_responses = Table.scratch(spark, "latest_responses")
    responses = stream_table(spark, data_dir, "api_responses")
    start_latest_responses(
        responses, latest_responses, StreamRun.scratch(spark)
    ).awaitTermination()
    return latest_responses.read()


# DuckDB accepts trailing commas, NaN and infinity in JSON, so reject them outside string literals.
RESPONSE_LATEST_UPSERT_SQL = rf"""
    SELECT endpoint, doc_id, {sql.to_naive_utc("fetched_at")} AS fetched_at, body FROM api_responses
    WHERE json_valid(body) AND NOT regexp_matches(
        regexp_replace(body, '"([^"\\]|\\.)*"', '0', 'g'), ',\s*[\]}}]|(?i)nan|inf')
    QUALIFY 1 = row_number() OVER (PARTITION BY endpoint ORDER BY fetched_at DESC, doc_id DESC)"""


def response_path_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the types and frequency of each JSON path in the responses."""
    return profile_json_paths(read_table(spark, data_dir, "api_responses"))
