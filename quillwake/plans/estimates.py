"""Approximate queries that trade a small, bounded error for much lower compute cost."""

from pyspark.sql import DataFrame, SparkSession

from quillwake.jobs.sketches import store_user_sketches
from quillwake.reports import estimates
from quillwake.sources.dataset import read_table
from quillwake.tables import Table


def approx_comment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct comment and title counts per day, wiki and bot flag."""
    return estimates.estimate_comment_counts(
        read_table(spark, data_dir, "lake_changes")
    )


def approx_rolling_editors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and rolling 7-day distinct users per wiki from stored daily sketches."""
    sketches = Table.scratch(spark, "user_sketches")
    store_user_sketches(read_table(spark, data_dir, "lake_changes"), sketches)
    return estimates.estimate_rolling_users(sketches.read())


def approx_edit_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate edit size quantiles per wiki and bot flag."""
    return estimates.estimate_edit_size_quantiles(
        read_table(spark, data_dir, "topic_records")
    )


def approx_hot_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter pages in each wiki's traffic."""
    return estimates.find_hot_pages(read_table(spark, data_dir, "lake_changes"))
