"""Queries that train a model on a subset of the dataset and run inference."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quillwake.models import (
    classifiers,
    forecast,
    recommendations,
    salaries,
    segments,
    topics,
)
from quillwake.operators.staff import ROLE_COLUMNS, select_valid_rows
from quillwake.sources.dataset import read_table


def bot_classifier(
    spark: SparkSession, data_dir: str, split_day: str = "20250111"
) -> DataFrame:
    """Train on bot flags before the split and predict the bot probability of each later change."""
    return classifiers.predict_bot_probabilities(
        read_table(spark, data_dir, "lake_changes"), split_day
    )


def revert_risk(
    spark: SparkSession, data_dir: str, split_second: int = 1736985600
) -> DataFrame:
    """Train on edits before the split and predict the revert risk of each later edit."""
    return classifiers.predict_revert_risks(
        read_table(spark, data_dir, "topic_records"), split_second
    )


def editor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into five segments and return each one's activity metrics and segment."""
    return segments.editor_segments(read_table(spark, data_dir, "lake_changes"))


def volume_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 1, 1),
    last_day: date = date(2025, 1, 11),
) -> DataFrame:
    """Return forecast and actual hourly volume per wiki for two days after the training period."""
    lake = read_table(spark, data_dir, "lake_changes")
    return forecast.forecast_volume(lake, first_day, last_day)


def page_recommendations(
    spark: SparkSession, data_dir: str, split_day: str = "20250111"
) -> DataFrame:
    """Recommend five new pages to each human editor based on their edits before `split_day`."""
    train_df = read_table(spark, data_dir, "lake_changes").filter(col("ts") < split_day)
    return recommendations.recommend_pages(train_df)


def salary_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict salaries for all valid rows of the latest export; every fifth line is a holdout."""
    lines = read_table(spark, data_dir, "staff_csv_lines")
    (latest_export_date,) = lines.agg(F.max("export_date")).first()
    staff = select_valid_rows(lines.filter(col("export_date") == latest_export_date))
    return salaries.with_expected_salary(
        staff.select("file_name", "line_no", *ROLE_COLUMNS, "salary"),
        is_training=col("line_no") % 5 != 0,
    )


def comment_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model to edit comments and return each topic's share per wiki and day."""
    return topics.comment_topics(read_table(spark, data_dir, "lake_changes"))
