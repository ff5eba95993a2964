"""Read datasets: directories with one `<table>.parquet` file or subdirectory per table."""

from pyspark.sql import DataFrame, SparkSession

from quillwake import schemas
from quillwake.sources.folders import stream_folder

DATASET_TABLES = {
    "feed_lines": schemas.FEED_LINE,
    "feed_runs": schemas.FEED_RUN,
    "topic_records": schemas.TOPIC_RECORD,
    "lake_changes": schemas.LAKE,
    "mart_before": schemas.MART,
    "staff_csv_lines": schemas.STAFF_LINE,
    "api_responses": schemas.API_RESPONSE,
}


def get_table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a dataset table with its declared schema."""
    return spark.read.schema(DATASET_TABLES[table]).parquet(
        get_table_path(data_dir, table)
    )


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a dataset table as a stream.

    The files are unordered, so all available files are processed in a single micro-batch.
    """
    return stream_folder(spark, get_table_path(data_dir, table), DATASET_TABLES[table])
