"""Helpers that expose a dataset's lake and mart as catalog tables for table-based jobs."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from quillwake.functions.times import Grain
from quillwake.sinks.marts import ParquetMart
from quillwake.sinks.overwrite import overwrite_table
from quillwake.sources.dataset import read_table, get_table_path
from quillwake.tables import Table


def register_source_lake(spark: SparkSession, data_dir: str) -> Table:
    """Register the dataset's original lake files as a temp view. For read-only use."""
    view_name = f"lake_{uuid.uuid4().hex}"
    read_table(spark, data_dir, "lake_changes").createTempView(view_name)
    return Table(spark, view_name, get_table_path(data_dir, "lake_changes"))


def create_scratch_lake(changes: DataFrame) -> Table:
    """Create a scratch lake partitioned by ingest day and seeded with the given rows."""
    lake = Table.scratch(changes.sparkSession, "lake")
    overwrite_table(changes, lake, ["ts"])
    return lake


def create_scratch_mart(
    spark: SparkSession, data_dir: str, grain: Grain = Grain.DAY
) -> ParquetMart:
    """Create a scratch mart seeded from the dataset's `mart_before` table."""
    mart = ParquetMart(Table.scratch(spark, "mart"), grain=grain)
    mart.overwrite_table(read_table(spark, data_dir, "mart_before"))
    return mart


def send_time() -> Column:
    """Return the send timestamp of stored records, used as ingest time for reproducible results."""
    return col("timestamp")
