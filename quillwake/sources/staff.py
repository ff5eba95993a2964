"""Read CSV files as typed rows or as numbered lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_extract,
)
from pyspark.sql.types import StructType

from quillwake.functions.times import day_to_date, utc_date
from quillwake.operators.ordered import preceding_rows_window
from quillwake.schemas import STAFF
from quillwake.session import materialize


def csv_source(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType = STAFF,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV columns by position, skipping each file's header. Malformed rows fail the query.

    `multi_line` allows line breaks in quoted fields but limits parallelism to one task per file.
    Spark's reader tolerates unescaped and unclosed quotes; the staff jobs, which use
    `read_export_files`, reject them.
    """
    reader = spark.read.schema(schema)
    return reader.csv(
        list(paths), header=True, escape='"', mode="FAILFAST", multiLine=multi_line
    )


def read_export_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read each line as `file_name, line_no, export_date, line`, the input to the staff jobs.

    The export date is the yyyyMMdd in the file name, falling back to the file's modification date.
    Large files are read in parallel. Lines are materialized once to keep the input splits stable,
    then numbered using the line count of each split.
    """
    date_str = regexp_extract("_metadata.file_name", r"(?<![0-9])[0-9]{8}(?![0-9])", 0)
    modified_date = utc_date(col("_metadata.file_modification_time"))
    lines = spark.read.text(list(paths)).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("row"),
        coalesce(day_to_date(date_str), modified_date).alias("export_date"),
        col("value").alias("line"),
    )
    materialized_df = materialize(lines, "export-lines")

    lines_before = coalesce(
        F.sum("lines").over(preceding_rows_window(["file_name"], ["split"])), lit(0)
    )
    split_offsets = (
        materialized_df.groupBy("file_name", "split")
        .agg(F.min("row").alias("first_row"), count("*").alias("lines"))
        .select(
            "file_name", "split", (lines_before + 1 - col("first_row")).alias("shift")
        )
    )
    return materialized_df.join(split_offsets, ["file_name", "split"]).select(
        "file_name", (col("row") + col("shift")).alias("line_no"), "export_date", "line"
    )
