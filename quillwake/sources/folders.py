"""Streaming source for Parquet directories."""

from pyspark.sql import DataFrame, SparkSession

from quillwake.files import Location


def stream_folder(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a single Parquet file, or the files in a directory from oldest to newest.

    Without `files_per_batch`, each micro-batch reads all new files.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    source = Location(spark, path)
    if source.is_file():
        # The file source only accepts directories and glob patterns.
        parent_dir, file_name = source.uri.rsplit("/", 1)
        path = f"{parent_dir}/{{{file_name}}}"
    return reader.parquet(path)
