"""Stream records from Kafka or a file-backed topic."""

from pyspark.sql import DataFrame, SparkSession

from quillwake.schemas import TOPIC_RECORD
from quillwake.sources.folders import stream_folder


def build_consumer_options(
    servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    records_per_batch: int | None = None,
) -> dict[str, str]:
    """Build Kafka source options. `starting_offsets` is ignored when resuming from a checkpoint."""
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
    }
    if records_per_batch:
        options["maxOffsetsPerTrigger"] = str(records_per_batch)
    # Split high-volume topic partitions across multiple tasks.
    options["maxRecordsPerPartition"] = "500000"
    return options


def topic_source(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    records_per_batch: int | None = None,
) -> DataFrame:
    """Subscribe to a Kafka topic. Requires the Spark Kafka connector."""
    options = build_consumer_options(
        servers, topic, starting_offsets, records_per_batch
    )
    return spark.readStream.format("kafka").options(**options).load()


def topic_folder_source(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files that use the Kafka record schema."""
    return stream_folder(spark, path, TOPIC_RECORD, files_per_batch)
