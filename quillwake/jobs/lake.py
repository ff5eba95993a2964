"""Lake maintenance: merging replayed events, compaction, and repartitioning by event day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, datediff, lit

from quillwake.functions.events import event_epoch_seconds
from quillwake.functions.times import day_key, day_to_date, epoch_to_date
from quillwake.operators.changes import with_event_fields, with_lake_columns
from quillwake.operators.ordered import first_per_key
from quillwake.schemas import LAKE, RECORD_POSITION
from quillwake.sinks.overwrite import overwrite_table
from quillwake.tables import Table

UNKNOWN_DAY = "unknown"


def merge_new_events(
    records: DataFrame, lake: Table, quarantine: Table, clock: Column | None = None
) -> None:
    """Insert the first record for each event id that is not already in any lake partition.

    Records without an id can't be deduplicated, so they go to `quarantine` with their position and
    raw bytes. Both writes insert only missing rows, so the job is safe to rerun at any point.
    """
    missing_id_df = with_event_fields(records, "meta.id").filter(
        col("meta_id").isNull()
    )
    quarantine_df = missing_id_df.select(*RECORD_POSITION, "sent_at", "value")
    quarantine.ensure(quarantine_df.schema)
    _insert(
        quarantine_df.join(quarantine.read(), RECORD_POSITION, "left_anti"), quarantine
    )

    existing_ids = lake.ensure(LAKE, ["ts"]).read().select("meta_id").distinct()
    valid_df = with_lake_columns(records, clock).filter(col("meta_id").isNotNull())
    events = first_per_key(valid_df, ["meta_id"], ["sent_at", *RECORD_POSITION])
    _insert(events.join(existing_ids, "meta_id", "left_anti").select(*LAKE.names), lake)


def deduplicate_events(lake: DataFrame) -> DataFrame:
    """Keep the earliest ingested row for each event id, and all rows without an id.

    Ties are broken by the remaining columns in ascending order, so the result is independent of the
    file layout.
    """
    has_id = col("meta_id").isNotNull()
    order_by = ["ts", *(name for name in lake.columns if name not in ("ts", "meta_id"))]
    return first_per_key(lake.filter(has_id), ["meta_id"], order_by).unionByName(
        lake.filter(~has_id)
    )


def compact_lake(lake: Table, target: Table) -> None:
    """Write the deduplicated lake to another table, with a few evenly sized files per day.

    The source is not modified, so an interrupted run loses no data. Point readers at the target
    afterwards. File size is controlled by `spark.sql.adaptive.advisoryPartitionSizeInBytes`.
    """
    _copy_partitioned(deduplicate_events(lake.read()), lake, target, "ts")


def repartition_by_event_day(lake: Table, target: Table) -> None:
    """Copy every lake row into a table partitioned by `event_day`: yyyyMMdd or 'unknown'."""
    event_day = coalesce(
        day_key(epoch_to_date(event_epoch_seconds())), lit(UNKNOWN_DAY)
    )
    _copy_partitioned(
        lake.read().withColumn("event_day", event_day), lake, target, "event_day"
    )


def arrival_delays(events: DataFrame) -> DataFrame:
    """Count rows by event day and ingest day, and add the ingestion delay in days."""
    days_late = datediff(day_to_date(col("ts")), day_to_date(col("event_day")))
    counts = events.groupBy("event_day", "ts").agg(count("*").alias("row_count"))
    return counts.withColumn("days_late", days_late)


def _copy_partitioned(
    df: DataFrame, source: Table, target: Table, partition_column: str
) -> None:
    if source.name == target.name or target.location().overlaps(source.location()):
        raise ValueError(f"{target.name} would overwrite its own source, {source.name}")
    # Unlike a repartition, rebalancing splits a skewed day across multiple tasks.
    overwrite_table(df.hint("rebalance", partition_column), target, [partition_column])


def _insert(df: DataFrame, table: Table) -> None:
    table.spark.sql(f"INSERT INTO {table.name} BY NAME SELECT * FROM {{rows}}", rows=df)
