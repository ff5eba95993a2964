"""Exactly-once micro-batch appends to a plain Parquet table.

Spark's streaming file sink tracks its files in a metadata log and hides all others in the
directory. That makes it unsuitable for a lake also written by batch jobs and read by other engines.
"""

from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame

from quillwake.tables import Table, quote_sql_string


class LoadId(NamedTuple):
    """Idempotency key for a batch of rows, used to detect retried loads."""

    writer: str
    number: int


def append_once(
    df: DataFrame,
    table: Table,
    load_id: LoadId,
    partition_by: str | None = None,
    sort_by: Sequence[str] = (),
) -> list[str]:
    """Append a load to an existing table and return the affected partition values.

    Files are written to a hidden staging directory, marked complete and then moved into place.
    Retrying a writer's latest load moves only the remaining files and returns the same values.
    Each partition is first rebalanced into as few files as its size allows, each sorted by
    `sort_by`.
    """
    table_dir = table.location()
    staging = table_dir / f"_staging/{load_id.writer}"
    success_marker = staging / f"_complete-{load_id.number}"
    if not success_marker.exists():
        if partition_by:
            df = df.hint("rebalance", partition_by).sortWithinPartitions(
                partition_by, *sort_by
            )
        df.write.parquet(staging.uri, mode="overwrite", partitionBy=partition_by)
        success_marker.touch()
    else:
        drain(df)

    staging.move_files(
        f"{partition_by}=*/part-*" if partition_by else "part-*", table_dir
    )
    values = []
    if partition_by:
        values = [
            unquote(name.partition("=")[2])
            for name in staging.glob(f"{partition_by}=*")
        ]
        _register_partitions(table, partition_by, values)
    table.refresh()
    return values


def drain(df: DataFrame) -> None:
    """Evaluate `df` with a no-op write. Streaming state is only updated as the batch is read."""
    df.write.format("noop").mode("overwrite").save()


def _register_partitions(table: Table, column: str, values: Sequence[str]) -> None:
    if values:
        partitions = " ".join(
            f"PARTITION ({column} = {quote_sql_string(value)})" for value in values
        )
        table.spark.sql(f"ALTER TABLE {table.name} ADD IF NOT EXISTS {partitions}")
