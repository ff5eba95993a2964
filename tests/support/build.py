"""Builders for small input tables. All data is synthetic."""

import itertools
import json
import os
import time
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quillwake.sources.dataset import DATASET_TABLES, get_table_path

# 2025-01-09 00:00:00 UTC in epoch seconds.
T0 = 1_736_380_800

_file_numbers = itertools.count()


def utc_datetime(seconds: float) -> datetime:
    """Convert epoch seconds to a naive UTC datetime."""
    return datetime(1970, 1, 1) + timedelta(seconds=seconds)


def _to_arrow_table(
    schema: StructType | str, rows: Iterable[dict | Sequence]
) -> pa.Table:
    schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, schema)


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | Sequence]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts, filling missing columns with null."""
    return spark.createDataFrame(_to_arrow_table(schema, rows))


def append_table_file(
    data_dir: Path, table: str, rows: Iterable[dict | Sequence]
) -> str:
    """Append a Parquet file with a later mtime than earlier files and return the table path."""
    table_dir = Path(get_table_path(str(data_dir), table))
    table_dir.mkdir(parents=True, exist_ok=True)
    file_number = next(_file_numbers)
    temp_file = table_dir / f"_{file_number}"
    pq.write_table(_to_arrow_table(DATASET_TABLES[table], rows), temp_file)
    os.utime(temp_file, (time.time() + file_number, time.time() + file_number))
    temp_file.rename(table_dir / f"{file_number:06}.parquet")
    return str(table_dir)


def make_event(
    second: int | str | None = T0, meta_id: str | None = "e1", **overrides: object
) -> dict:
    """Build an event that defaults to a non-bot edit, with `overrides` applied."""
    defaults = {
        "wiki": "w",
        "title": "Page",
        "user": "Ann",
        "type": "edit",
        "bot": False,
    }
    return {**defaults, "timestamp": second, "meta": {"id": meta_id}, **overrides}


def make_record(
    offset: int, value: dict | str | bytes | None, sent: float = T0, partition: int = 0
) -> dict:
    if isinstance(value, dict):
        value = json.dumps(value)
    return {
        "value": value.encode() if isinstance(value, str) else value,
        "topic": "changes",
        "partition": partition,
        "offset": offset,
        "timestamp": utc_datetime(sent),
        "timestampType": 0,
    }


def make_change(second: int | str | None = T0, **overrides: str | None) -> dict:
    """Build a lake row that defaults to a non-bot edit, with `overrides` applied."""
    defaults = {
        "wiki": "w",
        "title": "Page",
        "user": "Ann",
        "type": "edit",
        "bot": "false",
    }
    timestamp = None if second is None else str(second)
    return {
        **defaults,
        "meta_id": "e1",
        "timestamp": timestamp,
        "ts": "20250109",
        **overrides,
    }


def make_feed_line(feed: str, conn: int, seq: int, content: int | str | None) -> tuple:
    """Build a feed line row. `content` is the raw line or, if an int, the payload timestamp."""
    line = f'data: {{"timestamp":{content}}}' if isinstance(content, int) else content
    return feed, conn, seq, line, utc_datetime(T0)
