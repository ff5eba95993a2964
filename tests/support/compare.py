"""Helpers to collect and compare results as Python rows, with timestamps as naive UTC."""

import json
from collections import Counter
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from quillwake.sources.dataset import DATASET_TABLES, get_table_path


def plain(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, float):
        return round(value, 11)
    if isinstance(value, dict):
        return tuple((key, plain(member)) for key, member in value.items())
    return value


def collect_rows(df: DataFrame) -> list[tuple]:
    columns = (map(plain, column.to_pylist()) for column in df.toArrow().columns)
    return list(zip(*columns))


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that `df` has exactly the expected rows, ignoring order but counting duplicates."""
    actual_counts = Counter(collect_rows(df))
    expected_counts = Counter(tuple(map(plain, row)) for row in expected)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not extra and not missing, f"surplus {extra[:3]}, missing {missing[:3]}"


def parse_strict_json(text: str | None) -> tuple[bool, object]:
    """Parse standard JSON with Python's parser and return `(is_valid, value)`."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        return True, json.loads(text or "", parse_constant=reject_constant)
    except ValueError:
        return False, None


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table present in the dataset."""
    connection = duckdb.connect()
    for table in DATASET_TABLES:
        path = Path(get_table_path(data_dir, table))
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    connection = connect_duckdb(data_dir)
    expected = connection.sql(sql)
    assert df.columns == list(expected.columns)
    rows = expected.fetchall()
    assert rows, "the data gives this query nothing to return"
    assert_rows(df, rows)
