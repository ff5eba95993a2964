"""Parquet tables in the session's catalog."""

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quillwake.files import Location
from quillwake.session import create_scratch_dir

_TABLE_CONTENT_PATTERN = re.compile(r"\w+=.*|part-.*\.parquet")


@dataclass(frozen=True)
class Table:
    """A table name and optional path. Without a path, the catalog determines the location."""

    spark: SparkSession
    name: str
    path: str | None = None

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> "Table":
        """Return a uniquely named temporary table whose files last until the application ends."""
        name = f"{prefix}_{uuid.uuid4().hex[:12]}"
        return cls(spark, name, f"{create_scratch_dir(spark, prefix)}/table")

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        return self.spark.read.table(self.name)

    def refresh(self) -> None:
        """Invalidate cached file listings so that the next read sees the latest writes."""
        self.spark.catalog.refreshTable(self.name)

    def location(self) -> Location:
        """Return the explicit path if set, otherwise the catalog's registered or default location."""
        if self.path:
            return Location(self.spark, self.path)
        return self.registered_location()

    def registered_location(self) -> Location:
        """Return the table's location in the catalog, or the default one under its database."""
        if self.exists() and (
            path := self._described_location(f"TABLE EXTENDED {self.name}")
        ):
            return Location(self.spark, path)
        database, _, name = self.name.rpartition(".")
        database = database or self.spark.catalog.currentDatabase()
        return (
            Location(self.spark, self._described_location(f"DATABASE {database}"))
            / name.lower()
        )

    def partition_columns(self) -> list[str]:
        lines = [
            row[0] for row in self.spark.sql(f"DESCRIBE TABLE {self.name}").collect()
        ]
        return lines[lines.index("# col_name") + 1 :] if "# col_name" in lines else []

    def check_folder(self) -> list[str]:
        """List the directory's data files and partitions, raising ValueError on other content.

        This prevents a mistyped path from being treated as a table and later overwritten.
        """
        table_dir = self.location()
        entries = table_dir.glob("[!_.]*")
        if table_dir.is_file() or not all(
            map(_TABLE_CONTENT_PATTERN.fullmatch, entries)
        ):
            raise ValueError(f"{table_dir.uri} is not the folder of a Parquet table")
        return entries

    def ensure(self, schema: StructType, partition_by: Sequence[str] = ()) -> "Table":
        """Create the table if it doesn't exist, registering any files already in its directory.

        A different partition layout raises ValueError, as reads would silently skip those rows.
        """
        if self.exists():
            return self
        table_dir = self.location()
        entries = self.check_folder()
        existing_partition_cols = {
            name.partition("=")[0] if "=" in name else None for name in entries
        }
        if existing_partition_cols - {partition_by[0] if partition_by else None}:
            raise ValueError(
                f"{table_dir.uri} is not partitioned by {list(partition_by)}"
            )

        statement = (
            f"CREATE TABLE {self.name} ({schema.toNullable().toDDL()}) USING parquet"
        )
        if partition_by:
            statement += f" PARTITIONED BY ({', '.join(partition_by)})"
        if not entries:
            table_dir.make_folder()
        self.spark.sql(f"{statement} LOCATION {quote_sql_string(table_dir.uri)}")
        if entries and partition_by:
            self.spark.catalog.recoverPartitions(self.name)
        return self

    def _described_location(self, target: str) -> str | None:
        details = {
            row[0]: row[1] for row in self.spark.sql(f"DESCRIBE {target}").collect()
        }
        return details.get("Location")


def quote_sql_string(value: str) -> str:
    """Quote a value as a SQL string literal, for statements that can't be parameterized."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
