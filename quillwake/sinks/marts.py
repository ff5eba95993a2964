"""Time-partitioned data mart sinks, backed by a Parquet catalog table or BigQuery."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quillwake.functions.times import Grain
from quillwake.sinks import overwrite
from quillwake.tables import Table


class Mart(Protocol):
    """A table partitioned by the timestamp column `field` at the given `grain`."""

    field: str
    grain: Grain

    def overwrite_partition(self, df: DataFrame, partition_value: str) -> None:
        """Overwrite a single partition, failing if any row falls outside it."""

    def overwrite_dynamic(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df`."""

    def overwrite_table(self, df: DataFrame) -> None:
        """Overwrite the entire table."""


@dataclass(frozen=True)
class ParquetMart:
    """A catalog table with a derived string partition column (`ts_day`, `ts_month`)."""

    table: Table
    field: str = "ts"
    grain: Grain = Grain.DAY

    @property
    def period(self) -> str:
        return overwrite.get_partition_column_name(self.field, self.grain)

    def read(self) -> DataFrame:
        return self.table.read().drop(self.period)

    def overwrite_partition(self, df: DataFrame, partition_value: str) -> None:
        overwrite.overwrite_partition(
            df, self.table, self.field, partition_value, self.grain
        )

    def overwrite_dynamic(self, df: DataFrame) -> None:
        overwrite.overwrite_dynamic(self._with_period(df), self.table, [self.period])

    def overwrite_table(self, df: DataFrame) -> None:
        overwrite.overwrite_table(self._with_period(df), self.table, [self.period])

    def _with_period(self, df: DataFrame) -> DataFrame:
        df_with_period = df.withColumn(self.period, self.grain.key(col(self.field)))
        # Rebalance to avoid every task writing a small file to every partition.
        return df_with_period.hint("rebalance", self.period)


@dataclass(frozen=True)
class BigQueryMart:
    """A BigQuery table loaded through a staging bucket. Requires the Spark BigQuery connector.

    Without a `field`, the table is unpartitioned and only supports full overwrites.
    """

    table: str
    project: str
    staging_bucket: str
    field: str | None = "ts"
    grain: Grain = Grain.DAY

    def options(self, **extra_options: str) -> dict[str, str]:
        if extra_options and not self.field:
            raise ValueError(f"{self.table} has no partitions to replace")
        partition_options = {
            "partitionField": self.field,
            "partitionType": self.grain.name,
        }
        return {
            "table": self.table,
            "parentProject": self.project,
            "temporaryGcsBucket": self.staging_bucket,
            **(partition_options if self.field else {}),
            **extra_options,
        }

    def overwrite_partition(self, df: DataFrame, partition_value: str) -> None:
        options = self.options(datePartition=partition_value)
        self._load(
            overwrite.enforce_partition_bounds(
                df, self.field, partition_value, self.grain
            ),
            options,
        )

    def overwrite_dynamic(self, df: DataFrame) -> None:
        self._load(
            df, self.options(**{"spark.sql.sources.partitionOverwriteMode": "DYNAMIC"})
        )

    def overwrite_table(self, df: DataFrame) -> None:
        self._load(df, self.options())

    @staticmethod
    def _load(df: DataFrame, options: dict[str, str]) -> None:
        df.write.format("bigquery").options(**options).mode("overwrite").save()
