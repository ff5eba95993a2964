"""Idempotent table and partition overwrites.

All new files are written before any old ones are deleted, so a failed query loses no data. However,
plain Parquet is not transactional: a reader that starts during the final file swap may see partial
data, and a run interrupted during the swap must be retried.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, raise_error, when

from quillwake.functions.times import Grain
from quillwake.session import settings
from quillwake.tables import Table, quote_sql_string

_OVERWRITE_MODE_KEY = "spark.sql.sources.partitionOverwriteMode"


def overwrite_table(
    rows: DataFrame, table: Table, partition_by: Sequence[str] = ()
) -> None:
    """Create the table, or overwrite both its data and its schema."""
    table_dir = table.location()

    def save(df: DataFrame) -> None:
        writer = df.write.format("parquet").mode("overwrite").partitionBy(*partition_by)
        with settings(rows.sparkSession, {_OVERWRITE_MODE_KEY: "static"}):
            writer.option("path", table_dir.uri).saveAsTable(table.name)

    if table.exists() or table.check_folder():
        _stage_and_replace_files(
            rows, table, partition_by, clear=lambda: save(_empty_like(rows))
        )
    else:
        save(rows)


def replace_table_as(spark: SparkSession, table: Table, query: str) -> None:
    """Replace the table with the result of a SQL query."""
    overwrite_table(spark.sql(query), table)


def load_truncate(rows: DataFrame, table: Table) -> None:
    """Truncate and reload the table, preserving its definition. Create it if it does not exist."""
    aligned_df = rows.to(table.ensure(rows.schema).read().schema)

    def truncate() -> None:
        _insert_overwrite(_empty_like(rows), table, "static")

    _stage_and_replace_files(aligned_df, table, table.partition_columns(), truncate)


def overwrite_dynamic(
    rows: DataFrame, table: Table, partition_by: Sequence[str]
) -> None:
    """Overwrite the partitions present in `rows`, leaving files in other partitions untouched."""
    _insert_overwrite(rows, table.ensure(rows.schema, partition_by), "dynamic")


def overwrite_partition(
    rows: DataFrame,
    table: Table,
    field: str,
    partition_value: str,
    grain: Grain = Grain.DAY,
) -> None:
    """Overwrite one time partition of a table partitioned by `field` at the given `grain`.

    Empty input truncates the partition. A row outside the partition fails the write before any
    existing file is deleted.
    """
    column = get_partition_column_name(field, grain)
    validated_df = enforce_partition_bounds(rows, field, partition_value, grain)
    overwrite_named_partitions(
        validated_df.withColumn(column, lit(partition_value)),
        table,
        column,
        [partition_value],
    )


def enforce_partition_bounds(
    rows: DataFrame, field: str, partition_value: str, grain: Grain
) -> DataFrame:
    """Return `rows` with a check that fails on evaluation if `field` is outside the partition."""
    grain.check(partition_value)
    bounds_error = raise_error(
        f"{field} of a row lies outside partition {partition_value}"
    )
    timestamp = col(field)
    return rows.withColumn(
        field,
        when(grain.key(timestamp) == partition_value, timestamp).otherwise(
            bounds_error
        ),
    )


def overwrite_named_partitions(
    rows: DataFrame, table: Table, column: str, values: Sequence[str]
) -> None:
    """Like `overwrite_dynamic`, but also truncate any listed partition that receives no rows.

    `values` must match their form in partition directory names, as numbers and dates do.
    """
    table_dir = table.ensure(rows.schema, [column]).location()
    partition_dirs = {value: table_dir / f"{column}={value}" for value in values}
    files_before = {
        value: partition_dir.glob("*")
        for value, partition_dir in partition_dirs.items()
    }
    _insert_overwrite(rows, table, "dynamic")
    for value, partition_dir in partition_dirs.items():
        # Changed file names show that rows were written, which avoids recomputing the DataFrame.
        is_unchanged = partition_dir.glob("*") == files_before[value]
        if is_unchanged and rows.filter(col(column) == value).isEmpty():
            partition_clause = f"PARTITION ({column} = {quote_sql_string(value)})"
            _insert_overwrite(
                rows.drop(column).limit(0), table, "static", partition_clause
            )
            partition_dir.make_folder()


def get_partition_column_name(field: str, grain: Grain) -> str:
    """Return the name of the string partition column for a timestamp field, such as `ts_day`."""
    return f"{field}_{grain.name.lower()}"


def _stage_and_replace_files(
    rows: DataFrame,
    table: Table,
    partition_by: Sequence[str],
    clear: Callable[[], None],
) -> None:
    """Write `rows` to a staging directory, then truncate the table and move the files into it."""
    with table.location().unused_sibling().passing_folder() as temp_dir:
        staging_dir = temp_dir / "rows"
        rows.write.partitionBy(*partition_by).parquet(staging_dir.uri)
        clear()
        staging_dir.move_files(
            "*=*/" * len(partition_by) + "part-*", table.registered_location()
        )
    if partition_by:
        table.spark.catalog.recoverPartitions(table.name)
    table.refresh()


def _empty_like(rows: DataFrame) -> DataFrame:
    """Return an empty DataFrame with the columns of `rows` but no lineage to its source tables."""
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in rows.schema
    )
    return rows.sparkSession.range(0).select(*null_columns)


def _insert_overwrite(
    rows: DataFrame, table: Table, mode: str, partition_clause: str = ""
) -> None:
    # The write option is safe from config changes by other threads; Hive tables only use the config.
    with settings(rows.sparkSession, {_OVERWRITE_MODE_KEY: mode}):
        rows.sparkSession.sql(
            f"INSERT OVERWRITE {table.name} WITH ('partitionOverwriteMode' = '{mode}') {partition_clause} "
            "BY NAME SELECT * FROM {rows}",
            rows=rows,
        )
    table.refresh()
