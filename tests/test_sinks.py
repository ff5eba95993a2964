from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error, when

from quillwake.files import Location
from quillwake.functions.times import Grain
from quillwake.session import settings
from quillwake.sinks import overwrite
from quillwake.sinks.append import LoadId, append_once
from quillwake.sinks.archive import json_sink, read_archive
from quillwake.sinks.keyed import LOADS_PER_MERGE, KeyedTable
from quillwake.sinks.marts import ParquetMart
from quillwake.tables import Table
from tests.support.build import T0, utc_datetime, make_df
from tests.support.compare import assert_rows

TIMESTAMP_SCHEMA = "n int, ts timestamp"
KEYED_SCHEMA = "key string, n int"
EXISTING_ROWS = [(1, utc_datetime(T0 - 400 * 86_400)), (2, utc_datetime(T0))]


def list_table_files(table, pattern="**/part-*"):
    return sorted(Path(table.path).glob(pattern))


def simulate_catalog_restart(table, new_table):
    """Return an unregistered table at the same path, as if the catalog had been reset."""
    return Table(table.spark, new_table().name, table.path)


@pytest.mark.parametrize("grain", Grain)
def test_overwrite_partition_replaces_then_clears_target(spark, new_table, grain):
    table = new_table()
    partition_value = "2025010900"[: grain.value]
    overwrite.overwrite_partition(
        make_df(spark, TIMESTAMP_SCHEMA, EXISTING_ROWS[:1]),
        table,
        "ts",
        "2023120600"[: grain.value],
        grain,
    )
    other_files = list_table_files(table)
    for rows in (
        EXISTING_ROWS[1:],
        [(3, utc_datetime(T0 + 5))],
        [(3, utc_datetime(T0 + 5))],
        [],
    ):
        overwrite.overwrite_partition(
            make_df(spark, TIMESTAMP_SCHEMA, rows), table, "ts", partition_value, grain
        )
        assert_rows(table.read().select("n", "ts"), EXISTING_ROWS[:1] + rows)
    assert list_table_files(table) == other_files


@pytest.mark.parametrize("stray", [utc_datetime(T0 - 1), None])
def test_rejects_rows_outside_partition_without_data_loss(spark, new_table, stray):
    table = new_table()
    overwrite.overwrite_partition(
        make_df(spark, TIMESTAMP_SCHEMA, EXISTING_ROWS[1:]), table, "ts", "20250109"
    )
    df = make_df(
        spark, TIMESTAMP_SCHEMA, [(3, utc_datetime(T0)), (4, stray)]
    ).repartition(2)
    with pytest.raises(Exception, match="outside partition 20250109"):
        overwrite.overwrite_partition(df, table, "ts", "20250109")
    assert_rows(table.read().select("n", "ts"), EXISTING_ROWS[1:])


def test_dynamic_overwrite_registers_existing_dir_and_preserves_other_partitions(
    spark, new_table
):
    table = new_table()
    overwrite.overwrite_table(
        make_df(spark, KEYED_SCHEMA, [("01", 1), ("02", 2)]), table, ["key"]
    )
    untouched_files = list_table_files(table, "key=01/*")
    table = simulate_catalog_restart(table, new_table)
    overwrite.overwrite_dynamic(
        make_df(spark, KEYED_SCHEMA, [("02", 3), ("03", 4)]), table, ["key"]
    )
    assert_rows(table.read().select("key", "n"), [("01", 1), ("02", 3), ("03", 4)])
    assert list_table_files(table, "key=01/*") == untouched_files


@pytest.mark.parametrize(
    ("stored", "wanted"), [(["key"], ["n"]), (["key"], []), ([], ["key"])]
)
def test_ensure_rejects_dir_with_mismatched_partitioning(
    spark, new_table, stored, wanted
):
    df = make_df(spark, KEYED_SCHEMA, [("a", 1)])
    table = new_table()
    overwrite.overwrite_table(df, table, stored)
    with pytest.raises(ValueError, match="is not partitioned by"):
        simulate_catalog_restart(table, new_table).ensure(df.schema, wanted)


@pytest.mark.parametrize(
    "replace", [overwrite.overwrite_table, overwrite.load_truncate]
)
def test_overwrite_rejects_non_table_dir(spark, tmp_path, replace):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(ValueError, match="not the folder of a Parquet table"):
        replace(
            make_df(spark, KEYED_SCHEMA, [("a", 1)]),
            Table(spark, "mistyped", str(tmp_path)),
        )
    assert (tmp_path / "notes.txt").exists()


def test_partition_at_different_location_is_not_treated_as_empty(spark, new_table):
    table = new_table()
    df = make_df(spark, TIMESTAMP_SCHEMA, EXISTING_ROWS[1:])
    for target in (table, Table(spark, table.name, new_table().path)):
        overwrite.overwrite_partition(df, target, "ts", "20250109")
    assert_rows(table.read().select("n", "ts"), EXISTING_ROWS[1:])


def test_overwrite_table_replaces_all_partitions_in_place_in_dynamic_mode(
    spark, new_table
):
    table = new_table()
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        for key, target in (("a", table), ("b", Table(spark, table.name))):
            overwrite.overwrite_table(
                make_df(spark, KEYED_SCHEMA, [(key, 1)]), target, ["key"]
            )
    assert_rows(spark.read.parquet(table.path), [(1, "b")])


def test_load_truncate_replaces_rows_and_replace_table_as_replaces_schema(
    spark, new_table
):
    staging, summary = new_table(), new_table()
    for rows in ([("a", 1)], [("b", 2)], [("b", 2)]):
        overwrite.load_truncate(make_df(spark, KEYED_SCHEMA, rows), staging)
        assert_rows(staging.read(), rows)
    overwrite.replace_table_as(spark, summary, f"SELECT key FROM {staging.name}")
    overwrite.replace_table_as(
        spark, summary, f"SELECT sum(n) AS total FROM {staging.name}"
    )
    assert summary.read().columns == ["total"]
    assert_rows(summary.read(), [(2,)])


def test_interrupted_append_completes_on_retry_without_duplicates(
    spark, new_table, monkeypatch
):
    df = make_df(spark, KEYED_SCHEMA, [("a", 1), ("b", 2), ("c:d", 3)])
    table = new_table().ensure(df.schema, ["key"])
    move_to = Location.move_to

    def move_one_then_fail(source, target):
        if "key=a/" in source.uri:
            move_to(source, target)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Location, "move_to", move_one_then_fail)
        append_once(df, table, LoadId("w", 0), "key")
    for _ in range(2):
        assert append_once(df, table, LoadId("w", 0), "key") == ["a", "b", "c:d"]
        assert table.read().count() == 3
    append_once(df, table, LoadId("another", 0), "key")
    assert append_once(df.filter("n = 2"), table, LoadId("w", 1), "key") == ["b"]
    assert table.read().count() == spark.read.parquet(table.path).count() == 7


def test_append_and_upsert_support_managed_tables(spark, new_table):
    df = make_df(spark, KEYED_SCHEMA, [("a", 1)])
    append_table = Table(spark, new_table().name).ensure(df.schema, ["key"])
    append_once(df, append_table, LoadId("w", 0), "key")
    upsert_table = Table(spark, new_table().name)
    KeyedTable(upsert_table, KEYED_SCHEMA, ["key"]).upsert(df, LoadId("w", 0))
    assert (
        append_table.read().count()
        == KeyedTable(upsert_table, KEYED_SCHEMA, ["key"]).read().count()
        == 1
    )


def test_upserts_and_deletes_persist_across_compactions_and_restarts(spark, new_table):
    table, expected = new_table(), {}
    for batch_id in range(LOADS_PER_MERGE**2 + 6):
        keyed_table = KeyedTable(
            simulate_catalog_restart(table, new_table), KEYED_SCHEMA, ["key"]
        )
        rows = {None: batch_id, f"k{batch_id % 5}": batch_id, f"own{batch_id}": 0}
        deleted_key = f"k{(batch_id + 2) % 5}"
        for attempt_rows in (rows, {"repeat": 0}):
            deleted_df = make_df(spark, "key string", [(deleted_key,)])
            keyed_table.upsert(
                make_df(spark, KEYED_SCHEMA, attempt_rows.items()),
                LoadId("w", batch_id),
                deleted_df,
            )
        expected = {
            key: n for key, n in (expected | rows).items() if key != deleted_key
        }
        assert_rows(keyed_table.read(), expected.items())
    assert len({Path(file).parent for file in keyed_table.read().inputFiles()}) == 4
    assert len(list_table_files(table, "load-1-*")) == 12


def test_late_arriving_row_does_not_overwrite_newer_row(spark, new_table):
    keyed_table = KeyedTable(new_table(), KEYED_SCHEMA, ["key"], newest_by=["n"])
    keyed_table.upsert(
        make_df(spark, KEYED_SCHEMA, [("a", 5), ("b", 5)]), LoadId("w", 0)
    )
    keyed_table.upsert(
        make_df(spark, KEYED_SCHEMA, [("a", 4), ("b", 6)]), LoadId("w", 1)
    )
    for table in (
        keyed_table,
        KeyedTable.open(simulate_catalog_restart(keyed_table.table, new_table)),
    ):
        assert_rows(table.read(), [("a", 5), ("b", 6)])


def test_failed_upsert_leaves_table_unchanged(spark, new_table):
    table = new_table()
    KeyedTable(table, KEYED_SCHEMA, ["key"]).upsert(
        make_df(spark, KEYED_SCHEMA, [("a", 1)]), LoadId("w", 0)
    )
    failing_col = when(col("id") < 7, 2).otherwise(raise_error("stopped")).alias("n")
    df = spark.range(8).select(col("id").cast("string").alias("key"), failing_col)
    with pytest.raises(Exception, match="stopped"):
        KeyedTable(table, KEYED_SCHEMA, ["key"]).upsert(df, LoadId("w", 1))
    assert_rows(KeyedTable(table, KEYED_SCHEMA, ["key"]).read(), [("a", 1)])


FAILING_QUERY = (
    "SELECT 'b' AS key, if(id < 7, 2, raise_error('stopped')) AS n FROM range(8)"
)


@pytest.mark.parametrize("layout", [[], ["key"]])
@pytest.mark.parametrize(
    "sink", ["overwrite_table", "load_truncate", "replace_table_as"]
)
def test_failed_overwrite_preserves_existing_rows(
    spark, new_table, tmp_path, sink, layout
):
    table = new_table()
    replace = {
        "overwrite_table": lambda sql: overwrite.overwrite_table(
            spark.sql(sql), table, layout
        ),
        "load_truncate": lambda sql: overwrite.load_truncate(spark.sql(sql), table),
        "replace_table_as": lambda sql: overwrite.replace_table_as(spark, table, sql),
    }[sink]
    overwrite.overwrite_table(make_df(spark, KEYED_SCHEMA, [("a", 1)]), table, layout)
    with pytest.raises(Exception, match="stopped"):
        replace(FAILING_QUERY)
    assert_rows(table.read().select("key", "n"), [("a", 1)])
    replace(f"SELECT n + 1 AS n, 'c:d' AS key FROM {table.name}")
    assert_rows(table.read().select("key", "n"), [("c:d", 2)])
    assert list(tmp_path.iterdir()) == [Path(table.path)]


def test_failed_archive_write_preserves_existing_documents(spark, tmp_path):
    path = str(tmp_path / "archive")
    json_sink(make_df(spark, "doc_id long, document string", [(1, "{}")]), path)
    with pytest.raises(Exception, match="stopped"):
        json_sink(spark.sql(FAILING_QUERY).toDF("document", "doc_id"), path)
    assert_rows(read_archive(spark, path), [(1, True, "{}")])


def test_parallel_write_produces_one_file_per_small_partition(spark, new_table):
    df = make_df(
        spark,
        TIMESTAMP_SCHEMA,
        [(n, utc_datetime(T0 + n % 3 * 86_400)) for n in range(600)],
    ).repartition(32)
    dated_df = df.withColumn("day", col("n") % 3)
    full_table = new_table()
    dynamic_table = new_table()
    append_table = new_table().ensure(dated_df.schema, ["day"])
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        ParquetMart(full_table).overwrite_table(df)
        ParquetMart(dynamic_table).overwrite_dynamic(df)
        append_once(dated_df, append_table, LoadId("w", 0), "day")
    for table in (full_table, dynamic_table, append_table):
        assert (len(list_table_files(table)), table.read().count()) == (3, 600)


def test_full_compaction_drops_tombstones(spark, new_table):
    keyed_table = KeyedTable(new_table(), KEYED_SCHEMA, ["key"])
    df = make_df(spark, KEYED_SCHEMA, [("a", 1), ("b", 2)])
    keyed_table.upsert(df, LoadId("w", 0))
    for batch_id in range(1, LOADS_PER_MERGE):
        keyed_table.upsert(
            df.limit(0), LoadId("w", batch_id), deleted=df.filter("n = 1").select("key")
        )
    assert_rows(
        spark.read.parquet(*keyed_table.read().inputFiles()).select("key"), [("b",)]
    )
