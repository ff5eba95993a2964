"""Tests for the jobs that load the comment marts."""

from datetime import date
from pathlib import Path

import pytest

from quillwake.files import Location
from quillwake.functions.times import Grain
from quillwake.jobs.event_day_mart import merge_late_events
from quillwake.jobs.mart import backfill_mart, lake_to_mart, rebuild_mart
from quillwake.plans.scratch import create_scratch_lake
from quillwake.schemas import LAKE, MART
from quillwake.sinks.marts import ParquetMart
from tests.support.build import T0, utc_datetime, make_change, make_df
from tests.support.compare import assert_rows

DAY = 86_400


def make_lake(spark, rows):
    return create_scratch_lake(make_df(spark, LAKE, rows))


def make_initial_mart(spark, table, grain=Grain.DAY):
    """Create a mart with a comment count of 9 on 2024-12-31, 2025-01-08 and 2025-01-09."""
    mart = ParquetMart(table, grain=grain)
    rows = [
        ("Old", None, None, "1", 9, utc_datetime(T0 - days_ago * DAY))
        for days_ago in (9, 1, 0)
    ]
    mart.overwrite_table(make_df(spark, MART, rows))
    return mart


def assert_days(mart, counts_by_age):
    expected = [
        (utc_datetime(T0 - days_ago * DAY), count)
        for days_ago, count in counts_by_age.items()
    ]
    assert_rows(mart.read().select("ts", "count_comments"), expected)


def test_daily_load_overwrites_or_clears_partition_and_is_idempotent(spark, new_table):
    lake = make_lake(spark, [make_change(comment="a"), make_change(ts="20250110")])
    mart = make_initial_mart(spark, new_table())
    for day in ("20250109", "20250108", "20250109"):
        lake_to_mart(lake, mart, day)
    assert_days(mart, {9: 9, 0: 1})


@pytest.mark.parametrize(
    ("grain", "kept"),
    [(Grain.HOUR, {9: 9, 1: 9}), (Grain.MONTH, {9: 9}), (Grain.YEAR, {9: 9})],
)
def test_non_daily_grains_overwrite_entire_partition(spark, new_table, grain, kept):
    mart = make_initial_mart(spark, new_table(), grain)
    lake_to_mart(
        make_lake(spark, [make_change(), make_change(ts="20250199")]),
        mart,
        "2025010900"[: grain.value],
    )
    assert_days(mart, kept | {0: 0})


def test_single_day_backfill_reloads_entire_month_partition(spark, new_table):
    mart = make_initial_mart(spark, new_table(), Grain.MONTH)
    lake = make_lake(
        spark, [make_change(ts=day) for day in ("20241231", "20250107", "20250109")]
    )
    backfill_mart(lake, mart, ["20250109"])
    assert_days(mart, {9: 9, 2: 0, 0: 0})


def test_rebuild_replaces_all_existing_rows(spark, new_table):
    mart = make_initial_mart(spark, new_table())
    rebuild_mart(make_lake(spark, [make_change()]), mart)
    assert_days(mart, {0: 0})


LATE_EVENTS = [
    make_change(T0 - DAY, comment="a", ts="20250108"),
    make_change(T0, comment="a", ts="20250109"),
    make_change(T0, comment="a", ts="20250110"),
    make_change(T0, comment="b", ts="20250111"),
    make_change("soon", ts="20250111"),
]


def assert_counts(mart, count, last_ts):
    expected = [(date(2025, 1, 8), 1, "20250108"), (date(2025, 1, 9), count, last_ts)]
    assert_rows(mart.read().select("event_day", "count_comments", "last_ts"), expected)


def test_late_events_update_only_their_event_day_partition(spark, new_table):
    lake = make_lake(spark, LATE_EVENTS)
    mart = new_table()
    assert merge_late_events(lake, mart, through="20250110") == [
        "20250108",
        "20250109",
        "20250110",
    ]
    assert_counts(mart, 1, "20250110")

    unaffected_files = sorted(Path(mart.path).glob("event_day=2025-01-08/*"))
    assert merge_late_events(lake, mart) == ["20250111"]
    assert merge_late_events(lake, mart) == []
    assert_counts(mart, 2, "20250111")
    assert sorted(Path(mart.path).glob("event_day=2025-01-08/*")) == unaffected_files


def test_day_is_reprocessed_if_progress_marker_write_fails(
    spark, new_table, monkeypatch
):
    lake = make_lake(spark, LATE_EVENTS)
    mart = new_table()

    def fail_on_second_day(marker, text, create_text=Location.create_text):
        if marker.uri.endswith("20250109"):
            raise OSError("stopped")
        create_text(marker, text)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Location, "create_text", fail_on_second_day)
        merge_late_events(lake, mart)
    assert_counts(mart, 1, "20250109")
    assert merge_late_events(lake, mart) == ["20250109", "20250110", "20250111"]
    assert_counts(mart, 2, "20250111")


def test_incremental_merge_reads_only_new_lake_partition(spark, new_table):
    days = ["20250108", "20250109", "20250110"]
    lake = make_lake(
        spark,
        [make_change(0, comment=text, ts=day) for day in days for text in (day, "x")],
    )
    mart = new_table()
    merge_late_events(lake, mart, through=days[1])
    # Corrupt the processed partitions so that the load fails if they are read again.
    for file in Path(lake.path.removeprefix("file:")).glob("ts=2025010?/part-*"):
        file.write_bytes(b"not Parquet")
    assert merge_late_events(lake, mart) == days[2:]
    expected = [(date(1970, 1, 1), 4, days[2])]
    assert_rows(mart.read().select("event_day", "count_comments", "last_ts"), expected)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        lake.read().collect()
