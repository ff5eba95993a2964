"""Tests for the lake ingestion and maintenance jobs."""

import pytest
from pyspark.sql.functions import col

from quillwake.jobs.lake import (
    arrival_delays,
    compact_lake,
    merge_new_events,
    repartition_by_event_day,
)
from quillwake.plans.scratch import create_scratch_lake
from quillwake.schemas import LAKE, TOPIC_RECORD
from quillwake.tables import Table
from tests.support.build import T0, make_change, make_event, make_df, make_record
from tests.support.compare import assert_rows, collect_rows


def test_merging_replayed_events_is_idempotent(spark, new_table):
    lake = create_scratch_lake(make_df(spark, LAKE, [make_change(ts="20250101")] * 2))
    quarantine = new_table()
    replay = [
        make_record(0, make_event(meta_id="e1")),
        make_record(1, make_event(meta_id="e2", comment="later"), sent=T0 + 1),
        make_record(2, make_event(meta_id="e2", comment="first")),
        make_record(3, make_event(meta_id=None)),
        make_record(4, None),
    ]
    for _ in range(2):
        merge_new_events(
            make_df(spark, TOPIC_RECORD, replay), lake, quarantine, col("timestamp")
        )
        assert_rows(
            lake.read().select("meta_id", "comment"),
            [("e1", None)] * 2 + [("e2", "first")],
        )
        assert_rows(quarantine.read().select("offset"), [(3,), (4,)])


def test_compaction_writes_one_file_per_small_partition_and_is_idempotent(
    spark, new_table
):
    rows = [
        make_change(meta_id=str(n % 30), ts=f"2025010{n // 20 + 1}") for n in range(40)
    ]
    lake = create_scratch_lake(
        make_df(spark, LAKE, rows + [{"ts": "20250102"}] * 2).repartition(8)
    )
    compacted, recompacted = new_table(), new_table()
    compact_lake(lake, compacted)
    compact_lake(compacted, recompacted)
    assert_rows(
        compacted.read().groupBy("ts").count(), [("20250101", 20), ("20250102", 12)]
    )
    assert_rows(recompacted.read(), collect_rows(compacted.read()))
    assert len(compacted.location().glob("ts=*/part-*")) == 2


def test_compaction_rejects_target_overlapping_source(spark):
    lake = create_scratch_lake(make_df(spark, LAKE, [make_change()]))
    for target in (
        lake,
        Table(spark, "alias", lake.path),
        Table(spark, "up", f"{lake.path}/.."),
    ):
        with pytest.raises(ValueError, match="its own source"):
            compact_lake(lake, target)
    assert lake.read().count() == 1


def test_repartition_by_event_day_overwrites_target(spark, new_table):
    target = new_table()
    repartition_by_event_day(
        create_scratch_lake(make_df(spark, LAKE, [make_change(0)])), target
    )
    lake = create_scratch_lake(
        make_df(
            spark,
            LAKE,
            [make_change(T0 - 1), make_change(T0 + 86_400), make_change(None)],
        )
    )
    repartition_by_event_day(lake, target)
    expected = [("20250108", 1), ("20250110", -1), ("unknown", None)]
    assert_rows(
        arrival_delays(target.read()).select("event_day", "days_late"), expected
    )
