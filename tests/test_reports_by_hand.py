"""Boundary tests for named queries, using small synthetic inputs and hand-computed results."""

from datetime import date

import pytest

from quillwake.plans.catalog import get_queries
from tests.support.build import (
    T0,
    utc_datetime,
    make_change,
    append_table_file,
    make_event,
    make_record,
)
from tests.support.compare import assert_rows

HOUR, DAY = 3_600, 86_400
NINTH, TENTH = date(2025, 1, 9), date(2025, 1, 10)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, **tables):
        for table, rows in tables.items():
            append_table_file(tmp_path, table, rows)
        return get_queries()[name](spark, str(tmp_path))

    return run_query


def make_records(*events):
    return [
        make_record(offset, event, event["timestamp"])
        for offset, event in enumerate(events)
    ]


def test_top_pages_limits_to_ten_and_breaks_ties_by_title(run):
    rows = [make_change(title=title, comment="") for title in "ABCDEFGHIJK"]
    rows += [make_change(T0 + 1, title="K", comment="")] * 2 + [
        make_change(title="A", comment=None)
    ]
    result_df = run(
        "top_pages_daily",
        lake_changes=[*rows, make_change(None, bot=None, comment="c")],
    )
    expected_non_bot = [
        ("0", rank, title, 1 + (title == "K"))
        for rank, title in enumerate("KABCDEFGHI", 1)
    ]
    assert_rows(
        result_df.drop("ts", "title_url"), [*expected_non_bot, ("1", 1, "Page", 1)]
    )


def test_activity_totals_are_computed_at_each_rollup_level(run):
    rows = [
        make_change(),
        make_change(bot=None, wiki=None),
        make_change(meta_id=None, user="Unseen"),
    ]
    rows += [make_change(meta_id="e2", user="Bob", ts="20250110")]
    expected = [
        ("wiki", "20250109", "w", 1, 1, 1, 0.0),
        ("wiki", "20250109", None, 1, 1, 0, 1.0),
        ("wiki", "20250110", "w", 1, 1, 1, 0.0),
        ("day", "20250109", None, 1, 1, 1, 1.0),
        ("day", "20250110", None, 1, 1, 1, 0.0),
        ("all", None, None, 2, 2, 1, 0.5),
    ]
    assert_rows(run("wiki_activity_totals", lake_changes=rows), expected)


def test_page_trends_only_if_editor_count_increases(run):
    rows = [
        make_change(event_time, title=title)
        for title in "AB"
        for event_time in (T0 + DAY - 1, T0 + DAY)
    ]
    rows += [make_change(T0 + DAY, title="B", user="Bob")]
    rows += [make_change(T0 + 3 * DAY, title=f"P{n:02}") for n in range(1, 22)]
    expected = [(NINTH, 1, "A", 1, 0), (NINTH, 2, "B", 1, 0), (TENTH, 1, "B", 2, 1)]
    expected += [(date(2025, 1, 12), n, f"P{n:02}", 1, 0) for n in range(1, 21)]
    assert_rows(run("trending_pages", lake_changes=rows).drop("wiki"), expected)


def test_retention_uses_calendar_days(run):
    rows = [
        make_change(T0 + DAY - 1),
        make_change(T0 + DAY),
        make_change(T0, user="Bob"),
    ]
    rows += [
        make_change(T0 + DAY, user="Cem"),
        make_change(T0 + DAY, user="Bob", bot="true"),
    ]
    expected = [(NINTH, 0, 2, 2, 1.0), (NINTH, 1, 1, 2, 0.5), (TENTH, 0, 1, 1, 1.0)]
    assert_rows(run("editor_retention", lake_changes=rows).drop("wiki"), expected)


def test_churn_deduplicates_edits_and_skips_invalid_lengths(run):
    def make_edit(revision, old_length, new_length, **fields):
        return make_event(
            revision={"new": revision},
            length={"old": old_length, "new": new_length},
            **fields,
        )

    events = [
        make_edit(1, 10, 15),
        make_edit(1, 10, 15),
        make_edit(2, 15, 12),
        make_edit(3, None, 7, type="new"),
    ]
    events += [
        make_edit(4, None, 100),
        make_edit(5, 0, 10**10),
        make_edit(6, -1, 5),
        make_edit(7, 10**9, 10**9),
    ]
    result_df = run("page_size_churn", topic_records=make_records(*events))
    assert_rows(result_df, [("w", NINTH, "0", 4, 12, 3)])


def test_edit_war_window_includes_one_hour_boundary(run):
    rows = [
        make_change(
            T0 + n * HOUR // 2 + (title == "Slow" and n == 4),
            title=title,
            user="BA"[n % 2],
        )
        for title in ("Quick", "Slow")
        for n in range(5)
    ]
    expected = [
        ("w", "Quick", "A", "B", 3, utc_datetime(T0), utc_datetime(T0 + 2 * HOUR))
    ]
    assert_rows(run("edit_wars", lake_changes=rows), expected)


def test_burst_window_excludes_sixty_second_boundary(run):
    rows = [
        make_change(T0 + 30 + second, user=str(last_second), meta_id=str(second))
        for last_second in (59, 60)
        for second in (*range(9), last_second, 500)
    ]
    assert_rows(
        run("unflagged_bot_bursts", lake_changes=rows),
        [("w", "59", 10, utc_datetime(T0 + 30), 11)],
    )


def test_filter_actions_are_split_and_deduplicated(run):
    def make_hit(meta_id, actions, **fields):
        log_params = {"filter": 7, "actions": actions}
        return make_event(T0, meta_id, type="log", log_params=log_params, **fields)

    events = [make_hit("a", " warn,tag ,warn"), make_hit("a", "warn")]
    events += [make_hit("b", "warn", user="Bob", title=None)]
    events += [
        make_hit("c", " , "),
        make_hit("d", None),
        make_hit(None, "tag"),
        make_event(type="log", log_params=[]),
    ]
    result_df = run("filter_hit_summary", topic_records=make_records(*events)).drop(
        "wiki"
    )
    assert_rows(
        result_df,
        [("7", "warn", 2, 2, 1), ("7", "tag", 1, 1, 1), ("7", "none", 2, 1, 1)],
    )


def test_gaps_are_reported_only_between_observed_offsets(run):
    offsets = ["5", "6", "6", "008", "70000", " 9", "-1", "1" * 19]
    rows = [
        make_change(meta_topic="t", meta_partition="0", meta_offset=offset)
        for offset in offsets
    ]
    rows += [make_change(meta_topic="t", meta_partition="00", meta_offset="7")]
    expected = [("t", "0", 7, 7, 1), ("t", "0", 9, 69_999, 69_991)]
    assert_rows(run("lake_source_gaps", lake_changes=rows), expected)


def test_column_profile_measures_length_in_code_points(run):
    rows = [make_change(comment=text) for text in (None, "", "a", "a", "A", "😀😀")]
    result_df = run("lake_column_profile", lake_changes=rows).drop("ts")
    assert result_df.count() == 25
    expected = [("comment", 6, 1, 1, 4, 2), ("id", 6, 6, 0, 0, None)]
    assert_rows(result_df.filter("column_name IN ('comment', 'id')"), expected)


def test_volume_alert_requires_exceeding_three_times_baseline_plus_five(run):
    jan_8 = T0 - DAY
    volumes = {"level": (1, 8), "spike": (1, 9), "dip": (8, 1), "drop": (9, 1)}
    rows = [
        make_change(
            jan_8 - days_ago * DAY + (HOUR - 1) * (n % 2), wiki=wiki, meta_id=str(n)
        )
        for wiki, (baseline, current) in volumes.items()
        for days_ago in (7, 6, 5, 4, 0)
        for n in range(baseline if days_ago else current)
    ]
    expected = [
        ("spike", utc_datetime(jan_8), 9, 1, "spike"),
        ("drop", utc_datetime(jan_8), 1, 9, "drop"),
    ]
    assert_rows(run("lake_volume_alerts", lake_changes=rows * 2), expected)


def test_redelivery_audit_separates_same_day_and_cross_day_duplicates(run):
    rows = [make_change(), make_change(), make_change(meta_id=None)]
    rows += [
        make_change(ts="20250110", meta_id=meta_id) for meta_id in ("e1", "e1", "e2")
    ]
    expected = [("20250109", 3, 1, 1, 1, 0), ("20250110", 3, 0, 1, 0, 2)]
    assert_rows(run("lake_redelivery_audit", lake_changes=rows), expected)


def test_reconciles_only_days_present_in_both_tables(run):
    lake_rows = [make_change(title=title, comment="c") for title in ("Same", "Differs")]
    lake_rows += [make_change(title="Missing"), make_change(ts="20250110")]
    counts = {"Same": 1, "Differs": 2, "Extra": 0}
    mart_rows = [
        (title, None, utc_datetime(T0), "0", count, utc_datetime(T0))
        for title, count in counts.items()
    ]
    mart_rows += [("Old", None, None, "1", 1, utc_datetime(T0 - DAY))]
    result_df = run("mart_reconcile", lake_changes=lake_rows, mart_before=mart_rows)
    expected = [(1, 2, "differs"), (0, None, "missing"), (None, 0, "extra")]
    assert_rows(result_df.select("lake_count", "mart_count", "status"), expected)


def test_offline_time_is_measured_between_connections(run):
    seconds_by_conn = {1: (0, 5), 2: (15,), 9: (17, 18)}
    rows = [
        ("f", conn, n, None, utc_datetime(T0 + n))
        for conn, seconds in seconds_by_conn.items()
        for n in seconds
    ]
    assert_rows(
        run("feed_reconnect_gaps", feed_lines=rows), [("f", 3, 6_000, 12_000, 10_000)]
    )


def test_salary_quartiles_use_nearest_rank_method(run):
    salaries_by_job = {
        "even": (40, 10, 30, 20, "", "x"),
        "odd": (1, 2, 3, 4, 5),
        "unpaid": ("",),
    }
    lines = [
        "header",
        *(
            f",,{job},,,,,{salary},"
            for job, salaries in salaries_by_job.items()
            for salary in salaries
        ),
    ]
    rows = [
        {"file_name": "f", "line_no": n, "export_date": NINTH, "line": line}
        for n, line in enumerate(lines, 1)
    ]
    result_df = run("salary_bands", staff_csv_lines=rows).drop(
        "export_date", "department"
    )
    assert_rows(result_df, [("even", 4, 10, 10, 20, 30, 40), ("odd", 5, 1, 2, 3, 4, 5)])
