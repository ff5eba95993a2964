"""Tests for the staff CSV jobs. All names, addresses and passwords are synthetic."""

import csv
import io
import random
from datetime import date
from pathlib import Path

import pytest

from quillwake.jobs import staff
from quillwake.operators.staff import parse_staff
from quillwake.schemas import STAFF, STAFF_FIELDS, STAFF_LINE
from quillwake.session import settings
from quillwake.sources.staff import csv_source, read_export_files
from tests.support.build import make_df
from tests.support.compare import assert_rows


def make_staff_line(salary, job="Clerk", email="al@staff.example"):
    return f'Al,Bo,{job},,{email},"1 ""Old"" Way, Town",555-0100,{salary},made-up'


@pytest.fixture
def export(tmp_path):
    """Factory that writes a CSV export for a day in January 2025 and returns its path in a list."""

    def write_export(day, *lines):
        path = tmp_path / f"staff-202501{day:02}.csv"
        path.write_text("\r\n".join([",".join(STAFF_FIELDS), *lines]), newline="")
        return [str(path)]

    return write_export


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(spark, request):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_csv_round_trip_preserves_fields(spark):
    rng = random.Random(0)

    def random_text():
        return "".join(rng.choices(' ",\\#é😀\t\n', k=rng.randrange(4))) or None

    records = [
        (
            *(random_text() for _ in range(7)),
            rng.randrange(-(2**63), 2**63),
            random_text(),
        )
        for _ in range(500)
    ]
    lines = []
    for line_no, fields in enumerate(records, 2):
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        ).writerow(fields)
        lines.append(
            ("f", line_no, date(2025, 1, 1), buffer.getvalue().removesuffix("\r\n"))
        )
    assert_rows(
        parse_staff(make_df(spark, STAFF_LINE, lines)).select(*STAFF_FIELDS), records
    )


def test_salaries_must_be_64_bit_integers(spark):
    salaries = [2**63, " 1", "1.0", "1e3", "٣", "-", '"1,000"']
    lines = [("f", 2, date(2025, 1, 1), make_staff_line(salary)) for salary in salaries]
    parsed_df = parse_staff(make_df(spark, STAFF_LINE, lines)).select(
        "outcome", "first_name", "salary"
    )
    assert_rows(parsed_df, [("salary", None, None)] * len(salaries))


def test_line_numbers_are_continuous_across_file_splits(spark, export):
    lines = [make_staff_line(n) if n % 7 else "" for n in range(2, 501)]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        actual_df = read_export_files(spark, export(5, *lines) + export(6))
    expected = [(date(2025, 1, 5), n, line) for n, line in enumerate(lines, 2)]
    expected += [(date(2025, 1, day), 1, ",".join(STAFF_FIELDS)) for day in (5, 6)]
    assert_rows(actual_df.select("export_date", "line_no", "line"), expected)


def test_csv_source_skips_headers_and_fails_on_malformed_salary(spark, export):
    df = csv_source(
        spark, export(1, make_staff_line(5)) + export(2, make_staff_line(""))
    )
    assert df.schema == STAFF
    assert_rows(
        df.select("address", "salary"), [('1 "Old" Way, Town', n) for n in (5, None)]
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        csv_source(spark, export(3, make_staff_line("many"))).collect()


def test_rejected_export_leaves_staging_and_rollup_unchanged(export, new_table):
    staging, rollup = new_table(), new_table()
    valid_files = export(1, make_staff_line(1)) + export(
        2, make_staff_line(5), make_staff_line(5), make_staff_line("", job="Intern")
    )
    for files in (valid_files, valid_files):
        assert staff.csv_to_rollup(files, staging, rollup).refused == {}
    result = staff.csv_to_rollup(
        export(3, make_staff_line(7), make_staff_line(7, job='Cl"erk')), staging, rollup
    )
    assert result == ([], {date(2025, 1, 3): 1})
    assert staging.read().count() == 3
    assert_rows(rollup.read(), [("Clerk", None, 10), ("Intern", None, None)])


@pytest.mark.usefixtures("either_ansi_mode")
def test_load_fails_only_when_final_total_overflows_int64(export, new_table):
    staging = new_table()
    rollup = new_table()
    max_int64 = 2**63 - 1
    staff.csv_to_rollup(
        export(
            1,
            make_staff_line(max_int64),
            make_staff_line(max_int64),
            make_staff_line(-max_int64),
        ),
        staging,
        rollup,
    )
    with pytest.raises(Exception, match="does not fit 64 bits"):
        staff.csv_to_rollup(
            export(2, make_staff_line(max_int64), make_staff_line(1)), staging, rollup
        )
    assert_rows(rollup.read(), [("Clerk", None, max_int64)])


def test_rerun_overwrites_staging_and_quarantine(spark, export, new_table):
    staging, quarantine = new_table(), new_table()
    for files in (
        export(1, make_staff_line(1), "x"),
        export(2, make_staff_line("n/a"), make_staff_line(2)),
    ):
        staff.load_with_quarantine(read_export_files(spark, files), staging, quarantine)
    assert_rows(staging.read().select("export_date", "salary"), [(date(2025, 1, 2), 2)])
    assert_rows(
        quarantine.read().select("line_no", "line", "reason"),
        [(2, make_staff_line("n/a"), "salary")],
    )


def test_merge_history_applies_exports_incrementally(spark, export, new_table):
    history = new_table()
    lines_by_day = {
        1: [make_staff_line(1), make_staff_line(5)],
        2: [make_staff_line(5)],
        3: ["bad"],
        4: [],
        5: [make_staff_line(5)],
        6: [make_staff_line("")],
    }
    for day in [*lines_by_day, 6, 2]:
        staff.merge_history(
            read_export_files(spark, export(day, *lines_by_day[day])), history
        )
    inserted_on, deleted_on, reinserted_on, updated_on = (
        date(2025, 1, day) for day in (1, 4, 5, 6)
    )
    expected = [
        (inserted_on, deleted_on, 5),
        (reinserted_on, updated_on, 5),
        (updated_on, None, None),
    ]
    assert_rows(history.read().select("valid_from", "valid_to", "salary"), expected)


@pytest.mark.usefixtures("either_ansi_mode")
def test_reloading_daily_totals_overwrites_only_affected_partition(
    spark, export, new_table
):
    totals = new_table()

    def load_and_assert_trend(files, expected):
        staff.store_daily_totals(read_export_files(spark, files), totals)
        assert_rows(
            staff.salary_trend(totals).select("sum_salary", "salary_change"), expected
        )

    files = (
        export(1, make_staff_line(1))
        + export(2, make_staff_line(3))
        + export(4, make_staff_line(7))
    )
    load_and_assert_trend(files, [(1, None), (3, 2), (7, 4)])
    untouched_files = sorted(Path(totals.path).glob("export_date=2025-01-0[14]/*"))
    load_and_assert_trend(export(2, make_staff_line(6)), [(1, None), (6, 5), (7, 1)])
    load_and_assert_trend(export(2), [(1, None), (7, None)])
    assert (
        sorted(Path(totals.path).glob("export_date=2025-01-0[14]/*")) == untouched_files
    )
