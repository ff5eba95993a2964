"""Jobs that process daily full exports of a staff list.

Exports are passed as `file_name, line_no, export_date, line` rows; see `read_export_files`.
"""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    create_map,
    desc,
    inline,
    lit,
    struct,
    try_element_at,
)

from quillwake.operators.joins import lookup_join
from quillwake.operators.ordered import first_per_key
from quillwake.operators.staff import (
    ROLE_COLUMNS,
    checked_cast_int64,
    select_valid_rows,
    is_invalid,
    is_valid,
    parse_staff,
    compute_salary_totals,
    total_salary,
)
from quillwake.schemas import STAFF, STAFF_FIELDS
from quillwake.session import cached
from quillwake.sinks.append import LoadId
from quillwake.sinks.keyed import KeyedTable
from quillwake.sinks.overwrite import (
    load_truncate,
    overwrite_named_partitions,
    overwrite_table,
)
from quillwake.sources.staff import read_export_files
from quillwake.tables import Table

log = logging.getLogger(__name__)

HISTORY_SCHEMA = (
    "email string, valid_from date, valid_to date, job_title string, department string, "
    "salary bigint"
)


class ExportValidationResult(NamedTuple):
    """Dates of fully valid exports, oldest first, and invalid line counts of rejected exports."""

    accepted: list[date]
    refused: dict[date, int]


@contextmanager
def judged_exports(
    lines: DataFrame, *columns: str
) -> Iterator[tuple[ExportValidationResult, DataFrame]]:
    """Parse all exports once and yield the validation result and `columns` of the accepted rows."""
    with cached(
        parse_staff(lines).select("export_date", "outcome", *columns)
    ) as parsed:
        invalid_counts = dict(
            sorted(parsed.groupBy("export_date").agg(count_if(is_invalid())).collect())
        )
        rejected = {day: count for day, count in invalid_counts.items() if count}
        for day, count in rejected.items():
            log.warning(
                "Refusing the staff export of %s: it has %d bad lines", day, count
            )
        accepted = [day for day in invalid_counts if day not in rejected]
        staff = parsed.filter(is_valid() & col("export_date").isin(accepted))
        yield ExportValidationResult(accepted, rejected), staff


def csv_to_rollup(
    paths: Sequence[str], staging: Table, rollup: Table
) -> ExportValidationResult:
    """Read CSV exports and load them with `load_exports`."""
    return load_exports(read_export_files(staging.spark, paths), staging, rollup)


def load_exports(
    lines: DataFrame, staging: Table, rollup: Table
) -> ExportValidationResult:
    """Overwrite `staging` and the salary totals in `rollup` for each accepted export in date order.

    A rejected export changes neither table. A total that overflows 64 bits fails the job and leaves
    the previous totals in place.
    """
    with judged_exports(lines, *STAFF_FIELDS) as (validation, staff):
        staging.ensure(STAFF)
        rollup.ensure(compute_salary_totals(staff).schema)
        for day in validation.accepted:
            load_truncate(
                staff.filter(col("export_date") == day).select(*STAFF_FIELDS), staging
            )
            overwrite_table(compute_salary_totals(staging.read()), rollup)
    return validation


def load_with_quarantine(lines: DataFrame, staging: Table, quarantine: Table) -> None:
    """Overwrite `staging` with the valid lines of all exports, and `quarantine` with invalid lines.

    The quarantine holds raw lines, so it is as confidential as the exports.
    """
    overwrite_table(select_valid_rows(lines), staging, ["export_date"])
    invalid_df = parse_staff(lines).filter(is_invalid())
    overwrite_table(
        invalid_df.select(*lines.columns, col("outcome").alias("reason")), quarantine
    )


def merge_history(lines: DataFrame, history: Table) -> ExportValidationResult:
    """Merge the accepted exports that are newer than the last merged one into `history`.

    `history` is an SCD Type 2 table with one row per period in which an employee, identified by
    email, had the same job, department and salary. `valid_to` is the date of the first export that
    no longer contains that version.
    """
    table = KeyedTable(history, HISTORY_SCHEMA, ["email", "valid_from"])
    if table.last_load:
        lines = lines.filter(
            col("export_date") > date.fromordinal(table.last_load.number)
        )
    position_columns = ["file_name", "line_no"]
    with judged_exports(lines, *position_columns, "email", *ROLE_COLUMNS, "salary") as (
        validation,
        staff,
    ):
        for day in validation.accepted:
            export_df = staff.filter(
                (col("export_date") == day) & col("email").isNotNull()
            )
            snapshot = first_per_key(
                export_df, ["email"], [desc(name) for name in position_columns]
            )
            changes = _compute_history_changes(table.read(), snapshot, day)
            table.upsert(changes, LoadId("export", day.toordinal()))
    return validation


def store_daily_totals(lines: DataFrame, totals: Table) -> ExportValidationResult:
    """Overwrite the partitions of the accepted exports with their headcounts and salary totals."""
    with judged_exports(lines, *ROLE_COLUMNS, "salary") as (validation, staff):
        groups = staff.groupBy("export_date", *ROLE_COLUMNS)
        totals_df = groups.agg(F.count("*").alias("headcount"), total_salary())
        overwrite_named_partitions(
            totals_df, totals, "export_date", [str(day) for day in validation.accepted]
        )
    return validation


def salary_trend(totals: Table) -> DataFrame:
    """Return the stored totals with their `salary_change` since the previous stored export.

    The change is computed at read time, so reloading one day never leaves the next one stale.
    """
    # An export without staff has a partition but no rows.
    partitions = totals.spark.sql(f"SHOW PARTITIONS {totals.name}").collect()
    days = sorted(date.fromisoformat(name.partition("=")[2]) for (name,) in partitions)
    next_export = create_map(*(lit(day) for pair in pairwise(days) for day in pair))

    current = totals.read()
    previous = current.select(
        try_element_at(next_export.cast("map<date, date>"), "export_date").alias(
            "export_date"
        ),
        *ROLE_COLUMNS,
        col("sum_salary").cast("decimal(20,0)").alias("sum_before"),
    )
    change = checked_cast_int64(col("sum_salary") - col("sum_before")).alias(
        "salary_change"
    )
    joined = lookup_join(current, previous, ["export_date", *ROLE_COLUMNS], "left")
    return joined.select(
        "export_date", *ROLE_COLUMNS, "headcount", "sum_salary", change
    )


def _compute_history_changes(
    history: DataFrame, snapshot: DataFrame, day: date
) -> DataFrame:
    """Return the rows to upsert for the export of `day`: expired versions and new versions."""
    tracked_attributes = struct(*ROLE_COLUMNS, "salary")
    current_versions = history.filter(col("valid_to").isNull())
    before = current_versions.select(
        "email", "valid_from", tracked_attributes.alias("old")
    )
    after = snapshot.select("email", tracked_attributes.alias("new"))
    expired_version = struct(
        "valid_from", lit(day).alias("valid_to"), col("old").alias("post")
    )
    new_version = struct(
        lit(day).alias("valid_from"),
        lit(None).cast("date").alias("valid_to"),
        col("new").alias("post"),
    )
    return (
        before.join(after, "email", "full")
        .filter(~col("old").eqNullSafe(col("new")))
        .select("email", inline(array(expired_version, new_version)))
        .filter(col("post").isNotNull())
        .select("email", "valid_from", "valid_to", "post.*")
    )
