"""Parse CSV export lines into typed staff rows and compute salary aggregates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, raise_error, size, transform, when

from quillwake.functions.csv import (
    field_text,
    parse_int64,
    split_raw_fields,
    has_valid_quoting,
)
from quillwake.operators.columns import with_pushdown_barrier
from quillwake.operators.quantiles import exact_quantiles
from quillwake.schemas import STAFF, STAFF_FIELDS

ROLE_COLUMNS = ["job_title", "department"]


def parse_staff(lines: DataFrame) -> DataFrame:
    """Add each line's `outcome` and the nine staff columns, which are null unless it is 'ok'.

    An invalid line's outcome is the first check it fails: 'quoting', 'field_count' or 'salary'.
    Headers and empty lines are neither valid nor invalid and have a null outcome.
    """
    line = col("line")
    raw_fields = col("_raw")
    field_values = col("_texts")
    salary_text = get(field_values, STAFF_FIELDS.index("salary"))
    outcome = (
        when((col("line_no") == 1) | (line == ""), None)
        .when(~has_valid_quoting(line, raw_fields), "quoting")
        .when(size(raw_fields) != len(STAFF_FIELDS), "field_count")
        .when(salary_text.isNotNull() & parse_int64(salary_text).isNull(), "salary")
        .otherwise("ok")
    )
    tokenized = with_pushdown_barrier(lines, _raw=split_raw_fields(line))
    unquoted = tokenized.withColumn("_texts", transform(raw_fields, field_text))
    valid_values = when(is_valid(), field_values)
    typed_columns = (
        valid_values[i].cast(field.dataType).alias(field.name)
        for i, field in enumerate(STAFF)
    )
    return with_pushdown_barrier(unquoted, outcome=outcome).select(
        *lines.columns, "outcome", *typed_columns
    )


def is_valid() -> Column:
    return col("outcome") == "ok"


def is_invalid() -> Column:
    return col("outcome") != "ok"


def select_valid_rows(lines: DataFrame) -> DataFrame:
    """Return valid lines as typed rows, with their source file, line number and export."""
    return parse_staff(lines).filter(is_valid()).drop("line", "outcome")


def checked_cast_int64(value: Column) -> Column:
    """Cast a decimal to a 64-bit integer, failing the query on overflow regardless of ANSI mode."""
    overflows = ~value.between(-(2**63), 2**63 - 1)
    overflow_error = raise_error("a salary figure does not fit 64 bits")
    return when(overflows, overflow_error).otherwise(value.cast("long"))


def total_salary() -> Column:
    """Return the `sum_salary` aggregate. Only the total must fit in 64 bits, not the partial sums."""
    return checked_cast_int64(F.sum(col("salary").cast("decimal(28,0)"))).alias(
        "sum_salary"
    )


def compute_salary_totals(staff: DataFrame, *group_keys: str) -> DataFrame:
    """Compute `sum_salary` by `group_keys`, job title and department; null if all salaries are null."""
    return staff.groupBy(*group_keys, *ROLE_COLUMNS).agg(total_salary())


def salary_bands(staff: DataFrame) -> DataFrame:
    """Compute the exact salary range and quartiles per export, job title and department."""
    keys = ["export_date", *ROLE_COLUMNS]
    percentiles = {"min_salary": 0, "p25": 25, "p50": 50, "p75": 75, "max_salary": 100}
    bands = exact_quantiles(staff, keys, "salary", percentiles).filter(
        col("value_count") > 0
    )
    return bands.select(*keys, col("value_count").alias("salaries"), *percentiles)
