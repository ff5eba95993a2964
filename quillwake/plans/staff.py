"""Queries over the staff exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quillwake.jobs import staff as jobs
from quillwake.operators import staff
from quillwake.plans import sql
from quillwake.sources.dataset import read_table
from quillwake.tables import Table


def csv_to_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load exports in order, reject any with invalid rows and return the latest salary totals."""
    staging = Table.scratch(spark, "staff")
    rollup = Table.scratch(spark, "salary_rollup")
    jobs.load_exports(read_table(spark, data_dir, "staff_csv_lines"), staging, rollup)
    return rollup.read()


CSV_TO_ROLLUP_SQL = f"""{sql.STAFF}
    SELECT job_title, department, sum(salary)::BIGINT AS sum_salary
    FROM staff WHERE export_date = (SELECT max(export_date) FROM exports) GROUP BY ALL"""


def staff_load_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid rows, quarantine invalid ones and return every row with its validation outcome."""
    staging = Table.scratch(spark, "staff")
    quarantine = Table.scratch(spark, "staff_quarantine")
    jobs.load_with_quarantine(
        read_table(spark, data_dir, "staff_csv_lines"), staging, quarantine
    )
    invalid_df = quarantine.read().drop("line").withColumnRenamed("reason", "outcome")
    valid_df = staging.read().withColumn("outcome", lit("ok"))
    return invalid_df.unionByName(valid_df, allowMissingColumns=True)


STAFF_LOAD_QUARANTINE_SQL = f"""{sql.STAFF}
    SELECT * FROM (SELECT file_name, line_no, export_date, outcome FROM parsed)
    LEFT JOIN staff USING (file_name, line_no, export_date)"""


def staff_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge exports into an SCD Type 2 history of job, department and salary, and return it."""
    history = Table.scratch(spark, "staff_history")
    jobs.merge_history(read_table(spark, data_dir, "staff_csv_lines"), history)
    return history.read()


STAFF_HISTORY_MERGE_SQL = f"""{sql.STAFF},
    people AS (
        FROM staff JOIN exports USING (export_date) WHERE email IS NOT NULL
        QUALIFY 1 = row_number() OVER (
            PARTITION BY step, email ORDER BY (file_name, line_no) DESC)),
    stretches AS (
        SELECT email, job_title, department, salary, island,
               min(export_date) AS valid_from, max(step) + 1 AS step
        FROM (SELECT *, step - row_number() OVER (
                  PARTITION BY email, job_title, department, salary ORDER BY step) AS island
              FROM people)
        GROUP BY ALL)
    SELECT email, valid_from, export_date AS valid_to, job_title, department, salary
    FROM stretches LEFT JOIN exports USING (step)"""


def salary_rollup_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return salary totals per accepted export, with the change from the previous one."""
    totals = Table.scratch(spark, "salary_totals")
    jobs.store_daily_totals(read_table(spark, data_dir, "staff_csv_lines"), totals)
    return jobs.salary_trend(totals)


SALARY_ROLLUP_TREND_SQL = f"""{sql.STAFF}
    SELECT export_date, job_title, department, count(*) AS headcount,
           sum(salary)::BIGINT AS sum_salary,
           sum_salary - max(sum_salary) OVER (PARTITION BY job_title, department ORDER BY step
               RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS salary_change
    FROM staff JOIN exports USING (export_date) GROUP BY export_date, step, job_title, department"""


def salary_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the salary range and quartiles per export, job title and department."""
    return staff.salary_bands(
        staff.select_valid_rows(read_table(spark, data_dir, "staff_csv_lines"))
    )


SALARY_BANDS_SQL = f"""{sql.STAFF}
    SELECT export_date, job_title, department, count(*) AS salaries, min(salary) AS min_salary,
           {sql.quantile("salary", 25)} AS p25, {sql.quantile("salary", 50)} AS p50,
           {sql.quantile("salary", 75)} AS p75, max(salary) AS max_salary
    FROM staff WHERE salary IS NOT NULL GROUP BY ALL"""
