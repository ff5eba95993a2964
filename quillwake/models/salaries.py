"""Expected salary estimation by job title and department."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asinh,
    coalesce,
    col,
    count,
    lit,
    lower,
    percentile_approx,
    sinh,
    trim,
    when,
)

from quillwake.operators.joins import lookup_join
from quillwake.session import materialize

# Each effect's grouping keys and shrinkage prior: the row count at which it gets half weight.
_EFFECTS = [(["job"], 0.1), (["unit"], 3.0), (["job", "unit"], 30.0)]


def with_expected_salary(staff: DataFrame, is_training: Column) -> DataFrame:
    """Add `expected_salary`, fitted on the training rows with a salary; null if there are none.

    Runs one iteration of Tukey's median polish on a log scale, fitting an overall median, a job
    effect, a department effect and their interaction. Medians are robust to outliers, and an unseen
    job or department contributes no effect. Names are matched ignoring case and leading or trailing
    spaces.
    """
    # asinh behaves like a log transform but is also defined for zero and negative salaries.
    df = staff.withColumns(
        {
            "job": _normalize_text("job_title"),
            "unit": _normalize_text("department"),
            "target": when(is_training, asinh("salary")),
        }
    )
    df = materialize(df, "salaries")
    (overall_median,) = df.agg(percentile_approx("target", 0.5)).first()

    df = df.withColumn("fitted", lit(overall_median).cast("double"))
    for keys, prior_count in _EFFECTS:
        row_count = count("target")
        effect = percentile_approx(col("target") - col("fitted"), 0.5)
        effects = df.groupBy(*keys).agg(
            (effect * row_count / (row_count + prior_count)).alias("effect")
        )
        df = (
            lookup_join(df, materialize(effects, "salary-effects"), keys)
            .withColumn("fitted", col("fitted") + coalesce("effect", lit(0.0)))
            .drop("effect")
        )
    return df.select(*staff.columns, sinh("fitted").alias("expected_salary"))


def _normalize_text(column: str) -> Column:
    return lower(trim(coalesce(column, lit(""))))
