"""Data quality audits for the lake and the mart built from it."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    explode,
    get,
    length,
    lit,
    posexplode,
    sequence,
    sort_array,
    timestamp_seconds,
    when,
)

from quillwake.functions.events import all_not_null, event_epoch_seconds, whole_number
from quillwake.functions.times import DAY, HOUR, floor_epoch_seconds, ingest_day
from quillwake.operators.columns import with_pushdown_barrier
from quillwake.operators.comments import mart_rows
from quillwake.operators.ordered import counter_block, with_lags
from quillwake.schemas import MART_KEY

_BASELINE_DAYS = 7


def find_offset_gaps(lake: DataFrame) -> DataFrame:
    """Find ranges of missing upstream offsets between those present in the lake."""
    partition_cols = ["meta_topic", "meta_partition"]
    offsets = (
        with_pushdown_barrier(lake, offset=whole_number(col("meta_offset")))
        .filter(all_not_null(*partition_cols, "offset"))
        .select(*partition_cols, "offset")
        .distinct()
    )
    lags = {"prior": ("offset", 1)}
    lagged_offsets = with_lags(
        offsets, partition_cols, ["offset"], counter_block("offset"), lags
    )
    return lagged_offsets.select(
        *partition_cols,
        (col("prior") + 1).alias("gap_start"),
        (col("offset") - 1).alias("gap_end"),
        (col("offset") - col("prior") - 1).alias("missing"),
    ).filter(col("missing") > 0)


def audit_redeliveries(lake: DataFrame) -> DataFrame:
    """Count new events, same-day duplicates and duplicates of earlier days per ingest day.

    The duplicates are the rows compaction would remove. Cross-day duplicates are also
    double-counted in the mart, once under each ingest day.
    """
    row_count = col("count")
    has_id = col("meta_id").isNotNull()
    is_new = has_id & (col("ts") == col("first_ts"))

    def sum_if(condition: Column, amount: Column) -> Column:
        return F.sum(when(condition, amount).otherwise(0))

    # There is one row per event and day here, so redeliveries can't inflate the window partitions.
    return (
        lake.groupBy("meta_id", "ts")
        .count()
        .withColumn("first_ts", F.min("ts").over(Window.partitionBy("meta_id")))
        .groupBy("ts")
        .agg(
            F.sum(row_count).alias("row_count"),
            sum_if(~has_id, row_count).alias("without_id"),
            count_if(is_new).alias("new_events"),
            sum_if(is_new, row_count - 1).alias("same_day_repeats"),
            sum_if(has_id & ~is_new, row_count).alias("earlier_day_repeats"),
        )
    )


def profile_columns(lake: DataFrame) -> DataFrame:
    """Compute null, empty and exact distinct counts and max length per ingest day and column."""
    col_names = [name for name in lake.columns if name != "ts"]
    value, row_count = col("value"), col("count")
    return (
        lake.select("ts", posexplode(array(*col_names)).alias("column_name", "value"))
        .groupBy("ts", "column_name", "value")
        .count()
        .groupBy("ts", "column_name")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(when(value.isNull(), row_count).otherwise(0)).alias("null_count"),
            F.sum(when(value == "", row_count).otherwise(0)).alias("empty_count"),
            F.count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
        )
        .withColumn("column_name", get(lit(col_names), "column_name"))
    )


def detect_volume_anomalies(
    lake: DataFrame,
    first_hour: datetime,
    last_hour: datetime,
    factor: int = 3,
    tolerance: int = 5,
) -> DataFrame:
    """Find hours where a wiki's distinct event count is a 'spike' or 'drop' against its baseline.

    The baseline is the median of the same hour over the previous seven days, with empty hours
    counted as 0. Each hourly count is exploded to the hours whose baseline it contributes to, so
    no time spine is needed: an hour with no rows has a count and baseline of 0.
    """
    count = col("event_count")
    baseline = col("baseline")
    lag_days = col("age")
    history = sort_array(collect_list(when(lag_days > 0, col("events"))), asc=False)
    anomaly_type = when(count > factor * baseline + tolerance, "spike").when(
        baseline > factor * count + tolerance, "drop"
    )
    return (
        with_pushdown_barrier(
            lake, hour=floor_epoch_seconds(event_epoch_seconds(), HOUR)
        )
        .filter(all_not_null("wiki", "meta_id", "hour"))
        .groupBy("wiki", "hour")
        .agg(count_distinct("meta_id").alias("events"))
        .withColumn("age", explode(sequence(lit(0), lit(_BASELINE_DAYS))))
        .withColumn("hour_start", timestamp_seconds(col("hour") + lag_days * DAY))
        .filter(col("hour_start").between(first_hour, last_hour))
        .groupBy("wiki", "hour_start")
        .agg(
            F.sum(when(lag_days == 0, col("events")).otherwise(0)).alias("event_count"),
            coalesce(get(history, _BASELINE_DAYS // 2), lit(0)).alias("baseline"),
        )
        .withColumn("kind", anomaly_type)
        .filter(col("kind").isNotNull())
    )


def reconcile_mart(lake: DataFrame, mart: DataFrame) -> DataFrame:
    """Return mismatches between the mart and the lake's rollup as 'missing', 'extra' or 'differs'.

    Only ingest days present in both tables are rolled up and compared. The two sides are unioned
    and aggregated, so null keys match without a null-safe join.
    """
    mart_day = ingest_day(col("ts"))
    common_days = (
        lake.select("ts")
        .distinct()
        .intersect(mart.select("ts").distinct().select(mart_day))
    )
    days = [day for (day,) in common_days.collect()]

    expected = mart_rows(lake.filter(col("ts").isin(days)))
    actual = mart.filter(mart_day.isin(days))
    combined = expected.withColumnRenamed("count_comments", "lake_count").unionByName(
        actual.withColumnRenamed("count_comments", "mart_count"),
        allowMissingColumns=True,
    )
    status = (
        when(col("mart_count").isNull(), "missing")
        .when(col("lake_count").isNull(), "extra")
        .when(col("lake_count") != col("mart_count"), "differs")
    )
    return (
        combined.groupBy(*MART_KEY)
        .agg(
            F.max("lake_count").alias("lake_count"),
            F.max("mart_count").alias("mart_count"),
        )
        .withColumn("status", status)
        .filter(col("status").isNotNull())
    )
