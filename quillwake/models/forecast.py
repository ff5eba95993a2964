"""Short-term forecasts of hourly event volume per wiki."""

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    count,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    sin,
    timestamp_seconds,
    weekday,
    when,
)

from quillwake.functions.events import event_epoch_seconds
from quillwake.functions.times import HOUR, epoch_to_date
from quillwake.operators.columns import with_pushdown_barrier
from quillwake.session import materialize

# Prior strength: with this many training rows, the observed weekend effect is shrunk by half.
_WEEKEND_PRIOR_ROWS = 2_000


def forecast_volume(
    lake: DataFrame, first_day: date, last_day: date, days_ahead: int = 2
) -> DataFrame:
    """Return hourly `predicted` and `actual` counts after training on `first_day`..`last_day`.

    Each wiki's forecast is its mean plus a sinusoidal daily seasonality, fitted by least squares
    and shrunk by the fraction attributable to noise. All wikis share one weekend factor. Over whole
    days the fit reduces to sums, so hours with no events need no zero-filling.
    """
    train_start = _day_to_epoch_hour(first_day)
    forecast_start = _day_to_epoch_hour(last_day) + 24
    forecast_end = forecast_start + 24 * days_ahead
    train_hours = forecast_start - train_start
    hour, actual = col("hour"), col("actual")
    hourly = (
        with_pushdown_barrier(lake, hour=floor(event_epoch_seconds() / HOUR))
        .filter(col("wiki").isNotNull() & hour.between(train_start, forecast_end - 1))
        .groupBy("wiki", "hour")
        .agg(count("*").alias("actual"))
    )
    hourly = materialize(hourly, "hourly-volume")
    train_df = hourly.filter(hour < forecast_start)

    def hourly_mean(value: Column) -> Column:
        return F.sum(value) / train_hours

    angle = hour % 24 * (2 * math.pi / 24)
    coefficients = train_df.groupBy("wiki").agg(
        hourly_mean(actual).alias("level"),
        hourly_mean(2 * actual * cos(angle)).alias("cosine"),
        hourly_mean(2 * actual * sin(angle)).alias("sine"),
        (hourly_mean(actual**2) - hourly_mean(actual) ** 2).alias("variance"),
    )
    power = col("cosine") ** 2 + col("sine") ** 2
    noise = 4 * (col("variance") - power / 2) / train_hours
    shrinkage_factor = when(power > F.abs(noise), 1 - F.abs(noise) / power).otherwise(0)
    seasonality = col("cosine") * cos(angle) + col("sine") * sin(angle)
    predicted = greatest(col("level") + shrinkage_factor * seasonality, lit(0.0))
    return (
        coefficients.withColumn(
            "hour",
            explode(sequence(lit(forecast_start).cast("long"), lit(forecast_end - 1))),
        )
        .join(hourly, ["wiki", "hour"], "left")
        .select(
            "wiki",
            timestamp_seconds(hour * HOUR).alias("hour_start"),
            coalesce(actual, lit(0)).alias("actual"),
            (predicted * _day_type_factor(train_df, first_day, last_day)).alias(
                "predicted"
            ),
        )
    )


def _day_to_epoch_hour(day: date) -> int:
    return (day - date(1970, 1, 1)).days * 24


def _day_type_factor(train_df: DataFrame, first_day: date, last_day: date) -> Column:
    """Return each hour's smoothed weekend or weekday multiplier relative to mean daily volume."""
    is_weekend = weekday(epoch_to_date(col("hour") * HOUR)) >= 5
    counts_by_day_type = dict(train_df.groupBy(is_weekend).sum("actual").collect())
    total_count = sum(counts_by_day_type.values())
    days = [first_day + timedelta(n) for n in range((last_day - first_day).days + 1)]

    def compute_factor(weekend: bool) -> float:
        day_fraction = sum((day.weekday() >= 5) == weekend for day in days) / len(days)
        if not day_fraction:
            return 1.0
        scaled_count = counts_by_day_type.get(weekend, 0) / day_fraction
        return (scaled_count + _WEEKEND_PRIOR_ROWS) / (
            total_count + _WEEKEND_PRIOR_ROWS
        )

    return when(is_weekend, compute_factor(True)).otherwise(compute_factor(False))
