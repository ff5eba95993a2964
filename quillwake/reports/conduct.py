"""Moderation reports: edit wars, unflagged bots and edit filter hits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    col,
    count,
    count_distinct,
    explode,
    explode_outer,
    greatest,
    least,
    max_by,
    split,
    struct,
    timestamp_seconds,
    transform,
    trim,
)

from quillwake.functions.events import all_not_null, is_human_event, event_epoch_seconds
from quillwake.functions.times import HOUR, SECONDS_PER_MINUTE, floor_epoch_seconds
from quillwake.operators.changes import with_event_fields
from quillwake.operators.columns import with_pushdown_barrier
from quillwake.operators.ordered import with_lags


def edit_wars(
    lake: DataFrame, min_comebacks: int = 3, window_seconds: int = HOUR
) -> DataFrame:
    """Find pairs of human editors who repeatedly alternate edits on the same page.

    `comebacks` counts sequences of three consecutive edits by users A, B, A within
    `window_seconds`.
    """
    page_cols = ["wiki", "title"]
    edits = (
        with_pushdown_barrier(lake, second=event_epoch_seconds())
        .filter(
            is_human_event()
            & (col("type") == "edit")
            & all_not_null(*page_cols, "second", "user")
        )
        .select(*page_cols, "second", "user")
        .distinct()
    )
    lags = {"rival": ("user", 1), "opener": ("user", 2), "opened": ("second", 2)}
    return (
        with_lags(
            edits,
            page_cols,
            ["second", "user"],
            floor_epoch_seconds(col("second"), 10 * SECONDS_PER_MINUTE),
            lags,
        )
        .filter((col("opener") == col("user")) & (col("rival") != col("user")))
        .filter(col("second") - col("opened") <= window_seconds)
        .groupBy(
            *page_cols,
            least("user", "rival").alias("user_a"),
            greatest("user", "rival").alias("user_b"),
        )
        .agg(
            count("*").alias("comebacks"),
            timestamp_seconds(F.min("opened")).alias("first_time"),
            timestamp_seconds(F.max("second")).alias("last_time"),
        )
        .filter(col("comebacks") >= min_comebacks)
    )


def detect_unflagged_bots(
    lake: DataFrame, min_events: int = 10, window_seconds: int = SECONDS_PER_MINUTE
) -> DataFrame:
    """Return peak activity for human-flagged accounts that reach `min_events` in `window_seconds`.

    Each account's events are split into time blocks that are processed in parallel. Each block
    overlaps the start of the next, so it fully covers every sliding window that starts in it.
    """
    account_cols = ["wiki", "user"]
    second = col("second")
    primary_block, overlap_block = (
        floor_epoch_seconds(epoch, 60 * window_seconds)
        for epoch in (second, second - (window_seconds - 1))
    )
    sliding_window = (
        Window.partitionBy(*account_cols, "block")
        .orderBy("second")
        .rangeBetween(0, window_seconds - 1)
    )
    return (
        with_pushdown_barrier(lake, second=event_epoch_seconds())
        .filter(is_human_event() & all_not_null(*account_cols, "meta_id", "second"))
        .groupBy(*account_cols, "second")
        .agg(count_distinct("meta_id").alias("events"))
        .withColumn(
            "block", explode(array_distinct(array(primary_block, overlap_block)))
        )
        .withColumn("in_span", F.sum("events").over(sliding_window))
        .filter(col("block") == primary_block)
        .groupBy(*account_cols)
        .agg(
            F.max("in_span").alias("peak_events"),
            timestamp_seconds(max_by(second, struct("in_span", -second))).alias(
                "peak_start"
            ),
            F.sum("events").alias("total_events"),
        )
        .filter(col("peak_events") >= min_events)
    )


def filter_hit_summary(records: DataFrame) -> DataFrame:
    """Count distinct hits, users and pages per wiki, edit filter and action ('none' if absent)."""
    fields = (
        "type",
        "wiki",
        "user",
        "title",
        "meta.id",
        "log_params.filter",
        "log_params.actions",
    )
    actions = transform(split("log_params_actions", ","), lambda action: trim(action))
    return (
        with_event_fields(records, *fields)
        .filter(
            (col("type") == "log")
            & all_not_null("wiki", "meta_id", "log_params_filter")
        )
        .withColumn("action", explode_outer(array_remove(actions, "")))
        .fillna("none", "action")
        .groupBy("wiki", col("log_params_filter").alias("filter_id"), "action")
        .agg(
            count_distinct("meta_id").alias("hits"),
            count_distinct("user").alias("user_count"),
            count_distinct("title").alias("page_count"),
        )
    )
