"""Reports on how the freshness gate and its reconnects affect each feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, unix_millis

from quillwake.functions.events import digest
from quillwake.operators.gate import to_cutoffs, evaluate_connections
from quillwake.operators.joins import lookup_join
from quillwake.operators.ordered import counter_block, with_lags
from quillwake.operators.payloads import (
    CONNECTION_KEY,
    is_before_cutoff,
    flag_fresh_payloads,
)
from quillwake.schemas import LINE_POSITION


def compute_resume_cursors(lines: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return each connection's threshold, accepted payloads, cursor and termination reason."""
    return evaluate_connections(lines, thresholds).drop("last_seq")


def compute_gate_loss(lines: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Count `fresh`, `published` and `dropped` payloads and distinct `lost` values per feed.

    A dropped value counts as lost unless the feed published the same value at another position.
    """
    cutoffs = to_cutoffs(evaluate_connections(lines, thresholds)).withColumn(
        "reached", lit(True)
    )
    is_published = col("reached") & is_before_cutoff()
    fresh_payloads = (
        flag_fresh_payloads(lines, thresholds)
        .filter("fresh")
        .select(*LINE_POSITION, digest(col("value")).alias("text"))
        .distinct()
    )
    value_counts = (
        lookup_join(fresh_payloads, cutoffs, CONNECTION_KEY, "left")
        .groupBy("feed", "text")
        .agg(count("*").alias("fresh"), count_if(is_published).alias("published"))
    )
    feed_totals = value_counts.groupBy("feed").agg(
        F.sum("fresh").alias("fresh"),
        F.sum("published").alias("published"),
        F.sum(col("fresh") - col("published")).alias("dropped"),
        count_if(col("published") == 0).alias("lost"),
    )
    return thresholds.select("feed").join(feed_totals, "feed", "left").fillna(0)


def compute_reconnect_gaps(lines: DataFrame) -> DataFrame:
    """Compute each feed's connection count, and its uptime and downtime in milliseconds.

    Readers don't request a replay on reconnect, so events sent between connections are lost and
    never appear in the captured lines.
    """
    received_ms = unix_millis("received_at")
    intervals = lines.groupBy(*CONNECTION_KEY).agg(
        F.min(received_ms).alias("opened"), F.max(received_ms).alias("closed")
    )
    gap_ms = greatest(col("opened") - col("last_closed"), lit(0))
    return (
        with_lags(
            intervals,
            ["feed"],
            ["conn"],
            counter_block("conn"),
            {"last_closed": ("closed", 1)},
        )
        .groupBy("feed")
        .agg(
            count("*").alias("connections"),
            F.sum(col("closed") - col("opened")).alias("connected_ms"),
            F.sum(gap_ms).alias("offline_ms"),
            F.max(gap_ms).alias("longest_gap_ms"),
        )
    )
