"""Batch jobs that filter a captured feed and log its data quality issues."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quillwake.findings import log_findings
from quillwake.operators import payloads
from quillwake.operators.joins import lookup_join
from quillwake.operators.payloads import EVENT_COLUMNS, LOOK_BACK
from quillwake.sinks.overwrite import overwrite_table
from quillwake.tables import Table


def get_fresh_events(
    lines: DataFrame, runs: DataFrame, look_back: timedelta = LOOK_BACK
) -> DataFrame:
    """Return events that meet their run's freshness threshold and log the invalid payload count."""
    invalid_df = lookup_join(
        payloads.find_invalid_payloads(lines), runs, ["feed"], "left_semi"
    )
    log_findings(
        invalid_df.drop("payload"), "Invalid payloads", "the query feed_payload_audit"
    )
    return payloads.filter_fresh_events(
        lines, payloads.initial_thresholds(runs, look_back)
    )


def take_while_fresh(
    lines: DataFrame, runs: DataFrame, cutoffs: Table, look_back: timedelta = LOOK_BACK
) -> DataFrame:
    """Return each connection's events before its first stale or invalid one.

    The freshness threshold is fixed. Overwrites `cutoffs` with where and why each connection ended.
    """
    thresholds = payloads.initial_thresholds(runs, look_back)
    overwrite_table(payloads.find_connection_cutoffs(lines, thresholds), cutoffs)
    failed_connections = (
        cutoffs.read().filter(col("reason") == "invalid").drop("reason")
    )
    log_findings(
        failed_connections, "Connections ended by an invalid payload", cutoffs.name
    )
    return payloads.get_events_before_cutoff(lines, cutoffs.read()).select(
        *EVENT_COLUMNS
    )
