"""Incrementally update a comment mart by event day, handling late and redelivered events."""

import json
import logging
from datetime import date
from itertools import batched
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    element_at,
    expr,
    lit,
)
from pyspark.sql.types import StructType

from quillwake.files import Location
from quillwake.functions.events import digest
from quillwake.functions.times import utc_date
from quillwake.operators.comments import keyed_comments
from quillwake.session import materialize
from quillwake.sinks.overwrite import overwrite_dynamic
from quillwake.tables import Table

log = logging.getLogger(__name__)

EVENT_DAY_MART_SCHEMA = (
    "title string, title_url string, formatted_timestamp timestamp, is_bot string, "
    "count_comments int, event_day date, last_ts string"
)

_KEY_COLUMNS = ["title", "title_url", "formatted_timestamp", "is_bot", "event_day"]
_DAYS_PER_PASS = 16

# Maps each ingest day to the event days found in its rows.
EventDaysByIngestDay = dict[str, set[date]]


def merge_late_events(
    lake: Table, mart: Table, through: str | None = None
) -> list[str]:
    """Apply pending ingest days to the mart one at a time, oldest first, and return them.

    Each day is applied only once, so set `through` to the last complete day if the lake is still
    receiving data.

    Distinct counts are not additive, so the event days affected by an ingest day are recomputed. A
    hidden directory in the mart stores the digests of all distinct comments by event day, so only
    new days are read from the lake. A load never reads the mart's own rows, so rerunning it also
    repairs an interrupted write.
    """
    mart.ensure(StructType.fromDDL(EVENT_DAY_MART_SCHEMA), ["event_day"])
    digest_dir = mart.location() / "_comments"
    checkpoint_dir = digest_dir / "_applied"
    applied = _read_applied_days(checkpoint_dir)

    pending_comments = (
        keyed_comments(lake.read())
        .filter(col("formatted_timestamp").isNotNull() & ~col("ts").isin(list(applied)))
        .withColumn("event_day", utc_date(col("formatted_timestamp")))
        .withColumn("comment", digest(col("comment")))
    )
    if through:
        pending_comments = pending_comments.filter(col("ts") <= through)
    pending = _event_days_by_ingest_day(pending_comments)

    for days in batched(sorted(pending), _DAYS_PER_PASS):
        batch = {day: pending[day] for day in days}
        comments = _stage_comments(pending_comments, digest_dir, batch)
        for day, load_df in _build_incremental_loads(comments, applied, batch).items():
            overwrite_dynamic(load_df, mart, ["event_day"])
            applied[day] = pending[day]
            checkpoint_json = json.dumps(sorted(map(str, pending[day])))
            (checkpoint_dir / f"ts={quote(day, safe='')}").create_text(checkpoint_json)
            log.info("Applied ingest day %s to %s", day, mart.name)
    return sorted(pending)


def _stage_comments(
    pending_comments: DataFrame, digest_dir: Location, batch: EventDaysByIngestDay
) -> DataFrame:
    """Stage the batch's comments and return all staged comments for the affected event days."""
    new_comments = pending_comments.filter(col("ts").isin(list(batch))).distinct()
    writer = new_comments.hint("rebalance", "event_day", "ts").write.partitionBy(
        "event_day", "ts"
    )
    writer.option("partitionOverwriteMode", "dynamic").parquet(
        digest_dir.uri, mode="overwrite"
    )
    affected_paths = (
        f"{digest_dir.uri}/event_day={day}" for day in set().union(*batch.values())
    )
    return (
        new_comments.sparkSession.read.schema(new_comments.schema)
        .option("basePath", digest_dir.uri)
        .parquet(*affected_paths)
    )


def _build_incremental_loads(
    comments: DataFrame, applied: EventDaysByIngestDay, batch: EventDaysByIngestDay
) -> dict[str, DataFrame]:
    """Map each ingest day in the batch to the mart rows of its event days as of that load.

    A single aggregation produces one count column per ingest day, so a backlog is shuffled once
    even though most of its event days are rewritten several times.
    """
    affected_days = set().union(*batch.values())
    ingest_days = sorted(
        day
        for day, event_days in (applied | batch).items()
        if event_days & affected_days
    )
    ts, event_day = col("ts"), col("event_day")

    # Encode each ingest day as its 1-based position in `ingest_days`: integers aggregate faster.
    positions = {day: ingest_days.index(day) + 1 for day in batch}
    indexed_comments = comments.filter(ts.isin(ingest_days)).withColumns(
        {
            "arrival": array_position(lit(ingest_days), ts),
            "applied": ts.isin(list(applied)),
        }
    )

    def build_daily_exprs(template: str) -> list[Column]:
        return [expr(template.format(n=position)) for position in positions.values()]

    counts = (
        indexed_comments.groupBy(*_KEY_COLUMNS, "comment")
        .agg(
            *build_daily_exprs(
                "max(if(applied OR arrival <= {n}, arrival, NULL)) AS last_{n}"
            )
        )
        .groupBy(*_KEY_COLUMNS)
        .agg(
            *build_daily_exprs("max(last_{n}) AS last_{n}"),
            *build_daily_exprs("count(comment, last_{n}) AS count_{n}"),
        )
    )
    counts = materialize(counts.sortWithinPartitions("event_day"), "event-day-counts")

    def get_rows_as_of(day: str) -> DataFrame:
        count, last_position = (
            col(f"{name}_{positions[day]}").cast("int") for name in ("count", "last")
        )
        last_ts = element_at(lit(ingest_days), last_position).alias("last_ts")
        affected_df = counts.filter(
            event_day.isin(batch[day]) & last_position.isNotNull()
        )
        return affected_df.select(*_KEY_COLUMNS, count.alias("count_comments"), last_ts)

    return {day: get_rows_as_of(day) for day in batch}


def _event_days_by_ingest_day(comments: DataFrame) -> EventDaysByIngestDay:
    """Collect the event days of each ingest day.

    The result is safe to collect: its size is bounded by the number of dates, not rows.
    """
    days = comments.select("ts", "event_day").distinct().groupBy("ts")
    return {
        ts: set(event_days)
        for ts, event_days in days.agg(collect_list("event_day")).collect()
    }


def _read_applied_days(checkpoint_dir: Location) -> EventDaysByIngestDay:
    checkpoints = {
        name: json.loads((checkpoint_dir / name).read_text())
        for name in checkpoint_dir.glob("ts=*")
    }
    return {
        unquote(name.removeprefix("ts=")): set(map(date.fromisoformat, event_days))
        for name, event_days in checkpoints.items()
    }
