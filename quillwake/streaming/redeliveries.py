"""Deduplicate an at-least-once topic into a table with one row per event."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, struct
from pyspark.sql.streaming import StreamingQuery

from quillwake.sinks.append import LoadId, append_once
from quillwake.streaming.events import thin_out_copies, timed_events
from quillwake.streaming.run import StreamRun
from quillwake.tables import Table

_DEDUP_KEY = ("meta_id", "event_time")
_DETAIL_COLUMNS = ("wiki", "title", "user", "comment")


def start_drop_redeliveries(
    records: DataFrame, events: Table, run: StreamRun
) -> StreamingQuery:
    """Append each event when it is first seen, deduplicating by ID and event time.

    Duplicates may arrive arbitrarily late, so the state never expires. To stay small, it stores
    only keys and is used to flag new ones; the detail columns come from the micro-batch.
    """

    def parse_events_with_id(*fields: str) -> DataFrame:
        return timed_events(records, "meta.id", *fields).filter(
            col("meta_id").isNotNull()
        )

    deliveries = parse_events_with_id(*_DETAIL_COLUMNS).select(
        *_DEDUP_KEY, struct(*_DETAIL_COLUMNS).alias("details")
    )
    new_keys = thin_out_copies(
        parse_events_with_id().select(*_DEDUP_KEY)
    ).dropDuplicates()
    events.ensure(deliveries.select(*_DEDUP_KEY, "details.*").schema)

    def write_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        is_new = bool_or(col("details").isNull()).alias("is_new")
        merged_df = batch_df.groupBy(*_DEDUP_KEY).agg(
            F.min("details").alias("details"), is_new
        )
        append_once(
            merged_df.filter("is_new").select(*_DEDUP_KEY, "details.*"), events, load_id
        )

    return run.start(
        deliveries.unionByName(new_keys, allowMissingColumns=True), write_batch
    )
