"""Find edits that a user saved after triggering an edit filter."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    explode,
    floor,
    timestamp_seconds,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from quillwake.functions.events import all_not_null
from quillwake.session import cached
from quillwake.sinks.append import LoadId, drain
from quillwake.sinks.keyed import KeyedTable
from quillwake.streaming.events import thin_out_copies, timed_events
from quillwake.streaming.run import StreamRun
from quillwake.tables import Table

_JOIN_KEYS = ["wiki", "title", "user"]
_HIT_COLUMNS = ["hit_id", *_JOIN_KEYS, "hit_time"]


def start_filter_hit_edits(
    records: DataFrame, matches: Table, run: StreamRun, max_wait: int = 600
) -> StreamingQuery:
    """Join each filter hit to the same user's edits of that page in the next `max_wait` seconds.

    An unmatched hit gets a placeholder row with a null `edit_id`, deleted on its first match.
    Either side may arrive first and arbitrarily late, so the join state never expires.
    """
    pairs = _pairs(records, max_wait)
    table = KeyedTable(matches, pairs.schema, pairs.columns)

    def write_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        # A redelivered hit rejoins all its edits, so the batch alone identifies unmatched hits.
        with cached(batch_df):
            drain(batch_df)
            hits = batch_df.groupBy(*_HIT_COLUMNS).agg(
                (count("edit_id") > 0).alias("matched")
            )
            matched_df = batch_df.filter(all_not_null("edit_id")).distinct()
            updates = matched_df.unionByName(
                hits.filter(~col("matched")), allowMissingColumns=True
            )
            table.upsert(
                updates, load_id, deleted=hits.filter("matched").to(pairs.schema)
            )

    return run.start(pairs, write_batch)


def _pairs(records: DataFrame, max_wait: int) -> DataFrame:
    """Join each hit to its edits, and to itself to immediately emit a placeholder with no edit.

    An outer join would only emit an unmatched hit after its join window expired.
    """
    event_type = col("type")
    epoch_seconds = col("second")
    is_edit = col("is_edit")
    events = (
        timed_events(records, *_JOIN_KEYS, "type", "meta.id", "log_params.filter")
        .filter(
            (event_type == "edit")
            | ((event_type == "log") & all_not_null("log_params_filter"))
        )
        .filter(all_not_null(*_JOIN_KEYS, "meta_id", "event_time"))
        .withColumns(
            {"second": unix_seconds("event_time"), "is_edit": event_type == "edit"}
        )
        .select(*_JOIN_KEYS, "meta_id", "second", "is_edit")
    )
    # Bucket edits by time so a hit is not joined to the user's entire history on the page. Each hit
    # gets its own self-join key, and probes that key plus the two buckets its window can overlap.
    bucket = floor(epoch_seconds / max_wait)
    current_bucket = bucket.cast("string")
    next_bucket = (bucket + 1).cast("string")
    self_join_key = concat_ws(" ", epoch_seconds, "meta_id")
    bucketed_df = events.withColumn(
        "file", when(is_edit, current_bucket).otherwise(self_join_key)
    )
    hits = events.filter(~is_edit).select(
        *_JOIN_KEYS,
        col("meta_id").alias("hit_id"),
        epoch_seconds.alias("hit_second"),
        explode(array(self_join_key, current_bucket, next_bucket)).alias("file"),
    )
    wait_seconds = epoch_seconds - col("hit_second")
    return (
        thin_out_copies(hits)
        .join(thin_out_copies(bucketed_df), [*_JOIN_KEYS, "file"])
        .filter(wait_seconds.between(0, max_wait))
        .select(
            "hit_id",
            *_JOIN_KEYS,
            timestamp_seconds("hit_second").alias("hit_time"),
            when(is_edit, col("meta_id")).alias("edit_id"),
            when(is_edit, wait_seconds).alias("wait_seconds"),
        )
    )
