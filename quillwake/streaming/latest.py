"""Maintain the latest row per key. The table resolves versions, so the streams are stateless."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc
from pyspark.sql.streaming import StreamingQuery

from quillwake.functions.events import all_not_null, is_page_change, whole_number
from quillwake.functions.json import is_json
from quillwake.operators.ordered import first_per_key
from quillwake.schemas import RECORD_POSITION
from quillwake.sinks.append import LoadId
from quillwake.sinks.keyed import KeyedTable
from quillwake.streaming.events import timed_events
from quillwake.streaming.run import StreamRun
from quillwake.tables import Table


def start_page_state(
    records: DataFrame, pages: Table, run: StreamRun
) -> StreamingQuery:
    """Upsert the highest revision of each page, along with the position of its source record."""
    lineage_columns = ["sent_at", *RECORD_POSITION]
    revisions = (
        timed_events(
            records, "type", "wiki", "title", "user", "revision.new", "length.new"
        )
        .filter(is_page_change())
        .select(
            "wiki",
            "title",
            whole_number(col("revision_new")).alias("revision"),
            col("event_time").alias("edited_at"),
            "user",
            whole_number(col("length_new")).alias("size_bytes"),
            *lineage_columns,
        )
        .filter(all_not_null("wiki", "title", "revision"))
    )
    return _start_upsert_latest(
        revisions, pages, ["wiki", "title"], ["revision", *lineage_columns], run
    )


def start_latest_responses(
    responses: DataFrame, target: Table, run: StreamRun
) -> StreamingQuery:
    """Upsert the latest valid JSON response for each endpoint."""
    columns = "endpoint", "doc_id", "fetched_at", "body"
    valid_df = responses.filter(is_json(col("body"))).select(*columns)
    return _start_upsert_latest(
        valid_df, target, ["endpoint"], ["fetched_at", "doc_id"], run
    )


def _start_upsert_latest(
    stream_df: DataFrame,
    target: Table,
    keys: Sequence[str],
    newest_by: Sequence[str],
    run: StreamRun,
) -> StreamingQuery:
    table = KeyedTable(target, stream_df.schema, keys, newest_by)

    def write_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        table.upsert(
            first_per_key(batch_df, keys, [desc(name) for name in newest_by]), load_id
        )

    return run.start(stream_df, write_batch)
