"""Feed to topic: publish new events from captured feed lines."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc
from pyspark.sql.streaming import StreamingQuery

from quillwake.findings import log_findings
from quillwake.operators.gate import (
    CONNECTION_SCHEMA,
    get_accepted_events,
    parse_feed_lines,
    scan_connections,
)
from quillwake.operators.ordered import first_per_key
from quillwake.operators.payloads import LOOK_BACK, initial_thresholds
from quillwake.session import cached
from quillwake.sinks.append import LoadId
from quillwake.sinks.keyed import KeyedTable
from quillwake.sinks.topic import Topic
from quillwake.streaming.run import StreamRun
from quillwake.tables import Table


def start_feed_to_topic(
    lines: DataFrame,
    read_runs: Callable[[], DataFrame],
    topic: Topic,
    status_table: Table,
    run: StreamRun,
    lookback: timedelta = LOOK_BACK,
) -> StreamingQuery:
    """Publish the payloads accepted by `operators.gate`, with at-least-once delivery.

    `status_table` stores each feed's latest connection. It persists the threshold across batches
    and restarts, and records failed feeds, whose `conn` and `last_seq` identify the invalid payload.

    Lines may be unordered within a micro-batch, but each feed's lines must be in order across
    batches. Feed runs are reloaded for every batch, and lines from a feed that has no run yet are
    ignored.
    """
    feed_state = KeyedTable(status_table, CONNECTION_SCHEMA, ["feed"])
    topic.prepare()

    def publish_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        # The status is committed last, so a batch recorded there is already fully processed.
        if load_id == feed_state.last_load:
            return
        resume_from = None if feed_state.is_new else feed_state.read()
        thresholds = initial_thresholds(read_runs(), lookback)
        with (
            cached(parse_feed_lines(batch_df, resume_from)) as parsed_df,
            cached(scan_connections(parsed_df, thresholds, resume_from)) as connections,
        ):
            failures = connections.filter("ending = 'failed'").select(
                "feed", "conn", "last_seq"
            )
            log_findings(
                failures, "Feeds that failed at an invalid payload", status_table.name
            )
            topic.publish(get_accepted_events(parsed_df, connections), load_id)
            feed_state.upsert(
                first_per_key(connections, ["feed"], [desc("conn")]), load_id
            )

    return run.start(lines, publish_batch)
