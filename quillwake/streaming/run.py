"""Start streaming queries with a checkpoint location, trigger and micro-batch handler."""

import hashlib
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quillwake.files import Location
from quillwake.session import is_local, create_scratch_dir, settings
from quillwake.sinks.append import LoadId
from quillwake.tables import Table

log = logging.getLogger(__name__)

_POLL_SECONDS = 10
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint and trigger configuration for a streaming job.

    With an `interval` such as '1 minute', the job runs until stopped. Otherwise it processes all
    available data and terminates. Restarting with the same `checkpoint` resumes where it left off.
    """

    checkpoint: str
    interval: str | None = None

    @classmethod
    def scratch(cls, spark: SparkSession) -> "StreamRun":
        """Create a one-off run that starts from the beginning with a temporary checkpoint."""
        return cls(create_scratch_dir(spark, "stream"))

    def state_table(self, output: Table, state_name: str) -> Table:
        """Return a state table for the job that writes `output`, stored under its checkpoint."""
        state_dir = Location(output.spark, self.checkpoint) / state_name
        path_hash = hashlib.sha256(state_dir.uri.encode()).hexdigest()[:8]
        return Table(
            output.spark, f"{output.name}_{state_name}_{path_hash}", state_dir.uri
        )

    def start(
        self,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, LoadId], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call `write_batch` for each micro-batch. The last batch may be replayed on restart."""
        spark = stream_df.sparkSession

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Query IDs are unique per checkpoint, so a new one's batches aren't treated as replays.
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            write_batch(batch_df, LoadId(query_id, batch_id))

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        with settings(spark, _get_unset_defaults(spark)):
            return writer.option("checkpointLocation", self.checkpoint).start()


def monitor_query(query: StreamingQuery) -> None:
    """Await query termination, logging batch progress and warning when late rows are dropped."""
    last_logged_batch_id, terminated = -1, False
    while not terminated:
        terminated = query.awaitTermination(_POLL_SECONDS)
        for progress in query.recentProgress:
            if progress.batchId <= last_logged_batch_id or not progress.numInputRows:
                continue
            last_logged_batch_id = progress.batchId
            log.info("Batch %d took %d ms", progress.batchId, progress.batchDuration)
            if any(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            ):
                log.warning(
                    "Records of batch %d came too late; raise max_disorder",
                    progress.batchId,
                )


def _get_unset_defaults(spark: SparkSession) -> dict[str, str]:
    """Return streaming defaults for the config keys that the session has not set."""
    defaults = {
        # Keep state on disk instead of the heap, and upload only each batch's changelog.
        f"{_STATE_STORE_PREFIX}.providerClass": _ROCKSDB_PROVIDER,
        f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
        f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
        # No output waits on a watermark, so an empty micro-batch would write nothing.
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    }
    if is_local(spark):
        # Each shuffle partition opens its own state stores, and AQE can't coalesce them.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
