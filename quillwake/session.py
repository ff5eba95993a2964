"""Session helpers: scoped settings, scoped caching and scratch space shared by all executors."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from quillwake.files import Location

_ADAPTIVE_CACHE = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Materializer = Callable[[DataFrame], DataFrame]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` until the context exits. Lineage is preserved, so lost blocks are recomputed."""
    # Without this setting, AQE cannot coalesce or split the partitions of the final shuffle.
    with settings(rows.sparkSession, {_ADAPTIVE_CACHE: "true"}):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new empty folder under `spark.checkpoint.dir` that lasts until the application ends.

    Only a local session may leave the setting out; it then gets the machine's temporary folder.
    """
    scratch_dir = _new_scratch_location(spark, purpose)
    scratch_dir.make_temporary_folder()
    return scratch_dir.uri


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write rows to shared scratch space and read them back.

    This truncates the lineage in a way that survives executor loss, and gives the planner
    accurate size statistics.
    """
    return _stored(rows, f"{create_scratch_dir(rows.sparkSession, purpose)}/rows")


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a materializer for intermediate results and delete its files on exit."""
    with _new_scratch_location(spark, purpose).passing_folder() as scratch_dir:
        yield lambda rows: _stored(rows, f"{scratch_dir.uri}/{uuid.uuid4().hex}")


def make_rolling_materializer(
    spark: SparkSession, purpose: str, keep: int = 1
) -> Materializer:
    """Return a materializer for iterative algorithms that retains only the last `keep` results."""
    scratch_dirs: list[Location] = []

    def materialize_iteration(rows: DataFrame) -> DataFrame:
        scratch_dirs.append(Location(spark, create_scratch_dir(spark, purpose)))
        materialized = _stored(rows, f"{scratch_dirs[-1].uri}/rows")
        if len(scratch_dirs) > keep:
            scratch_dirs.pop(0).free_temporary_folder()
        return materialized

    return materialize_iteration


def _new_scratch_location(spark: SparkSession, purpose: str) -> Location:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root = f"file://{tempfile.gettempdir()}"
    return Location(spark, f"{root}/quillwake-{purpose}-{uuid.uuid4().hex}")


def _stored(rows: DataFrame, path: str) -> DataFrame:
    # Without this setting, shuffle files stay on the executors until JVM garbage collection.
    with settings(rows.sparkSession, {_SHUFFLE_CLEANUP: "true"}):
        rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
