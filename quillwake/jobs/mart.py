"""Jobs that load the comment mart from the lake."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from quillwake.functions.times import Grain
from quillwake.operators.comments import mart_rows
from quillwake.sinks.marts import Mart
from quillwake.tables import Table


def filter_by_periods(
    lake: DataFrame, periods: Sequence[str], grain: Grain = Grain.DAY
) -> DataFrame:
    """Return lake rows whose ingest day starts in one of the periods, pruning other partitions."""
    if grain is Grain.HOUR:
        periods = [period[:-2] for period in periods if period.endswith("00")]
    if grain in (Grain.DAY, Grain.HOUR):
        return lake.filter(col("ts").isin(periods))
    return lake.filter(reduce(or_, map(col("ts").startswith, periods), lit(False)))


def lake_to_mart(lake: Table, mart: Mart, period: str) -> None:
    """Overwrite one mart partition, usually a day, with the rollup of its lake rows.

    If the lake has no rows for the period, the partition is cleared.
    """
    rollup_df = mart_rows(filter_by_periods(lake.read(), [period], mart.grain))
    mart.overwrite_partition(rollup_df, period)


def backfill_mart(lake: Table, mart: Mart, days: Sequence[str] | None = None) -> None:
    """Overwrite the mart partitions covering the given ingest days (default: all days in the lake).

    Partitions with no lake rows are left unchanged.
    """
    changes = lake.read()
    if days is not None:
        periods = sorted({f"{day}00"[: mart.grain.value] for day in days})
        changes = filter_by_periods(changes, periods, mart.grain)
    mart.overwrite_dynamic(mart_rows(changes))


def rebuild_mart(lake: Table, mart: Mart) -> None:
    """Fully refresh the mart with the rollup of the entire lake."""
    mart.overwrite_table(mart_rows(lake.read()))
