"""Store daily sketches for estimating longer periods without scanning the lake."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quillwake.jobs.mart import filter_by_periods
from quillwake.reports.estimates import build_daily_user_sketches
from quillwake.sinks.overwrite import overwrite_dynamic
from quillwake.tables import Table


def store_user_sketches(
    lake: DataFrame, sketches: Table, days: Sequence[str] | None = None
) -> None:
    """Overwrite the sketches for the given ingest days (default: all days).

    The table is the input to `estimate_rolling_users`.
    """
    changes = lake if days is None else filter_by_periods(lake, days)
    overwrite_dynamic(build_daily_user_sketches(changes), sketches, ["ts"])
