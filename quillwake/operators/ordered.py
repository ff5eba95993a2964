"""Window operations over groups that may be far too large for one task.

A standard window sorts each group in one task. Here the caller supplies a `block`: any expression
that is non-decreasing in the sort order, such as a timestamp truncated to the minute. Blocks are
sorted in parallel, and only a few rows per block are combined at the group level.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, lit, row_number, shiftright

_BLOCK_BITS = 14


def counter_block(counter: str) -> Column:
    """Bucket offsets or line numbers into blocks of 16,384 consecutive values."""
    return shiftright(counter, _BLOCK_BITS)


def preceding_rows_window(
    keys: Sequence[str], order_by: Sequence[str | Column]
) -> WindowSpec:
    """Return a window over all preceding rows, excluding the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_lags(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    lags: Mapping[str, tuple[str, int]],
) -> DataFrame:
    """Add lag columns within each group. `lags` maps output names to (column, offset).

    The first rows of a block depend on earlier blocks, so their lags are computed in a second window
    over only the first and last rows of each block. `order_by` must have no ties.
    """
    max_offset = max(offset for _, offset in lags.values())

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {name: F.lag(*lag).over(window) for name, lag in lags.items()}

    block_window = Window.partitionBy(*keys, "_block").orderBy(*order_by)
    flagged = df.withColumn("_block", block).withColumns(
        {
            "_opens": row_number().over(block_window) <= max_offset,
            "_closes": lead(lit(True), max_offset).over(block_window).isNull(),
            **build_lag_columns(block_window),
        }
    )
    leading_rows = (
        flagged.filter(col("_opens") | col("_closes"))
        .withColumns(build_lag_columns(Window.partitionBy(*keys).orderBy(*order_by)))
        .filter("_opens")
    )
    return (
        flagged.filter(~col("_opens"))
        .unionByName(leading_rows)
        .drop("_block", "_opens", "_closes")
    )


def with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    block: Column,
    name: str,
    aggregate: Callable[[str], Column],
    value: Column,
) -> DataFrame:
    """Add `name`: the sum, minimum or maximum of `value` over the group's preceding rows, or null.

    A carry-in row is prepended to each block, holding the aggregate of all preceding blocks.
    """
    data_rows = df.withColumns({"_block": block, "_value": value, "_own": lit(True)})
    carry_rows = (
        data_rows.groupBy(*keys, "_block")
        .agg(aggregate("_value").alias("_value"))
        .withColumn(
            "_value", aggregate("_value").over(preceding_rows_window(keys, ["_block"]))
        )
        .withColumn("_own", lit(False))
    )
    block_window = preceding_rows_window([*keys, "_block"], ["_own", *order_by])
    return (
        data_rows.unionByName(carry_rows, allowMissingColumns=True)
        .withColumn(name, aggregate("_value").over(block_window))
        .filter("_own")
        .drop("_block", "_value", "_own")
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with their 1-based rank in `place`.

    For limits up to `spark.sql.optimizer.windowGroupLimitThreshold`, Spark applies the limit in each
    task before the shuffle, so entire groups are never shuffled to one task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row according to `order_by`."""
    return top_per_group(df, keys, order_by, 1).drop("place")
