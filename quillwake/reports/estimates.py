"""Approximate aggregations using sketches, which tasks build and merge in bounded memory."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    unix_date,
    when,
    xxhash64,
)

from quillwake.functions.events import all_not_null, bot_flag, whole_number
from quillwake.functions.times import day_to_date
from quillwake.operators.changes import with_event_fields

# 2^14 HyperLogLog registers: at most 16 KB, with a standard error of 0.8%.
_HLL_BITS = 14
# A KLL sketch of this size has a rank error below 0.1% and stores 64-bit values exactly.
_KLL_SIZE = 4_096
# With this many counters, the error in a frequent item's count is below 0.04% of all rows.
_MAX_ITEMS_TRACKED = 10_000


def estimate_comment_counts(lake: DataFrame) -> DataFrame:
    """Count rows and estimate distinct comments and titles per ingest day, wiki and bot flag."""
    return lake.groupBy("ts", "wiki", bot_flag(col("bot")).alias("is_bot")).agg(
        count("*").alias("row_count"),
        hll_sketch_estimate(_distinct_sketch("comment")).alias("comments_estimate"),
        hll_sketch_estimate(_distinct_sketch("title")).alias("titles_estimate"),
    )


def build_daily_user_sketches(lake: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of distinct `users` per wiki and ingest day."""
    user_events = lake.filter(all_not_null("wiki", "user"))
    return user_events.groupBy("wiki", "ts").agg(
        _distinct_sketch("user").alias("users")
    )


def estimate_rolling_users(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct users per wiki, daily and over the last `days`, using only the sketches."""
    window = Window.partitionBy("wiki").orderBy("day").rangeBetween(1 - days, 0)
    daily_sketches = sketches.withColumn("day", unix_date(day_to_date(col("ts"))))
    return daily_sketches.filter(col("day").isNotNull()).select(
        "wiki",
        "ts",
        count("*").over(window).cast("int").alias("days_covered"),
        hll_sketch_estimate("users").alias("day_users"),
        hll_sketch_estimate(hll_union_agg("users").over(window)).alias("week_users"),
    )


def estimate_edit_size_quantiles(records: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 edit size in bytes per wiki and bot flag."""
    size = F.abs(whole_number(col("length_new")) - whole_number(col("length_old")))
    return (
        with_event_fields(records, "wiki", "bot", "length.old", "length.new")
        .withColumn("size", size)
        .filter(all_not_null("wiki", "size"))
        .groupBy("wiki", bot_flag(col("bot")).alias("is_bot"))
        .agg(
            count("*").alias("edits"),
            kll_sketch_agg_bigint("size", _KLL_SIZE).alias("sizes"),
        )
        .withColumns(
            {
                f"p{p}": kll_sketch_get_quantile_bigint("sizes", lit(p / 100))
                for p in (50, 90, 99)
            }
        )
        .drop("sizes")
    )


def find_hot_pages(lake: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Find titles whose estimated share of their wiki's rows is at least `min_share`."""
    top_k = lit(int(2 / min_share))
    frequent_items = call_function(
        "approx_top_k", col("title"), top_k, lit(_MAX_ITEMS_TRACKED)
    )
    return (
        lake.filter(all_not_null("wiki", "title"))
        .groupBy("wiki")
        .agg(count("*").alias("wiki_rows"), frequent_items.alias("frequent"))
        .select("wiki", "wiki_rows", inline("frequent").alias("title", "rows_estimate"))
        .filter(col("rows_estimate") >= min_share * col("wiki_rows"))
        .select("wiki", "title", "wiki_rows", "rows_estimate")
    )


def _distinct_sketch(col_name: str) -> Column:
    # Hash the values first, because the sketch ignores empty strings.
    return hll_sketch_agg(
        when(col(col_name).isNotNull(), xxhash64(col_name)), _HLL_BITS
    )
