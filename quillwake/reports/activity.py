"""Activity metrics for wikis, pages and editors."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    greatest,
    grouping,
    lit,
    posexplode,
    unix_date,
    when,
)

from quillwake.functions.events import (
    all_not_null,
    bot_flag,
    is_human_event,
    is_page_change,
    event_epoch_seconds,
    page_key,
    whole_number,
)
from quillwake.functions.times import epoch_to_date
from quillwake.operators.changes import with_event_fields
from quillwake.operators.columns import with_pushdown_barrier
from quillwake.operators.comments import keyed_comments
from quillwake.operators.ordered import top_per_group


def rank_top_pages(lake: DataFrame, limit: int = 10) -> DataFrame:
    """Rank the most commented pages per ingest day and bot flag, counting as the mart does."""
    pages = (
        keyed_comments(lake.filter(all_not_null("title", "comment")))
        .distinct()
        .groupBy("ts", "is_bot", "title", "title_url")
        .agg(count("*").alias("comments"))
    )
    ranked = top_per_group(
        pages, ["ts", "is_bot"], [desc("comments"), "title", "title_url"], limit
    )
    return ranked.select("ts", "is_bot", "place", "title", "title_url", "comments")


def compute_activity_totals(lake: DataFrame) -> DataFrame:
    """Compute distinct event, user and page counts and the bot share of events.

    Results are aggregated at three levels: per day and wiki, per day, and overall.
    """
    kind = col("kind")
    event_kind, user_kind, page_kind = range(3)
    members = posexplode(array("meta_id", "user", page_key())).alias("kind", "member")
    keys = ["kind", "member", "ts", "wiki"]
    level = when(grouping("ts") == 1, "all").when(grouping("wiki") == 1, "day")
    return (
        lake.filter(col("meta_id").isNotNull())
        .select("ts", "wiki", (~is_human_event()).alias("by_bot"), members)
        .filter(col("member").isNotNull())
        .groupingSets([keys, keys[:-1], keys[:-2]], *keys)
        .agg(level.otherwise("wiki").alias("level"), F.max("by_bot").alias("by_bot"))
        .groupBy("level", "ts", "wiki")
        .agg(
            count_if(kind == event_kind).alias("event_count"),
            count_if(kind == user_kind).alias("user_count"),
            count_if(kind == page_kind).alias("page_count"),
            avg(when(kind == event_kind, col("by_bot").cast("int"))).alias("bot_share"),
        )
    )


def trending_pages(lake: DataFrame, limit: int = 20) -> DataFrame:
    """Rank each event day's pages by their day-over-day increase in human editors."""
    # There is one row per page and day here, so every window partition is small.
    prev_day_window = Window.partitionBy("wiki", "title").orderBy(
        unix_date("event_day")
    )
    increase = col("editors") - col("editors_before")
    trending = (
        with_pushdown_barrier(lake, event_day=epoch_to_date(event_epoch_seconds()))
        .filter(
            is_human_event()
            & is_page_change()
            & all_not_null("wiki", "title", "user", "event_day")
        )
        .groupBy("wiki", "title", "event_day")
        .agg(count_distinct("user").alias("editors"))
        .withColumn(
            "editors_before",
            F.max("editors").over(prev_day_window.rangeBetween(-1, -1)),
        )
        .fillna(0, "editors_before")
        .filter(increase > 0)
    )
    ranked = top_per_group(
        trending, ["event_day"], [increase.desc(), "wiki", "title"], limit
    )
    return ranked.select(
        "event_day", "place", "wiki", "title", "editors", "editors_before"
    )


def editor_retention(lake: DataFrame) -> DataFrame:
    """Compute daily retention of human editors, in cohorts by wiki and first active day."""
    first_day = F.min("event_day").over(Window.partitionBy("wiki", "user"))
    # The whole cohort is active on its first day, so the maximum daily count is the cohort size.
    cohort_size = F.max("active_editors").over(Window.partitionBy("wiki", "cohort_day"))
    return (
        with_pushdown_barrier(lake, event_day=epoch_to_date(event_epoch_seconds()))
        .filter(is_human_event() & all_not_null("wiki", "user", "event_day"))
        .select("wiki", "user", "event_day")
        .distinct()
        .withColumn("cohort_day", first_day)
        .groupBy(
            "wiki",
            "cohort_day",
            datediff("event_day", "cohort_day").alias("days_later"),
        )
        .agg(count("*").alias("active_editors"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("active_editors") / col("cohort_size"))
    )


def compute_size_churn(records: DataFrame) -> DataFrame:
    """Count distinct edits and bytes added and removed per wiki, event day and bot flag."""

    def parse_size(text: Column) -> Column:
        return whole_number(text, max_digits=10)

    fields = (
        "wiki",
        "type",
        "bot",
        "timestamp",
        "revision.new",
        "length.old",
        "length.new",
    )
    edits = with_event_fields(records, *fields).select(
        "wiki",
        "revision_new",
        event_epoch_seconds().alias("second"),
        parse_size(coalesce("length_old", when(col("type") == "new", "0"))).alias(
            "old"
        ),
        parse_size(col("length_new")).alias("new"),
        bot_flag(col("bot")).alias("is_bot"),
    )
    size_delta = col("new") - col("old")
    return (
        edits.filter(all_not_null(*edits.columns))
        .distinct()
        .groupBy("wiki", epoch_to_date(col("second")).alias("event_day"), "is_bot")
        .agg(
            count("*").alias("edits"),
            F.sum(greatest(size_delta, lit(0))).alias("bytes_added"),
            F.sum(greatest(-size_delta, lit(0))).alias("bytes_removed"),
        )
    )
