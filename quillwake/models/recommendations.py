"""Page recommendations for editors using MinHash clustering (Das et al. 2007).

Each user is assigned one cohort (the `circle` column) per hash function, identified by their page
with the minimum hash. Users with more pages in common share more cohorts. Each cohort's most
popular pages become candidates, and a global cohort of all users provides fallback candidates.
There are no pairwise user or page comparisons, so the cost scales with the number of edits.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    least,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from quillwake.operators.joins import lookup_join
from quillwake.operators.ordered import top_per_group, with_running_aggregate
from quillwake.reports.networks import get_edited_pages
from quillwake.session import materialize

_GLOBAL_COHORT = 0
# Smoothing term added to the cohort size, so very small cohorts don't produce inflated scores.
_PRIOR_MEMBERS = 2
_OFFERS_PER_KEY = 1 << 20


def recommend_pages(lake: DataFrame, limit: int = 5, n_hashes: int = 8) -> DataFrame:
    """Recommend the top `limit` pages in `lake` for each editor, excluding pages they edited."""
    edited_pages = materialize(get_edited_pages(lake), "edited-pages")
    pages = (
        edited_pages.groupBy("wiki", "title")
        .agg(count("*").alias("editors"))
        .withColumns(
            {"page": monotonically_increasing_id(), "hash": xxhash64("wiki", "title")}
        )
    )
    pages = materialize(pages, "pages")
    edits = materialize(
        edited_pages.join(pages, ["wiki", "title"]).drop("wiki", "title"), "edits"
    )
    members = materialize(_assign_cohorts(edits, n_hashes), "circles")

    # Over-fetch by the user's edited page count, so enough candidates remain after the anti join.
    max_rank = col("edited") + limit
    user_buckets = members.withColumn(
        "shelf", explode(sequence(lit(1), _rank_bucket(max_rank)))
    )
    candidates = (
        _join_candidate_pages(user_buckets, _rank_cohort_pages(edits, members))
        .filter(col("rank") <= max_rank)
        .groupBy("user", "page", "hash")
        .agg(F.sum("appeal").alias("appeal"))
        .join(edits, ["user", "page"], "left_anti")
    )
    recommendations = top_per_group(
        candidates, ["user"], [desc("appeal"), "hash"], limit
    )
    return recommendations.join(pages, "page").select("user", "place", "wiki", "title")


def _join_candidate_pages(
    user_buckets: DataFrame, ranked_pages: DataFrame
) -> DataFrame:
    """Join on cohort and rank bucket, salting the global cohort's skewed keys (at most 64)."""
    join_keys = ["circle", "shelf"]
    required_salts = ceil(count("*") * F.pow(2, "shelf") / _OFFERS_PER_KEY)
    hot_keys = user_buckets.filter(col("circle") == _GLOBAL_COHORT).groupBy(*join_keys)
    hot_keys = broadcast(hot_keys.agg(least(count("*"), required_salts).alias("salts")))
    n_salts = coalesce("salts", lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_keys, join_keys, "left").withColumn("salt", salt).drop("salts")
        )

    replicated_pages = with_salt(ranked_pages, explode(sequence(lit(0), n_salts - 1)))
    return with_salt(user_buckets, pmod(xxhash64("user"), n_salts)).join(
        replicated_pages, [*join_keys, "salt"]
    )


def _assign_cohorts(edits: DataFrame, n_hashes: int) -> DataFrame:
    is_shared = col("editors") > 1
    minhashes = (
        min_by("hash", when(is_shared, xxhash64("hash", lit(seed))))
        for seed in range(n_hashes)
    )
    cohorts = array_distinct(array_compact(array(lit(_GLOBAL_COHORT), *minhashes)))
    return (
        edits.groupBy("user")
        .agg(count("*").alias("edited"), cohorts.alias("circles"))
        .select("user", "edited", explode("circles").alias("circle"))
    )


def _rank_cohort_pages(edits: DataFrame, members: DataFrame) -> DataFrame:
    """Rank pages per cohort. `appeal` is the smoothed fraction of members who edited the page."""
    editor_counts = (
        members.join(edits, "user").groupBy("circle", "page", "editors", "hash").count()
    )
    order = [desc("count"), desc("editors"), "hash"]
    block = struct(-col("count"), -col("editors"), shiftright("hash", 56))
    cohort_sizes = members.groupBy("circle").agg(count("*").alias("members"))
    # Fixed-point scores (scaled by 1e9) sum identically in any order, keeping ties deterministic.
    score = floor(1e9 * col("count") / (col("members") + _PRIOR_MEMBERS))
    ranked = with_running_aggregate(
        editor_counts, ["circle"], order, block, "ahead", F.sum, lit(1)
    )
    rank = coalesce("ahead", lit(0)) + 1
    ranking_columns = {"rank": rank, "shelf": _rank_bucket(rank), "appeal": score}
    return lookup_join(ranked, cohort_sizes, ["circle"]).withColumns(ranking_columns)


def _rank_bucket(rank: Column) -> Column:
    """Return the bit length of `rank`, a log-scale join key that covers any rank in few buckets."""
    return length(F.bin(rank))
