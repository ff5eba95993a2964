"""Graph analytics on editors, pages and revisions."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    regexp_extract_all,
    trim,
    xxhash64,
)

from quillwake.functions.events import (
    all_not_null,
    is_human_event,
    is_page_change,
    page_key,
    whole_number,
)
from quillwake.graphs.communities import detect_user_communities
from quillwake.graphs.components import connected_components
from quillwake.graphs.forests import compute_roots_and_depths
from quillwake.graphs.pagerank import page_rank
from quillwake.operators.changes import with_event_fields
from quillwake.operators.joins import lookup_join
from quillwake.operators.ordered import first_per_key
from quillwake.operators.similarity import find_similar_sets
from quillwake.session import materialize

# Matches [[Target]], [[Target|label]] or [[Target#Section]].
_WIKILINK_PATTERN = r"\[\[([^\[\]|#]*+)[^\[\]]*+\]\]"


def get_edited_pages(lake: DataFrame) -> DataFrame:
    """Return distinct `user, wiki, title` for human edits. Usernames are global across wikis."""
    edits = lake.filter(
        is_human_event() & is_page_change() & all_not_null("user", "wiki", "title")
    )
    return edits.select("user", "wiki", "title").distinct()


def find_coeditor_pairs(
    lake: DataFrame, min_shared: int = 3, min_overlap: Fraction = Fraction(1, 4)
) -> DataFrame:
    """Find editor pairs whose page sets meet the `min_shared` count and `min_overlap` ratio."""
    user_pages = get_edited_pages(lake).select(
        col("user").alias("owner"), page_key().alias("item")
    )
    pairs = find_similar_sets(
        materialize(user_pages, "edited-pages"), min_shared, min_overlap
    )
    return pairs.toDF("user_a", "user_b", "shared_pages", "overlap")


def find_editor_components(lake: DataFrame) -> DataFrame:
    """Assign each editor to a connected component of the co-editing graph.

    Each component is identified by its smallest username.
    """
    edits = materialize(get_edited_pages(lake), "edited-pages")
    # Linking a page's editors to one of them gives the same connectivity as linking all pairs.
    pages = edits.groupBy("wiki", "title").agg(F.min("user").alias("first_user"))
    edges = (
        lookup_join(edits, pages, ["wiki", "title"])
        .select("user", "first_user")
        .toDF("a", "b")
    )

    component_labels = connected_components(edges).withColumnRenamed("node", "user")
    users = (
        edges.groupBy(col("a").alias("user"))
        .agg(count_if(col("a") == col("b")).alias("pages"))
        .join(component_labels, "user", "left")
        .withColumn("leader", coalesce("leader", "user"))
    )
    users = materialize(users, "leaders")
    component_stats = users.groupBy("leader").agg(
        F.min("user").alias("component"),
        count("*").alias("group_users"),
        F.sum("pages").alias("group_pages"),
    )
    return lookup_join(users, component_stats, ["leader"]).drop("leader", "pages")


def detect_editor_communities(lake: DataFrame, min_gain: float = 0.0) -> DataFrame:
    """Return each editor's community, with its size and most shared page.

    Each community is identified by its smallest username. Detection stops when an iteration
    improves modularity by no more than `min_gain`.
    """
    edits = materialize(get_edited_pages(lake), "edited-pages")
    # Detection runs on hashed IDs. A collision would only put two users or pages in one community.
    edges = edits.select(
        xxhash64("user").alias("user"), xxhash64("wiki", "title").alias("page")
    )
    user_hashes = edits.select("user").distinct().withColumn("hash", xxhash64("user"))
    labels = user_hashes.join(
        detect_user_communities(edges, min_gain).toDF("hash", "label"), "hash"
    )
    labels = materialize(labels.drop("hash"), "labels")

    editor_counts = edits.join(labels, "user").groupBy("label", "wiki", "title").count()
    main_pages = first_per_key(
        editor_counts, ["label"], [desc("count"), "wiki", "title"]
    )
    communities = (
        labels.groupBy("label")
        .agg(F.min("user").alias("community"), count("*").alias("community_users"))
        .join(
            main_pages.toDF("label", "main_wiki", "main_title", "main_page_users"),
            "label",
        )
    )
    return lookup_join(labels, communities, ["label"]).drop("label")


def compute_link_pagerank(lake: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute PageRank per wiki, using wikilinks in a page's edit comments as outgoing edges."""
    links = (
        lake.filter(all_not_null("wiki", "title") & col("comment").contains("[["))
        .withColumn(
            "link", explode(regexp_extract_all("comment", lit(_WIKILINK_PATTERN), 1))
        )
        .select("wiki", "title", trim("link"))
        .toDF("graph", "source", "target")
        .filter((col("target") != "") & (col("target") != col("source")))
    )
    return page_rank(links, iterations).toDF("wiki", "title", "score")


def trace_revision_chains(records: DataFrame) -> DataFrame:
    """Return each revision's root and depth, following only parents present in the topic.

    A revision's parent is the highest earlier revision ID referenced by its records.
    """
    candidates = (
        with_event_fields(records, "wiki", "revision.new", "revision.old")
        .select(
            "wiki", whole_number(col("revision_new")), whole_number(col("revision_old"))
        )
        .toDF("graph", "node", "claimed")
        .filter(all_not_null("graph", "node"))
    )
    candidates = materialize(candidates.distinct(), "revisions")
    revisions = candidates.select("graph", "node").distinct()
    parents = (
        candidates.filter(col("claimed") < col("node"))
        .join(
            candidates.select("graph", col("node").alias("claimed")),
            ["graph", "claimed"],
            "semi",
        )
        .groupBy("graph", "node")
        .agg(F.max("claimed").alias("parent"))
    )
    chains = compute_roots_and_depths(
        revisions.join(parents, ["graph", "node"], "left")
    )
    return chains.toDF("wiki", "revision", "root_revision", "depth")
