"""Graph queries over editors, pages and revisions."""

from pyspark.sql import DataFrame, SparkSession

from quillwake.plans import sql
from quillwake.reports import networks
from quillwake.sources.dataset import read_table


def coeditor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of human editors whose sets of edited pages have high Jaccard similarity."""
    return networks.find_coeditor_pairs(read_table(spark, data_dir, "lake_changes"))


COEDITOR_PAIRS_SQL = """
    WITH edits AS (
        SELECT *, count(*) OVER (PARTITION BY "user") AS pages
        FROM (SELECT DISTINCT "user", wiki, title FROM lake_changes
              WHERE bot = 'false' AND type IN ('edit', 'new'))
        WHERE COLUMNS(*) IS NOT NULL)
    SELECT a."user" AS user_a, b."user" AS user_b, count(*) AS shared_pages,
           count(*) / (a.pages + b.pages - count(*)) AS overlap
    FROM edits a JOIN edits b USING (wiki, title) WHERE a."user" < b."user"
    GROUP BY user_a, user_b, a.pages, b.pages HAVING shared_pages >= 3 AND overlap >= 0.25"""


def revision_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each revision's parent chain and return its root revision and depth."""
    return networks.trace_revision_chains(read_table(spark, data_dir, "topic_records"))


REVISION_CHAINS_SQL = f"""
    WITH RECURSIVE claims AS (
        SELECT wiki, {sql.number("revision_new")} AS revision, {sql.number("revision_old")} AS named
        FROM {sql.EVENTS} WHERE wiki IS NOT NULL AND revision IS NOT NULL),
    parents AS (
        SELECT c.wiki, c.revision, max(p.revision) AS parent
        FROM claims c LEFT JOIN claims p
          ON p.wiki = c.wiki AND p.revision = c.named AND p.revision < c.revision
        GROUP BY ALL),
    chains(wiki, revision, root_revision, depth) AS (
        SELECT wiki, revision, revision, 0::BIGINT FROM parents WHERE parent IS NULL
        UNION ALL
        SELECT p.wiki, p.revision, root_revision, depth + 1
        FROM chains c JOIN parents p ON p.wiki = c.wiki AND p.parent = c.revision)
    SELECT * FROM chains"""


def editor_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of human editors linked by the pages they edit."""
    return networks.find_editor_components(read_table(spark, data_dir, "lake_changes"))


def editor_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of human editors who edit the same pages."""
    return networks.detect_editor_communities(
        read_table(spark, data_dir, "lake_changes")
    )


def page_link_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank for each wiki's pages from the links in edit comments."""
    return networks.compute_link_pagerank(read_table(spark, data_dir, "lake_changes"))
