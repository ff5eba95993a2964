"""Queries for editor activity and conduct."""

from pyspark.sql import DataFrame, SparkSession

from quillwake.plans import sql
from quillwake.reports import activity, conduct
from quillwake.sources.dataset import read_table


def top_pages_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 pages by comment count per day and bot flag."""
    return activity.rank_top_pages(read_table(spark, data_dir, "lake_changes"))


TOP_PAGES_DAILY_SQL = f"""
    SELECT ts, is_bot, (row_number() OVER best_first)::INT AS place, title, title_url, comments
    FROM (SELECT ts, {sql.IS_BOT} AS is_bot, title, title_url,
                 count(DISTINCT (sec, comment)) AS comments
          FROM {sql.CHANGES} WHERE title IS NOT NULL AND comment IS NOT NULL GROUP BY ALL)
    WINDOW best_first AS (
        PARTITION BY ts, is_bot ORDER BY comments DESC, title, title_url NULLS FIRST)
    QUALIFY place <= 10"""


def wiki_activity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events, users, pages and bot share by day and wiki, with daily and grand totals."""
    return activity.compute_activity_totals(read_table(spark, data_dir, "lake_changes"))


WIKI_ACTIVITY_TOTALS_SQL = """
    SELECT CASE grouping(ts, wiki) WHEN 0 THEN 'wiki' WHEN 1 THEN 'day' ELSE 'all' END AS level,
           ts, wiki, count(DISTINCT meta_id) AS event_count, count(DISTINCT "user") AS user_count,
           count(DISTINCT (wiki, title)) FILTER (wiki || title IS NOT NULL) AS page_count,
           count(DISTINCT meta_id) FILTER (bot IS DISTINCT FROM 'false') / event_count AS bot_share
    FROM lake_changes WHERE meta_id IS NOT NULL GROUP BY ROLLUP (ts, wiki) HAVING count(*) > 0"""


def trending_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top 20 pages by day-over-day increase in human editors."""
    return activity.trending_pages(read_table(spark, data_dir, "lake_changes"))


TRENDING_PAGES_SQL = f"""
    WITH days AS (
        SELECT wiki, title, {sql.seconds_to_timestamp("sec")}::DATE AS event_day, count(DISTINCT "user") editors
        FROM (SELECT wiki, title, "user", sec FROM {sql.CHANGES}
              WHERE bot = 'false' AND type IN ('edit', 'new'))
        WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL),
    compared AS (
        SELECT days.*, coalesce(earlier, 0) AS editors_before FROM days
        LEFT JOIN (SELECT wiki, title, event_day + 1 AS event_day, editors AS earlier FROM days)
        USING (wiki, title, event_day))
    SELECT event_day, (row_number() OVER best_first)::INT AS place, wiki, title,
           editors, editors_before
    FROM compared WHERE editors > editors_before
    WINDOW best_first AS (PARTITION BY event_day ORDER BY editors_before - editors, wiki, title)
    QUALIFY place <= 20"""


def editor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention of human editors by wiki and first-seen cohort."""
    return activity.editor_retention(read_table(spark, data_dir, "lake_changes"))


EDITOR_RETENTION_SQL = f"""
    WITH visits AS (
        SELECT *, min(active) OVER (PARTITION BY wiki, "user") AS cohort_day
        FROM (SELECT DISTINCT wiki, "user", {sql.seconds_to_timestamp("sec")}::DATE AS active
              FROM {sql.CHANGES} WHERE bot = 'false')
        WHERE COLUMNS(*) IS NOT NULL),
    cohorts AS (
        SELECT wiki, cohort_day, count(DISTINCT "user") AS cohort_size FROM visits GROUP BY ALL)
    SELECT wiki, cohort_day, (active - cohort_day)::INT AS days_later, count(*) AS active_editors,
           cohort_size, count(*) / cohort_size AS retention
    FROM visits JOIN cohorts USING (wiki, cohort_day)
    GROUP BY wiki, cohort_day, active, cohort_size"""


def page_size_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the bytes added to and removed from pages per wiki, day and bot flag."""
    return activity.compute_size_churn(read_table(spark, data_dir, "topic_records"))


PAGE_SIZE_CHURN_SQL = f"""
    SELECT wiki, {sql.seconds_to_timestamp("sec")}::DATE AS event_day, is_bot, count(*) AS edits,
           sum(greatest(now - was, 0))::BIGINT AS bytes_added,
           sum(greatest(was - now, 0))::BIGINT AS bytes_removed
    FROM (SELECT DISTINCT wiki, revision_new, sec, {sql.IS_BOT} AS is_bot,
                 if(length_old IS NULL AND type = 'new', 0, {sql.number("length_old", 10)}) AS was,
                 {sql.number("length_new", 10)} AS now
          FROM {sql.EVENTS})
    WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL"""


def edit_wars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect pages where two human editors repeatedly alternate edits."""
    return conduct.edit_wars(read_table(spark, data_dir, "lake_changes"))


EDIT_WARS_SQL = f"""
    WITH triples AS (
        SELECT *, lead("user") OVER page AS rival, lead("user", 2) OVER page AS third,
               lead(sec, 2) OVER page AS closed
        FROM (SELECT DISTINCT wiki, title, sec, "user" FROM {sql.CHANGES}
              WHERE type = 'edit' AND bot = 'false')
        WHERE COLUMNS(*) IS NOT NULL WINDOW page AS (PARTITION BY wiki, title ORDER BY sec, "user"))
    SELECT wiki, title, least("user", rival) AS user_a, greatest("user", rival) AS user_b,
           count(*) AS comebacks, {sql.seconds_to_timestamp("min(sec)")} AS first_time,
           {sql.seconds_to_timestamp("max(closed)")} AS last_time
    FROM triples WHERE third = "user" AND rival <> "user" AND closed - sec <= 3600
    GROUP BY ALL HAVING comebacks >= 3"""


def unflagged_bot_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect accounts flagged as human that show bot-like bursts of activity."""
    return conduct.detect_unflagged_bots(read_table(spark, data_dir, "lake_changes"))


UNFLAGGED_BOT_BURSTS_SQL = f"""
    SELECT wiki, "user", max(n) AS peak_events,
           {sql.seconds_to_timestamp("first(sec ORDER BY n DESC, sec)")} AS peak_start, count(*) AS total_events
    FROM (SELECT *, count(*) OVER (PARTITION BY wiki, "user" ORDER BY sec
                                   RANGE BETWEEN CURRENT ROW AND 59 FOLLOWING) AS n
          FROM (SELECT DISTINCT wiki, "user", meta_id, sec FROM {sql.CHANGES} WHERE bot = 'false')
          WHERE COLUMNS(*) IS NOT NULL)
    GROUP BY ALL HAVING peak_events >= 10"""


def filter_hit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize edit filter hits by wiki, filter and action."""
    return conduct.filter_hit_summary(read_table(spark, data_dir, "topic_records"))


FILTER_HIT_SUMMARY_SQL = f"""
    WITH hits AS (
        SELECT *, [trim(a, ' ') FOR a IN split(log_params_actions, ',') IF trim(a, ' ') <> ''] taken
        FROM {sql.EVENTS} WHERE type = 'log' AND wiki || meta_id || log_params_filter IS NOT NULL)
    SELECT wiki, log_params_filter AS filter_id, action, count(DISTINCT meta_id) AS hits,
           count(DISTINCT "user") AS user_count, count(DISTINCT title) AS page_count
    FROM (SELECT *, unnest(if(len(taken) > 0, taken, ['none'])) AS action FROM hits) GROUP BY ALL"""
