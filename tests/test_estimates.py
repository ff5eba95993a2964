"""Tests that compare sketch estimates with exact counts."""

import math
from collections import defaultdict

from quillwake.jobs.sketches import store_user_sketches
from quillwake.plans import estimates, sql
from quillwake.reports.estimates import (
    estimate_comment_counts,
    estimate_edit_size_quantiles,
    find_hot_pages,
    estimate_rolling_users,
)
from quillwake.schemas import LAKE
from tests.support.build import make_change, make_df
from tests.support.compare import assert_rows, connect_duckdb, collect_rows


def assert_close(actual_df, exact_sql, data_dir, num_estimated):
    """Assert the last `num_estimated` columns are within 5% or 2, and all others match exactly."""
    expected = {
        row[:-num_estimated]: row[-num_estimated:]
        for row in connect_duckdb(data_dir).sql(exact_sql).fetchall()
    }
    actual = {
        row[:-num_estimated]: row[-num_estimated:] for row in collect_rows(actual_df)
    }
    assert actual.keys() == expected.keys()
    for key, counts in expected.items():
        for estimate, count in zip(actual[key], counts):
            assert abs(estimate - count) <= max(2, 0.05 * count), key


def test_distinct_comments_and_titles(spark, sample):
    exact_sql = f"""
        SELECT ts, wiki, {sql.IS_BOT}, count(*), count(DISTINCT comment), count(DISTINCT title)
        FROM lake_changes GROUP BY ALL"""
    assert_close(
        estimates.approx_comment_counts(spark, sample("sf0.1")),
        exact_sql,
        sample("sf0.1"),
        2,
    )


def test_distinct_counts_include_empty_strings_and_exclude_nulls(spark):
    lake_df = make_df(
        spark,
        LAKE,
        [make_change(comment="", title=None)] * 2 + [make_change(title=None)],
    )
    assert_rows(estimate_comment_counts(lake_df), [("20250109", "w", "0", 3, 1, 0)])


def test_rolling_users(spark, sample):
    exact_sql = """
        WITH visits AS (
            SELECT DISTINCT wiki, ts, strptime(ts, '%Y%m%d')::DATE AS seen, "user"
            FROM lake_changes WHERE wiki || "user" IS NOT NULL)
        SELECT d.wiki, d.ts, count(DISTINCT v.ts), count(DISTINCT "user") FILTER (v.ts = d.ts),
               count(DISTINCT "user")
        FROM (SELECT DISTINCT wiki, ts, seen FROM visits) d
        JOIN visits v ON v.wiki = d.wiki AND d.seen - v.seen BETWEEN 0 AND 6
        GROUP BY d.wiki, d.ts"""
    assert_close(
        estimates.approx_rolling_editors(spark, sample("sf0.1")),
        exact_sql,
        sample("sf0.1"),
        2,
    )


def test_rolling_users_from_incrementally_stored_sketches(spark, new_table):
    sketches = new_table()
    users_by_day = {
        "20241228": "AB",
        "20250103": "BC",
        "20250104": "D",
        "20250199": "E",
    }
    for day, users in users_by_day.items():
        store_user_sketches(
            make_df(spark, LAKE, [make_change(ts=day, user=user) for user in users]),
            sketches,
        )
    expected = [
        ("w", "20241228", 1, 2, 2),
        ("w", "20250103", 2, 2, 3),
        ("w", "20250104", 2, 1, 3),
    ]
    assert_rows(estimate_rolling_users(sketches.read()), expected)


def test_edit_size_quantile_rank_error_is_within_half_percent(spark, sample):
    exact_sql = f"""
        SELECT wiki, {sql.IS_BOT},
               abs({sql.number("length_new")} - {sql.number("length_old")}) AS size
        FROM {sql.EVENTS} WHERE wiki IS NOT NULL AND size IS NOT NULL ORDER BY size"""
    groups = defaultdict(list)
    for wiki, is_bot, size in connect_duckdb(sample("sf0.1")).sql(exact_sql).fetchall():
        groups[wiki, is_bot].append(size)
    actual = collect_rows(estimates.approx_edit_size_quantiles(spark, sample("sf0.1")))
    assert sorted(row[:3] for row in actual) == sorted(
        (*key, len(s)) for key, s in groups.items()
    )
    for wiki, is_bot, n, *quantiles in actual:
        for p, size in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((p - 0.005) * n), 1)
            max_rank = math.ceil((p + 0.005) * n)
            assert size in groups[wiki, is_bot][min_rank - 1 : max_rank]


def test_hot_pages(spark, sample):
    exact_sql = """
        SELECT wiki, title, count(*), sum(count(*)) OVER (PARTITION BY wiki)
        FROM lake_changes WHERE wiki || title IS NOT NULL GROUP BY wiki, title"""
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(estimates.approx_hot_pages(spark, sample("sf0.1")))
    }
    for wiki, title, page_rows, wiki_rows in (
        connect_duckdb(sample("sf0.1")).sql(exact_sql).fetchall()
    ):
        if (wiki, title) in actual:
            total, estimate = actual[wiki, title]
            assert total == wiki_rows and page_rows >= 0.004 * total
            assert abs(estimate - page_rows) <= 0.001 * total
        else:
            assert page_rows < 0.005 * wiki_rows


def test_hot_pages_when_title_cardinality_exceeds_sketch_capacity(spark):
    title_expr = """CASE WHEN id % 1000 < 5 THEN 'hot' WHEN id % 10000 BETWEEN 100 AND 138 THEN 'warm'
                    WHEN id % 3 = 0 THEN '' ELSE string(id) END AS title"""
    lake_df = spark.range(600_000).selectExpr("'w' AS wiki", title_expr)
    actual = dict(
        collect_rows(find_hot_pages(lake_df).select("title", "rows_estimate"))
    )
    assert actual.keys() == {"", "hot"} and abs(actual["hot"] - 3_000) <= 600


def test_quantiles_when_size_cardinality_exceeds_sketch_capacity(spark):
    value_expr = """binary(printf('{"wiki":"w","length":{"old":0,"new":1%016d1}}', id)) AS value"""
    [(_, _, edit_count, *sizes)] = collect_rows(
        estimate_edit_size_quantiles(spark.range(200_000).selectExpr(value_expr))
    )
    for p, size in zip((0.5, 0.9, 0.99), sizes):
        rank, last_digit = divmod(size - 10**17, 10)
        assert last_digit == 1 and abs(rank / edit_count - p) <= 0.005
