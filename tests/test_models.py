"""Tests for model accuracy on held-out data and model behaviour when data is missing."""

import math
from collections import Counter, defaultdict
from datetime import date
from itertools import product
from statistics import median

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from quillwake.models.classifiers import predict_bot_probabilities, predict_revert_risks
from quillwake.models.forecast import forecast_volume
from quillwake.models.recommendations import recommend_pages
from quillwake.models.salaries import with_expected_salary
from quillwake.models.segments import editor_segments
from quillwake.models.topics import OTHER_TOPIC, comment_topics
from quillwake.plans import models, sql
from quillwake.schemas import LAKE, TOPIC_RECORD
from tests.support.build import T0, make_change, make_event, make_df, make_record
from tests.support.compare import (
    assert_matches_sql,
    assert_rows,
    connect_duckdb,
    collect_rows,
)

SCALES = ["sf0.01", "sf0.1"]


def compute_auc(labelled_scores):
    labels, scores = map(pd.Series, zip(*labelled_scores))
    assert scores.between(0, 1).all()
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize("scale", SCALES)
def test_bot_classifier_meets_min_auc_on_held_out_days(spark, sample, scale):
    scored_df = models.bot_classifier(spark, sample(scale))
    held_out_sql = "SELECT meta_id, ts, bot FROM lake_changes WHERE ts >= '20250111'"
    assert_matches_sql(scored_df.drop("p_bot"), held_out_sql, sample(scale))
    labelled_df = scored_df.where("bot IN ('true', 'false')").select(
        col("bot") == "true", "p_bot"
    )
    assert compute_auc(collect_rows(labelled_df)) >= 0.8


def test_bot_probabilities_ignore_user_and_bot_flag_and_handle_nulls(spark):
    train_rows = [
        make_change(bot="true", comment="synced"),
        make_change(comment="oops"),
    ]
    test_rows = [
        make_change(ts="20250110", user=u, bot=b, comment="synced")
        for u, b in [("A", None), ("B", "x")]
    ]
    null_row = {"ts": "20250110", "meta_id": "blank"}
    scored_df = predict_bot_probabilities(
        make_df(spark, LAKE, [*train_rows, *test_rows, null_row]), "20250110"
    )
    probabilities = set(collect_rows(scored_df.select("meta_id", "p_bot")))
    assert (
        len(probabilities) == 2
        and 0 < dict(probabilities)["blank"] < dict(probabilities)["e1"]
    )

    single_class_df = predict_bot_probabilities(
        make_df(spark, LAKE, [train_rows[0], null_row]), "20250110"
    )
    assert_rows(single_class_df.select("p_bot"), [(0.5,)])


@pytest.mark.parametrize(("scale", "least"), [("sf0.01", 0.6), ("sf0.1", 0.75)])
def test_revert_risk_meets_min_auc(spark, sample, scale, least):
    scored_df = models.revert_risk(spark, sample(scale))
    numeric_columns = (
        "revision_new",
        "revision_old",
        "length_new",
        "length_old",
        '"timestamp"',
    )
    labels_sql = f"""
        WITH edits AS (
            FROM (SELECT wiki, (sent_at, topic, "partition", "offset") AS arrival,
                         {", ".join(f"{sql.number(name)} AS {name}" for name in numeric_columns)}
                  FROM {sql.EVENTS})
            WHERE COLUMNS(*) IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY wiki, revision_new ORDER BY arrival) = 1)
        SELECT wiki, revision_new AS revision, length_old <> length_new AND EXISTS (
                   FROM edits next WHERE next.wiki = e.wiki AND next.revision_old = e.revision_new
                   AND next.length_new = e.length_old) AS undone
        FROM edits e WHERE "timestamp" >= 1736985600"""
    assert_matches_sql(scored_df.drop("risk"), labels_sql, sample(scale))
    assert compute_auc(collect_rows(scored_df.select("undone", "risk"))) >= least


def test_reverts_in_scoring_period_do_not_leak_into_training(spark):
    def make_edit(revision, event_time, old_length, new_length):
        lengths = {"old": old_length, "new": new_length}
        revisions = {"old": revision - 1, "new": revision}
        return make_record(
            revision, make_event(event_time, length=lengths, revision=revisions)
        )

    records = [
        make_edit(1, T0 - 2, 0, 5),
        make_edit(2, T0 - 1, 5, 9),
        make_edit(3, T0, 9, 5),
        make_edit(4, T0, 5, 9),
    ]
    scored_df = predict_revert_risks(make_df(spark, TOPIC_RECORD, records), T0)
    assert_rows(scored_df, [("w", 3, True, 0.5), ("w", 4, False, 0.5)])


@pytest.mark.parametrize("scale", ["sf0.001", *SCALES])
def test_segments_have_low_within_cluster_variance(spark, sample, scale):
    users_df = models.editor_segments(spark, sample(scale))
    activity_sql = """
        SELECT "user", count(*) AS row_count, count(DISTINCT wiki || '/' || title) AS page_count,
               count(DISTINCT ts) AS day_count,
               avg((bot IS DISTINCT FROM 'false')::INT) AS bot_share
        FROM lake_changes WHERE "user" IS NOT NULL GROUP BY ALL"""
    assert_matches_sql(users_df.drop("segment"), activity_sql, sample(scale))

    data = np.array(collect_rows(users_df.drop("user")))
    features = np.column_stack([np.log1p(data[:, :3]), data[:, 3]])
    segments = data[:, 4].astype(int)
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= 0.25 * features.var(
        axis=0
    ).sum() * len(features)


def test_fewer_users_than_segments(spark):
    users_df = editor_segments(
        make_df(
            spark,
            LAKE,
            [make_change(user="A"), make_change(user="B"), make_change(user=None)],
        )
    )
    assert_rows(users_df.select("user", "segment"), [("A", 0), ("B", 0)])


@pytest.mark.parametrize(("scale", "most"), [("sf0.01", 1.25), ("sf0.1", 0.85)])
def test_forecast_error_relative_to_mean_baseline(spark, sample, scale, most):
    baseline_sql = f"""
        SELECT wiki, count(*) / (11 * 24) FROM {sql.CHANGES}
        WHERE wiki IS NOT NULL AND sec BETWEEN 1735689600 AND 1736639999 GROUP BY wiki"""
    means = dict(connect_duckdb(sample(scale)).sql(baseline_sql).fetchall())
    forecasts = collect_rows(models.volume_forecast(spark, sample(scale)))
    assert Counter(wiki for wiki, *_ in forecasts) == dict.fromkeys(means, 48)
    squared_error = sum(
        (actual - predicted) ** 2 for *_, actual, predicted in forecasts
    )
    assert squared_error <= most * sum(
        (actual - means[wiki]) ** 2 for wiki, _, actual, _ in forecasts
    )


def test_forecast_ignores_actuals_in_forecast_horizon(spark):
    train_rows = [make_change(T0 + hour * 3600) for hour in range(24)]
    spike_rows = [make_change(T0 + 86_400)] * 50 + [
        make_change(T0 + 86_400, wiki="new"),
        make_change("soon"),
    ]
    day = date(2025, 1, 9)
    forecast_df = forecast_volume(
        make_df(spark, LAKE, train_rows + spike_rows), day, day, days_ahead=1
    )
    assert_rows(
        forecast_df.select("wiki", "actual", "predicted"),
        [("w", 50, 1.0)] + [("w", 0, 1.0)] * 23,
    )


@pytest.mark.parametrize(("scale", "least"), [("sf0.01", 0.5), ("sf0.1", 1.5)])
def test_recommendation_hit_rate_relative_to_popularity_baseline(
    spark, sample, scale, least
):
    edits_sql = """
        SELECT "user", wiki, title, ts < '20250111' FROM lake_changes
        WHERE bot = 'false' AND type IN ('edit', 'new') AND "user" || wiki || title IS NOT NULL"""
    train_pages = defaultdict(set)
    test_pages = defaultdict(set)
    recommended = defaultdict(set)
    for user, wiki, title, is_training in (
        connect_duckdb(sample(scale)).sql(edits_sql).fetchall()
    ):
        (train_pages if is_training else test_pages)[user].add((wiki, title))
    for user, _, wiki, title in collect_rows(
        models.page_recommendations(spark, sample(scale))
    ):
        recommended[user].add((wiki, title))
    unseen_counts = {
        user: len(pages - train_pages[user]) for user, pages in recommended.items()
    }
    assert unseen_counts == dict.fromkeys(train_pages, 5)

    editor_counts = Counter(page for pages in train_pages.values() for page in pages)
    popular_pages = sorted(editor_counts, key=lambda page: (-editor_counts[page], page))
    returning_users = train_pages.keys() & test_pages.keys()
    baseline = {
        user: [page for page in popular_pages if page not in train_pages[user]][:5]
        for user in returning_users
    }

    def count_hits(pages_by_user):
        return sum(
            not test_pages[user].isdisjoint(pages_by_user[user])
            for user in returning_users
        )

    assert count_hits(recommended) >= least * count_hits(baseline)


def test_recommends_remaining_pages_when_user_edited_almost_all(spark):
    rows = [
        make_change(user=user, title=str(page)) for user in "AB" for page in range(300)
    ]
    rows += [make_change(user="B", title="rare"), make_change(user="C", title="rarer")]
    result_df = recommend_pages(make_df(spark, LAKE, rows))
    assert_rows(
        result_df.where("user < 'C'").select("user", "title"),
        [("A", "rare"), ("A", "rarer"), ("B", "rarer")],
    )
    assert_rows(
        result_df.where("user = 'C'").select("place"), [(rank,) for rank in range(1, 6)]
    )


@pytest.mark.parametrize("scale", SCALES)
def test_salary_model_beats_median_baseline(spark, sample, scale):
    scored_df = models.salary_model(spark, sample(scale)).select(
        "line_no", "salary", "expected_salary"
    )
    rows = collect_rows(scored_df.where("salary IS NOT NULL"))
    train_median = median(salary for line_no, salary, _ in rows if line_no % 5)
    held_out = [
        (salary, predicted) for line_no, salary, predicted in rows if line_no % 5 == 0
    ]
    median_abs_error = median(abs(salary - predicted) for salary, predicted in held_out)
    assert median_abs_error <= 0.6 * median(
        abs(salary - train_median) for salary, _ in held_out
    )


def test_expected_salary_is_finite_for_unseen_jobs_and_null_without_training_data(
    spark,
):
    rows = [
        ("a", "x", 100),
        ("a", "x", 2**62),
        ("a", "x", -5),
        ("new", None, None),
        (None, "y", None),
    ]
    staff_df = make_df(
        spark, "job_title string, department string, salary bigint", rows
    )
    predictions = collect_rows(
        with_expected_salary(staff_df, lit(True)).select("expected_salary")
    )
    assert len(predictions) == 5 and all(
        math.isclose(salary, 100) for (salary,) in predictions
    )
    assert_rows(
        with_expected_salary(staff_df, lit(False)), [(*row, None) for row in rows]
    )


def test_topics_are_separated_across_unicode_scripts(spark):
    topic_counts = {"Fixed typo": 30, "добавил источник": 20, "画像 追加": 10, "": 4}
    rows = [
        make_change(comment=f"/* s */ {text} [[P{n}]] {n}")
        for text, count in topic_counts.items()
        for n in range(count)
    ]
    result_df = comment_topics(
        make_df(spark, LAKE, [*rows, make_change(comment=None)]), topics=3
    )
    shares = {
        frozenset(terms.split()): share
        for terms, share in collect_rows(result_df.select("terms", "share"))
    }
    assert shares == {
        frozenset(text.lower().split()): count / 64
        for text, count in topic_counts.items()
    }
    assert_rows(result_df.where("terms = ''").select("topic"), [(OTHER_TOPIC,)])


def test_small_wiki_keeps_its_topic_despite_more_frequent_terms(spark):
    words = ["".join(letters) for letters in product("abcdefghijk", repeat=3)]
    rows = [make_change(comment=" ".join(words[n % 2 :: 2])) for n in range(60)]
    rows += [make_change(wiki="small", comment="добавил источник")] * 25
    result_df = comment_topics(make_df(spark, LAKE, rows), topics=3).where(
        "wiki = 'small'"
    )
    assert_rows(result_df.select("terms", "comments"), [("добавил источник", 25)])


def test_models_warn_when_max_iterations_is_reached(spark, caplog):
    rows = [
        make_change(user=str(n % 7), bot=("true", "false")[n % 2], title=str(n))
        for n in range(30)
    ]
    predict_bot_probabilities(make_df(spark, LAKE, rows), "20250110", max_iterations=1)
    editor_segments(
        make_df(spark, LAKE, rows), segments=2, attempts=1, max_iterations=1
    )
    assert caplog.text.count("raise max_iterations") == 2


def test_salting_hot_keys_does_not_change_recommendations(spark, monkeypatch):
    lake_df = make_df(
        spark,
        LAKE,
        [make_change(user=str(n % 23), title=str(n * n % 31)) for n in range(70)],
    )
    unsalted_rows = collect_rows(recommend_pages(lake_df))
    monkeypatch.setattr("quillwake.models.recommendations._OFFERS_PER_KEY", 16)
    assert_rows(recommend_pages(lake_df), unsalted_rows)


def test_topics_cover_every_comment_in_sample(spark, sample):
    result_df = models.comment_topics(spark, sample("sf0.01"))
    daily_totals_df = result_df.groupBy("wiki", "ts").agg(
        F.sum("comments").alias("n"), F.sum("share").alias("share")
    )
    daily_totals_sql = """
        SELECT wiki, ts, count(*) AS n, 1::DOUBLE AS share FROM lake_changes
        WHERE wiki || comment IS NOT NULL GROUP BY wiki, ts"""
    assert_matches_sql(daily_totals_df, daily_totals_sql, sample("sf0.01"))
    topic_sizes = [
        size for _, size in collect_rows(result_df.groupBy("topic").sum("comments"))
    ]
    assert max(topic_sizes) < sum(topic_sizes) / 4
