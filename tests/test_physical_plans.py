"""Tests for physical plan properties that affect scalability."""

import re

import pytest

from quillwake.jobs.mart import filter_by_periods
from quillwake.plans.catalog import get_queries
from quillwake.sources.dataset import read_table


@pytest.fixture
def plan_of(spark, sample, capsys):
    def explain(query):
        if isinstance(query, str):
            query = get_queries()[query](spark, sample("sf0.001"))
        query.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan, name):
    return len(re.findall(rf"^\(\d+\) {name}", plan, re.MULTILINE))


@pytest.mark.parametrize("name", ["flatten_changes", "json_documents"])
def test_parsing_uses_no_shuffle_or_python_udf(plan_of, name):
    assert not re.search("Exchange|Python|Arrow", plan_of(name))


@pytest.mark.parametrize(
    "name", ["page_size_churn", "filter_hit_summary", "feed_payload_audit"]
)
def test_filters_do_not_reparse_json(plan_of, name):
    plan = plan_of(name)
    assert not re.search("^Condition.*from_json", plan, re.MULTILINE)
    assert "parsedcomment" not in plan


@pytest.mark.parametrize("name", ["top_pages_daily", "trending_pages"])
def test_top_n_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


@pytest.mark.parametrize(
    "name", ["edit_wars", "editor_retention", "unflagged_bot_bursts"]
)
def test_bot_filter_is_pushed_down_to_scan(plan_of, name):
    assert re.search(r"PushedFilters: .*\(bot,false\)", plan_of(name))
