"""Tests that every named query with reference SQL matches DuckDB's result for that SQL."""

import pytest

from quillwake.plans.catalog import get_reference_sql, get_queries
from quillwake.sources.dataset import DATASET_TABLES
from tests.support.build import append_table_file
from tests.support.compare import assert_matches_sql
from tests.support.dirty import write_dataset

QUERIES = get_queries()
STATED_IN_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]


@pytest.fixture(scope="module")
def dirty(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("dirty")
    write_dataset(data_dir, seed=1)
    return str(data_dir)


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table in DATASET_TABLES:
        append_table_file(data_dir, table, [])
    return str(data_dir)


@pytest.mark.parametrize("name", STATED_IN_SQL)
def test_sample_dataset(spark, sample, name):
    query, data_dir = QUERIES[name], sample("sf0.01")
    assert_matches_sql(query(spark, data_dir), get_reference_sql(query), data_dir)


@pytest.mark.parametrize("name", STATED_IN_SQL)
def test_dirty_dataset(spark, dirty, name):
    query = QUERIES[name]
    assert_matches_sql(query(spark, dirty), get_reference_sql(query), dirty)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_dataset_returns_no_rows(spark, empty, name):
    assert QUERIES[name](spark, empty).collect() == []
