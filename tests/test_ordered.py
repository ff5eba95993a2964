"""Tests comparing the block-wise operators with plain Python reference implementations."""

import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, floor

from quillwake.operators.joins import lookup_join
from quillwake.operators.ordered import top_per_group, with_lags, with_running_aggregate
from quillwake.session import settings
from tests.support.build import make_df
from tests.support.compare import assert_rows

SCHEMA = "key string, position bigint, value bigint"


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(0)
    group_sizes = {"hot": 300, None: 40, "pair": 2, "single": 1}
    return {
        key: [
            (position, rng.choice([None, *range(-5, 9)]))
            for position in sorted(rng.sample(range(-500, 500), size))
        ]
        for key, size in group_sizes.items()
    }


@pytest.fixture
def rows(spark, groups):
    return make_df(
        spark, SCHEMA, [(key, *row) for key, group in groups.items() for row in group]
    )


@pytest.mark.parametrize("width", [1, 7, 10_000])
def test_lags_cross_block_boundaries(rows, groups, width):
    lags = {"previous": ("value", 1), "two_back": ("position", 2)}
    lagged_df = with_lags(
        rows, ["key"], ["position"], floor(col("position") / width), lags
    )
    expected = [
        (
            key,
            *row,
            group[n - 1][1] if n > 0 else None,
            group[n - 2][0] if n > 1 else None,
        )
        for key, group in groups.items()
        for n, row in enumerate(group)
    ]
    assert_rows(lagged_df, expected)


@pytest.mark.parametrize("width", [1, 7, 10_000])
@pytest.mark.parametrize(("aggregate", "in_python"), [(F.sum, sum), (F.max, max)])
def test_running_aggregates_include_all_preceding_rows(
    rows, groups, width, aggregate, in_python
):
    block = floor(col("position") / width)
    running_df = with_running_aggregate(
        rows, ["key"], ["position"], block, "so_far", aggregate, col("value")
    )
    expected = []
    for key, group in groups.items():
        for n, row in enumerate(group):
            preceding = [value for _, value in group[:n] if value is not None]
            expected.append((key, *row, in_python(preceding) if preceding else None))
    assert_rows(running_df, expected)


def test_top_n_rows_per_group(rows, groups):
    top_df = top_per_group(rows, ["key"], [desc("position")], 2)
    expected = [
        (key, *row, rank)
        for key, group in groups.items()
        for rank, row in enumerate(group[:-3:-1], 1)
    ]
    assert_rows(top_df, expected)


def test_lookup_join_is_null_safe(spark):
    left_df = make_df(spark, "key string, a int", [(None, 1), ("x", 2)])
    right_df = make_df(spark, "key string, b int", [(None, 3), ("y", 4)])
    assert_rows(
        lookup_join(left_df, right_df, ["key"], "left"), [(None, 1, 3), ("x", 2, None)]
    )


def test_skew_join_applies_between_aggregations_on_join_key(spark):
    skewed_df = spark.range(0, 60_000, 1, 8).withColumn(
        "key", expr("if(id % 3 = 0, 0, id)")
    )
    totals_df = skewed_df.groupBy("key").agg(count("*").alias("total"))
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, skew_join_conf):
        joined_df = (
            lookup_join(skewed_df, totals_df, ["key"])
            .groupBy("key", "total")
            .agg(F.max("id"))
        )
        assert len(joined_df.collect()) == 40_001
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()
