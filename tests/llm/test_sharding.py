from bisect import bisect_right
from collections import Counter

import pytest
from pyspark.sql.functions import lit, xxhash64

from quillwake.llm import sharding
from quillwake.llm.sharding import assign_shards
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)


def assert_balanced_and_gapless(rows, num_shards):
    shard_sizes = Counter(row.shard for row in rows)
    assert (
        max(shard_sizes.values())
        - min(shard_sizes[shard] for shard in range(num_shards))
        <= 1
    )
    expected_slots = {
        (shard, slot)
        for shard in range(num_shards)
        for slot in range(shard_sizes[shard])
    }
    assert {(row.shard, row.slot) for row in rows} == expected_slots


def test_matches_sequential_assignment(spark, monkeypatch):
    monkeypatch.setattr(sharding, "_BLOCK_ROWS", 8)
    keys_df = spark.range(1003)
    ring = sharding._build_hash_ring(5, 4)
    hashed_keys = keys_df.select(
        "id", xxhash64("id"), xxhash64(lit("turn"), "id")
    ).collect()
    queue = sorted(
        (bisect_right(ring, (key_hash, 5)) % len(ring), priority, key)
        for key, key_hash, priority in hashed_keys
    )

    expected, shard_sizes = {}, Counter()
    for max_probes in (1, len(ring)):
        for ring_index, _, key in queue:
            for _, shard in (ring[ring_index:] + ring[:ring_index])[:max_probes]:
                if key not in expected and shard_sizes[shard] < 200 + (shard < 3):
                    expected[key] = shard, shard_sizes[shard]
                    shard_sizes[shard] += 1

    rows = assign_shards(keys_df.repartition(7), "id", 5, virtual_nodes=4).collect()
    assert {row.id: (row.shard, row.slot) for row in rows} == expected


@pytest.mark.parametrize("slack, most_moved", [(0, 0.13), (0.25, 0.08)])
def test_adding_a_shard_reassigns_few_rows(spark, slack, most_moved):
    before, after = (
        dict(
            assign_shards(spark.range(20_000), "id", n, slack=slack)[
                "id", "shard"
            ].collect()
        )
        for n in (16, 17)
    )
    assert sum(before[key] != after[key] for key in before) / 20_000 < most_moved
    assert max(Counter(before.values()).values()) <= 1250 * (1 + slack)


def test_balances_skewed_null_and_duplicate_keys(spark):
    rows = (
        [(7, {"n": n}) for n in range(100)]
        + [(None, None)] * 30
        + [(n, {}) for n in range(41)]
    )
    df = with_conflicting_columns(
        spark.createDataFrame(rows, "id int, m map<string, int>"), "slot"
    )
    actual = assign_shards(df, "id", 16).collect()
    assert Counter(row.id for row in actual) == Counter(key for key, _ in rows)
    assert_balanced_and_gapless(actual, 16)
    assert_conflicting_columns_preserved(actual)


def test_hot_key_is_split_into_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(sharding, "_BLOCK_ROWS", 50)
    priority_expr = "xxhash64(greatest(id, 1000)) AS turn"
    hashed_df = spark.range(3000).selectExpr(
        "id AS row", "0 AS arc", "id AS serial", priority_expr
    )
    block_sizes = Counter(
        row.block for row in sharding._assign_blocks(hashed_df, 3000).collect()
    )
    assert sum(block_sizes.values()) == 3000
    assert max(block_sizes.values()) <= 100


def test_assignment_is_order_independent_with_hot_keys_and_map_columns(
    spark, monkeypatch
):
    monkeypatch.setattr(sharding, "_BLOCK_ROWS", 8)
    rows = [(7, {"n": n % 3}) for n in range(90)] + [
        (n % 9, {"n": n}) for n in range(60)
    ]

    def collect_assignments(input_rows: list[tuple]) -> list[tuple]:
        df = spark.createDataFrame(input_rows, "id int, m map<string, int>")
        actual = assign_shards(df, "id", 4, virtual_nodes=2).collect()
        assert_balanced_and_gapless(actual, 4)
        return sorted((row.shard, row.slot, row.id, row.m["n"]) for row in actual)

    assert collect_assignments(rows) == collect_assignments(rows[::-1])


def test_handles_fewer_rows_than_shards_and_empty_input(spark):
    assert_balanced_and_gapless(assign_shards(spark.range(3), "id", 16).collect(), 16)
    assert assign_shards(spark.range(0), "id", 16).collect() == []


def test_plan_has_no_python_udfs_or_single_partition_shuffle(spark, capsys):
    assign_shards(spark.range(10), "id", 2).explain()
    plan = capsys.readouterr().out
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "RDD", "SinglePartition")
    )
