"""Consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam 2018).

Assigning keys one at a time is sequential, but all keys in an arc of the hash ring behave the same.
Overflow is therefore planned from per-arc row counts, and each row's assignment is derived from its
rank within its arc. Rows are processed only with DataFrame functions.
"""

import hashlib
import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from quillwake.llm.batches import make_temp_name, with_struct_fields
from quillwake.llm.literals import count_at_most, literal_array
from quillwake.operators.joins import lookup_join
from quillwake.operators.ordered import with_running_aggregate
from quillwake.session import materialize

_BLOCK_ROWS = 1 << 16


def assign_shards(
    rows: DataFrame, key: str, shards: int, virtual_nodes: int = 256, slack: float = 0.0
) -> DataFrame:
    """Add `shard`, a contiguous `slot` index within it, and `home_shard`, which the key hashes to.

    A row is assigned to the owner of the next virtual node clockwise. If that shard is full, the
    row overflows clockwise to the first shard with capacity. No shard gets more than `1 + slack`
    times the mean row count, rounded up. With no slack, counts differ by at most one; more slack
    means fewer rows are reassigned when rows or shards are added.

    The result is independent of input order and partitioning. Null keys are treated like any other
    key, and a hot key overflows across as many shards and tasks as needed. Duplicate rows each get
    their own slot, and empty input gives empty output. `rows` is read once.
    """
    if shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual_nodes must be positive, and slack not negative"
        )
    positions, owners = zip(*_build_hash_ring(shards, virtual_nodes))
    hash_cols = [_to_hashable(col("row")[name], dtype) for name, dtype in rows.dtypes]
    ring_rows = rows.select(
        struct("*").alias("row"),
        (count_at_most(positions, "bigint", xxhash64(key)) % len(positions)).alias(
            "arc"
        ),
        monotonically_increasing_id().alias("serial"),
    ).withColumn("turn", xxhash64(lit("turn"), *hash_cols))
    ring_rows = materialize(ring_rows, "ring")

    arc_counts = dict(ring_rows.groupBy("arc").count().collect())
    loads = [arc_counts.get(arc, 0) for arc in range(len(positions))]
    shard_ranges = _plan_shard_ranges(
        owners, loads, _shard_capacities(sum(loads), shards, slack)
    )

    blocks = _assign_blocks(ring_rows, max(loads))
    ranked = with_running_aggregate(
        blocks, ["arc"], ["turn"], col("block"), "before", F.sum, lit(1)
    )
    arc_starts = literal_array([0, *accumulate(loads)], "bigint")
    rank = get(arc_starts, "arc") + coalesce("before", lit(0))
    shard_range = get(
        literal_array(shard_ranges, "struct<rank: bigint, shard: int, slot: bigint>"),
        count_at_most(
            [shard_range["rank"] for shard_range in shard_ranges], "bigint", col("rank")
        )
        - 1,
    )
    assignment = struct(
        "stretch.shard",
        (col("stretch.slot") + col("rank") - col("stretch.rank")).alias("slot"),
        get(literal_array(owners, "int"), "arc").alias("home_shard"),
    )
    name = make_temp_name()
    assigned = ranked.withColumn("rank", rank).withColumn("stretch", shard_range)
    return with_struct_fields(
        assigned.select("row.*", assignment.alias(name)), col(name)
    ).drop(name)


def _to_hashable(column: Column, data_type: str) -> Column:
    return (
        column.cast("string")
        if "map<" in data_type or "variant" in data_type
        else column
    )


def _assign_blocks(ring_rows: DataFrame, max_load: int) -> DataFrame:
    """Add `block`, a subpartition of the arc that is small enough for one task to rank.

    Blocks are ranges of the row hash `turn`. Duplicate rows share a hash, so large duplicate groups
    are salted by `serial` instead. Those rows are identical, so their order can't affect the result.
    """
    hot_hashes = ring_rows.groupBy("turn").count().filter(col("count") > _BLOCK_ROWS)
    hash_prefix = shiftright("turn", 63 - (max_load // _BLOCK_ROWS).bit_length())
    salt = pmod(xxhash64("serial"), ceil(col("count") / _BLOCK_ROWS))
    block = struct(hash_prefix, when(col("count").isNotNull(), col("turn")), salt)
    with_counts = lookup_join(
        ring_rows, materialize(hot_hashes, "crowds"), ["turn"], "left"
    )
    return with_counts.select("row", "arc", "turn", block.alias("block"))


def _build_hash_ring(shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """Return (position, shard) per virtual node, clockwise. New shards don't move existing nodes."""

    def hash_node(shard: int, node: int) -> int:
        return int.from_bytes(
            hashlib.sha256(f"{shard}/{node}".encode()).digest()[:8], signed=True
        )

    return sorted(
        (hash_node(s, node), s) for s in range(shards) for node in range(virtual_nodes)
    )


def _shard_capacities(total_rows: int, shards: int, slack: float) -> list[int]:
    base_capacity, remainder = divmod(
        total_rows + math.ceil(total_rows * slack), shards
    )
    return [base_capacity + (shard < remainder) for shard in range(shards)]


def _plan_shard_ranges(
    owners: Sequence[int], loads: list[int], capacities: list[int]
) -> list[dict]:
    """Return the starting `rank`, `shard` and starting `slot` of each assigned range of rows.

    Ranks number the rows globally in arc order. Each shard takes its own keys before any overflow,
    which minimises the number of rows assigned outside their home shard.
    """
    free_slots = list(capacities)
    unassigned = list(loads)
    arc_ends = list(accumulate(loads))
    shard_ranges = []

    def allocate_rows(arc: int, shard: int) -> None:
        if n_rows := min(unassigned[arc], free_slots[shard]):
            rank = arc_ends[arc] - unassigned[arc]
            slot = capacities[shard] - free_slots[shard]
            shard_ranges.append({"rank": rank, "shard": shard, "slot": slot})
            unassigned[arc] -= n_rows
            free_slots[shard] -= n_rows

    for arc, owner in enumerate(owners):
        allocate_rows(arc, owner)
    for arc in range(len(owners)):
        node = arc
        while unassigned[arc]:
            node = (node + 1) % len(owners)
            allocate_rows(arc, owners[node])
    return sorted(shard_ranges, key=lambda shard_range: shard_range["rank"])
