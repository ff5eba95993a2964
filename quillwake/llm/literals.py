"""Bounded array literals embedded in the query plan, and binary search using only SQL functions."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, from_json, get, lit, struct, when


def literal_array(values: Sequence, element_type: str) -> Column:
    """Build an array from a single literal. `F.lit` would create one expression per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def count_at_most(sorted_values: Sequence, element_type: str, value: Column) -> Column:
    """Count the elements of `sorted_values` that are at most `value`, using binary search."""
    array_col = literal_array(sorted_values, element_type)
    steps = [1 << bit for bit in reversed(range(len(sorted_values).bit_length()))]

    def advance(state: Column, step: Column) -> Column:
        next_count = state["count"] + step
        can_advance = get(array_col, next_count - 1) <= state["value"]
        return when(can_advance, state.withField("count", next_count)).otherwise(state)

    initial_state = struct(lit(0).alias("count"), value.alias("value"))
    return aggregate(literal_array(steps, "int"), initial_state, advance)["count"]
