"""A lookup join that stays parallel when the join key is skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Add the non-key columns of `lookup` to `df` using a null-safe join on `keys`.

    Spark broadcasts a table that it knows to be small. Otherwise, adaptive query execution splits a
    skewed key across tasks, unless the join shares its shuffle with an upstream or downstream
    aggregation. Joining on a struct of the keys forces a separate shuffle for the join.
    """
    join_key = struct(*keys)
    keyed_lookup = lookup.withColumn("_key", join_key).drop(*keys)
    return df.join(keyed_lookup, join_key == col("_key"), how).drop("_key")
