"""An exact set similarity join that avoids generating all pairs of sets sharing a frequent item.

Uses prefix filtering (Bayardo et al. 2007; Xiao et al. 2008). Items are sorted by ascending
frequency. If two sets must share n items, their first shared item is followed by at least n - 1 more
in both. Candidate pairs are therefore generated from each set's rarest items only, and frequent
items are only used to verify those candidates.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from quillwake.operators.joins import lookup_join
from quillwake.operators.ordered import with_running_aggregate
from quillwake.session import materialize

_SIGNATURE_COLUMNS = ["bits_0", "bits_1"]
_HOLDERS_PER_SALT = 2_000


def find_similar_sets(
    members: DataFrame, min_shared: int, min_jaccard: Fraction
) -> DataFrame:
    """Return all set pairs with at least `min_shared` common items and `min_jaccard` similarity.

    `members` has distinct rows of `owner` and `item`, and is read several times. The result has
    `owner_a` < `owner_b`, `shared` (intersection size) and `overlap` (Jaccard similarity).
    """

    def min_intersection(size_a: Column, size_b: Column) -> Column:
        jaccard_bound = _ceil_multiply(size_a + size_b, min_jaccard / (1 + min_jaccard))
        return greatest(jaccard_bound, lit(min_shared))

    ranked = materialize(_rank_members(members, min_shared), "ranked-members")
    size = col("size")
    remaining = col("remaining")

    # `a` is the smaller set of a pair. Salt frequent items to reduce join skew.
    num_salts = ceil(col("holders") / _HOLDERS_PER_SALT)
    small_prefixes = ranked.filter(
        remaining >= min_intersection(size, size)
    ).withColumn("salt", pmod(xxhash64("owner"), num_salts))
    large_prefixes = ranked.filter(
        (remaining >= min_shared) & (remaining >= _ceil_multiply(size, min_jaccard))
    ).withColumn("salt", explode(sequence(lit(0), num_salts - 1)))

    size_a, size_b = col("a.size"), col("b.size")
    # The signatures' Hamming distance is a lower bound on the size of the symmetric difference.
    hamming_distance = sum(
        expr(f"bit_count(a.{column} ^ b.{column})") for column in _SIGNATURE_COLUMNS
    )
    candidates = (
        small_prefixes.alias("a")
        .join(large_prefixes.alias("b"), ["item", "salt"])
        .filter(struct(size_a, "a.owner") < struct(size_b, "b.owner"))
        .filter(least("a.remaining", "b.remaining") >= min_intersection(size_a, size_b))
        .filter(
            size_a + size_b - hamming_distance >= 2 * min_intersection(size_a, size_b)
        )
        .select(
            col("a.owner").alias("small"),
            col("b.owner").alias("large"),
            (size_a + size_b).alias("sizes"),
            min_intersection(size_a, size_b).alias("needed"),
        )
        .distinct()
    )
    return (
        candidates.join(ranked.select(col("owner").alias("small"), "item"), "small")
        .join(ranked.select(col("owner").alias("large"), "item"), ["large", "item"])
        .groupBy("small", "large", "sizes", "needed")
        .agg(F.count("*").alias("shared"))
        .filter(col("shared") >= col("needed"))
        .select(
            least("small", "large").alias("owner_a"),
            greatest("small", "large").alias("owner_b"),
            "shared",
            (col("shared") / (col("sizes") - col("shared"))).alias("overlap"),
        )
    )


def _rank_members(members: DataFrame, min_shared: int) -> DataFrame:
    """Add the set's `size` and signature, and `remaining`: the suffix length including this item.

    Items are encoded as numeric IDs. Items found in only one set count towards its size, but are
    dropped because they cannot be shared.
    """
    item_counts = (
        members.groupBy("item")
        .agg(F.count("*").alias("holders"))
        .filter(col("holders") > 1)
        .withColumn("number", monotonically_increasing_id())
    )
    signature = (
        expr(f"bit_xor(if(bit div 64 = {index}, shiftleft(1L, bit % 64), 0))").alias(
            column
        )
        for index, column in enumerate(_SIGNATURE_COLUMNS)
    )
    set_stats = (
        members.withColumn(
            "bit", pmod(F.hash("item"), lit(64 * len(_SIGNATURE_COLUMNS)))
        )
        .groupBy("owner")
        .agg(F.count("*").alias("size"), *signature)
        .filter(col("size") >= min_shared)
    )
    shared_members = members.join(materialize(item_counts, "items"), "item").select(
        "owner", col("number").alias("item"), "holders"
    )
    order_by = [desc("holders"), "item"]
    block = struct(-col("holders"), shiftright("item", 16))
    ranked = with_running_aggregate(
        shared_members, ["owner"], order_by, block, "commoner", F.sum, lit(1)
    )
    remaining = coalesce("commoner", lit(0)) + 1
    return lookup_join(
        ranked.withColumn("remaining", remaining).drop("commoner"), set_stats, ["owner"]
    )


def _ceil_multiply(count: Column, ratio: Fraction) -> Column:
    scaled = count * ratio.numerator + (ratio.denominator - 1)
    return call_function("div", scaled, lit(ratio.denominator))
