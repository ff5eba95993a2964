"""Test helpers for building small synthetic corpora from random tokens."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that the operators use for their internal columns, and one that needs quoting.
CONFLICTING_COLUMNS = (
    "key node n row label doc start count rank arc turn gram shard_ _block a.b".split()
)


def tokenize_text(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def mutate_text(text: str, num_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = [f"e{rng.randrange(10**6)}"]
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(
        num_partitions
    )


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: lit("own") for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def assert_conflicting_columns_preserved(rows: list) -> None:
    assert all(row[name] == "own" for row in rows for name in CONFLICTING_COLUMNS)
