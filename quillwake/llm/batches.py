"""Apply vectorized functions to a DataFrame's text column in chunks of bounded byte size."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sha2,
    unhex,
)

from quillwake.llm.arrays import run_offsets
from quillwake.session import Materializer

# Arrays derived from a chunk can use up to 100 times its size in memory.
CHUNK_BYTES = 1 << 20


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return slices that each hold at most `chunk_bytes` of text, excluding their first row."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    return [
        slice(*bounds)
        for bounds in pairwise(run_offsets(np.cumsum(sizes) // chunk_bytes).tolist())
    ]


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch[row_slice] for row_slice in chunk_slices(batch[column]))


def sanitize_text(column: str = "text") -> Column:
    """Return the column as a string named `text`, replacing invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(col(column).cast("string")).alias("text")


def text_digest() -> Column:
    """Return the SHA-256 of `text` for use as a join key. Null is treated as an empty string."""
    return unhex(sha2(coalesce(sanitize_text(), lit("")), 256))


def map_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], Mapping], schema: str
) -> DataFrame:
    """Apply `func` to each chunk of `df`, which must have a `text` column.

    `func` returns the output rows as a mapping of column names to arrays.
    """

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (pa.record_batch(func(chunk)) for chunk in iter_chunks(batches))

    return df.mapInArrow(process_batches, schema)


def apply_text_udf(
    func: Callable[..., Mapping], fields_ddl: str, *extra_columns: Column
) -> Column:
    """Return a struct column whose fields `func` computes from chunked `text` and extra columns."""

    @arrow_udf(f"struct<{fields_ddl}>")
    def text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for row_slice in chunk_slices(columns[0]):
                result = func(*(column[row_slice] for column in columns))
                yield pa.record_batch(result).to_struct_array()

    # Mark the UDF nondeterministic so the optimizer doesn't call it again to filter on its result.
    return text_udf.asNondeterministic()(F.struct(sanitize_text(), *extra_columns))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any columns with the same names."""
    temp_name = make_temp_name()
    df = df.withColumn(temp_name, struct)
    fields = df.schema[temp_name].dataType.names
    return df.withColumns({field: col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


def with_lookup_fields(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    build_struct: Callable[[Column], Column],
) -> DataFrame:
    """Left join `lookup_df` on its `key` column and add the fields returned by `build_struct`.

    `build_struct` receives the matching lookup row as a struct, or null if there is no match.
    Lookup columns are nested in that struct, so they never collide with the columns of `df`.
    """
    key_alias = make_temp_name()
    lookup_alias = make_temp_name()
    joined = df.withColumn(key_alias, join_key).join(
        lookup_df.select(F.struct("*").alias(lookup_alias)),
        col(key_alias) == col(lookup_alias)["key"],
        "left",
    )
    return with_struct_fields(joined, build_struct(col(lookup_alias))).drop(
        key_alias, lookup_alias
    )


def compute_in_waves(
    materializer: Materializer, waves: int, compute_wave: Callable[[int], DataFrame]
) -> DataFrame:
    """Materialize `compute_wave(0)` to `compute_wave(waves - 1)` sequentially and union them.

    A shuffle larger than the corpus is hash-partitioned into waves (sequential passes), so that
    only one wave's shuffle files are on disk at a time. The number of waves does not affect the
    result.
    """
    return reduce(
        lambda acc, df: acc.union(df),
        [materializer(compute_wave(wave)) for wave in range(waves)],
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def make_temp_name() -> str:
    return f"_{uuid.uuid4().hex}"
