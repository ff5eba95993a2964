"""Structure profiling for schemaless JSON responses."""

from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quillwake.functions.json import is_json
from quillwake.functions.outline import json_type, parse_json_structure, sanitize_key

_PATH_COUNTS_SCHEMA = (
    "path string, json_type string, occurrences bigint, responses bigint"
)
_KEY_ESCAPES = str.maketrans({"~": "~0", "/": "~1", "*": "~2"})


def profile_json_paths(responses: DataFrame) -> DataFrame:
    """Count occurrences of each (path, JSON type) pair and the responses that contain it.

    The root is `$`, an array element appends `/*`, and an object member appends `/` and its escaped
    key. Spark has no built-in for arbitrary-depth traversal, so tasks count the paths in Python.
    """
    return (
        responses.filter(is_json(col("body")))
        .select("body")
        .mapInArrow(_count_paths, _PATH_COUNTS_SCHEMA)
        .groupBy("path", "json_type")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.sum("responses").alias("responses"),
        )
    )


def _count_paths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        occurrences, response_counts = Counter(), Counter()
        for body in batch["body"].to_pylist():
            typed_paths = list(_iter_typed_paths(body))
            occurrences.update(typed_paths)
            response_counts.update(set(typed_paths))
        if occurrences:
            yield pa.record_batch(
                {
                    "path": [sanitize_key(path) for path, _ in occurrences],
                    "json_type": [type_name for _, type_name in occurrences],
                    "occurrences": list(occurrences.values()),
                    "responses": [response_counts[key] for key in occurrences],
                }
            )


def _iter_typed_paths(body: str) -> Iterator[tuple[str, str]]:
    stack = [("$", parse_json_structure(body))]
    while stack:
        path, value = stack.pop()
        yield path, json_type(value)
        if isinstance(value, dict):
            stack += [
                (f"{path}/{key.translate(_KEY_ESCAPES)}", v) for key, v in value.items()
            ]
        elif isinstance(value, list):
            stack += [(f"{path}/*", element) for element in value]
