"""Extract arbitrary JSON documents from stored response bodies."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from quillwake.functions.json import is_json, to_single_line
from quillwake.operators.columns import with_pushdown_barrier


def json_documents(responses: DataFrame, column: str = "body") -> DataFrame:
    """Add `document`: the body on one line if it is exactly one JSON value, otherwise null."""
    body = col(column)
    return with_pushdown_barrier(
        responses, document=when(is_json(body), to_single_line(body))
    )
