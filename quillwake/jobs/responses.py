"""Archive saved HTTP responses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quillwake.findings import log_findings
from quillwake.operators.documents import json_documents
from quillwake.sinks.archive import REJECTED, json_sink, read_archive


def responses_to_archive(responses: DataFrame, target: str) -> DataFrame:
    """Overwrite the archive at `target` with the valid bodies and return the rejected `doc_id`s."""
    json_sink(json_documents(responses), target)
    archive = read_archive(responses.sparkSession, target)
    rejected = archive.filter(~col("stored")).select("doc_id")
    log_findings(rejected, "Responses that are not JSON", f"{target}/{REJECTED}")
    return rejected
