"""Read and write an archive of JSON documents in JSON Lines format.

The `stored=true/` partition contains lines of `{"doc_id":7,"document":...}`. The `stored=false/`
partition lists rejected responses as `{"doc_id":8}`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, length, lit, regexp_extract

from quillwake.files import Location

DOCUMENTS = "stored=true"
REJECTED = "stored=false"

_DOC_ID_PREFIX = '{"doc_id":'
_DOCUMENT_PREFIX = ',"document":'


def json_sink(documents: DataFrame, path: str) -> None:
    """Overwrite the archive with rows of `doc_id` and `document` (null if rejected).

    Raises `FileExistsError` if the directory contains anything other than an existing archive.
    New lines are fully staged before the existing archive is removed.
    """
    archive_dir = Location(documents.sparkSession, path)
    if unexpected_entries := set(archive_dir.glob("[!_]*")) - {DOCUMENTS, REJECTED}:
        raise FileExistsError(
            f"{path} is no archive: it holds {min(unexpected_entries)}"
        )

    document_field = concat(lit(_DOCUMENT_PREFIX), "document")
    line = concat_ws(
        "", lit(_DOC_ID_PREFIX), col("doc_id").cast("string"), document_field, lit("}")
    )
    lines = documents.select(
        line.alias("value"), col("document").isNotNull().alias("stored")
    )
    with archive_dir.unused_sibling().passing_folder() as temp_dir:
        staging_dir = temp_dir / "lines"
        lines.write.partitionBy("stored").text(staging_dir.uri)
        truncate_writer = (
            lines.limit(0)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
        )
        truncate_writer.partitionBy("stored").text(path)
        staging_dir.move_files("stored=*/part-*", archive_dir)
    for partition in (DOCUMENTS, REJECTED):
        (archive_dir / partition).make_folder()


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archive as `doc_id`, `stored` and the verbatim text of each `document`."""
    doc_id_str = regexp_extract("value", r"-?[0-9]+", 0)
    doc_id = doc_id_str.cast("long").alias("doc_id")
    start = length(doc_id_str) + len(_DOC_ID_PREFIX + _DOCUMENT_PREFIX) + 1
    document = col("value").substr(start, length("value") - start).alias("document")

    stored_df, rejected_df = (
        spark.read.text(f"{path}/{partition}") for partition in (DOCUMENTS, REJECTED)
    )
    return stored_df.select(doc_id, lit(True).alias("stored"), document).union(
        rejected_df.select(doc_id, lit(False), lit(None))
    )
