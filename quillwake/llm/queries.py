"""Named queries, each applying one operator to a full table in a dataset directory.

Queries return digests rather than texts, so that two runs can be compared cheaply. Where a query
can be expressed in SQL, the adjacent `<QUERY>_SQL` constant holds the DuckDB equivalent.
"""

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from quillwake.llm import backoff, language, toxicity
from quillwake.llm.batches import apply_text_udf, with_struct_fields
from quillwake.llm.bpe import ByteCodec
from quillwake.llm.decontamination import flag_leaks
from quillwake.llm.jaccard import similarity_components
from quillwake.llm.neighbours import nearest_neighbours
from quillwake.llm.sharding import assign_shards
from quillwake.llm.substrings import remove_duplicate_substrings
from quillwake.llm.warc import read_archive, write_archive
from quillwake.session import create_scratch_dir
from quillwake.sources.dataset import get_table_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read(spark: SparkSession, data_dir: str, table: str, *columns: str) -> DataFrame:
    """Read a dataset table, optionally selecting only the given columns."""
    return spark.read.parquet(get_table_path(data_dir, table)).select(*columns or "*")


def load_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the benchmark items, treating each text as a question with no answer."""
    return read(spark, data_dir, "benchmark", "item_id", "text").toDF(
        "item_id", "question"
    )


def load_multilingual_codec(tokenizer_dir: str | None = None) -> ByteCodec:
    """Load the multilingual byte-level BPE codec from `tokenizer_dir`, or else $TOKENIZER_DIR."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {RANK_FILE}")
    return ByteCodec.from_file(os.path.join(directory, RANK_FILE))


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the document is in the given holdout fold. False if `doc_id` is null."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every twentieth embedding."""
    vectors = read(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(col("vec_id") % 20 == 0), k=20)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards whose row counts differ by at most one."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    docs = read(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    sharded = assign_shards(docs, "doc_id", shards=16)
    # With bounded loads, the key alone doesn't determine a row's shard after scaling to 17 shards.
    balance_policy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        *docs.columns, balance_policy, "shard", "slot", grown_shard, "home_shard"
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's token count, with digests of its token ids and their decoded bytes."""
    codec = load_multilingual_codec()

    def compute_digests(texts: pa.Array) -> dict:
        token_ids = codec.encode(texts)
        packed = (ids.values.to_numpy().astype("<u4") for ids in token_ids)
        decoded = codec.decode(token_ids).to_pylist()
        return {
            "n_tokens": token_ids.value_lengths().cast(pa.int64()),
            "ids_sha256": [hashlib.sha256(data).hexdigest() for data in packed],
            "decoded_sha256": [hashlib.sha256(data).hexdigest() for data in decoded],
        }

    fields = apply_text_udf(
        compute_digests, "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    )
    return with_struct_fields(
        read(spark, data_dir, "documents", "doc_id", "text"), fields
    ).drop("text")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a scratch WARC archive and read back the record metadata."""
    archive_dir = create_scratch_dir(spark, "archive")
    write_archive(read(spark, data_dir, "pages"), archive_dir)
    return read_archive(spark, archive_dir, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each text's words in duplicate 20-word windows, and hash the remaining words."""
    docs = remove_duplicate_substrings(
        read(spark, data_dir, "documents", "doc_id", "text"), window=20
    )
    normalised_text = regexp_replace(
        coalesce("text", lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )
    digest = sha2(trim(normalised_text), 256).alias("kept_sha256")
    return docs.select("doc_id", "n_words", "n_removed", digest)


REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n
    FROM split
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS content
    FROM words QUALIFY place + 19 <= n
), repeats AS (
    SELECT doc_id, place FROM windows
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept
    FROM words ANTI JOIN (SELECT doc_id, unnest(range(place, place + 20)) AS place FROM repeats)
        USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.85 over 4-word shingles."""
    docs = read(spark, data_dir, "documents", "doc_id", "text")
    return similarity_components(docs, shingle_words=4, threshold=0.85).drop("text")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked item count and maximum item overlap."""
    docs = read(spark, data_dir, "documents", "doc_id", "text")
    return flag_leaks(docs, load_benchmark_items(spark, data_dir)).select(
        "doc_id",
        "contaminated",
        size("leaks").alias("n_items"),
        coalesce(array_max("leaks.question_overlap"), lit(0.0)).alias("overlap"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text's toxicity with a model trained on the labels of 80% of the documents."""
    docs = read(spark, data_dir, "documents", "doc_id", "text")
    held_out = _in_fold(0, 5)
    model = toxicity.train(docs, read(spark, data_dir, "labels").filter(~held_out))
    return toxicity.score(docs.withColumn("held_out", held_out), model).drop("text")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each text's language with a model trained on 75% of the documents."""
    docs = read(spark, data_dir, "documents", "doc_id", "text", "lang")
    docs = docs.withColumn("held_out", _in_fold(2, 4))
    return language.identify_language(
        docs, language.train(docs.filter("NOT held_out"))
    ).drop("text", "lang")


def document_perplexities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text's leave-one-out perplexity under a trigram backoff model."""
    docs = read(spark, data_dir, "documents")
    return backoff.score(docs, backoff.train(docs, order=3, leave_one_out=True))
