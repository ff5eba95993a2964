"""Write pages to a sharded WARC archive with byte-for-byte reproducible output.

An archive is a folder of `pages-<shard>-<number>.warc.gz` files and a JSON Lines `manifest` that
lists them. Tasks write to temporary paths and rename each file on completion. Retries produce the
same files, so writes are idempotent. The manifest is committed last, also by rename, and is the
only source of truth for readers.
"""

import gzip
import hashlib
import math
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    length,
    lit,
    lpad,
    md5,
    pmod,
    sha2,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from quillwake.files import Location
from quillwake.llm import warc_format
from quillwake.llm.batches import (
    CHUNK_BYTES,
    iter_chunks,
    get_shuffle_partitions,
    sanitize_text,
)
from quillwake.llm.literals import count_at_most
from quillwake.operators.joins import lookup_join
from quillwake.session import workspace

MANIFEST_SCHEMA = pa.schema(
    {
        "file": "string",
        "shard": "int32",
        "pages": "int64",
        "bytes": "int64",
        "sha256": "string",
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "file": "string",
        "record_id": "string",
        "record_type": "string",
        "page_id": "int64",
        "url": "string",
        "payload": "binary",
        "payload_bytes": "int64",
        "payload_digest": "string",
        "refers_to": "int64",
    }
)

_HEADER_BYTES = 500
_SORT_KEY_URL_CHARS = 200
_SAMPLES_PER_SHARD = 16
_MAX_SHARDS = 20_000


def write_archive(
    pages: DataFrame,
    folder: str,
    date: str = "1970-01-01T00:00:00Z",
    file_bytes: int = 1_000_000_000,
    shards: int | None = None,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write a record for each row of (`page_id`, `url`, `html`) and return the manifest.

    Records are sorted by URL and range-partitioned into `shards` shards of similar size; the
    default count scales with data volume. A file rolls over once it reaches `file_bytes` compressed
    bytes. Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the
    largest id becomes the response record and the rest become revisit records. `date` is the
    capture time of all records.

    A null `html` becomes an empty payload, a null or empty URL becomes `about:blank`, and a null id
    ranks lowest. Duplicate rows each get a record, but only the first can be a revisit target.
    Other columns are ignored. Empty input produces an empty manifest. Raises FileExistsError if
    the folder already has a manifest.
    """
    spark = pages.sparkSession
    target = Location(spark, folder)
    if (target / "manifest").exists():
        raise FileExistsError(f"{target.uri} already holds an archive")
    target.make_folder()

    records = _with_digest_and_sort_key(pages)
    with workspace(spark, "warc") as store:
        index = store(records.withColumn("size", length("payload")).drop("payload"))
        boundaries = _compute_range_boundaries(index, shards)
        # Union in reference rows that sort just before each duplicate page and identify its
        # original. A join would shuffle the payloads a second time.
        manifest = (
            records.drop("digest")
            .unionByName(
                _find_revisit_originals(index, min_revisit_bytes),
                allowMissingColumns=True,
            )
            .withColumn("shard", count_at_most(boundaries, "string", col("key")))
            .repartition(len(boundaries) + 1, "shard")
            .sortWithinPartitions("shard", "key", col("original").isNull())
            .mapInArrow(
                _WarcWriter(target.uri, date, file_bytes).write,
                from_arrow_schema(MANIFEST_SCHEMA),
            )
        )
        temp_manifest = target / f"manifest.{uuid.uuid4().hex}.tmp"
        manifest.repartition(1).sortWithinPartitions("file").write.json(
            temp_manifest.uri
        )
    temp_manifest.move_to(target / "manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.json(
        f"{folder}/manifest", from_arrow_schema(MANIFEST_SCHEMA), mode="FAILFAST"
    )


def read_archive(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read one `RECORD_SCHEMA` row per page, failing on corrupt or missing records.

    `payload_bytes` and `payload_digest` describe the full payload. Revisits have a null `payload`
    and the original page's id in `refers_to`. If `payloads` is false, `payload` is always null.
    """
    uri = Location(spark, folder).uri

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_file(uri, entry, payloads)

    manifest = read_manifest(spark, folder)
    return manifest.repartition(get_shuffle_partitions(manifest)).mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def _with_digest_and_sort_key(pages: DataFrame) -> DataFrame:
    """Normalize pages and add a payload `digest` and a sort `key` shared only by duplicate rows."""
    sort_key = concat_ws(
        " ",
        substring("url", 1, _SORT_KEY_URL_CHARS),
        lpad(F.hex("page_id"), 16, "0"),
        md5(concat_ws(" ", "digest", "url")),
    )
    return (
        pages.select(
            col("page_id").cast("bigint"),
            sanitize_text("url").alias("url"),
            coalesce(col("html").cast("string"), lit(""))
            .cast("binary")
            .alias("payload"),
        )
        .withColumn("digest", sha2("payload", 256))
        .withColumn("key", sort_key)
    )


def _find_revisit_originals(index: DataFrame, min_bytes: int) -> DataFrame:
    """Map each `key` with a duplicate payload to its `original`. Originals map to themselves."""
    eligible = index.where(col("size") >= min_bytes)
    originals = (
        eligible.groupBy("digest")
        .agg(
            F.max(struct("page_id", "key", "url")).alias("original"),
            count("*").alias("n"),
        )
        .where("n > 1")
    )
    return (
        lookup_join(eligible, originals, ["digest"])
        .select("key", "original")
        .distinct()
    )


def _compute_range_boundaries(index: DataFrame, shards: int | None) -> list[str]:
    """Return the boundary keys for range-partitioning records into shards.

    Spark's range partitioner samples randomly, so its boundaries differ between runs. This samples
    a few keys per shard deterministically by hash, weighted by record size.
    """
    record_bytes = col("size").cast("bigint") + _HEADER_BYTES
    total_bytes = index.agg(F.sum(record_bytes)).first()[0] or 1
    if shards is None:
        min_parallelism = min(math.ceil(total_bytes / 2**20), 64)
        shards = min(max(math.ceil(total_bytes / 2**32), min_parallelism), _MAX_SHARDS)
    sample_interval = math.ceil(total_bytes / (shards * _SAMPLES_PER_SHARD))
    sampled = index.where(pmod(xxhash64("key"), lit(sample_interval)) < record_bytes)
    keys = sorted(row.key for row in sampled.select("key").distinct().collect())
    return sorted(
        {keys[len(keys) * shard // shards] for shard in range(1, shards) if keys}
    )


@dataclass(frozen=True)
class _WarcWriter:
    uri: str
    date: str
    file_bytes: int

    def write(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            chunk.to_pylist() for chunk in iter_chunks(batches, "payload")
        )
        for shard, shard_rows in groupby(rows, itemgetter("shard")):
            records = self._records(shard_rows)
            for file_index, first_record in enumerate(records):
                entry = self._write_file(
                    shard, file_index, chain([first_record], records)
                )
                yield pa.RecordBatch.from_pylist([entry], MANIFEST_SCHEMA)

    def _records(self, rows: Iterable[dict]) -> Iterator[bytes]:
        for key, group in groupby(rows, itemgetter("key")):
            first_row = next(group)
            original = first_row["original"]
            for duplicate_index, page in enumerate(
                group if original else chain([first_row], group)
            ):
                is_revisit = original and (duplicate_index or original["key"] != key)
                yield warc_format.build_page_record(
                    page, duplicate_index, is_revisit and original, self.date
                )

    def _write_file(
        self, shard: int, file_index: int, records: Iterator[bytes]
    ) -> dict:
        """Write records until the file reaches `file_bytes`, and return its manifest entry."""
        fs, folder = _resolve_file_system(self.uri)
        name = f"pages-{shard:05}-{file_index:05}.warc.gz"
        temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}.tmp"
        warcinfo = warc_format.build_warcinfo_record(name, self.date)
        digest, page_count = hashlib.sha256(warcinfo), 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=CHUNK_BYTES
        ) as stream:
            size = stream.write(warcinfo)
            for record in records:
                digest.update(record)
                size += stream.write(record)
                page_count += 1
                if size >= self.file_bytes:
                    break
        fs.move(temp_path, f"{folder}/{name}")
        return dict(
            file=name,
            shard=shard,
            pages=page_count,
            bytes=size,
            sha256=digest.hexdigest(),
        )


def _read_file(uri: str, entry: dict, payloads: bool) -> Iterator[pa.RecordBatch]:
    fs, folder = _resolve_file_system(uri)
    overrides = {"file": entry["file"]} | ({} if payloads else {"payload": None})
    buffer, buffered_bytes, page_count = [], 0, 0
    with fs.open_input_stream(f"{folder}/{entry['file']}", compression=None) as stream:
        for page in warc_format.read_pages(gzip.GzipFile(fileobj=stream, mode="rb")):
            page_count += 1
            buffer.append(page | overrides)
            buffered_bytes += page["payload_bytes"] + _HEADER_BYTES
            if buffered_bytes >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)
                buffer, buffered_bytes = [], 0
    if page_count != entry["pages"]:
        raise ValueError(
            f"{entry['file']} has {page_count} of its {entry['pages']} pages"
        )
    yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI to an Arrow file system and path, since tasks have no JVM gateway."""
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
