import base64
import gzip
import hashlib
import re
import zlib

import pytest
from pyspark.errors import PythonException

from quillwake.llm.warc import read_archive, write_archive
from tests.llm.support import make_random_text, with_conflicting_columns

SCHEMA = "page_id bigint, url string, html string"
# Synthetic pages. The second payload mimics a WARC record boundary.
EDGE_CASE_PAGES = [
    (1, "http://example.org/é a\r\nWARC-Type: revisit", "<p>é漢</p>"),
    (2, None, "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (3, "", None),
    (4, "http://example.org/empty", ""),
    (5, "http://example.org/long", "long " * 600_000),
    (-6, "http://example.org/z", "same"),
    (None, "http://example.org/y", "same"),
    (7, "http://example.org/a", "same"),
    (7, "http://example.org/a", "same"),
]


def split_gzip_members(data: bytes) -> list[bytes]:
    members = []
    while data:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(data))
        data = decompressor.unused_data
    return members


def test_edge_case_pages_round_trip(spark, tmp_path):
    archive_dir = str(tmp_path / "an archive")
    pages_df = with_conflicting_columns(
        spark.createDataFrame(EDGE_CASE_PAGES, SCHEMA), "payload", "digest"
    )
    write_archive(pages_df, archive_dir)
    records = read_archive(spark, archive_dir).collect()

    expected = []
    for (page_id, _, html), refers_to in zip(
        EDGE_CASE_PAGES, [None, None, 4, None, None, 7, 7, 7, None]
    ):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_payload = ("revisit", None) if refers_to else ("response", payload)
        expected.append((page_id, *type_and_payload, len(payload), digest, refers_to))
    columns = (
        "page_id record_type payload payload_bytes payload_digest refers_to".split()
    )
    actual = [tuple(record[name] for name in columns) for record in records]
    assert len(actual) == len(expected) and set(actual) == set(expected)

    response_ids = {
        record.record_id for record in records if record.record_type == "response"
    }
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*/*.gz")
    )
    assert set(re.findall(r"WARC-Refers-To: (\S+)", content.decode())) < response_ids
    assert len({record.record_id for record in records}) == len(records)


def test_files_are_sorted_size_bounded_deterministic_and_match_manifest(
    spark, tmp_path
):
    rows = [
        (n, f"http://example.org/{n * 37 % 300:03}", make_random_text(n % 250, 150))
        for n in range(300)
    ]
    runs = []
    for name, num_partitions in (("one", 1), ("two", 5)):
        pages_df = spark.createDataFrame(rows, SCHEMA).repartition(num_partitions)
        manifest = write_archive(
            pages_df, str(tmp_path / name), file_bytes=20_000, shards=3
        ).collect()
        runs.append(
            {row.file: (tmp_path / name / row.file).read_bytes() for row in manifest}
        )
    assert runs[0] == runs[1]
    assert {path.name for path in (tmp_path / "two").iterdir()} == {
        "manifest",
        *runs[1],
    }

    assert {row.shard for row in manifest} == {0, 1, 2}
    assert all(
        row.sha256 == hashlib.sha256(runs[1][row.file]).hexdigest() for row in manifest
    )
    assert all(row.bytes == len(runs[1][row.file]) < 21_500 for row in manifest)
    assert sum(row.bytes < 20_000 for row in manifest) <= 3 < len(manifest)
    records = [
        record
        for name in sorted(runs[1])
        for record in split_gzip_members(runs[1][name])[1:]
    ]
    urls = [
        re.search(rb"WARC-Target-URI: (\S+)", record)[1].decode() for record in records
    ]
    assert urls == sorted(url for _, url, _ in rows)


def test_skips_revisits_for_small_payloads_and_detects_corruption(spark, tmp_path):
    pages_df = spark.createDataFrame([(1, "u", "tiny"), (2, "u", "tiny")], SCHEMA)
    write_archive(pages_df, str(tmp_path), min_revisit_bytes=5)
    assert [row.payload for row in read_archive(spark, str(tmp_path)).collect()] == [
        b"tiny"
    ] * 2

    # Deliberately corrupt the payloads.
    (file,) = tmp_path.glob("*.gz")
    file.write_bytes(
        gzip.compress(gzip.decompress(file.read_bytes()).replace(b"tiny", b"tidy"))
    )
    with pytest.raises(PythonException, match="damaged"):
        read_archive(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_archive_and_rejects_overwrite(spark, tmp_path):
    pages_df = spark.createDataFrame([], SCHEMA)
    assert write_archive(pages_df, str(tmp_path)).collect() == []
    assert read_archive(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_archive(pages_df, str(tmp_path))
