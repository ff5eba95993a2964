"""Validate the named corpus queries on sample data against SQL, brute force or held-out labels."""

import base64
import zlib
from collections import Counter
from hashlib import sha1, sha256

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from quillwake.llm import queries
from quillwake.sources.dataset import get_table_path
from tests.llm.test_bpe import make_tiktoken_encoder
from tests.llm.test_jaccard import brute_force as brute_force_components
from tests.support.compare import assert_rows, collect_rows


def read_column_by_id(
    data_dir: str, table_name: str, id_col: str, value_col: str
) -> dict:
    columns = pq.read_table(
        get_table_path(data_dir, table_name), columns=[id_col, value_col]
    ).to_pydict()
    return dict(zip(columns[id_col], columns[value_col]))


@pytest.fixture(scope="module")
def data_dir(sample):
    return sample("sf0.01")


@pytest.fixture(scope="module")
def texts(data_dir):
    return read_column_by_id(data_dir, "documents", "doc_id", "text")


def test_embedding_search_recall(spark, sample):
    embeddings = read_column_by_id(sample("sf0.1"), "embeddings", "vec_id", "embedding")
    ids = np.array(list(embeddings))
    vectors = np.array(list(embeddings.values()))
    expected = set()
    for query_index in np.flatnonzero(ids % 20 == 0):
        nearest = np.argsort(-(vectors @ vectors[query_index]))
        expected |= {
            (ids[query_index], neighbour_id)
            for neighbour_id in ids[nearest[nearest != query_index][:20]]
        }
    actual = collect_rows(
        queries.embedding_neighbours(spark, sample("sf0.1"))["query_id", "vec_id"]
    )
    assert len(actual) == len(expected) and len(expected & set(actual)) >= 0.95 * len(
        expected
    )


def test_shards_are_balanced_and_contain_all_documents(spark, data_dir, texts):
    rows = queries.document_shards(spark, data_dir).collect()
    payloads = {doc_id: text.encode() for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(payload) + 1, zlib.crc32(payload), "rows")
        for doc_id, payload in payloads.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    shard_sizes = Counter(row.shard for row in rows)
    assert (
        sorted(shard_sizes) == list(range(16))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )


def test_token_digests_match_tiktoken(spark, data_dir, texts):
    encode = make_tiktoken_encoder(queries.load_multilingual_codec())
    expected = [
        (
            doc_id,
            len(token_ids),
            sha256(token_ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in texts.items()
        for token_ids in [np.array(encode(text), "<u4")]
    ]
    assert_rows(queries.token_round_trips(spark, data_dir), expected)


def test_all_pages_round_trip_through_archive(spark, data_dir):
    expected = [
        (
            page_id,
            len(html.encode()),
            base64.b32encode(sha1(html.encode()).digest()).decode(),
        )
        for page_id, html in read_column_by_id(
            data_dir, "pages", "page_id", "html"
        ).items()
    ]
    assert_rows(
        queries.archived_pages(spark, data_dir).drop("record_type", "refers_to"),
        expected,
    )


def test_repeated_passages_match_reference_sql(spark, data_dir):
    documents = duckdb.connect().read_parquet(get_table_path(data_dir, "documents"))
    expected = documents.query("documents", queries.REPEATED_PASSAGES_SQL).fetchall()
    assert_rows(queries.repeated_passages(spark, data_dir), expected)


def test_near_duplicate_groups_match_brute_force(spark, data_dir, texts):
    expected = brute_force_components(list(texts.items()), 4, 85)
    actual_df = queries.near_duplicate_groups(spark, data_dir)
    assert_rows(actual_df, [(doc_id, *group) for doc_id, group in expected.items()])


def test_detects_copied_benchmark_items_with_few_false_positives(
    spark, data_dir, texts
):
    items = read_column_by_id(data_dir, "benchmark", "item_id", "text").values()
    contaminated_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    actual = queries.benchmark_leaks(spark, data_dir).filter("contaminated").collect()
    assert contaminated_ids <= {row.doc_id for row in actual} and 0 < len(
        actual
    ) <= 1.1 * len(contaminated_ids)


def test_toxicity_predictions_on_held_out_documents(spark, sample):
    labels = read_column_by_id(sample("sf0.1"), "labels", "doc_id", "toxic")
    rows = queries.toxicity_scores(spark, sample("sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert (
        confusion_matrix[1, 1] > 9 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 99 * confusion_matrix[0, 1]
    )


def test_language_predictions_on_held_out_documents(spark, data_dir):
    languages = read_column_by_id(data_dir, "documents", "doc_id", "lang")
    rows = queries.document_languages(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    accuracy = np.mean([row.lang_pred == languages[row.doc_id] for row in held_out])
    assert accuracy > 0.98
    assert np.mean([row.score for row in held_out]) == pytest.approx(accuracy, abs=0.04)
