from collections import Counter

import pytest

import corpus_pipeline
from quillwake.llm.queries import load_multilingual_codec
from quillwake.session import materialize
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.llm.test_bpe import make_tiktoken_encoder
from tests.llm.test_language import make_language_text

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
ITEM = make_language_text("aa", 100, 18)
PASSAGE = make_language_text("aa", 101, 60)
BASE = make_language_text("bb", 102, 200)


def make_row(doc_id: int | None, text: str | None, lang: str | None = None) -> tuple:
    return doc_id, text, lang, None, len(text or "")


@pytest.fixture
def data_dir(spark, tmp_path):
    items = spark.createDataFrame([(1, ITEM), (2, None)], "item_id bigint, text string")
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_applies_all_stages_and_preserves_clean_rows(spark, data_dir):
    unique_texts = [make_language_text("aa", seed, 80) for seed in range(200, 204)]
    clean_rows = [
        make_row(n, make_language_text(lang, n), lang)
        for n, lang in enumerate(["aa", "bb"] * 20)
    ]
    clean_rows += [
        make_row(None, unique_texts[0]),
        make_row(40, make_language_text("bb", 40, 150_000)),
        make_row(41, BASE),
    ]
    clean_rows += [make_row(42, f"{unique_texts[1]}\n{PASSAGE}")]
    dirty_rows = [
        make_row(50, None),
        make_row(51, ""),
        make_row(52, "12345 !!!"),
        clean_rows[0],
        make_row(53, BASE),
    ]
    dirty_rows += [
        make_row(54, f"{BASE} nenene"),
        make_row(55, f"{PASSAGE}\n{unique_texts[2]}"),
        make_row(56, PASSAGE),
    ]
    dirty_rows += [make_row(57, f"{unique_texts[3]} {ITEM}")]
    docs = with_conflicting_columns(
        spark.createDataFrame(dirty_rows + clean_rows, SCHEMA), "score", "n_removed"
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")

    actual = corpus_pipeline.run(spark, data_dir).collect()
    encode = make_tiktoken_encoder(load_multilingual_codec())
    retained_rows = [*clean_rows, make_row(55, unique_texts[2])]
    expected = [
        (doc_id, len(text), *encode(text)) for doc_id, text, *_ in retained_rows
    ]
    assert Counter(
        (row.doc_id, row.n_chars, *row.token_ids) for row in actual
    ) == Counter(expected)
    assert_conflicting_columns_preserved(actual)
    assert {(row.score, row.n_removed) for row in actual} == {("own", "own")}


def test_empty_input_preserves_schema_between_stages(spark, data_dir):
    docs = empty_df = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == empty_df.dtypes
        docs = materialize(stage(spark, docs, data_dir), "stage")
    assert docs.collect() == []


def test_language_filter_without_labels_drops_only_texts_without_letters(
    spark, data_dir
):
    docs = spark.createDataFrame(
        [make_row(1, "é"), make_row(2, "123"), make_row(3, None)], SCHEMA
    )
    assert corpus_pipeline.keep_known_languages(spark, docs, data_dir).collect() == [
        make_row(1, "é")
    ]
