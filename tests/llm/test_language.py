import random

import numpy as np
import pyarrow as pa
import pytest

from quillwake.llm.arrays import softmax
from quillwake.llm.language import (
    FtrlConfig,
    fit_temperature,
    identify_language,
    filter_by_language,
    train,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    with_conflicting_columns,
)

SCHEMA = "text string, lang string"
# Syllables for three synthetic languages.
SYLLABLES = {"aa": "ka lo mi ta ne", "bb": "sch ung ta ver ne", "cc": "до ми ра ну ль"}


def make_language_text(language: str, seed: int, num_words: int = 30) -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(num_words))


@pytest.fixture(scope="module")
def model(spark):
    class_sizes = {"aa": 400, "bb": 40, "cc": 12}
    rows = [
        (make_language_text(lang, n), lang)
        for lang, size in class_sizes.items()
        for n in range(size)
    ]
    rows += [
        (None, "aa"),
        ("", "bb"),
        ("123", "cc"),
        (make_language_text("aa", 0), None),
        *rows[:3],
    ]
    return train(
        with_conflicting_columns(spark.createDataFrame(rows, SCHEMA)), max_rows=90
    )


def test_identification_and_filtering_handle_edge_cases(spark, model):
    texts = [
        make_language_text("aa", 901),
        make_language_text("bb", 902, 150_000),
        *[make_language_text("cc", 903).upper()] * 2,
    ]
    texts += [None, "", "12 + 3 = 15 😀"]
    docs = with_conflicting_columns(
        make_documents_df(spark, [(None, text) for text in texts]), "score"
    )
    actual = identify_language(docs, model).collect()
    assert [row.lang_pred for row in actual] == [
        "aa",
        "bb",
        "cc",
        "cc",
        "und",
        "und",
        "und",
    ]
    assert [round(row.score) for row in actual] == [1, 1, 1, 1, 0, 0, 0]
    assert_conflicting_columns_preserved(actual)
    assert filter_by_language(docs, model).collect() == docs.collect()[:4]
    assert filter_by_language(docs, model, languages=["cc"]).count() == 2
    assert identify_language(make_documents_df(spark, []), model).collect() == []


def test_batch_predictions_match_single_row_predictions(model):
    texts = ["ta", "neka", "!", "ver ль"]
    single_row_scores = [model.predict(pa.array([text]))["score"][0] for text in texts]
    assert model.predict(pa.array(texts))["score"].tolist() == single_row_scores


def test_language_is_undetermined_without_training_labels(spark):
    docs = spark.createDataFrame([("some words", None)], SCHEMA)
    assert identify_language(docs, train(docs)).collect() == [
        ("some words", None, "und", 0.0)
    ]


def test_l1_penalty_zeroes_uninformative_features():
    targets = np.arange(200) % 2
    examples = [
        (np.array([y, 2 + n]), np.array([1.0, 0.1])) for n, y in enumerate(targets)
    ]
    weights = FtrlConfig(l1=0.5).fit(examples, targets, (202, 2))
    assert weights[:2].argmax(axis=1).tolist() == [0, 1] and not weights[2:].any()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = 2 * rng.standard_normal((4000, 3))
    targets = np.array([rng.choice(3, p=probs) for probs in softmax(logits)])
    assert fit_temperature(3 * logits, targets) == pytest.approx(3, rel=0.1)
