import random
from collections import Counter

import pytest

from quillwake.llm.sampling import draw_sample, text_metadata_columns
from quillwake.llm.toxicity import score, train
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_random_text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"
# Made-up insults.
INSULTS = ["snarkface", "gloopbrain", "mudwhistle"]


def make_message(seed: int, insults: list[str]) -> str:
    return " ".join(
        [
            make_random_text(seed, 60),
            *random.Random(seed).sample(insults, min(2, len(insults))),
        ]
    )


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, int(n % 8 == 0)) for n in range(400)]
    docs = [(n, make_message(n, INSULTS * toxic)) for n, toxic in labels]
    docs += [(400, None), (401, ""), (None, "snarkface"), (402, "!!!"), *docs[:9]]
    labels += [(400, 1), (401, 0), (None, 0), (402, 0), (3, None), (8, 0), (999, 1)]
    docs = with_conflicting_columns(make_documents_df(spark, docs))
    return train(docs, spark.createDataFrame(labels, LABEL_SCHEMA))


def test_detects_unseen_misspellings_from_subwords(spark, model):
    misspelled = ["SNARKFACEE", "gloopbrainz!", "mudwhistl3"]
    rows = [(n, make_message(n, misspelled * (n % 2))) for n in range(1000, 1100)]
    result = score(make_documents_df(spark, rows), model).collect()
    assert [row.predicted for row in result] == [n % 2 for n, _ in rows]


def test_scores_edge_case_rows(spark, model):
    texts = [
        None,
        "",
        "?!",
        make_random_text(1, 250_000),
        *[f"{make_message(2, INSULTS)} " * 3000] * 2,
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(None, text) for text in texts]), "score"
    )
    result = score(docs_df, model).collect()
    assert [row.predicted for row in result] == [0, 0, 0, 0, 1, 1]
    assert (
        0 < result[0].score == result[1].score
        and result[4].score == result[5].score <= 1
    )
    assert_conflicting_columns_preserved(result)
    assert score(make_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize("labels, low, high", [([], 0.5, 0.5), ([(1, 0)], 0, 0.1)])
def test_trains_with_no_labels_or_single_class(spark, labels, low, high):
    docs_df = make_documents_df(spark, [(1, "some words")])
    model = train(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert low <= score(docs_df, model).first().score <= high


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    docs_df = make_documents_df(spark, [(n, f"text {n:04}") for n in range(2000)])
    samples = [
        draw_sample(
            df,
            df.select(*text_metadata_columns(), (df.doc_id < 200).alias("label")),
            300,
            1800,
        )
        for df in (docs_df, docs_df.repartition(5))
    ]
    assert samples[0].texts.equals(samples[1].texts) and len(samples[0].texts) == 200
    assert min(Counter(samples[0].targets).values()) > 80
    assert samples[0].weights[samples[0].targets == 1].sum() == pytest.approx(20)
