import math
from collections import Counter

import pytest

from quillwake.llm.backoff import score, train
from tests.llm.support import (
    make_documents_df,
    make_random_text,
    with_conflicting_columns,
    tokenize_text,
)


def brute_force(
    corpus: list[tuple], rows: list[tuple], order: int, held_out_count: int
) -> dict:
    def extract_ngrams(text):
        words = tokenize_text((text or "").lower())
        return [
            tuple(words[max(end - order, 0) : end]) for end in range(1, len(words) + 1)
        ]

    counts = Counter(
        ngram[n:]
        for _, text in corpus
        for ngram in extract_ngrams(text)
        for n in range(len(ngram) + 1)
    )

    def score_with_backoff(ngram):
        if not ngram:
            return 1 / max(counts[()] - held_out_count, 1)
        if counts[ngram] > held_out_count:
            return (counts[ngram] - held_out_count) / (
                counts[ngram[:-1]] - held_out_count
            )
        return 0.4 * score_with_backoff(ngram[1:])

    log_scores = dict.fromkeys((doc_id for doc_id, _ in rows), 0.0)
    for doc_id, text in rows:
        log_scores[doc_id] += sum(
            math.log10(score_with_backoff(ngram)) for ngram in extract_ngrams(text)
        )
    return log_scores


def test_scores_of_unseen_documents_match_brute_force(spark):
    corpus = [(n, make_random_text(n, 80, vocabulary=12)) for n in range(30)]
    rows = [(n, make_random_text(n, n - 20, vocabulary=14)) for n in range(20, 60)]
    actual = score(
        make_documents_df(spark, rows),
        train(make_documents_df(spark, corpus), 4),
        head_size=0,
    ).collect()
    expected = brute_force(corpus, rows, 4, 0)
    assert {row.doc_id: row.log10_score for row in actual} == pytest.approx(expected)


def test_leave_one_out_scoring_handles_edge_cases(spark):
    rows = [(n, make_random_text(n, 60, vocabulary=30)) for n in range(10, 30)]
    rows += [
        (1, None),
        (2, ""),
        (3, "Once É é"),
        (4, "w1 w2"),
        (4, "w1 w2"),
        (None, "w3\tw4"),
    ]
    rows += [(5, make_random_text(5, 250_000, vocabulary=100))]
    docs = with_conflicting_columns(make_documents_df(spark, rows), "gain", "n_words")
    actual = score(
        docs, train(docs, leave_one_out=True, waves=1), head_size=500, waves=3
    ).collect()

    expected = brute_force(rows, rows, 3, 1)
    assert {row.doc_id: row.log10_score for row in actual} == pytest.approx(expected)
    rows_by_id = {row.doc_id: row for row in actual}
    assert rows_by_id[1][1:] == rows_by_id[2][1:] == (0, 0.0, None)
    assert rows_by_id[4].perplexity == pytest.approx(10 ** (-expected[4] / 4))


def test_empty_tables(spark):
    model = train(make_documents_df(spark, []), order=2, waves=1)
    assert score(make_documents_df(spark, []), model, waves=1).collect() == []
    (row,) = score(make_documents_df(spark, [(1, "a b")]), model, waves=1).collect()
    assert row.log10_score == pytest.approx(math.log10(0.4**3))
