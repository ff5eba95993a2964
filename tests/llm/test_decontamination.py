import math
import random
from collections import Counter

import numpy as np
import pytest

from quillwake.llm.decontamination import decontaminate, flag_leaks
from quillwake.llm.wand import BlockMaxIndex, Postings, _PostingsCursor
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    mutate_text,
    make_random_text,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id bigint, question string, answer string"


def test_block_max_wand_matches_exhaustive_scoring(monkeypatch):
    rng = np.random.default_rng(0)
    items = [rng.zipf(1.4, rng.integers(3, 30)) % 300 for _ in range(600)]
    lengths = [len(item) for item in items]
    postings = Postings.bm25(np.concatenate(items), np.repeat(np.arange(600), lengths))
    index = BlockMaxIndex(postings, rng.uniform(7, 9, 600))
    doc_freqs = Counter(term for item in items for term in set(item))

    def score_bm25(query, item):
        length_norm = 1.2 * (0.25 + 0.75 * len(item) / np.mean(lengths))
        term_freqs = Counter(term for term in item if term in query)
        idf = {term: math.log(601 / (doc_freqs[term] + 0.5)) for term in term_freqs}
        return sum(
            idf[term] * tf * 2.2 / (tf + length_norm) for term, tf in term_freqs.items()
        )

    score_calls = []
    original_share = _PostingsCursor.share
    monkeypatch.setattr(
        _PostingsCursor,
        "share",
        lambda cursor: score_calls.append(1) or original_share(cursor),
    )
    num_hits = num_postings = 0
    for _ in range(30):
        query = set(rng.zipf(1.4, 25) % 300) & doc_freqs.keys()
        scores = {
            item_id: score_bm25(query, item) for item_id, item in enumerate(items)
        }
        expected = {
            item_id: score
            for item_id, score in scores.items()
            if score >= index.thresholds[item_id]
        }
        actual = dict(index.search(np.searchsorted(index.terms, list(query)).tolist()))
        assert actual == pytest.approx(expected)
        num_hits = num_hits + len(actual)
        num_postings = num_postings + sum(doc_freqs[term] for term in query)
    assert num_hits > 30 and len(score_calls) < num_postings / 3


@pytest.mark.parametrize("index_bytes", [1 << 20, 3000])
def test_retrieval_finds_all_leaks(spark, index_bytes):
    def extract_ngrams(text, ngram_size):
        words = text.split()
        return {
            tuple(words[n : n + ngram_size]) for n in range(len(words) - ngram_size + 1)
        }

    def is_leaked(question, text):
        trigrams = extract_ngrams(question, 3)
        return 2 * len(trigrams & extract_ngrams(text, 3)) >= len(
            trigrams
        ) or extract_ngrams(question, 13) & extract_ngrams(text, 13)

    rng = random.Random(0)
    questions = [make_random_text(n, 5 + 2 * n, vocabulary=200) for n in range(40)]
    rows = []
    for n in range(300):
        excerpt = mutate_text(questions[n % 40], rng.randrange(8), n)[
            : rng.randrange(20, 400)
        ]
        rows.append(
            (
                n,
                f"{make_random_text(n + 100, n)} {excerpt} {make_random_text(n + 500, n % 50)}",
            )
        )
    items = spark.createDataFrame(
        list(enumerate(questions)), "item_id int, question string"
    )

    actual = flag_leaks(
        make_documents_df(spark, rows), items, index_bytes=index_bytes
    ).collect()
    expected = {
        n: [n % 40] * bool(is_leaked(questions[n % 40], text)) for n, text in rows
    }
    assert {
        row.doc_id: [leak.item_id for leak in row.leaks] for row in actual
    } == expected
    assert 80 < sum(row.contaminated for row in actual) < 220


def test_handles_answers_formatting_and_edge_cases(spark):
    # Synthetic benchmark items.
    question = "Which moon of Vorlag is the coldest one?"
    items = [(1, question, "Tessily")] * 2
    items += [(None, make_random_text(1, 20), None), (3, None, "the end of it")]
    items = spark.createDataFrame(
        [*items, (4, "the coldest", ""), (5, "", None)], ITEM_SCHEMA
    )
    text_with_answer = "WHICH moon,\nof vorlag is the «coldest» one... Answer: tessily!"
    contaminated_rows = [
        (1, text_with_answer),
        (1, text_with_answer),
        (None, f"{make_random_text(2, 250_000)} {make_random_text(1, 20)}"),
    ]
    clean_rows = [
        (2, question),
        (3, "Tessily, the end of it"),
        (4, None),
        (5, ""),
        (5, ""),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, contaminated_rows + clean_rows), "leaks", "item_id"
    )

    flagged_rows = flag_leaks(docs, items).collect()
    overlaps = [
        (row.doc_id, leak.item_id, *leak[2:])
        for row in flagged_rows
        for leak in row.leaks
    ]
    assert Counter(overlaps) == {(1, 1, 1.0, 1.0): 2, (None, None, 1.0, None): 1}
    decontaminated_rows = decontaminate(docs, items).collect()
    assert Counter(row[:2] for row in decontaminated_rows) == Counter(clean_rows)
    assert_conflicting_columns_preserved(flagged_rows + decontaminated_rows)


def test_empty_benchmark_and_empty_corpus(spark):
    items = spark.createDataFrame([(1, make_random_text(1, 20), None)], ITEM_SCHEMA)
    assert (
        decontaminate(
            make_documents_df(spark, [(1, make_random_text(1, 20))]), items.limit(0)
        ).count()
        == 1
    )
    assert flag_leaks(make_documents_df(spark, []), items).collect() == []
