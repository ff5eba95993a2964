from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from quillwake.llm import substrings
from quillwake.llm.substrings import remove_duplicate_substrings
from quillwake.session import settings
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    mutate_text,
    make_random_text,
    with_conflicting_columns,
    tokenize_text,
)


def brute_force(rows: list[tuple], window: int) -> dict:
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        words, removed = tokenize_text(text), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        results[doc_id] = (
            len(words),
            len(removed),
            [w for n, w in enumerate(words) if n not in removed],
        )
    return results


@pytest.mark.parametrize("window, waves", [(1, 1), (6, 3), (20, 2)])
def test_matches_brute_force(spark, monkeypatch, window, waves):
    monkeypatch.setattr(substrings, "_FREQUENT_IN_CORPUS", 10)
    passage = make_random_text(0, 60)
    texts = [
        f"{make_random_text(n, n)}\n{passage}\t {make_random_text(n + 99, 30)}"
        for n in range(1, 40)
    ]
    texts += [mutate_text(make_random_text(500, 200), n % 7, n) for n in range(20)]
    texts += [make_random_text(n, 400, vocabulary=2) for n in range(5)]
    texts += [None, "", " \n", "la " * 3000, "la\xa0la", passage.upper()]
    rows = [((n * 37) % 101 - 50, text) for n, text in enumerate(texts)]

    # Use small Arrow batches so that buckets span batch boundaries.
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        result = remove_duplicate_substrings(
            make_documents_df(spark, rows), window, waves
        ).collect()
    actual = {
        row.doc_id: (row.n_words, row.n_removed, tokenize_text(row.text))
        for row in result
    }
    assert actual == brute_force(rows, window)


def test_handles_edge_case_rows_and_preserves_remaining_whitespace(spark):
    long_text = make_random_text(1, 300_000, vocabulary=10**9)
    rows = [
        (1, " a b c "),
        (1, " a b c "),
        (2, "x\n\na  b\tc y\n"),
        (None, "a b c"),
        (3, None),
    ]
    rows += [(4, f"{long_text} {long_text}")]
    result = remove_duplicate_substrings(
        with_conflicting_columns(make_documents_df(spark, rows, 6), "n_words"), 3
    ).collect()
    assert Counter(
        (r.doc_id, r.text, r.n_words, *map(tuple, r.removed)) for r in result
    ) == {
        (1, " a b c ", 3): 2,
        (2, "x\n\ny\n", 5, (1, 4)): 1,
        (None, "", 3, (0, 3)): 1,
        (3, None, 0): 1,
        (4, f"{long_text} ", 600_000, (300_000, 600_000)): 1,
    }
    assert_conflicting_columns_preserved(result)
    assert remove_duplicate_substrings(make_documents_df(spark, [])).collect() == []


def test_shared_boilerplate_does_not_skew_buckets(spark):
    texts = [
        f"{make_random_text(n, 25)} {make_random_text(-1, 30)} {make_random_text(n + 5000, 25)}"
        for n in range(2, 1502)
    ]
    frequent_slots = substrings._frequent_ngram_slots(
        make_documents_df(spark, [(0, text) for text in texts]), 4
    )
    batch = pa.record_batch(
        {"doc": np.arange(1500), "variant": np.zeros(1500), "text": texts}
    )
    buckets = substrings._RunSplitter(20, 4, frequent_slots, 0, 1).runs(batch)["bucket"]
    assert max(Counter(buckets.tolist()).values()) < 20
