import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quillwake.llm import jaccard
from quillwake.llm.jaccard import (
    count_links,
    drop_near_duplicates,
    similarity_components,
)
from quillwake.llm.parity_sketches import BAND_MASK, Sketcher
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    mutate_text,
    make_random_text,
    with_conflicting_columns,
    tokenize_text,
)


def shingle_set(text: str | None, width: int) -> set:
    words = tokenize_text(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force(rows: list[tuple], width: int, threshold_pct: int) -> dict:
    shingles = {doc_id: shingle_set(text, width) for doc_id, text in rows}
    components = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        min_size, max_size = sorted((len(shingles[a]), len(shingles[b])))
        if min_size and 100 * min_size >= threshold_pct * max_size:
            overlap = len(shingles[a] & shingles[b])
            if 100 * overlap >= threshold_pct * (min_size + max_size - overlap):
                merged = components[a] | components[b]
                components.update(dict.fromkeys(merged, merged))
    return {
        doc_id: (len(shingles[doc_id]), min(component), len(component))
        for doc_id, component in components.items()
    }


def make_numbered_text(start: int, end: int) -> str:
    return " ".join(f"n{n}" for n in range(start, end))


def make_overlapping_documents() -> list[tuple]:
    texts = [
        mutate_text(make_random_text(n % 25, 10 + 12 * (n % 25)), n % 9, n)
        for n in range(250)
    ]
    texts += [mutate_text(make_random_text(77, 120), 1 + n % 4, n) for n in range(80)]
    texts += [
        f"{make_random_text(88, 60)} {make_random_text(n, n % 14)}"
        for n in range(100, 150)
    ]
    # A transitive chain with dissimilar ends, then pairs at and just below the 85% threshold.
    texts += [make_numbered_text(5 * n, 5 * n + 100) for n in range(25)]
    texts += [make_numbered_text(1000, 1020), make_numbered_text(1000, 1023)]
    texts += [make_numbered_text(2000, 2019), make_numbered_text(2000, 2022)]
    texts += [None, None, "", " ", "a", "A\n", "a b", "é", "É", "x x x x x", "x x x x"]
    return [((n * 211) % 509 - 9, text) for n, text in enumerate(texts)]


@pytest.mark.parametrize("width, percent", [(4, 85), (2, 60)])
def test_components_match_brute_force(spark, monkeypatch, width, percent):
    monkeypatch.setattr(jaccard, "_BLOCK_NODES", 4)
    rows = make_overlapping_documents()
    actual_df = similarity_components(
        make_documents_df(spark, rows), width, percent / 100
    ).drop("text")
    assert {row[0]: row[1:] for row in actual_df.collect()} == brute_force(
        rows, width, percent
    )


def test_counts_every_link_once(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "_BLOCK_NODES", 4)
    rows, long_text = make_overlapping_documents(), make_random_text(1, 50_000)
    rows += [
        *rows[::7],
        (None, rows[260][1]),
        (600, long_text),
        (601, mutate_text(long_text, 50, 1)),
    ]
    shingles = [shingle_set(text, 4) for _, text in rows]
    link_counts = Counter()
    for (a, shingles_a), (b, shingles_b) in combinations(enumerate(shingles), 2):
        overlap = len(shingles_a & shingles_b)
        if overlap and 100 * overlap >= 85 * (
            len(shingles_a) + len(shingles_b) - overlap
        ):
            link_counts.update((a, b))

    actual = count_links(
        with_conflicting_columns(make_documents_df(spark, rows), "n_links"), 4, 0.85
    ).collect()
    expected = Counter((*row, link_counts[n]) for n, row in enumerate(rows))
    assert Counter((row.doc_id, row.text, row.n_links) for row in actual) == expected
    assert_conflicting_columns_preserved(actual)


def test_count_links_handles_empty_input(spark):
    assert count_links(make_documents_df(spark, []), waves=1).collect() == []


@given(
    st.integers(1, 400), st.integers(0, 60), st.integers(0, 60), st.integers(50, 100)
)
@settings(database=None, deadline=None, max_examples=300)
def test_similar_sets_share_required_segments(overlap, left_only, right_only, percent):
    threshold = min(
        Fraction(percent, 100), Fraction(overlap, overlap + left_only + right_only)
    )
    texts = pa.array(
        [
            make_numbered_text(-left_only, overlap),
            make_numbered_text(0, overlap + right_only),
        ]
    )
    text_indices, keys, required_matches = Sketcher(1, threshold).segments(texts)
    matches_by_band = Counter(
        key & BAND_MASK
        for key in set(keys[text_indices == 0]) & set(keys[text_indices == 1])
    )
    assert any(
        n >= required_matches[keys & BAND_MASK == band].max()
        for band, n in matches_by_band.items()
    )


def test_deduplication_keeps_one_row_per_component(spark):
    long_text = make_random_text(1, 250_000)
    short_text = make_random_text(2, 50)
    rows = [
        (5, long_text),
        (4, mutate_text(long_text, 50, 1)),
        (None, short_text),
        (7, short_text),
        (7, short_text),
        (7, "own"),
    ]
    rows += [(None, "alone"), (8, None), (9, None), (10, "")]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "component_id", "first"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    actual = deduplicated_df.collect()
    assert Counter(row[:2] for row in actual) == Counter([rows[1], *rows[4:]])
    assert_conflicting_columns_preserved(actual)
