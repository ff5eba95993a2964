import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from quillwake.llm.arrays import sliding_minima
from quillwake.llm.batches import chunk_slices
from quillwake.llm.words import Words
from tests.llm.support import tokenize_text

TEXTS = st.lists(
    st.none() | st.text("ab \t\n\x0b\x1f\x00\xa0é漢😀", max_size=60), max_size=6
)


def to_word_lists(words: Words) -> list[list[str]]:
    indices = np.arange(words.bounds[-1])
    tokens = [word.decode() for word in words.phrases(indices, indices + 1).to_pylist()]
    return [tokens[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


@given(TEXTS)
@settings(database=None, deadline=None)
def test_words_split_on_ascii_whitespace_and_hash_by_content(texts):
    words = Words.of(pa.array(["cut off", *texts], pa.string())[1:])
    assert to_word_lists(words) == [tokenize_text(text) for text in texts]
    tokens = sum(to_word_lists(words), [])
    hashes = words.hashes().tolist()
    assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))


def test_plain_words_ignore_case_and_punctuation():
    words = Words.plain(pa.array(["Éte,2b\n«X»", None, "--"]))
    assert to_word_lists(words) == [["éte", "2b", "x"], [], []]


@given(st.lists(st.integers(0, 50)), st.integers(1, 20))
@settings(database=None, deadline=None)
def test_sliding_minima(values, width):
    expected = [min(values[start : start + width]) for start in range(len(values))]
    assert sliding_minima(np.array(values), width).tolist() == expected


def test_chunks_cover_all_rows_and_fit_size_limit_excluding_first_text():
    texts = ["a" * 3, None, "b" * 50, "", *["cc"] * 9]
    chunks = [texts[row_slice] for row_slice in chunk_slices(pa.array(texts), 10)]
    assert sum(chunks, []) == texts
    assert all(sum(len(text or "") for text in chunk[1:]) <= 10 for chunk in chunks)
