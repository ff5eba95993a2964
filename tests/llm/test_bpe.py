from itertools import product

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from quillwake.llm.bpe import ByteCodec, decode, encode
from quillwake.llm.queries import load_multilingual_codec
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_random_text,
    with_conflicting_columns,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoder(codec: ByteCodec):
    options = {
        "pat_str": codec.pattern,
        "mergeable_ranks": codec.ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("own", **options).encode_ordinary


@pytest.fixture(scope="module")
def codec():
    return load_multilingual_codec()


@pytest.fixture(scope="module")
def expected_ids(codec):
    return make_tiktoken_encoder(codec)


@given(
    st.lists(
        st.text("aaeth 'sl\n\t\x1c\x00\x85\xa0٣1.-éß漢字😀́<|>", max_size=80),
        max_size=8,
    )
)
@settings(database=None, deadline=None)
def test_encoding_matches_tiktoken_and_round_trips(codec, expected_ids, texts):
    token_ids = codec.encode(pa.array(texts, pa.string()))
    assert token_ids.to_pylist() == [expected_ids(text) for text in texts]
    assert codec.decode(token_ids).to_pylist() == [text.encode() for text in texts]


@given(
    st.lists(st.text("ab", min_size=2, max_size=4), unique=True),
    st.text("ab", max_size=70),
)
@settings(database=None, deadline=None)
def test_merges_leftmost_first_for_any_rank_order(tokens, text):
    codec = ByteCodec(
        BYTE_RANKS | {token.encode(): 256 + rank for rank, token in enumerate(tokens)}
    )
    single_text = [text]
    batched_texts = [text + "".join(suffix) for suffix in product("ab", repeat=5)]
    for texts in (single_text, batched_texts):
        assert codec.encode(pa.array(texts)).to_pylist() == list(
            map(make_tiktoken_encoder(codec), texts)
        )


def test_edge_case_rows_round_trip(spark, codec, expected_ids):
    texts = [
        None,
        "",
        " ",
        "a" * 20_001,
        make_random_text(1, 250_000),
        "<|endoftext|>",
        "twice",
        "twice",
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, [(None, text) for text in texts]), "n_tokens"
    )
    rows = decode(encode(docs, codec, verify=True), codec).collect()
    assert [row.token_ids for row in rows] == [
        expected_ids(text or "") for text in texts
    ]
    assert [row.decoded for row in rows] == [(text or "").encode() for text in texts]
    assert all(row.n_tokens == len(row.token_ids) for row in rows)
    assert_conflicting_columns_preserved(rows)
    assert decode(encode(make_documents_df(spark, []), codec), codec).collect() == []


def test_rejects_unknown_ids_and_lossy_patterns(spark):
    with pytest.raises(ValueError, match="vocabulary"):
        ByteCodec(BYTE_RANKS).decode(pa.array([[1, 256]]))
    with pytest.raises(PythonException, match="restore"):
        encode(
            make_documents_df(spark, [(1, "a b")]),
            ByteCodec(BYTE_RANKS, r"\S+"),
            verify=True,
        ).collect()
