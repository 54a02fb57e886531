"""Tests for token encoding and decoding, using the SentencePiece library as the reference."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from millrace.llm.piece_model import parse_model
from millrace.llm.queries import load_tokenizer
from millrace.llm.tokenizing import with_decoded_text, with_token_ids
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, generate_words
from tests.support import assert_rows

FRAGMENTS = [
    " ",
    "   ",
    "▁",
    "\n",
    "\r",
    "\0",
    "a",
    "aa",
    "the",
    "ing",
    "=",
    "é",
    "梦",
    "🦩",
    "<s>",
]
TEXTS = st.text(max_size=40) | st.lists(st.sampled_from(FRAGMENTS), max_size=60).map(
    "".join
)


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


@settings(max_examples=200)
@given(st.lists(TEXTS, min_size=1, max_size=8))
def test_encode_matches_sentencepiece(tokenizer, library, texts):
    assert tokenizer.encode(pa.array(texts)).to_pylist() == [
        library.encode(t) for t in texts
    ]


@settings(max_examples=200)
@given(
    st.lists(
        st.lists(st.integers(0, 270) | st.integers(0, 31_999)), min_size=1, max_size=8
    )
)
def test_decode_matches_sentencepiece_for_arbitrary_ids(tokenizer, library, sequences):
    decoded = tokenizer.decode(pa.array(sequences, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode([1, *ids]) for ids in sequences]


def test_encode_handles_long_words_and_whitespace_runs(tokenizer, library):
    noise = "".join(random.Random(1).choices("aeinrst=\n梦", k=50_000))
    texts = [
        text[:n]
        for text in (noise, " " * 50_000, "a" * 50_000)
        for n in (255, 256, 50_000)
    ]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_round_trip_preserves_other_columns(frame, tokenizer, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "twice",
        "twice",
        " ".join(generate_words(700_000, seed=1)),
    ]
    docs_df = frame(
        "text string, ids string, words int", *((text, "old", 7) for text in texts)
    )
    round_trip_df = with_decoded_text(with_token_ids(docs_df, tokenizer), tokenizer)
    assert_rows(
        round_trip_df, [(text or "", library.encode(text or ""), 7) for text in texts]
    )


def test_invalid_utf8_bytes_are_replaced_individually(frame, tokenizer, library):
    # Deliberately malformed UTF-8.
    raw = b"a\xe2\x96 b\xff"
    docs_df = frame("raw binary", raw).select(col("raw").cast("string").alias("text"))
    assert_rows(
        with_token_ids(docs_df, tokenizer).select("ids"), [(library.encode(raw),)]
    )


def test_empty_input_returns_empty_result(frame, tokenizer):
    assert with_decoded_text(
        with_token_ids(frame(DOCS_SCHEMA), tokenizer), tokenizer
    ).isEmpty()


def test_parse_model_rejects_non_bpe_model():
    with pytest.raises(ValueError, match="is not BPE"):
        parse_model(b"")
