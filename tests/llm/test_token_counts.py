from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from castline.llm import queries
from castline.llm.token_counts import (
    SentencePieceCounter,
    PieceVocabulary,
    count_tokens,
)
from castline.llm.words import WordCache, tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, make_dataframe, with_conflicting_columns
from tests.support import read_stored_rows

MODEL_PATH = tokenizer_path("piece_bpe_32k.model")
FRAGMENTS = [
    " ",
    "  ",
    "▁",
    "\n",
    "\r",
    "a",
    "t",
    "he",
    "in",
    "ing",
    ".",
    ";",
    "1",
    "é",
    "語",
    "-",
    "=",
    "\xa0",
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL_PATH)


@pytest.fixture(scope="module")
def counter():
    return SentencePieceCounter(Path(MODEL_PATH).read_bytes())


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join),
        max_size=6,
    )
)
def test_token_counts_match_sentencepiece(counter, library, texts):
    assert counter(pa.array(texts, pa.string())).to_pylist() == [
        len(library.encode(text)) for text in texts
    ]


def test_token_counts_match_sentencepiece_below_and_above_step_limit(counter, library):
    texts = [
        unit * n
        for unit in (" ", "a", "-", "there", "=-")
        for n in (25, 26, 63, 64, 126, 127, 128, 129, 700)
    ]
    assert counter(pa.array(texts)).to_pylist() == [
        len(library.encode(text)) for text in texts
    ]


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    char_scores = dict.fromkeys("abcd", -9.0)
    assert PieceVocabulary({**char_scores, "bc": -1, "ab": -2, "cd": -2}).count(
        ["abcd", "ab", "é"]
    ).to_pylist() == [3, 1, 2]
    assert PieceVocabulary({**char_scores, "bc": -2, "ab": -2, "cd": -2}).count(
        ["abcd"]
    ).to_pylist() == [2]


def test_full_cache_retains_most_frequent_words():
    cache = WordCache(pa.int64(), capacity=2)
    cache_misses = []

    def compute_lengths(words):
        cache_misses.append(words)
        return pa.array(list(map(len, words)))

    for words in (["a", "bb", "a", "ccc", "ccc"], ["ccc", "bb", "a"]):
        assert cache.results(
            pa.array(words, pa.large_string()), compute_lengths
        ).to_pylist() == list(map(len, words))
    assert cache_misses == [["a", "bb", "ccc"], ["bb"]]


def test_counts_tokens_for_edge_case_and_duplicate_rows(spark, library):
    docs_df = with_conflicting_columns(
        make_dataframe(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]),
        "n_tokens",
    )
    rows = count_tokens(docs_df, MODEL_PATH).collect()
    assert [(row.n_bytes, row.n_tokens) for row in rows] == [
        (len((text or "").encode()), len(library.encode(text or "")))
        for text in EDGE_CASE_TEXTS * 2
    ]
    assert count_tokens(docs_df.limit(0), MODEL_PATH).collect() == []


def test_invalid_utf8_counts_as_replacement_character(spark, library):
    # Deliberately corrupted text.
    row = (
        count_tokens(spark.sql("SELECT string(X'61FF62') AS text"), MODEL_PATH)
        .select("n_tokens")
        .first()
    )
    assert row.n_tokens == len(library.encode("a\N{REPLACEMENT CHARACTER}b"))


def test_token_counts_query_covers_every_document(spark, tiny_data, library):
    doc_token_counts = [
        (row, len(library.encode(row["text"])))
        for row in read_stored_rows(tiny_data, "documents")
    ]
    expected = [
        (row["doc_id"], len(row["text"].encode()), n_tokens, n_tokens > 4096)
        for row, n_tokens in doc_token_counts
    ]
    assert sorted(queries.token_counts(spark, tiny_data).collect()) == sorted(expected)
