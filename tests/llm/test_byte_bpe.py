import random
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from castline.llm import byte_bpe, queries, ragged
from castline.llm.transducer import Transducer
from castline.llm.words import tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, make_dataframe, with_conflicting_columns
from tests.support import read_stored_rows

RANKS_PATH = tokenizer_path("byte_bpe_50k.tiktoken")
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\x1c",
    "'",
    "s",
    "ll",
    "the",
    "in",
    ".",
    "!",
    "0",
    "é",
    "語",
    "\U000323b0",
]
UNKNOWN = "\N{REPLACEMENT CHARACTER}"


def make_reference_encoding(ranks, pattern=byte_bpe.SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(RANKS_PATH)


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def encoder_and_library(request):
    ranks = byte_bpe.read_ranks(tokenizer_path(request.param))
    return byte_bpe.Encoder(ranks), make_reference_encoding(ranks)


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
        max_size=6,
    )
)
def test_token_ids_match_tiktoken(encoder_and_library, texts):
    encoder, reference = encoder_and_library
    assert encoder(pa.array(texts, pa.string())).to_pylist() == [
        reference.encode_ordinary(text) for text in texts
    ]


@pytest.mark.parametrize("max_states", [7, 10**6])
def test_transducer_matches_tiktoken_for_random_ranks_regardless_of_state_limit(
    max_states,
):
    rng = random.Random(0)
    for _ in range(60):
        tokens = dict.fromkeys(
            bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(25)
        )
        ranks = {
            token: rank
            for rank, token in enumerate(
                [*(bytes([byte]) for byte in range(256)), *tokens]
            )
        }
        transducer, reference = Transducer(ranks, max_states), make_reference_encoding(
            ranks, ".+"
        )
        for _ in range(2):
            texts = [
                "".join(rng.choices("abc", k=rng.randint(6, 40))) for _ in range(30)
            ]
            texts.append(texts[0][: rng.randint(1, 5)] * 200)
            actual = ragged.to_lists(*transducer.run(pa.array(texts))).to_pylist()
            assert actual == [reference.encode_ordinary(text) for text in texts]


@settings(max_examples=300, deadline=None, database=None)
@given(st.binary() | st.text().map(str.encode), st.integers(1, 5))
def test_streaming_decode_matches_one_shot_decode(data, chunk_size):
    decoder = byte_bpe.StreamDecoder(
        byte_bpe.build_token_bytes_table({bytes([byte]): byte for byte in range(256)})
    )
    parts = [
        decoder.feed(list(data[start : start + chunk_size]))
        for start in range(0, len(data), chunk_size)
    ]
    assert "".join(parts) + decoder.finish() == data.decode(errors="replace")


def test_stream_decoder_emits_each_character_once_complete(ranks):
    decoder = byte_bpe.StreamDecoder(byte_bpe.build_token_bytes_table(ranks))
    assert [decoder.feed([ranks[bytes([byte])]]) for byte in "a🙂é".encode()] == [
        "a",
        "",
        "",
        "",
        "🙂",
        "",
        "é",
    ]


def test_edge_case_and_duplicate_rows_round_trip(spark, ranks):
    docs = with_conflicting_columns(
        make_dataframe(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]), "ids"
    )
    reference = make_reference_encoding(ranks)
    rows = byte_bpe.decode(byte_bpe.encode(docs, RANKS_PATH), RANKS_PATH).collect()
    texts = [text or "" for text in EDGE_CASE_TEXTS * 2]
    assert [(row.ids, row.text) for row in rows] == [
        (reference.encode_ordinary(text), text) for text in texts
    ]
    assert (
        byte_bpe.decode(
            byte_bpe.encode(docs.limit(0), RANKS_PATH), RANKS_PATH
        ).collect()
        == []
    )


def test_decode_handles_null_and_unknown_ids(spark, ranks):
    id_lists = [None, [], [ranks[b"a"], None, -1, 10**6], [ranks[b"\xe2"]]]
    decoded_df = byte_bpe.decode(
        make_dataframe(spark, [(ids,) for ids in id_lists], "ids array<int>"),
        RANKS_PATH,
    )
    assert [row.text for row in decoded_df.collect()] == [
        "",
        "",
        "a" + 3 * UNKNOWN,
        UNKNOWN,
    ]


def test_round_trip_query_hashes_ids_and_decoded_text(spark, tiny_data, ranks):
    expected = []
    reference = make_reference_encoding(ranks)
    for row in read_stored_rows(tiny_data, "documents"):
        ids = reference.encode_ordinary(row["text"])
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), row["text"])
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert sorted(queries.bpe_round_trip(spark, tiny_data).collect()) == sorted(
        expected
    )
