"""Byte-level BPE over a tiktoken rank file: encoding by a finite-state transducer, and streaming decoding."""

import base64
from collections.abc import Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from castline.llm import ragged, tasks, words
from castline.llm.transducer import Transducer

# Pre-tokenization pattern for the rank files: contractions, then runs of letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_IDS_PER_FEED = 4096
_IDS_PER_CHUNK = 2**20

# UTF-8 decoder state after each lead byte: the continuation bytes remaining, and the valid range of the next byte.
_UTF8_INITIAL_STATE = (0, 0, 0)
_UTF8_LEAD_BYTE_STATES = {
    **dict.fromkeys(range(0xC2, 0xE0), (1, 0x80, 0xBF)),
    **dict.fromkeys(range(0xE1, 0xF0), (2, 0x80, 0xBF)),
    **dict.fromkeys(range(0xF1, 0xF4), (3, 0x80, 0xBF)),
    0xE0: (2, 0xA0, 0xBF),
    0xED: (2, 0x80, 0x9F),
    0xF0: (3, 0x90, 0xBF),
    0xF4: (3, 0x80, 0x8F),
}


def encode(
    df: DataFrame,
    ranks_path: str,
    text_column: str = "text",
    output_column: str = "ids",
) -> DataFrame:
    """Add a column with the token ids of each full text, matching tiktoken's `encode_ordinary` with `SPLIT_PATTERN`.

    Does not shuffle. All rows are kept, including duplicates. Null and empty texts produce no ids. If `output_column`
    already exists, it is replaced.
    """
    encoder = Encoder(read_ranks(ranks_path))
    return df.withColumn(
        output_column,
        tasks.apply_to_text(df.sparkSession, encoder, text_column, "array<int>"),
    )


def decode(
    df: DataFrame, ranks_path: str, ids_column: str = "ids", output_column: str = "text"
) -> DataFrame:
    """Add a column with the text decoded from each list of token ids.

    A null or empty list decodes to an empty string. Null ids, unknown ids and invalid UTF-8 decode to U+FFFD. All
    rows are kept. If `output_column` already exists, it is replaced.
    """
    token_bytes_broadcast = tasks.broadcast_model(
        df.sparkSession, build_token_bytes_table(read_ranks(ranks_path))
    )

    @arrow_udf("string")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = StreamDecoder(token_bytes_broadcast.value)
        for batch in batches:
            values, offsets = batch.flatten().fill_null(
                -1
            ).to_numpy(), ragged.list_offsets(batch)
            for start_row, stop_row in ragged.iter_row_ranges(offsets, _IDS_PER_CHUNK):
                bounds = pairwise(offsets[start_row : stop_row + 1])
                yield pa.array(
                    [decoder.read_all(values[start:stop]) for start, stop in bounds],
                    pa.string(),
                )

    return df.withColumn(output_column, decode_ids(ids_column))


def read_ranks(path: str) -> dict[bytes, int]:
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def build_token_bytes_table(ranks: dict[bytes, int]) -> pa.Array:
    """Build a lookup table from token id to bytes, with a final U+FFFD entry for unknown ids."""
    tokens_by_rank = {rank: token for token, rank in ranks.items()}
    replacement = "\N{REPLACEMENT CHARACTER}".encode()
    return pa.array(
        [
            tokens_by_rank.get(rank, replacement)
            for rank in range(max(tokens_by_rank) + 2)
        ],
        pa.large_binary(),
    )


class Encoder:
    """Encodes texts as lists of token ids. Pre-tokens never span words, so each word is encoded once and cached."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._tokens = pa.array(list(ranks), pa.large_binary())
        self._ranks = np.array(list(ranks.values()))
        self._transducer = Transducer(ranks)
        self._memo = words.WordCache(pa.list_(pa.int32()))
        # `regex` is faster, but it also matches letters newer than tiktoken's Unicode tables, so use it only for ASCII.
        self._ascii_splitter = regex.compile(SPLIT_PATTERN.encode())
        self._unicode_splitter = Split(Regex(SPLIT_PATTERN), "isolated")

    def __call__(self, texts: pa.Array) -> pa.Array:
        all_words, offsets = words.split_words(texts, " \n\r\t", words.PUNCTUATION)
        return words.concat_word_ids(
            self._memo.results(all_words, self._encode_words), offsets
        )

    def _encode_words(self, uncached_words: list[str]) -> pa.Array:
        matches, word_offsets = [], [0]
        for word in uncached_words:
            matches += self._pre_tokens(word)
            word_offsets.append(len(matches))
        pre_tokens = pa.array(matches, pa.large_binary())
        # A pre-token found in the vocabulary maps directly to that token, even if BPE merges would not produce it.
        vocab_indices = pc.index_in(pre_tokens, self._tokens).fill_null(-1).to_numpy()
        in_vocab = vocab_indices >= 0
        ids, offsets = self._transducer.run(pc.if_else(in_vocab, b"", pre_tokens))
        ids = np.insert(
            ids, offsets[:-1][in_vocab], self._ranks[vocab_indices[in_vocab]]
        )
        return ragged.to_lists(
            ids, (offsets + ragged.lengths_to_offsets(in_vocab))[word_offsets]
        )

    def _pre_tokens(self, word: str) -> list[bytes]:
        if word.removeprefix(" ").isalpha():
            return [word.encode()]
        if word.isascii():
            return self._ascii_splitter.findall(word.encode())
        return [
            match.encode() for match, _ in self._unicode_splitter.pre_tokenize_str(word)
        ]


class StreamDecoder:
    """Decodes token ids incrementally. A character whose bytes span tokens is buffered until it is complete."""

    def __init__(self, token_bytes: pa.Array) -> None:
        self._spellings = token_bytes
        self._held = b""

    def feed(self, ids: Sequence[int]) -> str:
        unknown_id = len(self._spellings) - 1
        tokens = self._spellings.take(
            np.minimum(np.asarray(ids, np.int64).view(np.uint64), unknown_id)
        )
        data = self._held + ragged.from_strings(tokens)[0].tobytes()
        complete_length = _complete_utf8_length(data)
        self._held = data[complete_length:]
        return data[:complete_length].decode(errors="replace")

    def finish(self) -> str:
        """Flush the buffer at the end of a text. An incomplete trailing character decodes to U+FFFD."""
        buffered, self._held = self._held, b""
        return buffered.decode(errors="replace")

    def read_all(self, ids: Sequence[int]) -> str:
        parts = [
            self.feed(ids[start : start + _IDS_PER_FEED])
            for start in range(0, len(ids), _IDS_PER_FEED)
        ]
        return "".join(parts) + self.finish()


def _complete_utf8_length(data: bytes) -> int:
    """Return the length of `data`, excluding any incomplete trailing UTF-8 sequence.

    A lead byte resets the decoder state, so only the last three bytes need checking.
    """
    (remaining, low, high), lead_index = _UTF8_INITIAL_STATE, 0
    for i in range(max(len(data) - 3, 0), len(data)):
        if remaining and low <= data[i] <= high:
            remaining, low, high = remaining - 1, 0x80, 0xBF
        else:
            (remaining, low, high), lead_index = (
                _UTF8_LEAD_BYTE_STATES.get(data[i], _UTF8_INITIAL_STATE),
                i,
            )
    return lead_index if remaining else len(data)
