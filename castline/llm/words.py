"""Shared tokenizer utilities: file lookup, word splitting and per-word caching."""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from castline.llm import ragged

# The code points with Unicode's White_Space property.
_WHITE_SPACE = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)

# Common trailing punctuation. Splitting it off reduces the number of distinct words.
PUNCTUATION = '.,;:!?")*#$%&'

# Word-level tokenization is used only if it matches the reference library on these texts.
PROBE_TEXTS = [
    "",
    "   Spaces  lead,    double and trail.  ",
    "It's 12345.67, isn't it?\r\n\r\n\tYes:\n  they'll\xa0 agree!\nSo; e.g. a,b... (\"c\") d* e# f$ g% h&i",
    "Größe élan ΟΔΟΣ e\N{COMBINING ACUTE ACCENT} ﬁn ▁ 日本語のテキスト 🙂𐍈 <s> </s> <|endoftext|> unbelievableness",
]

_MAX_CACHED_WORD_LENGTH = 64


def _build_white_space_suffix_table() -> np.ndarray:
    """Build a lookup table of whether a text may end in whitespace, indexed by its last two bytes."""
    table = np.zeros((256, 256), bool)
    for *leading_bytes, last_byte in (
        chr(code_point).encode() for code_point in _WHITE_SPACE
    ):
        table[leading_bytes[-1] if leading_bytes else slice(None), last_byte] = True
    return table


_ENDS_IN_WHITE_SPACE = _build_white_space_suffix_table()
_IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


def tokenizer_path(name: str) -> str:
    """Return the path of a file in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def split_words(
    texts: pa.Array, separators: str, punctuation: str
) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly into words. Return the words and each text's offsets.

    A word starts at a separator that begins a run of whitespace, or at punctuation right after an ASCII letter.
    """
    data, offsets = ragged.from_strings(texts)
    sep_idx = _find_byte_positions(data, separators)
    punct_idx = _find_byte_positions(data, punctuation)
    follows_space = _ENDS_IN_WHITE_SPACE[
        data.take(sep_idx - 2, mode="clip"), data.take(sep_idx - 1, mode="clip")
    ]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[sep_idx[~follows_space]] = True
    is_boundary[punct_idx[_IS_ASCII_LETTER[data.take(punct_idx - 1, mode="clip")]]] = (
        True
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return ragged.to_binary(data, boundaries).view(pa.large_string()), np.searchsorted(
        boundaries, offsets
    )


def _find_byte_positions(data: np.ndarray, characters: str) -> np.ndarray:
    flags = bytes(chr(byte) in characters for byte in range(256))
    return np.flatnonzero(np.frombuffer(data.tobytes().translate(flags), bool))


def concat_word_ids(word_ids: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate per-word token ids into one list per text."""
    ids, word_offsets = ragged.from_lists(word_ids)
    return ragged.to_lists(ids, word_offsets[offsets])


class WordCache:
    """Caches results for the `capacity` most frequently used words to avoid recomputing them."""

    def __init__(self, result_type: pa.DataType, capacity: int = 200_000) -> None:
        self._capacity = capacity
        self._words = pa.array([], pa.large_string())
        self._results = pa.array([], result_type)
        self._uses = np.zeros(0, np.int64)

    def results(
        self, words: pa.Array, compute: Callable[[list[str]], pa.Array]
    ) -> pa.Array:
        """Return the result for each word, calling `compute` on the distinct cache misses."""
        n_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        distinct = encoded.dictionary
        codes = encoded.indices[n_cached:]
        results = self._results
        if len(distinct) > n_cached:
            results = pa.concat_arrays(
                [
                    results,
                    compute(
                        distinct[n_cached:].to_numpy(zero_copy_only=False).tolist()
                    ),
                ]
            )

        frequencies = np.bincount(codes.to_numpy(), minlength=len(distinct))
        frequencies[:n_cached] += self._uses
        keep_idx = np.flatnonzero(
            pc.binary_length(distinct).to_numpy() <= _MAX_CACHED_WORD_LENGTH
        )
        keep_idx = keep_idx[
            np.argsort(frequencies[keep_idx], kind="stable")[-self._capacity :]
        ]
        self._words, self._results, self._uses = (
            distinct.take(keep_idx),
            results.take(keep_idx),
            frequencies[keep_idx],
        )
        return results.take(codes)
