"""The ids that a `tokenizers` file gives, found several times faster than by handing it whole texts.

Each shortcut is taken only if it gives the library's own ids for a set of probe texts.
"""

import json
import os
import re

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from castline.llm import ragged, words
from castline.llm.merging import MergeTable

_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x100))))
_WORDS_PER_CALL = 1024


class WordwiseEncoder:
    """Maps texts to ids, without added special tokens, truncation or padding.

    If the tokenizer treats each word by itself, as most do, only new words are encoded. If it is plain BPE, those that
    are all Latin letters are merged as arrays. The library does the rest.
    """

    def __init__(self, tokenizer_path: str) -> None:
        library = self._library = Tokenizer.from_file(tokenizer_path)
        library.no_truncation()
        library.no_padding()
        probes = [
            *words.PROBE_TEXTS,
            *(
                f"a {token.content} b"
                for token in library.get_added_tokens_decoder().values()
            ),
        ]
        probes.append(
            " ".join(f"{letter} t{letter}\n{letter}ing" for letter in _LATIN_LETTERS)
        )
        for letter_words in (_LetterWords.of(library), None):
            self._letter_words = letter_words
            self._memo = words.WordCache(pa.list_(pa.int32()))
            self._is_wordwise = self._word_by_word(pa.array(probes)).equals(
                self._by_library(probes)
            )
            if self._is_wordwise:
                break

    def __call__(self, texts: pa.Array) -> pa.Array:
        return (
            self._word_by_word(texts)
            if self._is_wordwise
            else self._by_library(texts.to_pylist())
        )

    def _by_library(self, texts: list[str]) -> pa.Array:
        # The library's threads would take cores that belong to other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        calls = (
            texts[start : start + _WORDS_PER_CALL]
            for start in range(0, len(texts), _WORDS_PER_CALL)
        )
        ids = [
            each.ids
            for call in calls
            for each in self._library.encode_batch_fast(call, add_special_tokens=False)
        ]
        return pa.array(ids, pa.list_(pa.int32()))

    def _word_by_word(self, texts: pa.Array) -> pa.Array:
        all_words, offsets = words.split_words(texts, " \n\r\t", words.PUNCTUATION)
        return words.concat_word_ids(
            self._memo.results(all_words, self._encode_words), offsets
        )

    def _encode_words(self, new_words: list[str]) -> pa.Array:
        if not self._letter_words:
            return self._by_library(new_words)
        listed = np.array(new_words, object)
        is_plain = np.array(
            list(map(self._letter_words.pattern.fullmatch, new_words)), bool
        )
        parts = self._by_library(listed[~is_plain].tolist()), self._letter_words.encode(
            listed[is_plain].tolist()
        )
        return pa.concat_arrays(parts).take(
            np.argsort(np.argsort(is_plain, kind="stable"))
        )


class _LetterWords:
    """Encodes words that are one pre-token and that normalise letter by letter."""

    @classmethod
    def of(cls, library: Tokenizer) -> "_LetterWords | None":
        model = json.loads(library.to_str())["model"]
        if model["type"] != "BPE" or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ):
            return None
        vocabulary = model["vocab"]
        ending = model["end_of_word_suffix"] or ""
        spellings = {}
        for char in " \n" + _LATIN_LETTERS:
            text = (
                library.normalizer.normalize_str(char + "a")
                if library.normalizer
                else char + "a"
            )
            pre_tokens = (
                library.pre_tokenizer.pre_tokenize_str(text)
                if library.pre_tokenizer
                else []
            )
            if len(pre_tokens) == 1 and all(
                {c, c + ending} <= vocabulary.keys() for c in pre_tokens[0][0]
            ):
                spellings[char] = pre_tokens[0][0][:-1]
        return (
            cls(model, spellings)
            if spellings.get("a") == "a" and " " in spellings
            else None
        )

    def __init__(self, model: dict, spellings: dict[str, str]) -> None:
        """`spellings` are the symbols that each character becomes in front of a letter."""
        ids = model["vocab"]
        ending = model["end_of_word_suffix"] or ""
        spaces = "".join(char for char in spellings if char.isspace())
        letters = "".join(
            char for char, spelling in spellings.items() if char.isalpha() and spelling
        )
        self.pattern = re.compile(f"[{spaces}]?[{letters}]+")
        self._spellings = str.maketrans(spellings)
        used = set("".join(spellings.values()))
        self._inner, self._last = np.zeros((2, ord(max(used)) + 1), np.int64)
        for char in used:
            self._inner[ord(char)], self._last[ord(char)] = (
                ids[char],
                ids[char + ending],
            )
        ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self._merges = MergeTable(
            [(ids[a], ids[b], ids[a + b], rank) for (a, b), rank in ranks.items()]
        )

    def encode(self, plain_words: list[str]) -> pa.Array:
        spelled = "\0".join([*plain_words, ""]).translate(self._spellings)
        points = np.frombuffer(spelled.encode("utf-32-le"), "<u4")
        symbols = np.where(
            np.roll(points, -1), self._inner[points], self._last[points]
        )[points != 0]
        offsets = np.append(
            0, np.flatnonzero(points == 0) - np.arange(len(plain_words))
        )
        ids, offsets = self._merges.merge(symbols, offsets)
        return ragged.to_lists(ids.astype(np.int32), offsets)
