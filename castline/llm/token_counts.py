"""Count tokens for a SentencePiece BPE model using vectorised merges.

The distinct pre-tokens in a batch of text are converted to one ragged array of symbols. `MergeTable` merges the
lowest-ranked pair of every sequence in parallel, and the remaining symbols are counted.
"""

from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from sentencepiece import SentencePieceProcessor

from castline.llm import ragged, tasks, words
from castline.llm.merging import MergeTable

_SPACE_MARKER = "▁"

# The first code points that take two, three and four bytes in UTF-8.
_UTF8_LIMITS = (0x80, 0x800, 0x10000)


def count_tokens(docs: DataFrame, model_path: str, text_col: str = "text") -> DataFrame:
    """Add `n_bytes` (UTF-8 length) and `n_tokens` (SentencePiece count, excluding BOS/EOS) for each full text.

    Does not shuffle or deduplicate rows. Null and empty texts count as 0, special tokens such as `</s>` are treated as
    plain text, and existing columns with the output names are overwritten. The model must be BPE with byte fallback
    and no user-defined symbols. Raises ValueError if sentencepiece tokenizes differently with the given model.
    """
    counter = SentencePieceCounter(Path(model_path).read_bytes())
    n_tokens = tasks.apply_to_text(docs.sparkSession, counter, text_col, "long")
    return docs.withColumns(
        {
            "n_bytes": octet_length(tasks.sanitize_text(text_col)).cast("long"),
            "n_tokens": n_tokens,
        }
    )


class SentencePieceCounter:
    """Counts the tokens in each text, delegating only normalisation to sentencepiece."""

    def __init__(self, model: bytes) -> None:
        processor = self._library = SentencePieceProcessor(model_proto=model)
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        scores = {
            processor.id_to_piece(i).replace(_SPACE_MARKER, " "): processor.get_score(i)
            for i in range(len(processor))
            if not any(is_reserved(i) for is_reserved in reserved_checks)
        }
        self._pieces = PieceVocabulary(scores)
        self._memo = words.WordCache(pa.int64())
        chars_after_letter = {
            second
            for piece in scores
            for first, second in pairwise(piece)
            if first.isalpha()
        }
        self._punctuation = "".join(set(words.PUNCTUATION) - chars_after_letter)

        spans_words = any(" " in piece.lstrip(" ") for piece in scores)
        probes = [*words.PROBE_TEXTS, "".join(list(scores)[:2000])]
        if spans_words or self(pa.array(probes)).to_pylist() != [
            len(processor.encode(probe)) for probe in probes
        ]:
            raise ValueError(
                "the model must be word-bounded BPE with byte fallback and no user-defined symbols"
            )

    def __call__(self, texts: pa.Array) -> pa.Array:
        normalised = [
            self._library.normalize(text).replace(_SPACE_MARKER, " ")
            for text in texts.to_pylist()
        ]
        pre_tokens, offsets = words.split_words(
            pa.array(normalised, pa.large_string()), " ", self._punctuation
        )
        counts = self._memo.results(pre_tokens, self._pieces.count)
        return pa.array(ragged.row_sums(counts.to_numpy(), offsets))


class PieceVocabulary:
    """A scored vocabulary mapped to symbol ids. The last four ids represent unknown characters of 1 to 4 bytes."""

    def __init__(self, scores: dict[str, float]) -> None:
        fallback_chars = sorted(
            {char for piece in scores for char in piece} - scores.keys()
        )
        ids = {piece: i for i, piece in enumerate([*scores, *fallback_chars])}
        self._first_unknown = len(ids)
        self._tokens = np.array(
            [1] * len(scores)
            + [len(char.encode()) for char in fallback_chars]
            + [1, 2, 3, 4]
        )

        char_ids = {ord(piece): i for piece, i in ids.items() if len(piece) == 1}
        self._chars = pd.Index(char_ids)
        self._char_symbols = np.array(list(char_ids.values()))
        self._junctions = pd.Index(
            {ids[a] << 32 | ids[b] for piece in scores for a, b in pairwise(piece)}
        )
        rank_by_score = {
            score: i
            for i, score in enumerate(sorted(set(scores.values()), reverse=True))
        }
        pairs = (
            (piece[:split], piece[split:])
            for piece in scores
            for split in range(1, len(piece))
        )
        valid_pairs = ((a, b) for a, b in pairs if a in ids and b in ids)
        self._merges = MergeTable(
            [
                (ids[a], ids[b], ids[a + b], rank_by_score[scores[a + b]])
                for a, b in valid_pairs
            ]
        )

    def count(self, pre_tokens: list[str]) -> pa.Array:
        offsets = ragged.lengths_to_offsets(np.fromiter(map(len, pre_tokens), np.int64))
        code_points = np.frombuffer(
            "".join(pre_tokens).encode("utf-32-le"), "<u4"
        ).astype(np.int64)
        char_idx = self._chars.get_indexer(code_points)
        symbols = self._char_symbols[char_idx]
        symbols[char_idx < 0] = self._first_unknown + np.searchsorted(
            _UTF8_LIMITS, code_points[char_idx < 0], "right"
        )

        # Also split between characters that are never adjacent in a piece, since no merge can cross that boundary.
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = (
            self._junctions.get_indexer(symbols[:-1] << 32 | symbols[1:]) < 0
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        merged_ids, merged_offsets = self._merges.merge(symbols, boundaries)
        return pa.array(
            ragged.row_sums(
                self._tokens[merged_ids],
                merged_offsets[np.searchsorted(boundaries, offsets)],
            )
        )
