"""Vectorized byte-pair encoding (BPE) merges over a batch of sequences.

The sequences are concatenated in one ragged array of symbols. At each step, every sequence merges its lowest-ranked
pair, taking the leftmost on ties. A sequence with no mergeable pair is written out and removed from the active batch.
"""

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd

from castline.llm import ragged

# Each merge takes one step, so a very long sequence would stall the batch for quadratic time.
_MAX_VECTORIZED_LENGTH = 128

_NO_RULE = -1
_TOMBSTONE = 2**31 - 1


class MergeTable:
    """BPE merge rules `(left, right, merged, rank)`. Each replaces a pair with one symbol; lower ranks apply first."""

    def __init__(self, rules: Sequence[tuple[int, int, int, int]]) -> None:
        left, right, merged_symbols, ranks = np.array(rules, np.int64).reshape(-1, 4).T
        self._pairs = pd.Index(left << 32 | right)
        self._products = merged_symbols.copy()
        # Append a sentinel rank for `_NO_RULE`.
        self._ranks = np.append(ranks, ranks.max(initial=0) + 1)

    def merge(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merge rules until none match, and return the resulting symbols and offsets."""
        symbols = symbols.astype(np.int64)
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        is_long = lengths > _MAX_VECTORIZED_LENGTH
        is_batched = (lengths > 1) & ~is_long
        self._merge_in_step(symbols, starts[is_batched], lengths[is_batched])
        for start, length in zip(starts[is_long], lengths[is_long]):
            symbols[start : start + length] = self._merged_alone(
                symbols[start : start + length].tolist()
            )
        keep_mask = symbols != _TOMBSTONE
        return symbols[keep_mask], ragged.lengths_to_offsets(keep_mask)[offsets]

    def _rules(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(left << 32 | right)

    def _merge_in_step(
        self, buffer: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge the given ranges of `buffer` in place. `rules[i]` is the rule for symbols i and i + 1."""
        indices = ragged.concat_ranges(starts, lengths)
        offsets = ragged.lengths_to_offsets(lengths)
        symbols, buffer[indices] = buffer[indices], _TOMBSTONE
        rules = self._rules(symbols, np.roll(symbols, -1))
        rules[offsets[1:] - 1] = _NO_RULE

        while len(lengths):
            keys = self._ranks[rules] << 32 | np.arange(len(rules))
            best = np.minimum.reduceat(keys, offsets[:-1]) & 0xFFFFFFFF
            is_active = rules[best] != _NO_RULE
            keep_mask = np.repeat(is_active, lengths)
            buffer[ragged.concat_ranges(starts[~is_active], lengths[~is_active])] = (
                symbols[~keep_mask]
            )

            positions = (best - offsets[:-1])[is_active]
            best = best[is_active]
            symbols[best], rules[best], keep_mask[best + 1] = (
                self._products[rules[best]],
                _NO_RULE,
                False,
            )
            symbols = symbols[keep_mask]
            rules = rules[keep_mask]
            starts = starts[is_active]
            lengths = lengths[is_active] - 1
            offsets = ragged.lengths_to_offsets(lengths)

            merged_idx = offsets[:-1] + positions
            changed_idx = np.concatenate(
                [merged_idx[positions > 0] - 1, merged_idx[positions < lengths - 1]]
            )
            rules[changed_idx] = self._rules(
                symbols[changed_idx], symbols[changed_idx + 1]
            )

    def _merged_alone(self, symbols: list[int]) -> list[int]:
        """Merge one long sequence using a heap and a linked list, in the same order as the vectorized path."""
        end, heap = len(symbols), []
        symbols.append(_TOMBSTONE)
        prev_idx = list(range(-1, end))
        next_idx = list(range(1, end + 2))

        def push_candidate(i: int) -> None:
            if (
                i >= 0
                and (pair := symbols[i] << 32 | symbols[next_idx[i]]) in self._pairs
            ):
                rule = self._pairs.get_loc(pair)
                heapq.heappush(
                    heap, (self._ranks.item(rule), i, pair, self._products.item(rule))
                )

        for i in range(end):
            push_candidate(i)
        while heap:
            _, i, pair, merged_symbol = heapq.heappop(heap)
            if symbols[i] << 32 | symbols[right := next_idx[i]] == pair:
                symbols[i], symbols[right] = merged_symbol, _TOMBSTONE
                next_idx[i], prev_idx[next_idx[right]] = next_idx[right], i
                push_candidate(prev_idx[i])
                push_candidate(i)
        return symbols[:end]
