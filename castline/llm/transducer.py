"""BPE encoding with a lazily determinised finite-state transducer from bytes to token ids.

The tokens before a token boundary depend only on the bytes before it, so a nondeterministic transducer can read bytes
and guess where the current token starts. The deterministic version tracks all candidates at once and emits their
common token prefix. The required lookahead depends only on the vocabulary (Berglund and van der Merwe, "Formalizing
BPE tokenization", 2023). Each state represents the bytes that have been read but not yet emitted.
"""

from functools import cache

import numpy as np
import pyarrow as pa

from castline.llm import ragged
from castline.llm.merging import MergeTable

# Input alphabet: all byte values plus an end-of-pre-token marker.
_SYMBOLS = [*(bytes([byte]) for byte in range(256)), b""]
_END_SYMBOL = len(_SYMBOLS) - 1
_START_STATE = 0
_HEAD_SPACING = 64


class Transducer:
    """Follows one arc per byte. Arcs are built lazily, and the table is reset once it exceeds `max_states`."""

    def __init__(self, ranks: dict[bytes, int], max_states: int = 500_000) -> None:
        splits = (
            (token[:i], token[i:], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
        )
        rules = [
            (ranks[a], ranks[b], rank, rank)
            for a, b, rank in splits
            if a in ranks and b in ranks
        ]
        self._merges = MergeTable(rules)
        self._unfinished_tokens = {
            token[:i] for token in ranks for i in range(len(token))
        }
        self._byte_ids = np.array([ranks[symbol] for symbol in _SYMBOLS[:_END_SYMBOL]])
        self._token_lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self._token_lengths[list(ranks.values())] = list(map(len, ranks))
        self._max_states = max_states
        self._forget()

    def _forget(self) -> None:
        self._pending, self._states = [b""], {b"": _START_STATE}
        # Arcs are keyed by state and symbol. Keys are sorted and end with a sentinel larger than any valid key.
        self._keys, self._arcs_by_key = np.array([np.iinfo(np.int64).max]), np.array(
            [-1], np.int32
        )
        self._targets, self._outputs = np.zeros(0, np.int32), pa.array(
            [], pa.list_(pa.int32())
        )

    def run(self, pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode the pre-tokens and return their token ids and offsets.

        One read head starts at each pre-token, and all heads advance in lockstep. Long pre-tokens get extra speculative
        heads that assume the start state. The preceding head overwrites their output until the states converge.
        """
        if len(self._pending) > self._max_states:
            self._forget()
        data, offsets = ragged.from_strings(pre_tokens)
        symbols = np.insert(data.astype(np.int16), offsets[1:], _END_SYMBOL)
        offsets = offsets + np.arange(len(offsets))
        heads = np.flatnonzero(
            ragged.concat_ranges(0, np.diff(offsets)) % _HEAD_SPACING == 0
        )
        states = np.full(len(symbols) + 1, -1)
        arcs = np.zeros(len(symbols), np.int32)
        states[heads] = states[-1] = _START_STATE
        for _ in range(2 * _HEAD_SPACING):
            if not len(heads):
                break
            arcs[heads] = self._find_arcs(
                states[heads] * len(_SYMBOLS) + symbols[heads]
            )
            targets = self._targets[arcs[heads]]
            is_active = states[heads + 1] != targets
            heads = heads[is_active] + 1
            states[heads] = targets[is_active]
        self._finish_in_turn(heads, symbols, states, arcs)
        ids, id_offsets = ragged.from_lists(self._outputs.take(arcs))
        return ids, id_offsets[offsets]

    def _finish_in_turn(
        self,
        heads: np.ndarray,
        symbols: np.ndarray,
        states: np.ndarray,
        arcs: np.ndarray,
    ) -> None:
        """Finish heads sequentially, skipping overtaken ones, so misaligned heads do not each rescan a long run."""

        @cache
        def step(state: int, symbol: int) -> tuple[int, int]:
            arc = self._find_arcs(np.array([state * len(_SYMBOLS) + symbol])).item()
            return arc, self._targets.item(arc)

        scanned_until = 0
        for position in heads.tolist():
            is_active = position >= scanned_until
            while is_active:
                arcs[position], target = step(
                    states.item(position), symbols.item(position)
                )
                scanned_until = position = position + 1
                is_active, states[position] = states.item(position) != target, target

    def _find_arcs(self, keys: np.ndarray) -> np.ndarray:
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        positions = np.searchsorted(self._keys, unique_keys)
        arcs = self._arcs_by_key[positions]
        is_new = self._keys[positions] != unique_keys
        if is_new.any():
            arcs[is_new] = len(self._targets) + np.arange(is_new.sum())
            self._build_arcs(unique_keys[is_new])
            self._keys = np.insert(self._keys, positions[is_new], unique_keys[is_new])
            self._arcs_by_key = np.insert(
                self._arcs_by_key, positions[is_new], arcs[is_new]
            )
        return arcs[inverse]

    def _build_arcs(self, keys: np.ndarray) -> None:
        """Run one subset construction step per key. Each candidate holds the bytes before a possible token start."""
        buffers = []
        candidates = []
        group_offsets = [0]
        token_prefixes = self._unfinished_tokens
        for state, symbol in zip(
            *(part.tolist() for part in np.divmod(keys, len(_SYMBOLS)))
        ):
            buffers.append(data := self._pending[state] + _SYMBOLS[symbol])
            candidates.append(data)
            if symbol != _END_SYMBOL:
                candidates += [
                    data[:start]
                    for start in range(len(data))
                    if data[start:] in token_prefixes
                ]
            group_offsets.append(len(candidates))

        emitted, offsets = self._common_tokens(candidates, np.array(group_offsets))
        n_emitted_bytes = ragged.row_sums(
            self._token_lengths[emitted], offsets
        ).tolist()
        targets = np.array(
            [self._state(data[n:]) for data, n in zip(buffers, n_emitted_bytes)],
            np.int32,
        )
        self._targets = np.append(self._targets, targets)
        self._outputs = pa.concat_arrays(
            [self._outputs, ragged.to_lists(emitted.astype(np.int32), offsets)]
        )

    def _common_tokens(
        self, candidates: list[bytes], group_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and offsets of the longest common token prefix for each group of candidates."""
        data, offsets = ragged.from_strings(pa.array(candidates, pa.large_binary()))
        ids, offsets = self._merges.merge(self._byte_ids[data], offsets)
        group_ids = ragged.offsets_to_row_indices(group_offsets)
        starts = offsets[group_offsets[:-1]]
        n_common = np.minimum.reduceat(np.diff(offsets), group_offsets[:-1])
        n_compared = n_common[group_ids]
        differs = (
            ids[ragged.concat_ranges(offsets[:-1], n_compared)]
            != ids[ragged.concat_ranges(starts[group_ids], n_compared)]
        )
        np.minimum.at(
            n_common,
            np.repeat(group_ids, n_compared)[differs],
            ragged.concat_ranges(0, n_compared)[differs],
        )
        return ids[ragged.concat_ranges(starts, n_common)], ragged.lengths_to_offsets(
            n_common
        )

    def _state(self, pending: bytes) -> int:
        state = self._states.setdefault(pending, len(self._pending))
        if state == len(self._pending):
            self._pending.append(pending)
        return state
