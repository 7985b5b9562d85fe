"""Compute 64-bit word shingle hashes, MinHash signatures and exact Jaccard similarities for a batch of texts."""

from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from castline.llm import ragged

SIGNATURE_LENGTH = 128

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB
_UINT64_MAX = np.uint64(2**64 - 1)
_MAX_MATRIX_ELEMENTS = 2**22
# A text with empty bins after this many rounds is short or repetitive, so its shingles are worth deduplicating.
_ROUNDS_WITH_DUPLICATES = 8


def shingle_hashes(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles of `n_words` lowercased words, in text order, and each text's offsets.

    Words are split on whitespace. A text shorter than `n_words` yields one shingle, and one without words yields none.
    """
    word_lists = pc.utf8_split_whitespace(pc.utf8_lower(texts))
    data, word_offsets = ragged.from_strings(word_lists.flatten())
    lengths = np.diff(word_offsets)
    word_hashes = _word_hashes(
        data, word_offsets[:-1][lengths > 0], lengths[lengths > 0]
    )
    word_counts = ragged.row_sums(lengths > 0, ragged.list_offsets(word_lists))

    # Zero-pad each text so that a short one fills a shingle without crossing into the next text.
    padded = np.insert(word_hashes, np.repeat(np.cumsum(word_counts), n_words), 0)
    hashes = padded.copy()
    for shift in range(1, n_words):
        hashes *= _GOLDEN
        hashes[:-shift] += padded[shift:]
    n_shingles = np.maximum(word_counts - n_words + 1, word_counts > 0)
    shingle_starts = ragged.concat_ranges(
        ragged.lengths_to_offsets(word_counts + n_words)[:-1], n_shingles
    )
    return hashes[shingle_starts], ragged.lengths_to_offsets(n_shingles)


def minhash_signatures(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute a MinHash signature of 32-bit values for each shingle set.

    Two signatures match at each position with probability equal to the Jaccard similarity of their sets. Shingles are
    hashed into bins in rounds until no bin is empty, and each bin keeps the minimum hash from the first round that hit
    it (Dahlgaard, Knudsen and Thorup, "Fast similarity sketching", 2017). A long text needs only one round.
    """
    bins = np.full((len(offsets) - 1, SIGNATURE_LENGTH), _UINT64_MAX)
    sizes = np.diff(offsets)
    pending = np.flatnonzero(sizes)
    for round_idx in count():
        if not len(pending):
            return bins.astype("<u4")
        round_hashes = _mix_hash(hashes + (round_idx * _GOLDEN) % 2**64)
        bin_idx = (
            np.repeat(pending * SIGNATURE_LENGTH, sizes[pending])
            + round_hashes.view(np.int64) % SIGNATURE_LENGTH
        )
        np.minimum.at(bins.reshape(-1), bin_idx, round_hashes >> 16 | round_idx << 48)
        has_empty_bin = bins[pending].max(axis=1) == _UINT64_MAX
        hashes = hashes[np.repeat(has_empty_bin, sizes[pending])]
        pending = pending[has_empty_bin]
        if round_idx == _ROUNDS_WITH_DUPLICATES:
            set_ids = np.repeat(pending, sizes[pending])
            hashes = hashes[np.lexsort((hashes, set_ids))]
            run_starts = ragged.find_run_offsets(set_ids, hashes)[:-1]
            hashes = hashes[run_starts]
            sizes = np.bincount(set_ids[run_starts], minlength=len(sizes))


def jaccard_matrix(
    hashes: np.ndarray, offsets: np.ndarray, left: slice, right: slice
) -> np.ndarray:
    """Compute exact Jaccard similarities between the non-empty sets in `left` and `right` by binary matrix products."""
    n_sets = len(offsets) - 1
    order = np.argsort(hashes)
    shingle_ids = ragged.offsets_to_row_indices(ragged.find_run_offsets(hashes[order]))
    pair_keys = np.sort(
        shingle_ids * n_sets + ragged.offsets_to_row_indices(offsets)[order]
    )
    shingle_ids, set_ids = np.divmod(
        pair_keys[ragged.find_run_offsets(pair_keys)[:-1]], n_sets
    )
    sizes = np.bincount(set_ids, minlength=n_sets)

    is_shared = np.bincount(shingle_ids) > 1
    columns = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
    set_ids = set_ids[is_shared[shingle_ids]]
    intersections = np.zeros((len(sizes[left]), len(sizes[right])))
    block_width = max(_MAX_MATRIX_ELEMENTS // n_sets, 1)
    for start, stop in pairwise(ragged.find_run_offsets(columns // block_width)):
        matrix = np.zeros((n_sets, columns[stop - 1] % block_width + 1), np.float32)
        matrix[set_ids[start:stop], columns[start:stop] % block_width] = 1
        intersections += matrix[left] @ matrix[right].T
    is_self_pair = np.arange(n_sets)[left, None] == np.arange(n_sets)[right]
    return np.where(
        is_self_pair,
        1.0,
        intersections / (sizes[left, None] + sizes[right] - intersections),
    )


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _MIX_1
    values = (values ^ values >> 27) * _MIX_2
    return values ^ values >> 31


def _word_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each word in 8-byte lanes, mixing in each lane's distance from the end of the word."""
    uint64_view = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    n_lanes = (lengths + 7) // 8
    lane_offsets = 8 * ragged.concat_ranges(0, n_lanes)
    remaining = (np.repeat(lengths, n_lanes) - lane_offsets).view(np.uint64)
    lanes = uint64_view[
        np.repeat(starts, n_lanes) + lane_offsets
    ] << 64 - 8 * np.minimum(remaining, 8)
    lane_hashes = _mix_hash(lanes + remaining * _GOLDEN).view(np.int64)
    return ragged.row_sums(lane_hashes, ragged.lengths_to_offsets(n_lanes)).view(
        np.uint64
    )
