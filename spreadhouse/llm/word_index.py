"""An index for looking up words in a large, static vocabulary without a full scan."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spreadhouse.llm.batches import RaggedArray, find_indices

_WORDS_PER_BATCH = 1 << 14
_END_BYTES = 8
_BYTE_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(_END_BYTES + 1)], np.uint64
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def argsort_for_index(words: pa.Array) -> np.ndarray:
    """Return the indices that sort ``words`` by fingerprint, as :class:`WordIndex` requires."""
    return np.argsort(_compute_fingerprints(words))


class WordIndex:
    """An index that looks up words by fingerprint and verifies matches by comparing bytes.

    ``words`` must be distinct and sorted by :func:`argsort_for_index`.
    """

    def __init__(self, words: pa.Array):
        self._words = words
        self._keys = _compute_fingerprints(words)
        # Words whose fingerprint collides with an earlier word's are searched separately.
        self._twin_places = np.flatnonzero(self._keys[1:] == self._keys[:-1]) + 1
        self._twins = words.take(self._twin_places)

    def places(self, query_words: pa.Array) -> np.ndarray:
        """Return the index of each of the distinct ``query_words``, or -1 if it is not found."""
        indices = np.full(len(query_words), -1)
        if not len(self._words):
            return indices
        fingerprints = _compute_fingerprints(query_words)
        # Search in ascending order for better memory locality.
        order = np.argsort(fingerprints)
        indices[order] = candidates = np.searchsorted(
            self._keys[:-1], fingerprints[order]
        )
        is_mismatch = pc.not_equal(
            self._words.take(candidates), query_words.take(order)
        )
        unmatched = order[is_mismatch.to_numpy(zero_copy_only=False)]
        collision_indices = find_indices(query_words.take(unmatched), self._twins)
        indices[unmatched] = np.append(self._twin_places, -1)[collision_indices]
        return indices


def _compute_fingerprints(words: pa.Array) -> np.ndarray:
    """Hash each word's length, prefix bytes and suffix bytes into a 64-bit fingerprint."""
    fingerprints = np.empty(len(words), np.uint64)
    for start in range(0, len(words), _WORDS_PER_BATCH):
        batch_slice = slice(start, start + _WORDS_PER_BATCH)
        data, offsets = RaggedArray.from_binary(words[batch_slice], "u1")
        padded = np.append(data, np.zeros(_END_BYTES, np.uint8))
        u64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
        lengths = np.diff(offsets)
        sizes = np.minimum(lengths, _END_BYTES)
        prefix, suffix = (
            u64_view[pos] & _BYTE_MASKS[sizes]
            for pos in (offsets[:-1], offsets[1:] - sizes)
        )
        fingerprints[batch_slice] = (
            prefix * _HASH_MULTIPLIER + suffix
        ) * _HASH_MULTIPLIER + lengths.astype(np.uint64)
    return fingerprints
