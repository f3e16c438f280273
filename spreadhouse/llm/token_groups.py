"""Groups of shingle sets, stored as their union plus a membership bitmap for each shingle."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from spreadhouse.llm.batches import run_starts

_BLOCK_SHINGLES = 4096


@dataclass(frozen=True)
class TokenGroup:
    """Shingle sets stored as a sorted ``union``, with one bitmap row per shingle in ``holders``."""

    union: np.ndarray
    holders: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, sets: Sequence[np.ndarray]) -> TokenGroup:
        """Build a group from sorted, non-empty shingle sets."""
        sorted_shingles = np.sort(np.concatenate(sets))
        union = sorted_shingles[run_starts(sorted_shingles)]
        bitmaps = np.zeros((len(union), -(-len(sets) // 8)), np.uint8)
        for member, shingles in enumerate(sets):
            bitmaps[np.searchsorted(union, shingles), member // 8] |= 128 >> member % 8
        return cls(union, bitmaps, np.array([len(shingles) for shingles in sets]))

    @classmethod
    def from_bytes(
        cls, union_bytes: bytes, bitmap_bytes: bytes, sizes: Sequence[int]
    ) -> TokenGroup:
        """Deserialize a group from its stored columns."""
        shingles = np.frombuffer(union_bytes, np.uint64)
        bitmaps = np.frombuffer(bitmap_bytes, np.uint8).reshape(len(shingles), -1)
        return cls(shingles, bitmaps, np.array(sizes))

    def links(
        self, other: TokenGroup, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find member pairs across the two groups with Jaccard similarity of at least ``threshold``.

        Return the indices of this group's candidate members and a boolean matrix of their matches
        in ``other``. Overlap with ``other.union`` is an upper bound on overlap with any of its
        members, so only sets whose containment in that union meets the threshold are compared.
        """
        _, self_indices, other_indices = np.intersect1d(
            self.union, other.union, assume_unique=True, return_indices=True
        )
        bounds = np.zeros(len(self.sizes), np.int64)
        for block in self._blocks(self_indices):
            bounds += block.sum(axis=0, dtype=np.int64)
        candidates = np.flatnonzero(
            bounds * threshold.denominator >= self.sizes * threshold.numerator
        )

        overlaps = np.zeros((len(candidates), len(other.sizes)), np.int64)
        if len(candidates):
            for left, right in zip(
                self._blocks(self_indices), other._blocks(other_indices)
            ):
                product = left[:, candidates].T.astype(np.float32) @ right.astype(
                    np.float32
                )
                overlaps += product.astype(np.int64)
        union_sizes = self.sizes[candidates, None] + other.sizes - overlaps
        return (
            candidates,
            overlaps * threshold.denominator >= union_sizes * threshold.numerator,
        )

    def _blocks(self, indices: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the selected bitmap rows in bounded blocks, unpacked to one 0/1 column per member."""
        for start in range(0, len(indices), _BLOCK_SHINGLES):
            rows = self.holders[indices[start : start + _BLOCK_SHINGLES]]
            yield np.unpackbits(rows, axis=1, count=len(self.sizes))


def find_component_roots(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label each row and each linked column with the lowest row index in its connected component.

    Linking each node to this root preserves the bipartite graph's connectivity with few edges.
    """
    sentinel = len(adjacency)
    row_roots = np.arange(sentinel, dtype=np.int32)
    while True:
        col_roots = np.where(adjacency, row_roots[:, None], sentinel).min(axis=0)
        new_roots = np.minimum(
            row_roots, np.where(adjacency, col_roots, sentinel).min(axis=1)
        )
        if np.array_equal(new_roots, row_roots):
            return row_roots, col_roots
        row_roots = new_roots[new_roots]
