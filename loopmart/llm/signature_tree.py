"""Jaccard similarity self-join using a tree of bitmap signatures."""

from fractions import Fraction
from typing import NamedTuple

import numpy as np

_FAN_OUT = 4
_WORDS_PER_BATCH = 1 << 18


class Signatures(NamedTuple):
    """The nodes of one tree level. Each node summarises a group of sets; a leaf holds one set.

    ``bitmaps`` has one row of 64-bit words per node, with a bit set for every token in its sets.
    ``hidden`` is the maximum number of hash collisions (tokens minus set bits) in any of them.
    """

    bitmaps: np.ndarray
    hidden: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> "Signatures":
        group_starts = np.arange(0, len(self.hidden), _FAN_OUT)
        return Signatures(
            np.bitwise_or.reduceat(self.bitmaps, group_starts),
            np.maximum.reduceat(self.hidden, group_starts),
            np.minimum.reduceat(self.smallest, group_starts),
            np.maximum.reduceat(self.largest, group_starts),
        )

    def most_overlap(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return an upper bound on the overlap between sets under each left and right node pair."""
        overlap = np.minimum(self.hidden[left], self.hidden[right])
        step = max(1, _WORDS_PER_BATCH // self.bitmaps.shape[1])
        for batch in (
            slice(start, start + step) for start in range(0, len(left), step)
        ):
            intersection = self.bitmaps[left[batch]] & self.bitmaps[right[batch]]
            overlap[batch] += np.bitwise_count(intersection).sum(axis=1, dtype=np.int64)
        return np.minimum(overlap, np.minimum(self.largest[left], self.largest[right]))


def hashed_bitmap(tokens: np.ndarray) -> bytes:
    """Encode a set of hashes as a power-of-two-sized bitmap with at least four bits per token."""
    bits = np.zeros(max(64, 1 << (4 * len(tokens) - 1).bit_length()), bool)
    bits[tokens & (len(bits) - 1)] = True
    return np.packbits(bits).tobytes()


def hashed_leaves(bitmaps: list[bytes], sizes: np.ndarray) -> Signatures:
    """Build leaves from hashed bitmaps folded to the smallest width. Overlaps are upper bounds."""
    num_words = min(map(len, bitmaps)) // 8
    matrices = (
        np.frombuffer(bitmap, np.uint64).reshape(-1, num_words) for bitmap in bitmaps
    )
    folded = np.array([np.bitwise_or.reduce(matrix) for matrix in matrices])
    collisions = sizes - np.bitwise_count(folded).sum(axis=1, dtype=np.int64)
    return Signatures(folded, collisions, sizes, sizes)


def exact_leaves(sets: list[bytes], sizes: np.ndarray) -> Signatures:
    """Build leaves with a dedicated bit per token shared by multiple sets. Overlaps are exact."""
    tokens = np.frombuffer(b"".join(sets), np.int64)
    _, token_ids, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    is_shared = (counts > 1)[token_ids]
    bit_indices = np.cumsum(counts > 1)[token_ids[is_shared]]
    set_indices = np.repeat(np.arange(len(sets)), sizes)[is_shared]
    bitmaps = np.zeros((len(sets), bit_indices.max(initial=0) // 64 + 1), np.uint64)
    masks = np.uint64(1) << (bit_indices % 64).astype(np.uint64)
    np.add.at(
        bitmaps.ravel(), set_indices * bitmaps.shape[1] + bit_indices // 64, masks
    )
    return Signatures(bitmaps, np.zeros_like(sizes), sizes, sizes)


def self_join(
    leaves: Signatures, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the leaf pairs that may meet the Jaccard threshold, with their overlap upper bounds.

    Node pairs are traversed top-down, level by level. A pair and all its descendants are pruned if
    its maximum overlap and minimum set sizes still give a similarity below the threshold.
    """
    # Sets with the same first bit tend to be similar, so grouping them keeps parent bitmaps sparse.
    order = np.lexsort(
        (leaves.smallest, (leaves.bitmaps.view(np.uint8) > 0).argmax(axis=1))
    )
    levels = [Signatures(*(column[order] for column in leaves))]
    while len(levels[-1].hidden) > _FAN_OUT:
        levels.append(levels[-1].parents())

    left_child, right_child = np.divmod(np.arange(_FAN_OUT**2), _FAN_OUT)
    left = right = np.zeros(1, np.int64)
    for nodes in reversed(levels):
        left = (left[:, None] * _FAN_OUT + left_child).ravel()
        right = (right[:, None] * _FAN_OUT + right_child).ravel()
        is_ordered = left < right if nodes is levels[0] else left <= right
        is_valid = is_ordered & (right < len(nodes.hidden))
        left, right = left[is_valid], right[is_valid]
        overlap = nodes.most_overlap(left, right)
        union = nodes.smallest[left] + nodes.smallest[right] - overlap
        is_candidate = overlap * threshold.denominator >= union * threshold.numerator
        left = left[is_candidate]
        right = right[is_candidate]
        overlap = overlap[is_candidate]
    return order[left], order[right], overlap
