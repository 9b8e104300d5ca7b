"""Byte-level prediction by partial matching (PPM) with static counts.

An *n-gram* is a byte and the bytes preceding it, packed into an integer with the predicted byte in
the least significant position. Its *context* is the n-gram without that byte.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

MAX_ORDER = 6

_ALPHABET_SIZE = 256
# Pads the context before the start of a text. This byte never occurs in valid UTF-8.
_START_PADDING_BYTE = 0xFF


def extract_ngrams(data: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    """Return each byte's n-gram with ``order`` bytes of context. ``offsets`` delimits the texts."""
    padded = np.concatenate([np.zeros(7, np.uint8), data])
    ngrams = np.ndarray(len(data), ">i8", padded, strides=1) & _low_bytes_mask(
        order + 1
    )
    for pos in range(order):
        indices = offsets[:-1][np.diff(offsets) > pos] + pos
        ngrams[indices] |= int.from_bytes(
            [_START_PADDING_BYTE] * (order - pos)
        ) << 8 * (pos + 1)
    return ngrams


def iter_ngram_blocks(
    data: np.ndarray, offsets: np.ndarray, order: int, block_bytes: int = 2 << 20
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-grams in bounded-size blocks, each with its block-relative text offsets."""
    for start in range(0, len(data), block_bytes):
        overlap = min(start, order)
        block = data[start - overlap : start + block_bytes]
        ngrams = extract_ngrams(
            block, np.clip(offsets - start + overlap, 0, len(block)), order
        )[overlap:]
        yield ngrams, np.clip(offsets - start, 0, len(ngrams))


@dataclass(frozen=True)
class _Level:
    """The nodes at one tree depth, sorted by context, and their n-grams."""

    contexts: np.ndarray
    totals: np.ndarray
    kinds: np.ndarray
    excluded_in_parent: np.ndarray
    grams: np.ndarray
    counts: np.ndarray


class ContextTree:
    """Next-byte counts for every context of 0 to ``order`` bytes.

    A byte is encoded in the longest context it was observed in. Each longer known context first
    encodes an escape, weighted by the number of distinct bytes seen in that context. Bytes ruled
    out by an escape are excluded from the shorter context, so the probabilities of all 256 byte
    values sum to one.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self._levels: list[_Level] = []
        for depth in range(order + 1):
            level_ngrams, inverse = np.unique(
                ngrams & _low_bytes_mask(depth + 1), return_inverse=True
            )
            level_counts = np.bincount(inverse, counts)
            parent_counts = np.ones(len(level_ngrams))
            if depth:
                parent = self._levels[-1]
                parent_counts = parent.counts[
                    parent.grams.searchsorted(level_ngrams & _low_bytes_mask(depth))
                ]
            contexts, starts, distinct_counts = np.unique(
                level_ngrams >> 8, return_index=True, return_counts=True
            )
            totals, excluded = (
                np.add.reduceat(values, starts)
                for values in (level_counts, parent_counts)
            )
            self._levels.append(
                _Level(
                    contexts,
                    totals,
                    distinct_counts,
                    excluded,
                    level_ngrams,
                    level_counts,
                )
            )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of the last byte of each n-gram."""
        probs = np.ones(len(ngrams))
        excluded = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for depth, level in reversed(list(enumerate(self._levels))):
            level_ngrams = ngrams[pending] & _low_bytes_mask(depth + 1)
            nodes, has_context = _search_sorted_keys(level.contexts, level_ngrams >> 8)
            entries, has_ngram = _search_sorted_keys(level.grams, level_ngrams)
            weights = np.where(has_ngram, level.counts[entries], level.kinds[nodes])[
                has_context
            ]
            rows = pending[has_context]
            nodes = nodes[has_context]
            probs[rows] *= weights / (
                level.totals[nodes] + level.kinds[nodes] - excluded[rows]
            )
            excluded[rows] = level.excluded_in_parent[nodes]
            pending = pending[~has_ngram]
        probs[pending] /= _ALPHABET_SIZE - excluded[pending]
        return -np.log2(probs)


def _search_sorted_keys(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(keys.searchsorted(queries), len(keys) - 1)
    return indices, keys[indices] == queries


def _low_bytes_mask(num_bytes: int) -> int:
    return (1 << 8 * num_bytes) - 1
