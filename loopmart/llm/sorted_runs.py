"""Longest common prefix (LCP) arrays and loser-tree k-way merging for sorted runs of strings.

Strings are stored as the rows of a zero-padded byte matrix. The last column is always padding, so
two strings are equal when their common prefix reaches it.
"""

from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from loopmart.llm.batches import lengths_to_offsets, concat_ranges

_ROW_MASK = (1 << 32) - 1
_EXHAUSTED = 1 << 62
_MIN_LANE_SIZE = 64
_SAMPLES_PER_LANE = 32


def argsort_strings(strings: np.ndarray) -> np.ndarray:
    """Return the row indices that sort the strings in ascending order."""
    return np.argsort(to_sort_keys(strings), kind="stable")


def to_sort_keys(strings: np.ndarray) -> np.ndarray:
    """Convert byte matrix rows to fixed-width strings that NumPy can sort and search."""
    return np.ascontiguousarray(strings).view(f"S{strings.shape[1]}").ravel()


def common_prefix_lengths(strings: np.ndarray) -> np.ndarray:
    """Return each string's LCP length in bytes with the previous string, or 0 for the first."""
    lcp = np.zeros(len(strings), np.uint8)
    lcp[1:] = _first_difference(strings[1:], strings[:-1])
    return lcp


def restore_prefixes(strings: np.ndarray, lcp: np.ndarray) -> None:
    """Decode front-coded strings in place by copying each common prefix from the previous row."""
    rows = np.flatnonzero(lcp)
    for column in range(int(lcp.max(initial=0))):
        rows = rows[lcp[rows] > column]
        is_block_start = np.diff(rows, prepend=-1) > 1
        source_rows = np.maximum.accumulate(np.where(is_block_start, rows - 1, 0))
        strings[rows, column] = strings[source_rows, column]


def merge_runs(
    strings: np.ndarray, lcp: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the sorted runs delimited by ``bounds``, given the LCP lengths within each run.

    Returns the row indices in sorted order and the corresponding LCP array.
    """
    max_lcp = strings.shape[1] - 1
    # Deduplicate within each run so that the trees process adjacent equal strings only once.
    unique_rows = np.flatnonzero(lcp < max_lcp)
    trees = _LoserTrees(
        strings[unique_rows], lcp[unique_rows], np.searchsorted(unique_rows, bounds)
    )
    order, unique_lcp = trees.drain()
    counts = np.diff(unique_rows, append=len(strings))[order]
    merged_lcp = np.full(len(strings), max_lcp, np.uint8)
    merged_lcp[lengths_to_offsets(counts)[:-1]] = unique_lcp
    return concat_ranges(unique_rows[order], counts), merged_lcp


class _LoserTrees:
    """Vectorised loser trees, one per key range ("lane"), all advanced by one array operation.

    Each entry is an integer offset-value code: the offset where its string first differs from the
    last winner, the byte at that offset, and its row index. The lower code wins without a string
    comparison. Strings are compared only if offset and byte tie, skipping the known common prefix.
    """

    def __init__(self, strings: np.ndarray, lcp: np.ndarray, bounds: np.ndarray):
        self._strings = strings
        num_rows, self._width = strings.shape
        self._equal = self._width - 1
        self._bytes = np.append(strings, np.zeros(self._width, np.uint8))
        self._from_byte = sliding_window_view(self._bytes, self._width)
        num_runs = len(bounds) - 1
        self._depth = (num_runs - 1).bit_length()
        num_leaves = 1 << self._depth

        lane_bounds = self._cut_into_lanes(bounds, max(num_leaves, _MIN_LANE_SIZE))
        starts, ends = lane_bounds[:-1], lane_bounds[1:]
        self._lane_sizes = (ends - starts).sum(axis=1)
        self._leaf_of = num_leaves + np.repeat(np.arange(num_runs), np.diff(bounds))
        self._successor = np.roll(
            self._contenders(np.arange(num_rows), lcp.astype(np.int64)), -1
        )
        last_rows = ends[ends > starts] - 1
        self._successor[last_rows] = _EXHAUSTED | self._leaf_of[last_rows] << 32

        codes = np.tile(
            _EXHAUSTED | np.arange(num_leaves, 2 * num_leaves) << 32, (len(starts), 1)
        )
        codes[:, :num_runs][ends > starts] = self._contenders(starts[ends > starts], 0)
        self._losers = np.zeros_like(codes)
        while (num_nodes := codes.shape[1] // 2) > 0:
            winners, losers = self._play(codes[:, ::2].ravel(), codes[:, 1::2].ravel())
            self._losers[:, num_nodes : 2 * num_nodes] = losers.reshape(-1, num_nodes)
            codes = winners.reshape(-1, num_nodes)
        self._winners = codes[:, 0]

    def drain(self) -> tuple[np.ndarray, np.ndarray]:
        """Pop winners until all lanes are empty, and return their row indices and LCP lengths."""
        lane_starts = lengths_to_offsets(self._lane_sizes)
        lanes = np.argsort(-self._lane_sizes)
        output_offsets = lane_starts[lanes]
        tree_offsets = lanes * self._losers.shape[1]
        active_counts = np.searchsorted(
            -self._lane_sizes[lanes], -np.arange(self._lane_sizes.max())
        )
        winners = self._winners[lanes]
        losers = self._losers.ravel()
        output = np.empty(len(self._strings), np.int64)
        for step, num_active in enumerate(active_counts.tolist()):
            output[output_offsets[:num_active] + step] = winners[:num_active]
            rows = winners[:num_active] & _ROW_MASK
            winners = self._successor[rows]
            node = self._leaf_of[rows]
            for _ in range(self._depth):
                node >>= 1
                slots = tree_offsets[:num_active] + node
                winners, losers[slots] = self._play(winners, losers[slots])

        order = output & _ROW_MASK
        lcp = self._equal - (output >> 40)
        lane_bounds = lane_starts[(lane_starts > 0) & (lane_starts < len(order))]
        lcp[lane_bounds] = _first_difference(
            self._strings[order[lane_bounds]], self._strings[order[lane_bounds - 1]]
        )
        return order, lcp

    def _cut_into_lanes(self, bounds: np.ndarray, lane_size: int) -> np.ndarray:
        """Return the lane boundaries within each run, for lanes of about ``lane_size`` strings."""
        keys = to_sort_keys(self._strings)
        num_samples = len(keys) // lane_size * _SAMPLES_PER_LANE
        sample = np.sort(
            keys[np.random.default_rng(0).integers(len(keys), size=num_samples)]
        )
        splitters = sample[_SAMPLES_PER_LANE::_SAMPLES_PER_LANE]
        inner = [
            low + np.searchsorted(keys[low:high], splitters)
            for low, high in pairwise(bounds)
        ]
        return np.vstack([bounds[:-1], np.column_stack(inner), bounds[1:]])

    def _contenders(self, rows: np.ndarray, lcp: np.ndarray | int) -> np.ndarray:
        mismatch_bytes = self._bytes[rows * self._width + lcp].astype(np.int64)
        return (self._equal - lcp) << 40 | mismatch_bytes << 32 | rows

    def _play(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairwise winners and losers, each loser encoded relative to its winner."""
        winners = np.minimum(left, right)
        losers = np.maximum(left, right)
        tied = ((left ^ right) <= _ROW_MASK).nonzero()[0]
        if len(tied):
            rows_a = winners[tied] & _ROW_MASK
            rows_b = losers[tied] & _ROW_MASK
            code = left[tied] & ~_ROW_MASK
            offsets_a = rows_a * self._width
            offsets_b = rows_b * self._width
            known_lcp = self._width - (code >> 40)
            extra_lcp = _first_difference(
                self._from_byte[offsets_a + known_lcp],
                self._from_byte[offsets_b + known_lcp],
            )
            lcp = np.minimum(known_lcp + extra_lcp, self._equal)
            a_is_greater = self._bytes[offsets_a + lcp] > self._bytes[offsets_b + lcp]
            winners[tied] = code | np.where(a_is_greater, rows_b, rows_a)
            losers[tied] = self._contenders(np.where(a_is_greater, rows_a, rows_b), lcp)
        return winners, losers


def _first_difference(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the first mismatching column for each pair of rows, or the last column if equal."""
    is_mismatch = left != right
    is_mismatch[:, -1] = True
    return is_mismatch.argmax(axis=1)
