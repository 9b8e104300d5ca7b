"""Anchored suffixes that represent all fixed-length byte windows of a set of texts.

A window's anchor is the position of its minimizer, the ``anchor``-byte substring with the lowest
hash. It depends only on the window's content, so equal windows have the same anchor offset and
adjacent windows usually share an anchor. One suffix per anchor, plus its left context, therefore
covers every window exactly once, and sorting the suffixes brings equal windows close together.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from loopmart.llm.batches import lengths_to_offsets, concat_ranges
from loopmart.llm.sorted_runs import (
    to_sort_keys,
    common_prefix_lengths,
    merge_runs,
    restore_prefixes,
    argsort_strings,
)
from loopmart.llm.words import mix64

# ``ahead`` counts the bytes stored from the anchor onwards, and ``behind`` those before it. In
# periodic text, one suffix also represents its duplicates up to ``extent`` bytes later.
_LABEL_DTYPE = np.dtype(
    [
        ("doc", "<i8"),
        ("variant", "<i8"),
        ("position", "<i4"),
        ("extent", "<u2"),
        ("ahead", "u1"),
        ("behind", "u1"),
        ("is_window", "?"),
        ("shared", "u1"),
    ]
)
_BLOCK_BYTES = 1 << 16
_COMPRESSION_LEVEL = 5


@dataclass(frozen=True)
class SuffixLayout:
    """Column layout of a suffix row: the suffix bytes, then the right-aligned left context."""

    window: int

    @property
    def anchor(self) -> int:
        return max(1, self.window // 3)

    @property
    def reach(self) -> int:
        """Maximum distance from the start of a window to its anchor."""
        return self.window - self.anchor

    @property
    def width(self) -> int:
        """Number of columns for the suffix bytes, padded to whole 64-bit words."""
        return (self.window // 8 + 1) * 8

    def held(self, start_column: np.ndarray | int, labels: np.ndarray) -> np.ndarray:
        """Return a mask of populated cells, excluding suffix bytes before ``start_column``."""
        columns = np.arange(self.width + self.reach)
        counts = np.arange(self.width)[:, None]
        leading = columns < counts
        trailing = columns[::-1] < counts
        return (leading[labels["ahead"]] & ~leading[start_column]) | trailing[
            labels["behind"]
        ]


@dataclass(frozen=True)
class Suffixes:
    """A batch of anchored suffixes, with one row of ``cells`` and one label per suffix."""

    layout: SuffixLayout
    cells: np.ndarray
    labels: np.ndarray

    def __len__(self) -> int:
        return len(self.labels)

    def take(self, rows: np.ndarray) -> "Suffixes":
        return Suffixes(
            self.layout, self.cells.take(rows, axis=0), self.labels.take(rows)
        )

    @property
    def strings(self) -> np.ndarray:
        """The bytes from each anchor onwards, used as the sort key."""
        return self.cells[:, : self.layout.width]

    def routes(self) -> np.ndarray:
        """Return partitioning hashes, which are equal for suffixes that may share a window."""
        words = np.ascontiguousarray(self.strings).view(np.uint64)
        in_anchor = np.where(np.arange(self.layout.width) < self.layout.anchor, 255, 0)
        mask = np.trim_zeros(in_anchor.astype(np.uint8).view(np.uint64))
        hashes = _hash_rows(words[:, : len(mask)] & mask)
        window_rows = np.flatnonzero(self.labels["is_window"])
        hashes[window_rows] = _hash_rows(words[window_rows])
        return hashes

    def with_single_windows(self, split_mask: np.ndarray) -> "Suffixes":
        """Explode the suffixes selected by ``split_mask`` into one suffix per window."""
        if not split_mask.any():
            return self
        layout = self.layout
        selected = self.take(np.flatnonzero(split_mask))
        min_lookback = layout.window - selected.labels["ahead"].astype(np.int64)
        counts = selected.labels["behind"] - min_lookback + 1
        rows = np.repeat(np.arange(len(selected)), counts)
        lookbacks = concat_ranges(min_lookback, counts)
        in_text_order = np.roll(selected.cells, layout.reach, axis=1)
        windows = sliding_window_view(in_text_order, layout.window, axis=1)
        cells = np.zeros((len(rows), self.cells.shape[1]), np.uint8)
        cells[:, : layout.window] = windows[rows, layout.reach - lookbacks]
        labels = selected.labels[rows]
        labels["position"] -= lookbacks
        labels["ahead"], labels["behind"], labels["is_window"] = layout.window, 0, True
        return concatenate(
            [self.take(np.flatnonzero(~split_mask)), Suffixes(layout, cells, labels)]
        )

    def spans(
        self, max_lookback: np.ndarray, min_lookback: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return byte spans for the windows starting in the lookback range before each anchor.

        Suffixes with consecutive windows are merged into one span.
        """
        first_starts = self.labels["position"] - max_lookback
        last_starts = self.labels["position"] - min_lookback + self.labels["extent"]
        order = np.lexsort((first_starts, self.labels["variant"], self.labels["doc"]))
        keys = self.labels[["doc", "variant"]][order]
        first_starts = first_starts[order]
        last_starts = last_starts[order]
        is_span_start = np.ones(len(order), bool)
        is_span_start[1:] = (keys[1:] != keys[:-1]) | (
            first_starts[1:] != last_starts[:-1] + 1
        )
        return {
            "doc": keys["doc"][is_span_start],
            "variant": keys["variant"][is_span_start],
            "start": first_starts[is_span_start].astype(np.int32),
            "end": (
                last_starts[np.roll(is_span_start, -1)] + self.layout.window
            ).astype(np.int32),
        }


def concatenate(parts: Sequence[Suffixes]) -> Suffixes:
    cells = [part.cells for part in parts]
    labels = [part.labels for part in parts]
    return Suffixes(parts[0].layout, np.concatenate(cells), np.concatenate(labels))


def iter_anchored_suffixes(
    layout: SuffixLayout,
    data: np.ndarray,
    offsets: np.ndarray,
    doc_ids: np.ndarray,
    variants: np.ndarray,
) -> Iterator[Suffixes]:
    """Yield the suffixes of the texts delimited by ``offsets``, in blocks of bounded size."""
    start_limits = np.maximum(offsets[1:] - layout.window + 1, offsets[:-1])
    bounds = np.union1d(offsets, start_limits)
    for base in range(0, len(data) - layout.window + 1, _BLOCK_BYTES):
        block = data[base : base + _BLOCK_BYTES + layout.window - 1]
        anchors = _select_window_anchors(layout, block)
        is_run_start = np.append(True, anchors[1:] != anchors[:-1])
        is_run_start[
            bounds[slice(*np.searchsorted(bounds, [base, base + len(anchors)]))] - base
        ] = True
        first_starts = np.flatnonzero(is_run_start)
        last_starts = np.append(first_starts[1:], len(anchors)) - 1
        text_indices = np.searchsorted(offsets, base + first_starts, side="right") - 1
        in_bounds = base + first_starts < start_limits[text_indices]
        first_starts = first_starts[in_bounds]
        last_starts = last_starts[in_bounds]
        text_indices = text_indices[in_bounds]
        anchors = anchors[first_starts].astype(np.int64)

        labels = np.zeros(len(anchors), _LABEL_DTYPE)
        labels["doc"], labels["variant"] = doc_ids[text_indices], variants[text_indices]
        labels["position"] = base + anchors - offsets[text_indices]
        labels["ahead"], labels["behind"] = (
            last_starts + layout.window - anchors,
            anchors - first_starts,
        )
        padded = np.pad(block, (layout.reach, layout.width))
        contexts = sliding_window_view(padded, layout.reach + layout.width)[anchors]
        cells = np.roll(contexts, -layout.reach, axis=1) * layout.held(0, labels).view(
            np.uint8
        )
        yield _drop_consecutive_duplicates(
            Suffixes(layout, cells, labels), text_indices
        )


def encode_runs(suffixes: Suffixes, bounds: np.ndarray) -> list[bytes]:
    """Front-code and compress the sorted runs delimited by ``bounds``."""
    labels = suffixes.labels.copy()
    labels["shared"] = common_prefix_lengths(suffixes.strings)
    labels["shared"][bounds[:-1]] = 0
    cell_mask = suffixes.layout.held(labels["shared"], labels)
    label_bytes = labels.view(np.uint8).reshape(len(labels), -1)
    compressor = zstandard.ZstdCompressor(_COMPRESSION_LEVEL)
    # Labels compress far better when byte-transposed and stored separately from the text.
    return [
        compressor.compress(label_bytes[start:end].T.tobytes())
        + compressor.compress(suffixes.cells[start:end][cell_mask[start:end]])
        for start, end in pairwise(bounds.tolist())
    ]


def merge_encoded_runs(
    layout: SuffixLayout, runs: Sequence[bytes]
) -> tuple[Suffixes, np.ndarray]:
    """Decode and merge runs into sorted suffixes and their longest common prefix (LCP) array."""
    decompressor = zstandard.ZstdDecompressor()
    label_parts = []
    text_bytes = bytearray()
    for run in runs:
        frame = decompressor.decompressobj()
        columns = np.frombuffer(frame.decompress(run), np.uint8).reshape(
            _LABEL_DTYPE.itemsize, -1
        )
        label_parts.append(np.frombuffer(columns.T.tobytes(), _LABEL_DTYPE))
        text_bytes += decompressor.decompress(frame.unused_data)
    labels = np.concatenate(label_parts)
    lcp = labels["shared"].copy()
    cells = np.zeros((len(labels), layout.width + layout.reach), np.uint8)
    cells[layout.held(lcp, labels)] = np.frombuffer(text_bytes, np.uint8)
    suffixes = Suffixes(layout, cells, labels)
    restore_prefixes(suffixes.strings, lcp)
    order, lcp = merge_runs(
        suffixes.strings, lcp, lengths_to_offsets(list(map(len, label_parts)))
    )
    return suffixes.take(order), lcp


def mark_duplicate_suffixes(suffixes: Suffixes, lcp: np.ndarray) -> np.ndarray:
    """Return a mask of the sorted suffixes that exactly duplicate one in an earlier document."""
    rows = _non_singleton_rows(lcp >= suffixes.layout.window)
    candidates = suffixes.take(rows)
    content = np.column_stack(
        [candidates.cells, candidates.labels["ahead"], candidates.labels["behind"]]
    )
    is_duplicate = np.zeros(len(suffixes), bool)
    is_duplicate[rows] = _occurs_in_earlier_doc(
        to_sort_keys(content), candidates.labels["doc"]
    )
    return is_duplicate


def find_repeated_spans(suffixes: Suffixes, lcp: np.ndarray) -> dict[str, np.ndarray]:
    """Return byte spans of windows in the sorted suffixes that also occur in an earlier document.

    Two windows that start ``lookback`` bytes before their anchors are equal if the suffixes share
    ``window - lookback`` leading bytes and their reversed left contexts share ``lookback`` bytes.
    """
    layout = suffixes.layout
    rows = _non_singleton_rows(lcp >= layout.anchor)
    suffixes, lcp = suffixes.take(rows), lcp[rows]
    doc_ids, ahead, behind = (
        suffixes.labels[name].copy() for name in ("doc", "ahead", "behind")
    )

    anchor_group = (
        np.cumsum(lcp < layout.anchor).astype(">u4").view(np.uint8).reshape(-1, 4)
    )
    context_keys = np.column_stack(
        [anchor_group, suffixes.cells[:, : layout.width - 2 : -1]]
    )
    context_order = argsort_strings(context_keys)
    context_lcp = (
        common_prefix_lengths(context_keys[context_order]).astype(np.int64) - 4
    )
    context_rank = np.argsort(context_order)

    min_lookback = np.full(len(rows), layout.window)
    max_lookback = np.full(len(rows), -1)
    for lookback in range(layout.reach + 1):
        matches_previous = lcp >= layout.window - lookback
        candidates = _non_singleton_rows(matches_previous)
        candidates = candidates[
            (behind[candidates] >= lookback)
            & (ahead[candidates] >= layout.window - lookback)
        ]
        context_group = np.cumsum(context_lcp < lookback)[context_rank[candidates]]
        window_keys = np.cumsum(~matches_previous)[candidates] << 32 | context_group
        duplicates = candidates[
            _occurs_in_earlier_doc(window_keys, doc_ids[candidates])
        ]
        min_lookback[duplicates], max_lookback[duplicates] = (
            np.minimum(min_lookback[duplicates], lookback),
            lookback,
        )
    matched_rows = np.flatnonzero(max_lookback >= 0)
    return suffixes.take(matched_rows).spans(
        max_lookback[matched_rows], min_lookback[matched_rows]
    )


def _drop_consecutive_duplicates(
    suffixes: Suffixes, text_indices: np.ndarray
) -> Suffixes:
    """Keep the first of each run of equal suffixes to avoid task skew on long repetitive texts."""
    labels, cells = suffixes.labels, suffixes.cells
    field_matches = [
        np.diff(values) == 0
        for values in (text_indices, labels["ahead"], labels["behind"])
    ]
    rows = np.flatnonzero(np.all(field_matches, axis=0))
    is_run_start = np.ones(len(suffixes), bool)
    is_run_start[rows + 1] = (cells[rows] != cells[rows + 1]).any(axis=1)
    deduped = suffixes.take(np.flatnonzero(is_run_start))
    deduped.labels["extent"] = (
        labels["position"][np.roll(is_run_start, -1)] - deduped.labels["position"]
    )
    return deduped


def _select_window_anchors(layout: SuffixLayout, block: np.ndarray) -> np.ndarray:
    hashes = block.astype(np.uint32)
    for step in _doubling_steps(layout.anchor):
        hashes = (hashes[:-step] * np.uint32(0x01000193) + hashes[step:]) * np.uint32(
            0x9E3779B1
        )
        hashes ^= hashes >> 15
    minimizers = hashes.astype(np.uint64) << 32 | np.arange(
        len(hashes), dtype=np.uint64
    )
    for step in _doubling_steps(layout.reach + 1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
    return minimizers.astype(np.uint32)


def _doubling_steps(length: int) -> Iterator[int]:
    """Yield the shifts that widen a sliding aggregate from one position to ``length`` positions."""
    covered = 1
    while covered < length:
        yield min(covered, length - covered)
        covered *= 2


def _hash_rows(words: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(words), np.uint64)
    for column in words.T:
        hashes = mix64(hashes ^ column)
    return hashes


def _non_singleton_rows(matches_previous: np.ndarray) -> np.ndarray:
    """Return the row indices in groups of two or more, given which rows match the previous row."""
    has_match = matches_previous.copy()
    has_match[:-1] |= matches_previous[1:]
    return np.flatnonzero(has_match)


def _occurs_in_earlier_doc(keys: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the rows whose key also occurs with a smaller document id."""
    is_duplicate = np.zeros(len(keys), bool)
    if len(keys):
        order = np.argsort(keys, kind="stable")
        keys, doc_ids = keys[order], doc_ids[order]
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        min_doc_ids = np.minimum.reduceat(doc_ids, np.flatnonzero(is_group_start))
        is_duplicate[order] = doc_ids > min_doc_ids[np.cumsum(is_group_start) - 1]
    return is_duplicate
