"""Vectorized word tokenization and n-gram hashing over the bytes of a batch of texts."""

import re
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from loopmart.llm.batches import binary_array, lengths_to_offsets

# Odd multipliers with well-distributed bits.
_GOLDEN_RATIO_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)

_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def byte_class(pattern: bytes) -> np.ndarray:
    """Build a 256-entry lookup table marking the bytes that match a regex character class."""
    return np.array(
        [re.match(pattern, bytes([byte])) is not None for byte in range(256)]
    )


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")
UTF8_START_BYTE = byte_class(rb"[^\x80-\xBF]")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    values = values * _GOLDEN_RATIO_MULTIPLIER
    values ^= values >> 32
    values *= _MIX_MULTIPLIER
    values ^= values >> 32
    return values


def sort_and_mark_distinct(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sort each text's values in place and return a mask of first occurrences within each text."""
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return is_first[:-1]


class Words:
    """A batch of texts tokenized into words, defined as maximal runs of word bytes.

    ``data`` holds the concatenated texts, each followed by a newline. ``starts`` and ``ends`` are
    byte offsets into it. The words of text ``i`` span ``offsets[i]:offsets[i + 1]``.
    """

    def __init__(
        self, texts: pa.Array, word_bytes: np.ndarray, lower_case: bool = False
    ):
        self.texts = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        # Pad the buffer so an eight-byte read at the start of any word stays in bounds.
        data = b"\n".join([*self.texts, b" " * 8])
        self.data = data.lower() if lower_case else data
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in self.texts])
        self._in_word = self.look_up(word_bytes)
        self.edges = np.flatnonzero(np.diff(self._in_word, prepend=False))
        self.starts, self.ends = self.edges[::2].copy(), self.edges[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.text_starts)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.texts)), np.diff(self.offsets))

    def look_up(self, table: np.ndarray) -> np.ndarray:
        """Map each byte of ``data`` through a lookup table of 256 one-byte values."""
        return np.frombuffer(self.data.translate(table.tobytes()), table.dtype)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def as_arrow(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        word_data = np.frombuffer(self.data, np.uint8)[self._in_word]
        return binary_array(word_data, lengths_to_offsets(self.ends - self.starts))

    def leading_bytes(self) -> np.ndarray:
        """Return the first eight bytes of each word as a little-endian integer."""
        return self._load(self.starts, self.ends - self.starts)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word."""
        lengths = self.ends - self.starts
        hashes = mix64(self.leading_bytes() + lengths.view(np.uint64) * _MIX_MULTIPLIER)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            hashes[pending] = mix64(
                hashes[pending] ^ self._load(self.starts[pending] + offset, remaining)
            )
            pending = pending[remaining > 8]
        for idx in pending.tolist():
            hashes[idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[idx] : self.ends[idx]]
            )
        return hashes

    def windows(self, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and hash of every n-gram of ``width`` words within a text.

        A text with at least one word but fewer than ``width`` produces a single window.
        """
        remaining = self.offsets[1:][self.text_of] - np.arange(len(self))
        window_hashes = hashes.copy()
        for step in range(1, width):
            window_hashes *= _GOLDEN_RATIO_MULTIPLIER
            hash_view = window_hashes[:-step]
            np.add(
                hash_view, hashes[step:], out=hash_view, where=remaining[:-step] > step
            )
        is_window_start = np.append(remaining >= width, True)
        is_window_start[self.offsets] = True
        window_starts = np.flatnonzero(is_window_start[:-1])
        return window_starts, mix64(window_hashes[window_starts])

    def code_points(self, text_idx: int, positions: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets within one text."""
        positions = positions - self.text_starts[text_idx]
        continuation_offsets = np.flatnonzero(
            ~UTF8_START_BYTE[np.frombuffer(self.texts[text_idx], np.uint8)]
        )
        return positions - np.searchsorted(continuation_offsets, positions)

    def _load(self, positions: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Read up to eight bytes at each position as a little-endian integer."""
        unaligned = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        return unaligned[positions] & _LOW_BYTE_MASKS.take(sizes, mode="clip")
