"""Turning documents into pieces of token ids that fit a training sequence."""

import json
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from loopmart.llm.batches import (
    binary_array,
    chunks,
    lengths_to_offsets,
    concat_ranges,
    to_byte_buffer,
)
from loopmart.llm.words import byte_class

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_BYTES = 4

_PUNCTUATION = b".,;:!?#$%&*\n"
_SPACE, _VISIBLE, _LETTER, _MARK = 1, 2, 4, 8
_BYTE_KINDS = (
    _SPACE * byte_class(rb" ")
    + _VISIBLE * byte_class(rb"[!-~]")
    + _LETTER * byte_class(rb"[A-Za-z]")
    + _MARK * byte_class(b"[%b]" % _PUNCTUATION)
).astype(np.uint8)
# Letters of the alphabets up to Cyrillic, on which all versions of Unicode agree.
_PLAIN_WORD = r"\A ?[^\PL\x{0500}-\x{10FFFF}]+\z"
# A control character, and how a byte-level vocabulary spells it.
_SEPARATOR, _SEPARATOR_TOKEN = "\x01", "\u0101"
_WORDS_PER_TEXT = 32
_FRAGMENTS_PER_CALL = 8192


def tokenize_pieces(
    docs: DataFrame,
    max_tokens: int = 1024,
    tokenizer_file: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """One row per piece: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    A document is the ids of its text followed by ``end_id``. One of more than ``max_tokens`` ids is
    cut into pieces of that length, of which the first may be shorter. ``ids`` holds unsigned 32-bit
    little-endian integers. The tokenizer file, by default in the folder ``TOKENIZER_DIR``, is read
    here and travels with the job.

    A null text is empty, and gives a piece of the end id alone. Every row is a document of its own,
    whatever its id. Other columns are left out.
    """
    path = tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    definition = Path(path).read_text(encoding="utf-8")
    by_fragment = _is_plain_byte_level_bpe(json.loads(definition))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or _Encoder(Tokenizer.from_str(definition), by_fragment)
            parts = list(chunks(batch["text"]))
            for part, (ids, bounds) in zip(parts, encoder.encode(batch["text"], parts)):
                ids = np.insert(ids, bounds[1:], end_id)
                yield _split_into_pieces(
                    batch["doc_id"][part], ids, np.diff(bounds) + 1, max_tokens
                )
        pa.default_memory_pool().release_unused()

    return docs.select(
        F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")
    ).mapInArrow(
        cut, "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    )


class _Encoder:
    """Encodes each distinct fragment of a batch once. Most words recur, and merging is slow."""

    def __init__(self, tokenizer: Tokenizer, by_fragment: bool):
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer.no_padding()
        tokenizer.no_truncation()
        self._tokenizer = tokenizer
        self._by_fragment = by_fragment
        self._merger = Tokenizer(tokenizer.model)
        self._merger.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)

    def encode(
        self, texts: pa.Array, parts: list[slice]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each part of a batch, its ids end to end and the offsets between its texts."""
        distinct, numbers, text_starts = self._number_fragments(texts, parts)
        # Arrow would keep the memory of that step, for as long as the worker lives.
        pa.default_memory_pool().release_unused()
        is_word = pc.match_substring_regex(distinct, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        is_word &= self._by_fragment
        encoded = pa.chunked_array(
            [
                *map(
                    self._encode_each, _iter_fragment_batches(distinct.filter(~is_word))
                ),
                *map(
                    self._encode_words, _iter_fragment_batches(distinct.filter(is_word))
                ),
            ],
            pa.large_binary(),
        )
        known = encoded.combine_chunks().take(
            np.argsort(np.argsort(is_word, kind="stable"))
        )
        done = 0
        for starts in text_starts:
            ids, bounds = to_byte_buffer(
                known.take(numbers.slice(done, starts[-1]).combine_chunks())
            )
            done += starts[-1]
            yield ids.view("<u4"), bounds[starts] // ID_BYTES

    def _number_fragments(
        self, texts: pa.Array, parts: list[slice]
    ) -> tuple[pa.Array, pa.ChunkedArray, tuple[np.ndarray, ...]]:
        """The distinct fragments, each fragment's number, and where each part's texts start."""
        fragments, text_starts = zip(*(self._cut(texts[part]) for part in parts))
        numbered = (
            pa.chunked_array([*fragments, pa.array([b""])]).dictionary_encode().chunks
        )
        distinct = numbered[-1].dictionary.cast(pa.string(), safe=False)
        return (
            distinct,
            pa.chunked_array([each.indices for each in numbered]),
            text_starts,
        )

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The fragments of some texts, and the offsets between the texts among them."""
        data, offsets = to_byte_buffer(texts)
        is_cut = np.zeros(len(data) + 1, bool)
        if self._by_fragment:
            is_cut[1:-1] = _find_safe_split_points(data)
        is_cut[offsets] = True
        cuts = np.flatnonzero(is_cut)
        return binary_array(data, cuts).cast(pa.binary()), np.searchsorted(
            cuts, offsets
        )

    def _encode_each(self, fragments: pa.Array) -> pa.Array:
        ids = _encode(self._tokenizer, fragments)
        return _pack_token_ids(
            np.fromiter(chain.from_iterable(ids), "<u4"), [*map(len, ids)]
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Plain words need no splitting. Many are merged as one, kept apart by the separator."""
        bounds = np.append(np.arange(0, len(words), _WORDS_PER_TEXT), len(words))
        texts = pc.binary_join(pa.ListArray.from_arrays(bounds, words), _SEPARATOR)
        separator = self._merger.token_to_id(_SEPARATOR_TOKEN)
        ended = chain.from_iterable(
            [*ids, separator] for ids in _encode(self._merger, texts)
        )
        ids = np.fromiter(ended, "<u4")
        lengths = np.diff(np.flatnonzero(ids == separator), prepend=-1) - 1
        return _pack_token_ids(ids[ids != separator], lengths)


def _iter_fragment_batches(fragments: pa.Array) -> Iterator[pa.Array]:
    for part in chunks(fragments):
        for start in range(part.start, part.stop, _FRAGMENTS_PER_CALL):
            yield fragments[start : min(start + _FRAGMENTS_PER_CALL, part.stop)]


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> list[list[int]]:
    decoded = [
        text.decode(errors="replace") for text in texts.cast(pa.binary()).to_pylist()
    ]
    return [
        each.ids
        for each in tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
    ]


def _pack_token_ids(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return binary_array(ids.view(np.uint8), lengths_to_offsets(lengths) * ID_BYTES)


def _is_plain_byte_level_bpe(definition: dict) -> bool:
    """Whether a tokenizer is plain byte-level BPE, which joins nothing across ``_safe_cuts``."""

    def interferes(token: dict) -> bool:
        looks_around = token["lstrip"] or token["rstrip"] or token["single_word"]
        is_cut = not set(token["content"].encode()).isdisjoint(b" " + _PUNCTUATION)
        return looks_around or is_cut or token["content"].isalpha()

    splitter = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    variations = (
        "dropout",
        "ignore_merges",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        (splitter.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and splitter.get("use_regex", True)
        and not (definition.get("normalizer") or splitter.get("add_prefix_space"))
        and not any(map(model.get, variations))
        and not any(map(interferes, definition.get("added_tokens", [])))
        and [token for token in model["vocab"] if _SEPARATOR_TOKEN in token]
        == [_SEPARATOR_TOKEN]
    )


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Mark the gaps before a space that touches a visible character, and after a word's letters."""
    kinds = np.frombuffer(
        data.tobytes().translate(_BYTE_KINDS.tobytes()) + b"\0", np.uint8
    )
    before = kinds[:-2]
    here = kinds[1:-1]
    after = kinds[2:]
    opens_word = (here == _SPACE) & ((before | after) & _VISIBLE > 0)
    return opens_word | ((before & _LETTER > 0) & (here & _MARK > 0))


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    counts = -(-lengths // max_tokens)
    owners = np.repeat(np.arange(len(lengths)), counts)
    numbers = concat_ranges(0, counts)
    ends = lengths[owners] - (counts[owners] - 1 - numbers) * max_tokens
    starts = np.maximum(ends - max_tokens, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(owners),
            "piece": numbers.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids": _pack_token_ids(ids, ends - starts).cast(pa.binary()),
        }
    )
