"""Detect and remove benchmark contamination in training documents.

A suffix automaton is built from the normalised benchmark items. Streaming a document's words
through it gives the length of the longest match ending at each word. Documents are not shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loopmart.llm.batches import apply_text_udf
from loopmart.llm.columns import (
    let,
    span,
    total_span_length,
    unique_column_name,
    expand_struct,
    remove_byte_spans,
)
from loopmart.llm.scratch import checkpoint_and_release_shuffles
from loopmart.llm.suffix_automaton import SuffixAutomaton
from loopmart.llm.words import ALPHANUMERIC, Words

# Span offsets are reported in each of these units.
_UNITS = ("words", "bytes", "code_points")
_CHUNK_BYTES = 2 << 20


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 10,
    min_coverage: float = 1.0,
    bytes_per_automaton: int = 1 << 20,
) -> DataFrame:
    """Add each text's matches against a benchmark (``item_id``, ``text``) and its ``clean_text``.

    Words are runs of digits, ASCII letters and non-ASCII characters, with A-Z lower-cased. A match
    qualifies if it has at least ``min_words`` words or covers ``min_coverage`` of its item's words.
    ``n_hit`` is how many of the ``n_words`` are in qualifying matches, ``hit_spans`` holds their
    code point spans, ``longest_match`` is the longest match in words, and ``item_ids`` is the
    sorted list of matched items. ``clean_text`` joins the remaining segments with newlines.

    Each task holds an automaton for about ``bytes_per_automaton`` of benchmark text. A larger
    benchmark is split into shards, and the documents are matched against each shard in turn.

    Null text has no words and stays null. Items without words match nothing, items sharing an id
    are listed once, and an item with a null id can match but is not listed. All input rows and
    their other columns are preserved.
    """
    if min_words < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_words must be positive, and min_coverage above 0 and at most 1"
        )
    items = checkpoint_and_release_shuffles(
        benchmark.select("item_id", "text").where("text IS NOT NULL").distinct()
    )
    total_bytes = items.select(F.sum(F.octet_length("text"))).first()[0] or 0
    num_shards = max(1, math.ceil(total_bytes / bytes_per_automaton))
    match_schema = ", ".join(
        [
            f"n_words bigint, longest_match int, item_ids array<{dict(items.dtypes)['item_id']}>",
            *(f"{unit} array<struct<start: int, end: int>>" for unit in _UNITS),
        ]
    )
    matches_col = unique_column_name(docs, "_found")
    docs = docs.withColumn(
        matches_col, F.array().cast(f"array<struct<{match_schema}>>")
    )
    for shard in range(num_shards):
        shard_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), num_shards) == shard
        ).toArrow()
        matcher = _BenchmarkMatcher(shard_items, min_words, min_coverage)
        docs = (checkpoint_and_release_shuffles(docs) if shard else docs).withColumn(
            matches_col,
            F.concat(
                matches_col,
                F.array(apply_text_udf(matcher.search, match_schema, _CHUNK_BYTES)),
            ),
        )
    return expand_struct(docs, _combine_matches(F.col(matches_col))).drop(matches_col)


class _BenchmarkMatcher:
    """Suffix automaton matcher that indexes minimum-length matches ("windows") by end state."""

    def __init__(self, items: pa.Table, min_words: int, min_coverage: float):
        words = Words(items["text"].combine_chunks(), ALPHANUMERIC, lower_case=True)
        encoded = words.as_arrow().dictionary_encode()
        self._vocabulary = encoded.dictionary
        tokens = encoded.indices.to_pylist()
        sequences = [tokens[start:end] for start, end in pairwise(words.offsets)]
        self._automaton = automaton = SuffixAutomaton(sequences)

        # The last token id is reserved for out-of-vocabulary words.
        self._shortest_window = np.full(
            len(self._vocabulary) + 1, np.iinfo(np.int32).max
        )
        self._items_of = defaultdict(set)
        for item_id, sequence in zip(items["item_id"].to_pylist(), sequences):
            width = min(min_words, math.ceil(round(min_coverage * len(sequence), 9)))
            np.minimum.at(self._shortest_window, np.array(sequence, int), width)
            for state, length in automaton.match(sequence, limit=width):
                if length == width:
                    self._items_of[state, width].add(item_id)

        # A window that ends at a state also ends at every state whose suffix links lead to it.
        self._windows_at = [()] * len(automaton.link)
        for window in self._items_of:
            self._windows_at[window[0]] += (window,)
        for state in np.argsort(automaton.longest)[1:].tolist():
            self._windows_at[state] += self._windows_at[automaton.link[state]]
        transitions = automaton.moves
        bigrams = [
            first << 32 | second
            for first, state in transitions[0].items()
            for second in transitions[state]
        ]
        self._pairs = pd.Index(bigrams, np.int64)

    def search(self, texts: pa.Array) -> dict:
        """Find the benchmark matches in a chunk of texts."""
        words = Words(texts, ALPHANUMERIC, lower_case=True)
        longest = [0] * len(texts)
        windows = defaultdict(set)
        spans = defaultdict(list)
        for text_idx, start, tokens in self._promising_stretches(words):
            for end, (state, length) in enumerate(
                self._automaton.match(tokens), start + 1
            ):
                for window in self._windows_at[state]:
                    if window[1] <= length:
                        longest[text_idx] = max(longest[text_idx], length)
                        windows[text_idx].add(window)
                        _add_span(spans[text_idx], end - window[1], end)

        matches = {name: [[]] * len(texts) for name in ("item_ids", *_UNITS)}
        for text_idx, text_spans in spans.items():
            word_spans = np.array(text_spans)
            byte_spans = np.column_stack(
                [words.starts[word_spans[:, 0]], words.ends[word_spans[:, 1] - 1]]
            )
            spans_by_unit = (
                word_spans - words.offsets[text_idx],
                byte_spans - words.text_starts[text_idx],
                words.code_points(text_idx, byte_spans),
            )
            for unit, positions in zip(_UNITS, spans_by_unit):
                matches[unit][text_idx] = list(map(tuple, positions.tolist()))
            matched_ids = set().union(*map(self._items_of.get, windows[text_idx]))
            matches["item_ids"][text_idx] = list(matched_ids - {None})
        return matches | {"n_words": np.diff(words.offsets), "longest_match": longest}

    def _promising_stretches(
        self, words: Words
    ) -> Iterator[tuple[int, int, list[int]]]:
        """Yield (text index, first word index, tokens) for each segment that can fit a window.

        A match cannot cross a bigram that the automaton rejects, so the token stream is split
        there. These boundaries are found for all words in one vectorised pass.
        """
        vocab_indices = pc.index_in(words.as_arrow(), self._vocabulary)
        tokens = (
            vocab_indices.fill_null(len(self._vocabulary)).to_numpy().astype(np.int64)
        )
        is_boundary = np.ones(len(tokens) + 1, bool)
        is_boundary[1:-1] = self._pairs.get_indexer(tokens[:-1] << 32 | tokens[1:]) < 0
        is_boundary[words.offsets] = True
        bounds = np.flatnonzero(is_boundary)
        sizes = np.diff(bounds)
        candidates = np.flatnonzero(
            self._shortest_window[tokens] <= np.repeat(sizes, sizes)
        )
        segments = np.unique(np.searchsorted(bounds, candidates, side="right") - 1)
        starts = bounds[segments]
        ends = bounds[segments + 1]
        text_indices = np.searchsorted(words.offsets, starts, side="right") - 1
        for text_idx, start, end in zip(
            text_indices.tolist(), starts.tolist(), ends.tolist()
        ):
            yield text_idx, start, tokens[start:end].tolist()


def _add_span(spans: list[tuple[int, int]], start: int, end: int) -> None:
    """Append a span and merge any overlaps. It must not end before any existing span."""
    while spans and spans[-1][1] > start:
        start = min(start, spans.pop()[0])
    spans.append((start, end))


def _combine_matches(matches: Column) -> Column:
    """Combine a text's per-shard matches into one result struct."""

    def get_merged_spans(unit: str) -> Column:
        return let(F.flatten(matches[unit]), _merge_overlapping_spans)

    longest = F.array_max(matches["longest_match"])
    return F.struct(
        matches[0]["n_words"].alias("n_words"),
        total_span_length(get_merged_spans("words")).alias("n_hit"),
        (longest > 0).alias("contaminated"),
        longest.alias("longest_match"),
        F.sort_array(F.array_distinct(F.flatten(matches["item_ids"]))).alias(
            "item_ids"
        ),
        get_merged_spans("code_points").alias("hit_spans"),
        remove_byte_spans(F.col("text"), get_merged_spans("bytes"), "\n").alias(
            "clean_text"
        ),
    )


def _merge_overlapping_spans(spans: Column) -> Column:
    """Merge overlapping spans into sorted, disjoint spans."""

    def merge_sorted(sorted_spans: Column) -> Column:
        def is_boundary(index: Column) -> Column:
            is_disjoint = (
                F.get(sorted_spans, index)["start"]
                >= F.get(sorted_spans, index - 1)["end"]
            )
            return F.coalesce(is_disjoint, F.lit(True))

        starts = F.filter(sorted_spans["start"], lambda _, index: is_boundary(index))
        return F.zip_with(
            starts,
            F.filter(sorted_spans["end"], lambda _, index: is_boundary(index + 1)),
            span,
        )

    # Sorting starts and ends independently removes nesting while covering the same positions.
    return let(
        F.zip_with(F.sort_array(spans["start"]), F.sort_array(spans["end"]), span),
        merge_sorted,
    )
