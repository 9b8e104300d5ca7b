import hashlib
import math
import re
import string
from collections import defaultdict
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loopmart.llm.decontamination import decontaminate
from loopmart.llm.queries import benchmark_overlap
from loopmart.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpora import (
    make_documents,
    sort_rows,
    edge_case_documents,
    random_text,
    check_and_collect_results,
    read_sample_rows,
    table,
)

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenize(text: str | None) -> tuple:
    return tuple(
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    )


def brute_force_decontaminate(
    rows, items, min_words=10, min_coverage=1.0
) -> list[tuple]:
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        width = min(min_words, math.ceil(min_coverage * len(words)))
        for start in range(len(words) - width + 1 if words else 0):
            ngram_index[words[start : start + width]].add(item_id)
    expected, widths = [], set(map(len, ngram_index))
    for doc_id, text in rows:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for width in widths:
            for start in range(len(words) - width + 1):
                if item_ids := ngram_index.get(words[start : start + width]):
                    hit_positions.update(range(start, start + width))
                    matched_ids |= item_ids
        expected.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(matched_ids - {None}),
                bool(hit_positions),
            )
        )
    return sort_rows(expected)


def search(spark, rows, items, *args):
    benchmark = table(spark, items, item_id=pa.int64(), text=pa.string())
    return decontaminate(make_documents(spark, rows), benchmark, *args)


def counts(result_df) -> list[tuple]:
    return check_and_collect_results(
        result_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text("abc", max_size=12), max_size=5), st.text("abcd", max_size=30))
def test_suffix_automaton_tracks_longest_match(items, text):
    def longest_match_length(end):
        return max(
            n
            for n in range(end + 1)
            if any(text[end - n : end] in item for item in ["", *items])
        )

    automaton = SuffixAutomaton(items)
    expected = [longest_match_length(n + 1) for n in range(len(text))]
    assert [length for _, length in automaton.match(text)] == expected
    assert [length for _, length in automaton.match(text, 2)] == [
        min(n, 2) for n in expected
    ]


def test_removes_matched_span_ignoring_case_and_punctuation(spark):
    item = "What is the name of the longest river in all of Europe?"
    contaminated_text = (
        "Très 😀 — WHAT is, the name\nof the longest river in all of Asia? Fin"
    )
    rows = [
        (1, contaminated_text),
        (2, "What is the name of the longest river in Asia?"),
        (3, None),
    ]
    result_df = search(spark, rows, [(7, item)])
    assert check_and_collect_results(
        result_df, "doc_id", "longest_match", "hit_spans", "clean_text"
    ) == [
        (1, 11, [{"start": 9, "end": 57}], "Très 😀 — \n Asia? Fin"),
        (2, 0, [], rows[1][1]),
        (3, 0, [], None),
    ]


@pytest.mark.parametrize("arguments", [(), (6, 0.5), (10, 1.0, 700)])
def test_matches_brute_force_on_short_items_overlaps_and_edge_cases(spark, arguments):
    rng = Random(2)
    items = [
        (n % 25, random_text(rng, rng.randint(3, 20), vocabulary=3)) for n in range(30)
    ]
    items += [
        (40, "X"),
        (41, "?!"),
        (42, None),
        (None, "the same"),
        items[0],
        (43, items[1][1]),
    ]
    rows = [(n, random_text(rng, rng.randrange(60), vocabulary=4)) for n in range(150)]
    rows += [
        (200 + n, f"{text} {items[n - 1][1]}") for n, (_, text) in enumerate(items)
    ]
    rows += edge_case_documents()
    expected = brute_force_decontaminate(rows, items, *arguments[:2])
    assert counts(search(spark, rows, items, *arguments)) == expected


def test_empty_inputs(spark):
    assert counts(search(spark, [], [(1, "a question")])) == []
    assert counts(search(spark, [(1, "two words")], [])) == [(1, 2, 0, [], False)]
    assert counts(search(spark, [(1, "")], [(1, "word")])) == [(1, 0, 0, [], False)]


def test_job_matches_brute_force_on_sample_documents(spark, sample_tables):
    def hash_item_ids(item_ids):
        return hashlib.sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()

    rows = read_sample_rows(sample_tables, "documents", "doc_id", "text")
    expected = brute_force_decontaminate(
        rows, read_sample_rows(sample_tables, "benchmark", "item_id", "text")
    )
    actual = benchmark_overlap(spark, sample_tables).drop("longest_match").collect()
    assert sort_rows(actual) == sort_rows(
        (*row, len(item_ids), hash_item_ids(item_ids), is_contaminated)
        for *row, item_ids, is_contaminated in expected
    )
    assert any(row.contaminated for row in actual)
