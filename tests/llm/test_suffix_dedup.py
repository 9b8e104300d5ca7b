import hashlib
from itertools import groupby
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loopmart.llm.batches import lengths_to_offsets
from loopmart.llm.queries import repeated_passages
from loopmart.llm.sorted_runs import common_prefix_lengths, merge_runs, restore_prefixes
from loopmart.llm.suffix_dedup import remove_repeated_bytes
from loopmart.llm.suffixes import SuffixLayout, iter_anchored_suffixes
from tests.llm.corpora import (
    MAX_DOC_ID,
    make_documents,
    sort_rows,
    edge_case_documents,
    random_text,
    check_and_collect_results,
    find_marked_runs,
    read_sample_rows,
)


def brute_force_dedup(rows: list[tuple], width: int) -> list[tuple]:
    def sort_key(row):
        return MAX_DOC_ID if row[0] is None else row[0]

    seen_windows, expected = set(), []
    for _, group in groupby(sorted(rows, key=sort_key), sort_key):
        group_windows = set()
        for doc_id, text in group:
            data = (text or "").encode()
            removal_mask = [False] * len(data)
            for start in range(len(data) - width + 1):
                group_windows.add(data[start : start + width])
                if data[start : start + width] in seen_windows:
                    removal_mask[start : start + width] = [True] * width
            kept_bytes = bytes(
                byte for byte, is_removed in zip(data, removal_mask) if not is_removed
            )
            expected.append((doc_id, find_marked_runs(removal_mask), kept_bytes))
        seen_windows |= group_windows
    return sort_rows(expected)


def run_dedup(spark, rows, *args):
    deduped_df = remove_repeated_bytes(make_documents(spark, rows), *args)
    return check_and_collect_results(
        deduped_df, "doc_id", "removed_spans", "kept_bytes"
    )


def to_byte_matrix(strings: list[bytes]) -> np.ndarray:
    return np.array([list(string.ljust(16, b"\0")) for string in strings], np.uint8)


@settings(deadline=None, max_examples=40, database=None)
@given(st.integers(1, 20), st.integers(1, 300), st.integers(1, 15), st.integers())
def test_loser_tree_merge_matches_full_sort(n_runs, max_run_size, length, seed):
    rng = Random(seed)
    runs = [
        sorted(bytes(rng.choices(b"\0ab\xff", k=length)) for _ in range(size))
        for size in rng.choices(range(1, max_run_size + 1), k=n_runs)
    ]
    strings = [string for run in runs for string in run]
    lcp = np.concatenate([common_prefix_lengths(to_byte_matrix(run)) for run in runs])
    order, merged_lcp = merge_runs(
        to_byte_matrix(strings), lcp, lengths_to_offsets(list(map(len, runs)))
    )

    merged = [strings[row].ljust(15, b"\0") for row in order]
    assert sorted(order) == list(range(len(strings))) and merged == sorted(merged)
    assert list(merged_lcp) == [
        0,
        *(len(commonprefix(pair)) for pair in zip(merged, merged[1:])),
    ]


def test_restore_prefixes_decodes_front_coding():
    strings = to_byte_matrix([b"a", b"abc", b"abc", b"abd", b"b", b"ba", b"bad"])
    lcp = common_prefix_lengths(strings)
    encoded = strings * (np.arange(16) >= lcp[:, None])
    restore_prefixes(encoded, lcp)
    assert (encoded == strings).all()


def test_duplicate_span_must_reach_min_length_within_one_earlier_document(spark):
    rng = Random(1)
    source = random_text(rng, 400)
    rows = [(0, source), (1, "[" + source[:30]), (2, "<" * 30 + source[900:930] + "(")]
    rows += [
        (3, ")" + source[900:930] + ">" * 30),
        (4, "<" * 15 + source[900:930] + ">" * 15),
    ]
    for length in range(40, 90):
        start = rng.randrange(1500)
        rows.append((length, f"{length}|{source[start : start + length]}|{length}"))
    rows += edge_case_documents()
    assert run_dedup(spark, rows) == brute_force_dedup(rows, 50)


@pytest.mark.parametrize("width", [1, 9, 16, 50])
def test_handles_skewed_anchors_and_duplicates_across_multiple_shuffles(spark, width):
    rng = Random(width)
    shared_text = random_text(rng, 14)
    rows = [
        (n, "".join(rng.choices("aaaaaaab\0é", k=rng.randrange(90)))) for n in range(60)
    ]
    rows += [
        (n, f"{random_text(rng, 3)} {shared_text[n % 9 :]} {random_text(rng, 3)}")
        for n in range(60)
    ]
    rows += [(200 + n, shared_text) for n in range(60)] + [(230, shared_text)] * 20
    rng.shuffle(rows)
    assert run_dedup(spark, rows, width, 3000 // width, 3) == brute_force_dedup(
        rows, width
    )


@pytest.mark.parametrize("suffixes_per_task", [40, 250_000])
def test_handles_partially_duplicated_periodic_text(spark, suffixes_per_task):
    rng, rows = Random(4), []
    for period in range(1, 60, 3):
        unit = "".join(rng.choices("abcdefgh", k=period))
        rows += [
            (period, (unit * 60)[period // 2 :][:52]),
            (100 + period, unit * (300 // period)),
        ]
    assert run_dedup(spark, rows, 50, suffixes_per_task) == brute_force_dedup(rows, 50)


def test_long_periodic_text_yields_few_anchored_suffixes():
    data = np.frombuffer(b"a" * 500_000 + b"la " * 200_000, np.uint8)
    ids = np.zeros(1, int)
    blocks = iter_anchored_suffixes(
        SuffixLayout(50), data, np.array([0, len(data)]), ids, ids
    )
    assert sum(map(len, blocks)) < 200


def test_handles_empty_input_and_rejects_invalid_min_length(spark):
    assert run_dedup(spark, []) == []
    with pytest.raises(ValueError):
        run_dedup(spark, [], 0)


def test_job_matches_reference_on_sample_documents(spark, sample_tables):
    rows = read_sample_rows(sample_tables, "documents", "doc_id", "text")
    sizes = {doc_id: len(text.encode()) for doc_id, text in rows}
    assert sort_rows(repeated_passages(spark, sample_tables).collect()) == sort_rows(
        (
            n,
            sizes[n],
            sizes[n] - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for n, spans, kept_bytes in brute_force_dedup(rows, 50)
    )
