from collections import defaultdict
from os.path import commonprefix
from random import Random
from string import whitespace

import pytest

from loopmart.llm.line_dedup import remove_repeated_lines
from loopmart.llm.queries import deduplicated_lines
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


def brute_force_dedup(
    rows: list[tuple], min_chars: int = 40, min_lines: int = 1, max_doc_freq: int = 3
) -> list[tuple]:
    docs_by_window = defaultdict(set)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        for start in range(len(lines)):
            docs_by_window[tuple(lines[start : start + min_lines])].add((doc_id, text))
    seen_suffixes, results = defaultdict(list), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: MAX_DOC_ID if row[0] is None else row[0]
    ):
        lines, run_start_by_end, frequent_indices = (text or "").split("\n"), {}, set()
        for start, line in enumerate(lines):
            if seen_suffixes[line]:
                length = max(
                    len(commonprefix([lines[start:], suffix]))
                    for suffix in seen_suffixes[line]
                )
                run_start_by_end.setdefault(start + length, start)
                window = tuple(lines[start : start + min_lines])
                is_blank = not "".join(window).strip(whitespace)
                if (
                    length >= min_lines
                    and len(docs_by_window[window]) > max_doc_freq
                    and not is_blank
                ):
                    frequent_indices.update(range(start, start + min_lines))
            seen_suffixes[line].append(lines[start:])
        runs = [
            {"start": start, "end": end}
            for end, start in run_start_by_end.items()
            if end - start >= min_lines and len("".join(lines[start:end])) >= min_chars
        ]
        removed_indices = {
            index for run in runs for index in range(run["start"], run["end"])
        }
        short_run_indices = frequent_indices - removed_indices
        runs += find_marked_runs(
            [index in short_run_indices for index in range(len(lines))]
        )
        runs.sort(key=lambda run: run["start"])
        removed_indices |= short_run_indices
        kept_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
        results[doc_id, text] = (
            doc_id,
            text and kept_text,
            len(lines),
            len(removed_indices),
            runs,
        )
    return sort_rows(results[row] for row in rows)


def run_dedup(spark, rows, *args):
    result_df = remove_repeated_lines(make_documents(spark, rows), *args)
    return check_and_collect_results(
        result_df, "doc_id", "kept_text", "n_lines", "n_removed_lines", "removed_runs"
    )


def test_removes_infrequent_short_lines_only_within_long_runs(spark):
    banner = "This site uses cookies to improve your stay."
    rows = [
        (1, f"{banner}\nOK\nfirst\nYes."),
        (2, f"second\n{banner}\nOK\nmore\nYes."),
        (3, f"OK\nthird\n{banner}"),
        *edge_case_documents(),
    ]
    actual = run_dedup(spark, rows)
    assert actual == brute_force_dedup(rows)
    texts = {doc_id: text for doc_id, text, *_ in actual}
    assert [texts[1], texts[2], texts[3]] == [
        rows[0][1],
        "second\nmore\nYes.",
        "OK\nthird",
    ]


def test_removes_short_lines_above_document_frequency_threshold(spark):
    # All texts are synthetic test data.
    footer = "All rights reserved."
    banner = "This site uses cookies to improve your stay."
    cases = {
        0: (f"a\n{footer}\nAnd.\nb\n{footer}", f"a\n{footer}\nAnd.\nb"),
        1: (f"c\n{footer}\nAnd.\nd", "c\nAnd.\nd"),
        2: (f"{banner}\n{footer}\nHi", f"{banner}\nHi"),
        3: (f"{footer}\n{banner}\n{footer}\nHi\n{footer}\ne", "e"),
        4: ("Four\nf\nThree\ng\nThree", "Four\nf\nThree\ng\nThree"),
        5: ("Four\nh\nThree", "h\nThree"),
        6: ("Four\ni\nThree", "i\nThree"),
        7: (f"Four\n{footer}", ""),
    }
    for n in range(10, 60):
        cases[n] = (
            f"{n}a\n\n{n}b\n{footer}\n{n}c\n \n{n}d",
            f"{n}a\n\n{n}b\n{n}c\n \n{n}d",
        )
    rows = [(n, text) for n, (text, _) in cases.items()]
    rows += [rows[6], *edge_case_documents()]
    actual = run_dedup(spark, rows)
    texts = {doc_id: text for doc_id, text, *_ in actual if doc_id in cases}
    assert texts == {n: expected_text for n, (_, expected_text) in cases.items()}
    assert actual == brute_force_dedup(rows)


def test_document_frequency_counts_multiline_run_as_a_unit(spark):
    rows = [(n, f"{n}a\nShare\nPrint\n{n}b\nShare") for n in range(6)]
    rows += [(n, f"{n}a\nPrint\nShare\n{n}b") for n in range(6, 11)]
    actual = run_dedup(spark, rows, 40, 2, 100_000, 5)
    deduplicated_texts = {n: f"{n}a\n{n}b\nShare" for n in range(1, 6)}
    assert {doc_id: text for doc_id, text, *_ in actual} == dict(
        rows
    ) | deduplicated_texts
    assert actual == brute_force_dedup(rows, 40, 2, 5)


@pytest.mark.parametrize(
    "min_chars, min_lines, ranks_per_block", [(9, 1, 400), (0, 5, 100_000)]
)
def test_overlapping_runs_with_few_distinct_lines(
    spark, min_chars, min_lines, ranks_per_block
):
    rng = Random(min_chars)
    line_choices = ["a", "a", "bb", "", "cccc"]
    rows = [
        (n, "\n".join(rng.choices(line_choices, k=rng.randrange(40))))
        for n in range(60)
    ]
    rows += [
        (70, "\n".join("a" * 25)),
        (71, "\n".join("a" * 27)),
        (72, rows[5][1] + "\nend"),
    ]
    rows += [
        (100 + n, f"{random_text(rng, 1, 20)}\ncccc\n{random_text(rng, 1, 20)}")
        for n in range(60)
    ]
    actual = run_dedup(spark, rows, min_chars, min_lines, ranks_per_block)
    assert actual == brute_force_dedup(rows, min_chars, min_lines)


def test_empty_input(spark):
    assert run_dedup(spark, []) == []


def test_job_matches_brute_force_on_sample_documents(spark, sample_tables):
    expected = brute_force_dedup(
        read_sample_rows(sample_tables, "documents", "doc_id", "text")
    )
    assert sort_rows(deduplicated_lines(spark, sample_tables).collect()) == sort_rows(
        (*row, len(runs)) for *row, runs in expected
    )
