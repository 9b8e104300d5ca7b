import re
from collections import Counter
from random import Random

import numpy as np

from loopmart.llm.quality import RULES, score_quality, run_expectation_maximisation
from loopmart.llm.queries import quality_verdicts
from tests.llm.corpora import (
    make_documents,
    sort_rows,
    edge_case_documents,
    random_text,
    check_and_collect_results,
    read_sample_rows,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BASE = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def base_counts(text: str | None) -> tuple:
    words = WORD.findall(text := text or "")
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_em_recovers_rule_accuracies_without_labels():
    rng = np.random.default_rng(0)
    sensitivity = np.array([0.99, 0.95, 0.9, 0.7, 0.97])
    specificity = np.array([0.6, 0.8, 0.9, 0.5, 0.3])
    is_good = rng.random((200_000, 1)) < 0.7
    is_correct = rng.random((200_000, 5)) < np.where(is_good, sensitivity, specificity)
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((200_000, 5)) < 0.8)
    model = run_expectation_maximisation(
        RULES[:5], *np.unique(votes, axis=0, return_counts=True)
    )
    assert abs(model.good_share - 0.7) < 0.01
    assert np.allclose(
        [model.right_on_good, model.right_on_bad], [sensitivity, specificity], atol=0.02
    )


def test_counts_match_reference_on_repetitive_and_edge_case_text(spark):
    rng = Random(1)
    fragments = ["a", "b", "é#", "<A>", " ", " ", " ", "\n", "\r\n"]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(300)))) for n in range(200)
    ]
    rows += [
        (300 + n, random_text(rng, n, vocabulary=2)) for n in range(40)
    ] + edge_case_documents()
    actual = check_and_collect_results(
        score_quality(make_documents(spark, rows)), "doc_id", *BASE, "kept"
    )
    assert [row[:-1] for row in actual] == sort_rows(
        (n, *base_counts(text)) for n, text in rows
    )
    assert not any(base_failed and is_kept for *_, base_failed, is_kept in actual)


def test_rejects_heavily_duplicated_low_quality_text_and_tolerates_one_noisy_rule(
    spark,
):
    rng = Random(2)
    clean_texts = [random_text(rng, 80) for _ in range(300)]
    dup_line_texts = [
        "\nla la\n".join(random_text(rng, 30) for _ in range(6)) for _ in range(30)
    ]
    low_quality_texts = [
        corrupt(random_text(rng, 80))
        for corrupt in (
            lambda t: t.replace(" ", " | "),
            lambda t: t.upper().replace(" ", "!! "),
        )
        for _ in range(25)
    ]
    texts = [
        *clean_texts,
        *dup_line_texts,
        *low_quality_texts,
        *[low_quality_texts[0]] * 1000,
    ]
    actual = check_and_collect_results(
        score_quality(make_documents(spark, enumerate(texts))), "text", "votes", "kept"
    )
    assert {text for text, _, is_kept in actual if is_kept} == {
        *clean_texts,
        *dup_line_texts,
    }
    assert all(-1 in votes for text, votes, _ in actual if text in dup_line_texts)


def test_handles_clean_corpus_null_text_and_empty_input(spark):
    rng = Random(3)
    rows = [(n, random_text(rng, 10 + n)) for n in range(100)]
    assert set(
        check_and_collect_results(score_quality(make_documents(spark, rows)), "kept")
    ) == {(True,)}
    assert check_and_collect_results(
        score_quality(make_documents(spark, [(1, None)])), "kept"
    ) == [(False,)]
    assert score_quality(make_documents(spark, [])).collect() == []


def test_job_agrees_with_held_out_labels(spark, sample_tables):
    rows = read_sample_rows(sample_tables, "documents", "doc_id", "text")
    labels = dict(read_sample_rows(sample_tables, "labels", "doc_id", "quality"))
    actual = quality_verdicts(spark, sample_tables).collect()
    assert sort_rows(row[:7] for row in actual) == sort_rows(
        (n, *base_counts(t)) for n, t in rows
    )
    eval_rows = [row for row in actual if row.doc_id in labels and not row.base_failed]
    for label in (0, 1):
        assert (
            np.mean(
                [row.kept == label for row in eval_rows if labels[row.doc_id] == label]
            )
            > 0.9
        )
