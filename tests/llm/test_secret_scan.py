"""All credentials in this file are synthetic test data."""

import hashlib
import re
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from loopmart.llm.chain_crf import ChainCrf
from loopmart.llm.queries import secret_findings
from loopmart.llm.secret_examples import generate_synthetic_examples
from loopmart.llm.secret_scan import (
    fit_secret_tagger,
    scan_secrets,
    build_training_examples,
)
from tests.llm.corpora import (
    make_documents,
    sort_rows,
    edge_case_documents,
    random_text,
    check_and_collect_results,
    read_sample_rows,
)

ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def pattern_spans(text: str | None, group: int = 2) -> list[tuple]:
    text = text or ""
    spans = [
        ("assign", *m.span(group))
        for m in re.finditer(ASSIGN, text, re.I | re.A)
        if m[2][5:]
    ]
    spans += [
        ("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if m[0][19:]
    ]
    spans += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if m[0][23:]]
    return sorted(spans, key=lambda span: span[1])


def make_examples(seed: int, count: int) -> list:
    rng = Random(seed)
    return generate_synthetic_examples(
        [random_text(rng, 25) for _ in range(count)], count, seed
    )


@pytest.fixture(scope="module")
def tagger():
    return fit_secret_tagger(make_examples(0, 2000))


def make_random_crf(seed: int):
    rng = np.random.default_rng(seed)
    offsets = np.cumsum([0, *rng.integers(0, 6, size=5), 0])
    model = ChainCrf(rng.normal(size=(6, 3)), rng.normal(size=(3, 3)))
    return model, rng.integers(6, size=(2, offsets[-1])), offsets


def path_scores(model: ChainCrf, features: np.ndarray) -> dict[tuple, float]:
    emissions = model.emissions(features)
    return {
        tags: sum(
            e[b] + model.transitions[a, b]
            for e, a, b in zip(emissions, (0, *tags), tags)
        )
        for tags in product(range(3), repeat=len(emissions))
    }


@pytest.mark.parametrize("seed", range(20))
def test_decode_returns_highest_scoring_path(seed):
    model, features, offsets = make_random_crf(seed)
    sequence_scores = [
        path_scores(model, features[:, start:end]) for start, end in pairwise(offsets)
    ]
    expected = [
        tag for scores in sequence_scores for tag in max(scores, key=scores.get)
    ]
    assert list(model.decode(features, offsets)) == expected


def test_log_likelihood_gradient_matches_finite_differences():
    model, features, offsets = make_random_crf(1)
    tags = np.arange(offsets[-1]) % 3

    def log_likelihood():
        sequences = [
            (path_scores(model, features[:, a:b]), tags[a:b])
            for a, b in pairwise(offsets)
        ]
        return sum(
            scores[tuple(gold)] - np.logaddexp.reduce([*scores.values()])
            for scores, gold in sequences
        )

    gradients = model.gradient(features, tags, offsets)
    baseline = log_likelihood()
    for params, gradient in zip((model.weights, model.transitions), gradients):
        for index in np.ndindex(params.shape):
            params[index] += 1e-6
            assert (log_likelihood() - baseline) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-4
            )
            params[index] -= 1e-6


def test_tagger_detects_held_out_secrets_missed_by_regexes(spark, tagger):
    held_out = make_examples(1, 600)
    docs_df = make_documents(spark, [(n, text) for n, (text, _) in enumerate(held_out)])
    rows = check_and_collect_results(scan_secrets(docs_df, tagger), "doc_id", "secrets")
    predicted_spans = {
        (n, span["start"], span["end"]) for n, secrets in rows for span in secrets
    }
    true_spans = {(n, *span) for n, (_, spans) in enumerate(held_out) for span in spans}
    regex_spans = {
        (n, *s[1:]) for n, (text, _) in enumerate(held_out) for s in pattern_spans(text)
    }
    assert len(regex_spans & true_spans) < 0.5 * len(true_spans)
    assert len(predicted_spans & true_spans) > 0.9 * max(
        len(true_spans), len(predicted_spans)
    )


def test_reports_every_regex_match_in_edge_case_text(spark, tagger):
    rng = Random(2)
    fragments = [
        "Token",
        "API_KEY",
        "to\u212aen",
        "ſecret",
        "=",
        ":",
        " ",
        '"',
        "é😀",
        "AKIA",
    ]
    fragments += ["A1B2C3D4", "token=", "0123456789ab", "abc", "\n"]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(40)))) for n in range(1500)
    ]
    rows += edge_case_documents()
    actual = check_and_collect_results(
        scan_secrets(make_documents(spark, rows), tagger), "doc_id", "secrets"
    )
    assert sort_rows(
        (doc_id, [tuple(span.values()) for span in secrets if span["kind"] != "tagged"])
        for doc_id, secrets in actual
    ) == sort_rows((doc_id, pattern_spans(text)) for doc_id, text in rows)


def test_redacts_detected_secrets(spark, tagger):
    text = (
        f"é token = \"{'ab12' * 8}\" and ghp_Zx81Qw7Lm02NbVc5Rt6Yu9Io3Pa4Sd1Fg2Hj here"
    )
    docs_df = make_documents(spark, [(1, text), (2, "call 555 0100 today"), (3, None)])
    assert check_and_collect_results(
        scan_secrets(docs_df, tagger, "<KEY>"), "doc_id", "redacted_text"
    ) == [
        (1, 'é token = "<KEY>" and <KEY> here'),
        (2, "call 555 0100 today"),
        (3, None),
    ]


def test_handles_empty_input(spark):
    docs_df = make_documents(spark, [])
    assert (
        scan_secrets(
            docs_df, fit_secret_tagger(build_training_examples(docs_df, 50))
        ).collect()
        == []
    )


def test_job_matches_reference_on_sample_documents(spark, sample_tables):
    texts = dict(read_sample_rows(sample_tables, "documents", "doc_id", "text"))
    actual = secret_findings(spark, sample_tables).collect()
    assert (
        len(actual) == len(texts) and sum("tagged" in row.spans for row in actual) < 10
    )
    for doc_id, *counts, digest, reported_spans in actual:
        spans = pattern_spans(texts[doc_id], group=0)
        entries = [":".join(map(str, span)) for span in spans]
        assert counts == [
            sum(s[0] == kind for s in spans) for kind in ("assign", "access", "hex")
        ]
        assert digest == hashlib.sha256(",".join(entries).encode()).hexdigest()
        assert set(entries) <= set(reported_spans.split(","))


def test_job_includes_key_name_in_assignment_span(spark, tmp_path):
    text = f"é😀 Token = '{'ab12' * 6}' passwd=short"
    make_documents(spark, [(1, text)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    [row] = secret_findings(spark, str(tmp_path)).collect()
    assert (row.n_assign, row.n_access, row.n_hex) == (1, 0, 1)
    assert row.base_sha256 == hashlib.sha256(b"assign:3:36,hex:12:36").hexdigest()


def test_whole_matches_option_does_not_redact_key_name(spark, tagger):
    docs_df = make_documents(spark, [(1, "password = hunter22")])
    [row] = scan_secrets(docs_df, tagger, "<KEY>", whole_matches=True).collect()
    assert (row.secrets, row.redacted_text) == ([("assign", 0, 19)], "password = <KEY>")
