import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from loopmart.llm.batches import to_byte_buffer
from loopmart.llm.context_tree import ContextTree, iter_ngram_blocks, extract_ngrams
from loopmart.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_language,
)
from loopmart.llm.queries import predicted_languages
from tests.llm.corpora import (
    make_documents,
    edge_case_documents,
    random_text,
    check_and_collect_results,
    read_sample_rows,
    table,
)


def build_context_tree(texts: list[str], order: int) -> ContextTree:
    return ContextTree(
        *np.unique_counts(extract_ngrams(*to_byte_buffer(pa.array(texts)), order)),
        order
    )


def brute_force_bits(training_texts: list[str], text: str, order: int) -> float:
    def get_context_byte_pairs(text):
        data = b"\xff" * order + text.encode()
        return [(data[end - order : end], data[end]) for end in range(order, len(data))]

    training_pairs = [
        pair for sample in training_texts for pair in get_context_byte_pairs(sample)
    ]
    bits = 0.0
    for context, byte in get_context_byte_pairs(text):
        excluded = set()
        for backoff in range(order + 1):
            byte_counts = Counter(
                next_byte
                for prefix, next_byte in training_pairs
                if prefix.endswith(context[backoff:])
            )
            total = len(byte_counts) + sum(
                n for b, n in byte_counts.items() if b not in excluded
            )
            if byte_counts:
                bits -= math.log2((byte_counts[byte] or len(byte_counts)) / total)
            if byte in byte_counts:
                break
            excluded |= set(byte_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def make_labelled_df(spark, rows):
    return table(spark, rows, lang=pa.string(), text=pa.string())


@pytest.mark.parametrize("order", [0, 1, 4, 6])
def test_code_lengths_match_brute_force(order):
    training_texts = ["abracadabra", "a cab", "é", "barbara's bar"]
    texts = ["abra", "", "z", "cadabrab😀 é", "barbarabracad", "a"]
    bits = LanguageModel(
        order, {"xx": build_context_tree(training_texts, order)}
    ).code_lengths(pa.array(texts))
    assert bits[0] == pytest.approx(
        [brute_force_bits(training_texts, text, order) for text in texts]
    )


@pytest.mark.parametrize("block_bytes", [1, 3, 7])
def test_ngram_context_is_preserved_across_blocks(block_bytes):
    data, offsets = to_byte_buffer(pa.array(["abracadabra", "", "é", "barbara's bar"]))
    blocks = [ngrams for ngrams, _ in iter_ngram_blocks(data, offsets, 4, block_bytes)]
    assert (np.concatenate(blocks) == extract_ngrams(data, offsets, 4)).all()


@pytest.mark.parametrize("context", [b"abr", b"zzr", b"zzz", b"\xff\xff\xff"])
def test_byte_probabilities_sum_to_one(context):
    ngrams = int.from_bytes(context) << 8 | np.arange(256)
    bits = build_context_tree(["abracadabra", "a bright barrel"], 3).code_lengths(
        ngrams
    )
    assert np.exp2(-bits).sum() == pytest.approx(1)


def test_handles_ties_non_alphabetic_text_and_edge_cases(spark):
    training_rows = [
        ("bb", "twins"),
        ("aa", "twins"),
        ("el", "αβγ δεζ"),
        (None, "x"),
        ("zz", None),
    ]
    model = fit_language_model(make_labelled_df(spark, training_rows * 3))
    rows = [(1, "twin"), (2, "δεζ αβγ"), (3, "12 — 34 😀"), *edge_case_documents()]
    docs = make_documents(spark, rows)
    actual = check_and_collect_results(
        identify_language(docs, model), "doc_id", "lang_pred", "score"
    )
    assert list(model.trees) == ["aa", "bb", "el"] and len(actual) == len(rows)
    predictions = {
        doc_id: (language, round(score, 3)) for doc_id, language, score in actual
    }
    assert [predictions[1], predictions[2]] == [("aa", 0.5), ("el", 1.0)]
    assert {predictions[doc_id] for doc_id in (3, 9001, 9002, 9003)} == {("und", 0.0)}
    assert all(0 <= score <= 1 for *_, score in actual)
    null_text_df = identify_language(make_documents(spark, [(1, None)]), model)
    assert check_and_collect_results(null_text_df, "lang_pred") == [("und",)]


def test_training_respects_document_and_byte_limits(spark):
    rng = Random(0)
    training_df = make_labelled_df(
        spark,
        [(lang, random_text(rng, 20)) for lang in ("aa", "bb") for _ in range(300)],
    )
    doc_limited_model = fit_language_model(training_df, 0, 5)
    byte_limited_model = fit_language_model(training_df, 0, max_bytes=2 * 450)
    text = pa.array([random_text(rng, 20)])
    assert doc_limited_model.code_lengths(text) == pytest.approx(
        byte_limited_model.code_lengths(text)
    )
    assert doc_limited_model.code_lengths(text) != pytest.approx(
        fit_language_model(training_df, 0).code_lengths(text)
    )


def test_empty_inputs(spark):
    model = fit_language_model(make_labelled_df(spark, []))
    assert (
        identify_language(make_documents(spark, [(1, "a")]), model).first().lang_pred
        == "und"
    )
    assert identify_language(make_documents(spark, []), model).collect() == []


def test_job_accuracy_on_held_out_documents(spark, sample_tables):
    labels = dict(read_sample_rows(sample_tables, "documents", "doc_id", "lang"))
    predictions = predicted_languages(spark, sample_tables).collect()
    held_out_matches = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert (
        len(predictions) == len(labels)
        and 0.15 < len(held_out_matches) / len(predictions) < 0.25
    )
    assert np.mean(held_out_matches) > 0.97
