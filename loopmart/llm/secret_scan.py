"""Detect credentials in documents using regex patterns and a conditional random field (CRF).

The patterns match secrets with a fixed format. The CRF assigns each token a BIO (begin, inside,
outside) tag, so it also detects keys with other formats or variable names.
"""

import re
from collections.abc import Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopmart.llm.batches import apply_text_udf
from loopmart.llm.chain_crf import ChainCrf, fit_chain_crf
from loopmart.llm.columns import expand_struct
from loopmart.llm.corpus import sample_texts
from loopmart.llm.secret_examples import Example, generate_synthetic_examples
from loopmart.llm.secret_features import N_FEATURES, extract_token_features
from loopmart.llm.words import ALPHANUMERIC, Words

# Secret kind -> (regex whose capture group is the secret, minimum secret length).
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
TAGGED = "tagged"

OUTSIDE, BEGIN, INSIDE = range(3)

_EXCERPT_CHARS = 200


def scan_secrets(
    docs: DataFrame,
    tagger: ChainCrf,
    placeholder: str | None = None,
    whole_matches: bool = False,
) -> DataFrame:
    """Add a ``secrets`` column with each secret's ``kind``, ``start`` and ``end`` in code points.

    Spans are sorted by start, then kind. All ``PATTERNS`` matches are included, even if different
    kinds overlap. Tagger spans have the kind ``tagged`` and are included unless a match covers
    them. If ``placeholder`` is set, also add ``redacted_text`` with the secrets replaced by it.

    An assignment's span covers its value, or starts at the key name if ``whole_matches`` is set.
    In both cases only the value is redacted.

    Null text has no secrets and stays null. All input rows and their other columns are preserved.
    """

    def scan_batch(texts: pa.Array) -> dict:
        predictions = _predict_secret_spans(texts, tagger)

        def collect_spans(full_match: bool) -> list[list[tuple]]:
            spans = _find_pattern_spans(texts, full_match)
            for text_idx, predicted_spans in predictions.items():
                spans[text_idx] = _add_uncovered_spans(spans[text_idx], predicted_spans)
            return spans

        secret_spans = collect_spans(whole_matches)
        if not should_redact:
            return {"secrets": secret_spans}
        redacted = [
            _redact(texts[index].as_py(), spans, placeholder) if spans else None
            for index, spans in enumerate(
                collect_spans(False) if whole_matches else secret_spans
            )
        ]
        return {"secrets": secret_spans, "redacted_text": redacted}

    should_redact = placeholder is not None
    schema = "secrets array<struct<kind: string, start: int, end: int>>"
    if not should_redact:
        return expand_struct(docs, apply_text_udf(scan_batch, schema))
    scanned_df = expand_struct(
        docs, apply_text_udf(scan_batch, f"{schema}, redacted_text string")
    )
    return scanned_df.withColumn("redacted_text", F.coalesce("redacted_text", "text"))


def fit_secret_tagger(examples: Sequence[Example]) -> ChainCrf:
    """Train the tagger on labelled code point spans, also treating pattern matches as secrets."""
    texts = pa.array([text for text, _ in examples], pa.string())
    tokens = Words(texts, ALPHANUMERIC)
    tags = np.full(len(tokens), OUTSIDE)
    for index, ((_, labelled), matched) in enumerate(
        zip(examples, _find_pattern_spans(texts))
    ):
        rows = slice(*tokens.offsets[index : index + 2])
        starts, ends = tokens.code_points(
            index, np.stack([tokens.starts[rows], tokens.ends[rows]])
        )
        for start, end in [*(match[1:] for match in matched), *labelled]:
            span_tags = tags[rows][
                ends.searchsorted(start, "right") : starts.searchsorted(end)
            ]
            span_tags[:1], span_tags[1:] = BEGIN, INSIDE
    return fit_chain_crf(
        extract_token_features(tokens)[0], tags, tokens.offsets, N_FEATURES, n_tags=3
    )


def build_training_examples(docs: DataFrame, size: int = 2000) -> list[Example]:
    """Build ``size`` training examples from excerpts of at most ``size`` unlabelled texts.

    The excerpts show the tagger typical non-secret text for this corpus. Half come from texts that
    contain an equals sign. Each is taken around the first pattern match, if any, and synthetic
    secrets in other formats are injected (see ``secret_examples``).
    """
    texts = docs.filter("text <> ''").selectExpr(
        "contains(text, '=') AS stratum", "text"
    )
    any_pattern = "|".join(pattern for pattern, _ in PATTERNS.values())
    start = F.greatest(
        F.regexp_instr("text", F.lit(any_pattern)) - _EXCERPT_CHARS // 3, F.lit(1)
    )
    excerpts = sample_texts(texts, size // 2).select(
        F.substring("text", start, _EXCERPT_CHARS)
    )
    return generate_synthetic_examples(
        sorted(excerpt for (excerpt,) in excerpts.collect()), size
    )


def _find_pattern_spans(
    texts: pa.Array, full_match: bool = False
) -> list[list[tuple[str, int, int]]]:
    spans_by_text = [[] for _ in range(len(texts))]
    group = 0 if full_match else 1
    for kind, (pattern, min_len) in PATTERNS.items():
        for index in np.flatnonzero(pc.match_substring_regex(texts, pattern)).tolist():
            matches = re.finditer(pattern, texts[index].as_py(), re.ASCII)
            spans_by_text[index] += [
                (kind, *m.span(group)) for m in matches if len(m[1]) >= min_len
            ]
    return [sorted(spans, key=lambda span: span[1]) for spans in spans_by_text]


def _predict_secret_spans(
    texts: pa.Array, tagger: ChainCrf
) -> dict[int, list[list[int]]]:
    """Return predicted ``[start, end]`` spans by text index. Spans never contain whitespace."""
    tokens = Words(texts, ALPHANUMERIC)
    features, follows_whitespace = extract_token_features(tokens)
    tags = tagger.decode(features, tokens.offsets)
    is_secret = tags != OUTSIDE
    is_continuation = (tags == INSIDE) & np.roll(is_secret, 1) & ~follows_whitespace
    first_tokens = np.flatnonzero(is_secret & ~is_continuation)
    last_tokens = np.flatnonzero(is_secret & ~np.roll(is_continuation, -1))
    spans = np.column_stack([tokens.starts[first_tokens], tokens.ends[last_tokens]])
    text_indices = (tokens.offsets.searchsorted(first_tokens, "right") - 1).tolist()
    return {
        text_idx: tokens.code_points(text_idx, spans[list(span_indices)]).tolist()
        for text_idx, span_indices in groupby(
            range(len(text_indices)), text_indices.__getitem__
        )
    }


def _add_uncovered_spans(
    matched: list[tuple], predicted: list[list[int]]
) -> list[tuple]:
    spans, max_end = [], 0
    for span in sorted(
        [*matched, *((TAGGED, *s) for s in predicted)], key=lambda span: span[1]
    ):
        if span[0] != TAGGED or span[2] > max_end:
            spans.append(span)
        max_end = max(max_end, span[2])
    return spans


def _redact(text: str, spans: list[tuple], placeholder: str) -> str:
    segments, position = [], 0
    for _, start, end in spans:
        if start >= position:
            segments.append(text[position:start])
        position = max(position, end)
    return placeholder.join([*segments, text[position:]])
