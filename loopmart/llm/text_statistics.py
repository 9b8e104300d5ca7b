"""Per-document text statistics used by the quality rules."""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from loopmart.llm.batches import apply_text_udf
from loopmart.llm.columns import expand_struct
from loopmart.llm.words import (
    NOT_SPACE,
    UTF8_START_BYTE,
    Words,
    byte_class,
    mix64,
    sort_and_mark_distinct,
)

REPEAT_WINDOW = 5

# Treat every non-ASCII character as a letter.
_LETTER = byte_class(rb"[A-Za-z\xC0-\xFF]")
_CHARACTER_COUNTS = {
    "word_chars": NOT_SPACE & UTF8_START_BYTE,
    "n_symbols": byte_class(rb"[#*$%&|<>]"),
    "n_letters": _LETTER,
    "n_capitals": byte_class(rb"[A-Z]"),
    "n_digits": byte_class(rb"[0-9]"),
    "n_exclamations": byte_class(rb"!"),
}
STATISTICS = (
    "n_words",
    *_CHARACTER_COUNTS,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_letterless_words",
    "n_distinct_words",
    "n_top_word",
)


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``STATISTICS`` columns for each full text, splitting words on ASCII whitespace.

    ``word_chars`` counts the code points in words, and ``n_top_word`` the occurrences of the most
    frequent word. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an
    earlier line. ``n_repeat_words`` counts the words in any 5-gram that occurs more than once in
    the text. Words are compared by 64-bit hashes. All counts are 0 for a null text.
    """
    return expand_struct(
        docs,
        apply_text_udf(
            _compute_statistics, ", ".join(f"{name} bigint" for name in STATISTICS)
        ),
    )


def _compute_statistics(texts: pa.Array) -> dict:
    words = Words(texts, NOT_SPACE)
    hashes = words.hashes()
    byte_counts = np.array(
        [
            np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            for text in words.texts
        ]
    )
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in words.texts
    ]
    has_letter = np.logical_or.reduceat(words.look_up(_LETTER), words.starts)
    return {
        "n_words": np.diff(words.offsets),
        **{
            name: byte_counts[:, mask].sum(axis=1)
            for name, mask in _CHARACTER_COUNTS.items()
        },
        "n_lines": [len(lines) for lines in lines_per_text],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": words.count(_in_repeated_window(words, hashes)),
        "n_letterless_words": words.count(~has_letter),
        **_vocabulary(words, hashes),
    }


def _in_repeated_window(words: Words, hashes: np.ndarray) -> np.ndarray:
    starts, ngram_hashes = words.windows(hashes, REPEAT_WINDOW)
    salts = mix64(np.arange(len(words.texts), dtype=np.uint64))
    repeated = starts[
        pd.Index(ngram_hashes ^ salts[words.text_of[starts]]).duplicated(keep=False)
    ]
    is_covered = np.zeros(len(words) + REPEAT_WINDOW, bool)
    is_covered[repeated[:, None] + np.arange(REPEAT_WINDOW)] = True
    return is_covered[: len(words)]


def _vocabulary(words: Words, hashes: np.ndarray) -> dict:
    is_first = sort_and_mark_distinct(hashes.copy(), words.offsets)
    run_starts = np.flatnonzero(is_first)
    top_word_counts = np.zeros(len(words.texts), np.int64)
    np.maximum.at(
        top_word_counts,
        words.text_of[run_starts],
        np.diff(run_starts, append=len(words)),
    )
    return {"n_distinct_words": words.count(is_first), "n_top_word": top_word_counts}
