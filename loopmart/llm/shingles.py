"""Compute shingle sets and their signatures for set similarity joins."""

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loopmart.llm.batches import chunks, apply_text_udf
from loopmart.llm.scratch import checkpoint_and_release_shuffles
from loopmart.llm.signature_tree import hashed_bitmap
from loopmart.llm.words import NOT_SPACE, Words, sort_and_mark_distinct

MAX_COMMON_SHINGLES = 1_000_000

_COUNTING_BYTES = 4 << 20
_LEVEL_BITS = 7


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct 64-bit hashes of each text's lowercased ``width``-word shingles."""
    words = Words(texts, NOT_SPACE, lower_case=True)
    window_starts, hashes = words.windows(words.hashes(), width)
    offsets = np.searchsorted(window_starts, words.offsets)
    distinct_idx = np.flatnonzero(sort_and_mark_distinct(hashes, offsets))
    shingles = hashes[distinct_idx].view(np.int64)
    bounds = np.searchsorted(distinct_idx, offsets)
    return [shingles[start:end] for start, end in pairwise(bounds.tolist())]


def packed_shingles(width: int) -> Column:
    """Return the shingle set of ``text`` as a binary column."""

    def pack_batch(texts: pa.Array) -> dict:
        return {
            "shingles": [shingles.tobytes() for shingles in shingle_sets(texts, width)]
        }

    return apply_text_udf(pack_batch, "shingles binary")["shingles"]


def count_common_shingles(texts: DataFrame, width: int) -> pd.Series:
    """Return ``floor(log2(count))`` for the most frequent shingles, indexed by shingle.

    All texts are scanned, but a shingle is only counted in chunks (a few megabytes each) where it
    repeats, which avoids shuffling the long tail. Returns at most ``MAX_COMMON_SHINGLES`` entries.
    """

    def count_repeated_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in chunks(batch["text"], _COUNTING_BYTES):
                chunk = batch["text"][chunk_slice]
                sets = [
                    s
                    for rows in chunks(chunk)
                    for s in shingle_sets(chunk[rows], width)
                ]
                shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
                yield pa.record_batch({"shingle": shingles, "count": counts}).filter(
                    counts > 1
                )

    levels_df = checkpoint_and_release_shuffles(
        texts.select("text")
        .mapInArrow(count_repeated_shingles, "shingle bigint, count bigint")
        .groupBy("shingle")
        .agg(F.floor(F.log2(F.sum("count"))).cast("tinyint").alias("level"))
    )
    remaining_capacity = MAX_COMMON_SHINGLES
    cutoff_level = 0
    for level, count in sorted(
        levels_df.groupBy("level").count().collect(), reverse=True
    ):
        remaining_capacity -= count
        cutoff_level = max(cutoff_level, level if remaining_capacity < 0 else 0)
    common_shingles = levels_df.where(F.col("level") > cutoff_level).toArrow()
    return pd.Series(
        common_shingles["level"].to_numpy(), common_shingles["shingle"].to_numpy()
    )


def shingle_signature(
    width: int, threshold: Fraction, common_shingles: pd.Series
) -> Column:
    """Return the ``size``, hashed ``bitmap`` and ``rarest`` shingles of each text's shingle set.

    Prefix filtering: two sets that meet the threshold must share one of their rarest shingles. This
    holds for any fixed ordering; sorting common shingles last only reduces false positives.
    """
    levels = np.append(common_shingles.to_numpy(np.int64), 0) << (64 - _LEVEL_BITS)

    def compute_signatures(texts: pa.Array) -> dict:
        sets = shingle_sets(texts, width)
        sizes = list(map(len, sets))
        shingles = np.concatenate(sets)
        tiebreakers = (shingles.view(np.uint64) >> _LEVEL_BITS).view(np.int64)
        ranks = levels[common_shingles.index.get_indexer(shingles)] | tiebreakers
        prefixes = [
            np.sort(row, kind="stable")[
                : len(row) - math.ceil(threshold * len(row)) + 1
            ]
            for row in np.split(ranks, np.cumsum(sizes)[:-1])
        ]
        return {
            "size": sizes,
            "bitmap": list(map(hashed_bitmap, sets)),
            "rarest": prefixes,
        }

    return apply_text_udf(
        compute_signatures, "size bigint, bitmap binary, rarest array<bigint>"
    )
