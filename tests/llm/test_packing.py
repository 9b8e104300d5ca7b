import math
import os
import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from loopmart.llm.packing import assemble_sequences, pack_pieces
from loopmart.llm.packing_plan import (
    pack_best_fit_decreasing,
    fit_repeat_counts,
    enumerate_full_patterns,
    plan_patterns,
)
from loopmart.llm.queries import packed_pieces
from loopmart.llm.tokenization import DEFAULT_TOKENIZER, tokenize_pieces
from tests.llm.corpora import (
    make_documents,
    sort_rows,
    edge_case_documents,
    check_and_collect_results,
    read_sample_rows,
    table,
    with_conflicting_columns,
)


def tokenizer_file(name: str = DEFAULT_TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_pieces(rows, seq_len: int, name: str = DEFAULT_TOKENIZER) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        ends = range((len(ids) - 1) % seq_len + 1, len(ids) + 1, seq_len)
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            pieces.append(
                (doc_id, piece_index, start, end - start, ids[start:end].tobytes())
            )
    return sort_rows(pieces)


def count_sequences(placements: list[tuple], seq_len: int) -> int:
    """Return the sequence count, asserting that the pieces fit without gaps or overlaps."""
    next_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == next_offsets[sequence_id] and offset + length <= seq_len
        next_offsets[sequence_id] += length
    return len(next_offsets)


@pytest.mark.parametrize("seed", range(10))
def test_repeat_counts_reach_non_negative_least_squares_optimum(seed):
    rng = np.random.default_rng(seed)
    histogram = np.append(0, rng.integers(0, 50, 40) * rng.integers(0, 3, 40)).astype(
        float
    )
    patterns = enumerate_full_patterns(np.flatnonzero(histogram), 40)
    pattern_matrix = np.array(
        [np.bincount(pattern, minlength=41)[1:] for pattern in patterns]
    )
    selected, repeat_counts = fit_repeat_counts(patterns, histogram)
    neg_gradient = pattern_matrix @ (
        histogram[1:] - repeat_counts @ pattern_matrix[selected]
    )
    assert (patterns.sum(axis=1) == 40).all() and (repeat_counts >= 0).all()
    assert neg_gradient.max() < 1e-5 and np.allclose(
        neg_gradient[selected], 0, atol=1e-5
    )


@pytest.mark.parametrize("seed", range(10))
def test_plan_packs_every_piece_exactly_once(seed):
    rng = Random(seed)
    histogram = {
        rng.randint(1, 64): rng.randint(1, 10 ** (seed + 1)) for _ in range(40)
    }
    packed_counts = Counter()
    for pattern, repeat_count in plan_patterns(histogram, 64).items():
        assert sum(pattern) <= 64
        for length in pattern:
            packed_counts[length] += repeat_count
    assert packed_counts == histogram


def test_plan_uses_fewer_sequences_than_best_fit_decreasing():
    histogram = {51: 600, 27: 600, 26: 600, 22: 600, 48: 300}
    assert plan_patterns(histogram, 100) == {(51, 27, 22): 600, (48, 26, 26): 300}
    assert pack_best_fit_decreasing(histogram, 100).total() > 900


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_token_ids_match_full_text_tokenization(spark, name):
    rng = Random(5)
    fragments = [
        *"  \n\t.,!'sat1é\u00a0\u3000\x85\x1f😀<|",
        "'ll",
        " the",
        "<|endoftext|>",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(80)))) for n in range(2000)
    ]
    rows += edge_case_documents()
    actual = tokenize_pieces(
        make_documents(spark, rows), 16, tokenizer_file(name)
    ).collect()
    assert sort_rows((*row[:4], bytes(row.ids)) for row in actual) == expected_pieces(
        rows, 16, name
    )


def test_packs_skewed_lengths_and_duplicate_rows(spark):
    lengths = [(10,)] * 300 + [(3,)] * 200 + [(4,)] * 100 + [(5,)] * 50 + [(1,)] * 10
    packed_df = pack_pieces(
        with_conflicting_columns(table(spark, lengths, length=pa.int64())), 10
    )
    placements = check_and_collect_results(packed_df, "sequence_id", "offset", "length")
    assert len(placements) == len(lengths) and count_sequences(placements, 10) == 426


def test_assembled_sequences_contain_every_piece(spark):
    rows = edge_case_documents()
    packed_df = pack_pieces(tokenize_pieces(make_documents(spark, rows), 128), 128)
    actual = [
        (doc_id, bytes(row.ids[4 * start : 4 * end]))
        for row in assemble_sequences(packed_df).collect()
        for doc_id, start, end in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], row.length]
        )
    ]
    assert sort_rows(actual) == sort_rows(
        (row[0], row[4]) for row in expected_pieces(rows, 128)
    )


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert pack_pieces(tokenize_pieces(make_documents(spark, []))).collect() == []
    assert (
        tokenize_pieces(make_documents(spark, [(1, None)])).first().ids == b"\2\0\0\0"
    )
    for length in (None, 11):
        with pytest.raises(ValueError):
            pack_pieces(table(spark, [(length,)], length=pa.int64()), 10)


def test_job_matches_reference_on_sample_documents(spark, sample_tables):
    expected = expected_pieces(
        read_sample_rows(sample_tables, "documents", "doc_id", "text"), 1024
    )
    actual = packed_pieces(spark, sample_tables).collect()
    assert sort_rows(row[:5] for row in actual) == sort_rows(
        (*row, zlib.crc32(ids)) for *row, ids in expected
    )
    n_sequences = count_sequences(
        [(row.sequence_id, row.offset, row.length) for row in actual], 1024
    )
    assert n_sequences <= 1.02 * math.ceil(sum(row.length for row in actual) / 1024)
