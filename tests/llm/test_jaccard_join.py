from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from loopmart.llm.jaccard_join import (
    drop_near_duplicates,
    count_similar_documents,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from loopmart.llm.queries import near_duplicates
from loopmart.llm.signature_tree import (
    exact_leaves,
    hashed_bitmap,
    hashed_leaves,
    self_join,
)
from tests.llm.corpora import (
    make_documents,
    sort_rows,
    edge_case_documents,
    random_text,
    check_and_collect_results,
    read_sample_rows,
)


def shingles(text: str | None, width: int = 5) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[n : n + width])
        for n in range(max(1, len(words) - width + 1))
        if words
    }


def brute_force_similar_pairs(sets: list[set], threshold: float) -> dict[tuple, int]:
    inverted_index = defaultdict(list)
    for index, token_set in enumerate(sets):
        for token in token_set:
            inverted_index[token].append(index)
    overlaps = Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    )
    return {
        (a, b): overlap
        for (a, b), overlap in overlaps.items()
        if overlap >= Fraction(str(threshold)) * (len(sets[a]) + len(sets[b]) - overlap)
    }


def brute_force_components(
    rows: list[tuple], threshold: float = 0.75, width: int = 5
) -> list[tuple]:
    sets = [shingles(text, width) for _, text in rows]
    components = [{index} for index in range(len(rows))]
    for a, b in brute_force_similar_pairs(sets, threshold):
        if components[a] is not components[b]:
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    return sort_rows(
        (
            doc_id,
            len(shingle_set),
            min({rows[member][0] for member in component} - {None}, default=None),
        )
        for (doc_id, _), shingle_set, component in zip(rows, sets, components)
    )


def make_near_duplicates(seed: int) -> list[tuple]:
    """Generate a near-duplicate cluster and edit chains with pairs above and below a threshold."""
    rng, texts = Random(seed), []
    for length, count, accumulate_edits in [
        (60, 70, False),
        (25, 40, True),
        (90, 40, True),
        (7, 30, True),
    ]:
        words = random_text(rng, length).split()
        for _ in range(count):
            edited = (
                words[rng.randrange(2) :] + random_text(rng, rng.randrange(3)).split()
            )
            for _ in range(rng.randrange(3) if edited else 0):
                edited[rng.randrange(len(edited))] = random_text(rng, 1)
            texts.append(" ".join(edited))
            words = edited if accumulate_edits else words
    distinct_texts = sorted(set(texts))
    return list(zip(rng.sample(range(1000), len(distinct_texts)), distinct_texts))


def collect_components(spark, rows, *args):
    groups_df = find_near_duplicate_groups(make_documents(spark, rows), *args)
    return sort_rows(groups_df.select("doc_id", "n_shingles", "component_id").collect())


@pytest.mark.parametrize("seed", range(5))
def test_hashed_join_has_no_false_negatives_and_exact_join_matches_brute_force(seed):
    rng = Random(seed)
    tokens = [rng.getrandbits(63) for _ in range(400)]
    starts = rng.choices(range(0, 300, 7), k=150)
    sets = [set(rng.sample(tokens[n : n + 50], rng.randint(30, 50))) for n in starts]
    arrays = [np.array(list(token_set)) for token_set in sets]
    sizes = np.array(list(map(len, sets)))

    def run_self_join(leaves):
        return {
            (min(a, b), max(a, b)): n
            for a, b, n in zip(*self_join(leaves, Fraction(3, 4)))
        }

    expected = brute_force_similar_pairs(sets, 0.75)
    candidates = run_self_join(hashed_leaves(list(map(hashed_bitmap, arrays)), sizes))
    assert (
        run_self_join(exact_leaves([array.tobytes() for array in arrays], sizes))
        == expected
    )
    assert expected and expected.keys() <= candidates.keys() and len(candidates) < 1500


def test_threshold_is_inclusive_and_edge_cases_are_handled(spark):
    words = random_text(Random(3), 104).split()
    rows = [(1, " ".join(words)), (2, " ".join(words[:79])), (3, " ".join(words[26:]))]
    rows += [
        (4, "Two  WORDS"),
        (5, "two\nwords"),
        (6, "two words more"),
        (7, "É"),
        (8, "é"),
    ]
    actual = collect_components(spark, rows + edge_case_documents())
    assert actual == brute_force_components(rows + edge_case_documents())
    assert {
        (2, 75, 1),
        (3, 74, 3),
        (5, 1, 4),
        (6, 1, 6),
        (8, 1, 8),
        (9002, 0, 9002),
    } <= set(actual)


@pytest.mark.parametrize("threshold, width, tile_size", [(0.75, 5, 8), (0.6, 2, 30)])
def test_large_clusters_spanning_many_tiles(spark, threshold, width, tile_size):
    rows = make_near_duplicates(width)
    rows += [(2000 + n, rows[0][1]) for n in range(90)]
    expected = brute_force_components(rows, threshold, width)
    assert collect_components(spark, rows, threshold, width, tile_size) == expected


def test_finds_all_similar_pairs_of_distinct_texts(spark):
    rows = sorted(make_near_duplicates(0))
    sets = [shingles(text) for _, text in rows]
    pairs_df = find_similar_pairs(
        make_documents(spark, rows + [(5000, rows[0][1])]), tile_size=16
    )
    assert sort_rows(pairs_df.collect()) == sort_rows(
        (rows[a][0], rows[b][0], overlap, overlap / len(sets[a] | sets[b]))
        for (a, b), overlap in brute_force_similar_pairs(sets, 0.75).items()
    )


def test_similar_document_counts_include_exact_duplicates(spark):
    rows = make_near_duplicates(1)
    rows += [
        (2000 + n, text) for n, (_, text) in enumerate(rows[:30])
    ] + edge_case_documents()
    edges = brute_force_similar_pairs([shingles(text) for _, text in rows], 0.75)
    degrees = Counter(node for edge in edges for node in edge)
    expected = [(doc_id, degrees[index]) for index, (doc_id, _) in enumerate(rows)]
    assert sort_rows(
        count_similar_documents(make_documents(spark, rows)).collect()
    ) == sort_rows(expected)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = random_text(Random(4), 80)
    rows = [
        (3, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (None, text),
        (4, "other"),
    ]
    deduplicated_df = drop_near_duplicates(
        make_documents(spark, [*rows, (5, None), (6, ""), (None, "alone")])
    )
    assert check_and_collect_results(deduplicated_df, "doc_id") == sort_rows(
        [(2,), (4,), (5,), (6,), (None,)]
    )


def test_empty_input(spark):
    assert collect_components(spark, []) == []


def test_job_matches_brute_force_on_sample_documents(spark, sample_tables):
    expected = brute_force_components(
        read_sample_rows(sample_tables, "documents", "doc_id", "text")
    )
    assert (
        sort_rows(near_duplicates(spark, sample_tables).drop("copy_of").collect())
        == expected
    )
