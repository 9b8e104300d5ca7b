"""Deduplicate runs of lines across a corpus, keeping the first occurrence."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loopmart.llm.columns import complement_spans, let, span, expand_struct
from loopmart.llm.corpus import DOCUMENT_KEY, Corpus
from loopmart.llm.line_suffix_array import (
    find_longest_previous_matches,
    find_repeated_lines,
    find_frequent_run_duplicates,
)
from loopmart.llm.scratch import checkpoint_and_release_shuffles


def remove_repeated_lines(
    docs: DataFrame,
    min_chars: int = 40,
    min_lines: int = 1,
    ranks_per_block: int = 1 << 17,
    rare_docs: int = 3,
) -> DataFrame:
    """Add ``kept_text``, ``n_lines``, ``n_removed_lines`` and ``removed_runs`` (line spans).

    Lines are split on ``\\n`` and compared by 128-bit digest. A maximal run of lines is removed if
    the same run also starts earlier, ordered by ``doc_id`` and then line number, and it has at
    least ``min_lines`` lines and ``min_chars`` characters. The first occurrence of a line is always
    kept. Runs are evaluated against the original input and may overlap.

    Later duplicates of any ``min_lines`` consecutive lines are also removed, regardless of length,
    if they occur in more than ``rare_docs`` documents across the corpus and are not all blank.
    ``min_chars`` therefore protects only rare duplicates and paragraph breaks. Adjacent lines
    removed by this rule alone are reported as one run.

    Null text counts as one empty line and stays null. Null ids sort last. Rows with the same id and
    text are treated as one document; different texts that share an id are ordered by hash. All
    input rows and their other columns are preserved.
    """
    corpus = Corpus(docs)
    repeated_lines = find_repeated_lines(corpus.texts())
    matches = find_longest_previous_matches(repeated_lines, ranks_per_block)
    maximal_runs = (
        matches.groupBy(
            *DOCUMENT_KEY, (F.col("line_no") + F.col("length")).alias("end")
        )
        .agg(F.min("line_no").alias("start"))
        .groupBy(*DOCUMENT_KEY)
        .agg(_collect_runs(F.col("start"), F.col("end")).alias("maximal"))
    )
    # Every sub-run of a frequent run is also frequent, so the shortest runs cover all longer ones.
    min_run_length = max(min_lines, 1)
    frequent_runs = (
        find_frequent_run_duplicates(repeated_lines, min_run_length, rare_docs)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            _collect_runs(F.col("line_no"), F.col("line_no") + min_run_length).alias(
                "widespread"
            )
        )
    )
    runs_struct = F.struct(
        "maximal", F.coalesce("widespread", F.array()).alias("widespread")
    )
    runs = maximal_runs.join(frequent_runs, DOCUMENT_KEY, "left").select(
        *DOCUMENT_KEY, F.array(runs_struct).alias("removed_runs")
    )

    def deduplicate_lines(lines: Column) -> Column:
        def meets_min_length(run: Column) -> Column:
            num_chars = F.length(F.array_join(_slice_lines(lines, run), ""))
            return (run["end"] - run["start"] >= min_lines) & (num_chars >= min_chars)

        def has_text(run: Column) -> Column:
            return F.array_join(_slice_lines(lines, run), "").rlike(r"\S")

        long_runs = F.filter(F.flatten("removed_runs.maximal"), meets_min_length)
        boilerplate = F.filter(F.flatten("removed_runs.widespread"), has_text)
        all_runs = let(
            long_runs,
            lambda long_runs: _add_uncovered_runs(
                long_runs, boilerplate, F.size(lines)
            ),
        )
        return let(
            all_runs, lambda removed_runs: _remove_line_runs(lines, removed_runs)
        )

    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    return expand_struct(
        corpus.attach(checkpoint_and_release_shuffles(runs), "removed_runs"),
        let(lines, deduplicate_lines),
    )


def _collect_runs(start: Column, end: Column) -> Column:
    return F.sort_array(F.collect_list(span(start, end)))


def _add_uncovered_runs(runs: Column, other_runs: Column, num_lines: Column) -> Column:
    """Return ``runs`` plus the spans covered only by ``other_runs``, in sorted order."""

    def find_gaps(spans: Column) -> Column:
        # Sorting starts and ends independently removes nesting while covering the same lines.
        starts = F.sort_array(spans["start"])
        ends = F.sort_array(spans["end"])
        return complement_spans(F.zip_with(starts, ends, span), num_lines)

    return F.sort_array(
        F.concat(
            runs,
            let(F.concat(runs, complement_spans(other_runs, num_lines)), find_gaps),
        )
    )


def _remove_line_runs(lines: Column, removed_runs: Column) -> Column:
    def build_result(kept_lines: Column) -> Column:
        return F.struct(
            F.when(F.col("text").isNotNull(), F.array_join(kept_lines, "\n")).alias(
                "kept_text"
            ),
            F.size(lines).cast("bigint").alias("n_lines"),
            (F.size(lines) - F.size(kept_lines))
            .cast("bigint")
            .alias("n_removed_lines"),
            removed_runs.alias("removed_runs"),
        )

    kept_segments = F.transform(
        complement_spans(removed_runs, F.size(lines)),
        lambda gap: _slice_lines(lines, gap),
    )
    return let(F.flatten(kept_segments), build_result)


def _slice_lines(lines: Column, run: Column) -> Column:
    return F.slice(lines, run["start"] + 1, run["end"] - run["start"])
