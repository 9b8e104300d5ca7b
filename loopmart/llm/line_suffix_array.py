"""A suffix array over the line sequences of a corpus, built by distributed prefix doubling.

A line that occurs once cannot be part of a repeat, so it only terminates the preceding *segment*
of repeated lines. A suffix runs from a line to ``stop``, the end of its segment. Its ``rank`` is
the number of suffixes that sort before it, so equal suffixes share a rank and ties leave a gap
before the next rank.
"""

from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from loopmart.llm.corpus import DOCUMENT_KEY
from loopmart.llm.scratch import checkpoint_and_release_shuffles
from loopmart.operators.materialize import broadcast_if_small

_LINE_KEY = [*DOCUMENT_KEY, "line_no"]
_SEGMENT_KEY = [*DOCUMENT_KEY, "stop"]
_ENTRY_SCHEMA = (
    "rank bigint, doc bigint, variant bigint, line_no int, shared int, closed boolean"
)
_OPEN_ENTRIES_PER_BLOCK = 64


def find_longest_previous_matches(lines: DataFrame, ranks_per_block: int) -> DataFrame:
    """Return the ``length`` of the longest run starting at each line that also occurs earlier.

    ``lines`` is the output of ``find_repeated_lines``. Lines without a match are omitted. The
    suffix array is processed in blocks of ``ranks_per_block`` adjacent entries.
    """
    n_suffixes = lines.count()
    suffixes = _sort_suffixes(lines, ranks_per_block)
    entries = checkpoint_and_release_shuffles(
        suffixes.groupBy("rank")
        .agg(
            F.count("*").alias("copies"),
            F.min(F.struct(*_LINE_KEY, "stop", "known")).alias("first"),
        )
        .select("rank", "copies", "first.*")
    )
    # Every occurrence of a suffix except the first matches an earlier one in full.
    full_matches = suffixes.select(
        *_LINE_KEY, (F.col("stop") - F.col("line_no")).alias("length")
    )
    first_occurrences = _match_previous_suffixes(
        _with_common_prefix(entries, lines), n_suffixes, ranks_per_block
    )
    return (
        full_matches.unionByName(first_occurrences)
        .repartition(*DOCUMENT_KEY)
        .groupBy(*_LINE_KEY)
        .agg(F.min("length").alias("length"))
        .filter("length > 0")
    )


def find_frequent_run_duplicates(
    lines: DataFrame, length: int, doc_threshold: int
) -> DataFrame:
    """Find the starts of duplicate ``length``-line runs in more than ``doc_threshold`` documents.

    ``lines`` is the output of ``find_repeated_lines``. The first occurrence of a run is omitted.
    """
    segment_window = Window.partitionBy(*_SEGMENT_KEY).orderBy("line_no")
    lead_ranks = {
        f"rank_{step}": F.lead("rank", step).over(segment_window)
        for step in range(1, length)
    }
    run_key = ["rank", *lead_ranks]
    first_line_key = [f"first_{name}" for name in _LINE_KEY]
    runs = lines.withColumns(lead_ranks).filter(
        F.col("line_no") + length <= F.col("stop")
    )
    frequent_runs = (
        runs.groupBy(*run_key, *DOCUMENT_KEY)
        .agg(F.min("line_no").alias("line_no"))
        .groupBy(*run_key)
        .agg(F.count("*").alias("docs"), F.min(F.struct(*_LINE_KEY)).alias("first"))
        .filter(F.col("docs") > doc_threshold)
        .select(*run_key, "first.*")
        .toDF(*run_key, *first_line_key)
    )
    return (
        runs.join(broadcast_if_small(frequent_runs), run_key)
        .filter(F.struct(*_LINE_KEY) != F.struct(*first_line_key))
        .select(*_LINE_KEY)
    )


def find_repeated_lines(texts: DataFrame) -> DataFrame:
    """Return the lines that occur more than once, ranked as suffixes by their first line only.

    ``texts`` must have the document key columns and ``text``.
    """
    lines = checkpoint_and_release_shuffles(
        texts.select(
            *DOCUMENT_KEY, F.posexplode(F.split("text", "\n")).alias("line_no", "line")
        )
        .withColumns({"rank": F.lit(0).cast("bigint"), "next": F.unhex(F.md5("line"))})
        .drop("line")
    )
    repeated = (
        lines.filter("next IS NOT NULL")
        .groupBy("rank", "next")
        .count()
        .filter("count > 1")
    )
    ranks = _refine_ranks(repeated, block=F.substring(F.hex("next"), 1, 3))
    document_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("line_no")
    return checkpoint_and_release_shuffles(
        lines.join(ranks, ["rank", "next"])
        .withColumn("stretch", F.col("line_no") - F.row_number().over(document_window))
        .withColumn(
            "stop",
            F.max("line_no").over(Window.partitionBy(*DOCUMENT_KEY, "stretch")) + 1,
        )
        .select(
            *_LINE_KEY,
            "stop",
            F.col("new_rank").alias("rank"),
            F.lit(0).alias("known"),
            "count",
        )
        .transform(_with_next_rank, 1)
    )


def _sort_suffixes(lines: DataFrame, ranks_per_block: int) -> DataFrame:
    """Rank suffixes by prefix doubling until each is unique or has been compared in full.

    A segment drops out of the loop once all its suffixes are final. ``known`` records how many
    lines had been compared when a suffix diverged from its predecessor: their common prefix is at
    least that long, and less than twice as long.
    """
    finished, active = [], lines
    for depth in (1 << iteration for iteration in count()):
        pairs = active.groupBy("rank", "next").count()
        ranks = _refine_ranks(pairs, block=F.floor(F.col("next") / ranks_per_block))
        min_prefix = F.when(
            F.col("new_rank") == F.col("rank"), F.col("known")
        ).otherwise(depth)
        reranked = checkpoint_and_release_shuffles(
            active.join(ranks, ["rank", "next"])
            .select(
                *_LINE_KEY,
                "stop",
                F.col("new_rank").alias("rank"),
                min_prefix.alias("known"),
                "count",
            )
            .transform(_with_next_rank, 2 * depth)
        )
        finished.append(reranked.filter("finished"))
        active = reranked.filter("NOT finished")
        if active.isEmpty():
            return reduce(DataFrame.union, finished)


def _refine_ranks(pairs: DataFrame, block: Column) -> DataFrame:
    """Assign a ``new_rank`` to each counted (``rank``, ``next``) pair, ordered by ``next``.

    A frequent line has many successors, so the prefix sum is computed per block to avoid skew.
    """

    def exclusive_prefix_sum(window: WindowSpec) -> Column:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum("count").over(running_window) - F.col("count")

    pairs = pairs.withColumn("block", block).repartition("rank", "block")
    block_counts = pairs.groupBy("rank", "block").agg(F.sum("count").alias("count"))
    block_offsets = block_counts.select(
        "rank",
        "block",
        exclusive_prefix_sum(Window.partitionBy("rank").orderBy("block")).alias(
            "start"
        ),
    )
    return (
        pairs.withColumn(
            "within",
            exclusive_prefix_sum(Window.partitionBy("rank", "block").orderBy("next")),
        )
        .join(block_offsets, ["rank", "block"])
        .selectExpr("rank", "next", "count", "rank + start + within AS new_rank")
    )


def _with_next_rank(suffixes: DataFrame, depth: int) -> DataFrame:
    """Add the rank ``depth`` lines ahead and a flag for whether the segment is fully ranked."""
    segment_window = Window.partitionBy(*_SEGMENT_KEY).orderBy("line_no")
    unbounded_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_final = (F.col("count") == 1) | (F.col("stop") - F.col("line_no") < depth)
    return suffixes.withColumns(
        {
            "next": F.coalesce(F.lead("rank", depth).over(segment_window), F.lit(-1)),
            "finished": F.bool_and(is_final).over(unbounded_window),
        }
    ).drop("count")


def _with_common_prefix(entries: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``shared``, each entry's longest common prefix (LCP) with its predecessor, in lines.

    When consecutive suffixes have consecutive predecessors, each LCP is one greater than the next.
    Only the last suffix of such a chain is compared, which avoids quadratic cost on long repeats.
    """
    predecessors = entries.select(
        (F.col("rank") + F.col("copies")).alias("rank"),
        F.struct(*_SEGMENT_KEY).alias("other"),
        F.col("line_no").alias("other_line"),
    )
    alignment_key = ["own", "other", "shift"]
    alignment_window = Window.partitionBy(*alignment_key).orderBy("line_no")
    chains = (
        entries.filter("known > 0")
        .join(predecessors, "rank")
        .withColumns(
            {
                "own": F.struct(*_SEGMENT_KEY),
                "shift": F.col("other_line") - F.col("line_no"),
            }
        )
        .withColumn("chain", F.col("line_no") - F.row_number().over(alignment_window))
        .groupBy(*alignment_key, "chain")
        .agg(
            F.max_by(F.col("line_no") + F.col("known"), "line_no").alias(
                "unknown_from"
            ),
            F.max_by("known", "line_no").alias("known"),
            F.collect_list(F.struct("rank", "line_no")).alias("members"),
        )
    )
    segments = lines.groupBy(F.struct(*_SEGMENT_KEY).alias("stretch")).agg(
        F.min("line_no").alias("first_line"),
        F.sort_array(F.collect_list(F.struct("line_no", "rank")))["rank"].alias("ids"),
    )
    for side, start in (("own", "unknown_from"), ("other", "unknown_from + shift")):
        chains = (
            chains.join(segments.withColumnRenamed("stretch", side), side)
            .withColumn(
                f"{side}_ids", F.expr(f"slice(ids, {start} - first_line + 1, known)")
            )
            .drop("first_line", "ids")
        )
    line_matches = F.array_append(
        F.zip_with("own_ids", "other_ids", F.equal_null), False
    )
    first_mismatch = F.col("unknown_from") + F.array_position(line_matches, False) - 1
    prefixes = chains.withColumn("parting", first_mismatch).select(
        "parting", F.inline("members")
    )
    return entries.join(
        prefixes.selectExpr("rank", "INT(parting - line_no) AS shared"), "rank", "left"
    ).select("rank", *_LINE_KEY, F.zeroifnull("shared").alias("shared"))


def _match_previous_suffixes(
    entries: DataFrame, n_suffixes: int, ranks_per_block: int
) -> DataFrame:
    """Return, for each entry, the depth of the narrowest LCP interval with an earlier suffix.

    Nearly all entries are resolved (``closed``) within their block. The few that depend on entries
    outside it are merged with those of adjacent blocks at the next level.
    """
    resolved, block_size = [], ranks_per_block

    def sweep(block: pa.Table) -> pa.Table:
        return _sweep_block(block, is_whole=block_size >= n_suffixes)

    while True:
        swept = checkpoint_and_release_shuffles(
            entries.groupBy(F.floor(F.col("rank") / block_size)).applyInArrow(
                sweep, _ENTRY_SCHEMA
            )
        )
        resolved.append(swept.filter("closed"))
        if block_size >= n_suffixes:
            return reduce(DataFrame.union, resolved).select(
                *_LINE_KEY, F.col("shared").alias("length")
            )
        entries = swept.filter("NOT closed")
        block_size *= max(2, ranks_per_block // _OPEN_ENTRIES_PER_BLOCK)


def _sweep_block(block: pa.Table, is_whole: bool) -> pa.Table:
    """Resolve each entry ranked between two earlier suffixes, one of which is its longest match."""
    block = block.sort_by("rank")
    positions = list(zip(*(block[name].to_numpy().tolist() for name in _LINE_KEY)))
    lcp = block["shared"].to_numpy().tolist()
    resolved = [False] * len(positions)
    if is_whole:
        # Sentinel for both ends: the empty tuple sorts before every position and has an LCP of 0.
        positions.append(())
        lcp.append(0)
    stack = [len(resolved)] if is_whole else []
    for index, position in enumerate(positions):
        while len(stack) > 1 and positions[stack[-2]] < positions[stack[-1]] > position:
            peak = stack.pop()
            lcp[index], lcp[peak] = sorted((lcp[index], lcp[peak]))
            resolved[peak] = True
        stack.append(index)
    return (
        block.select(["rank", *_LINE_KEY])
        .append_column("shared", pa.array(lcp[: len(resolved)], pa.int32()))
        .append_column("closed", pa.array(resolved))
    )
