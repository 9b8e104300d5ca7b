"""Exact substring deduplication across documents using a distributed suffix sort.

Tasks sort the anchored suffixes of their texts (see ``suffixes``) and shuffle them as front-coded
runs. Each reducer merges its runs with loser trees that reuse longest common prefix (LCP) lengths
(see ``sorted_runs``), then finds duplicates from the merged LCP array.

Suffix count and fan-out are bounded per task, so a larger corpus needs more shuffle rounds. Before
each round, later duplicates of a suffix are resolved to spans locally and dropped from the runs.
To mitigate skew, the windows of a hot anchor are partitioned individually.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loopmart.llm.batches import to_byte_buffer
from loopmart.llm.columns import span, remove_byte_spans
from loopmart.llm.corpus import DOCUMENT_KEY, Corpus
from loopmart.llm.scratch import checkpoint_and_release_shuffles
from loopmart.llm.sorted_runs import common_prefix_lengths, argsort_strings
from loopmart.llm.suffixes import (
    SuffixLayout,
    Suffixes,
    iter_anchored_suffixes,
    concatenate,
    encode_runs,
    mark_duplicate_suffixes,
    merge_encoded_runs,
    find_repeated_spans,
)

# Each shuffled row holds either an encoded run or a span already identified as a duplicate.
_SHUFFLE_SCHEMA = "task int, run binary, doc bigint, variant bigint, start int, end int"
_MAX_WINDOW_BYTES = 240
_HOT_ANCHOR_SAMPLE_COUNT = 256
_MAX_HOT_ANCHORS = 1_000_000


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 50,
    suffixes_per_task: int = 250_000,
    fan_out: int = 1024,
) -> DataFrame:
    """Add ``removed_spans`` and ``kept_bytes``, each text's UTF-8 bytes after deduplication.

    A byte is removed if it is part of a ``min_bytes``-byte substring that also occurs in a document
    with a smaller ``doc_id``. Substrings are matched on the original input and never cross document
    boundaries. Spans are maximal and may split a multibyte character, so ``kept_bytes`` is binary.
    ``suffixes_per_task`` and ``fan_out`` only tune the shuffle.

    Null text is treated as empty, and null ids sort last. Rows with the same id are not
    deduplicated against each other. All input rows and their other columns are preserved.
    """
    if not 1 <= min_bytes <= _MAX_WINDOW_BYTES:
        raise ValueError(f"min_bytes must be between 1 and {_MAX_WINDOW_BYTES}")
    corpus = Corpus(docs)
    texts = corpus.texts()
    exchange = _plan_exchange(
        texts, SuffixLayout(min_bytes), suffixes_per_task, fan_out
    )
    # Sort for determinism, so that a retried task emits the same runs as the original attempt.
    df = texts.sortWithinPartitions(*DOCUMENT_KEY).mapInArrow(
        exchange.send, _SHUFFLE_SCHEMA
    )
    for level in range(1, exchange.levels + 1):
        shuffled_df = df.repartitionById(exchange.tasks, "task")
        df = shuffled_df.mapInArrow(
            partial(exchange.receive, level=level), _SHUFFLE_SCHEMA
        )
    marked_df = corpus.attach(
        checkpoint_and_release_shuffles(_merge_adjacent_spans(df)), "removed_spans"
    )
    deduplicated = remove_byte_spans(
        F.coalesce("text", F.lit("")), F.col("removed_spans")
    )
    return marked_df.withColumn("kept_bytes", deduplicated.cast("binary"))


@dataclass(frozen=True)
class _Exchange:
    """A multi-round shuffle of sorted suffix runs.

    Task ids have ``levels`` digits in base ``radix``. Each round sets one from the routing key.
    """

    layout: SuffixLayout
    run_length: int
    radix: int
    levels: int
    hot_anchors: np.ndarray

    @property
    def tasks(self) -> int:
        return self.radix**self.levels

    def send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sort the texts' suffixes in bounded chunks and partition them for the first shuffle."""
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for suffixes in self._gather(batches):
            suffixes = suffixes.take(argsort_strings(suffixes.strings))
            task_id = int(rng.integers(self.tasks))
            yield from self._deal(
                suffixes, common_prefix_lengths(suffixes.strings), task_id, level=0
            )

    def receive(
        self, batches: Iterator[pa.RecordBatch], level: int
    ) -> Iterator[pa.RecordBatch]:
        """Merge a task's runs, then repartition them or, in the last round, emit repeated spans."""
        task_id = TaskContext.get().partitionId()
        runs = []
        for batch in batches:
            runs += batch["run"].drop_null().to_pylist()
            yield batch.filter(batch["run"].is_null())
        if runs:
            suffixes, lcp = merge_encoded_runs(self.layout, runs)
            if level < self.levels:
                yield from self._deal(suffixes, lcp, task_id, level)
            else:
                yield _build_span_batch(task_id, find_repeated_spans(suffixes, lcp))

    def _gather(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Suffixes]:
        buffer, count = [], 0
        for block in _iter_suffix_blocks(batches, self.layout):
            if len(self.hot_anchors):
                routes = block.routes()
                closest = self.hot_anchors.take(
                    self.hot_anchors.searchsorted(routes), mode="clip"
                )
                block = block.with_single_windows(closest == routes)
            buffer.append(block)
            count += len(block)
            if count >= self.run_length:
                buffer, count = [concatenate(buffer)], 0
                yield buffer.pop()
        if count:
            yield concatenate(buffer)

    def _deal(
        self, suffixes: Suffixes, lcp: np.ndarray, task_id: int, level: int
    ) -> Iterator[pa.RecordBatch]:
        is_duplicate = mark_duplicate_suffixes(suffixes, lcp)
        duplicates = suffixes.take(np.flatnonzero(is_duplicate))
        min_lookback = self.layout.window - duplicates.labels["ahead"]
        yield _build_span_batch(
            task_id, duplicates.spans(duplicates.labels["behind"], min_lookback)
        )

        stride = self.radix**level
        rows = np.flatnonzero(~is_duplicate)
        digits = suffixes.routes()[rows] // stride % self.radix
        order = np.argsort(digits.astype(np.min_scalar_type(self.radix)), kind="stable")
        digits = digits[order].astype(np.int32)
        run_starts = np.flatnonzero(np.diff(digits, prepend=-1))
        yield _build_shuffle_batch(
            task=task_id
            + (digits[run_starts] - task_id // stride % self.radix) * stride,
            run=encode_runs(
                suffixes.take(rows[order]), np.append(run_starts, len(rows))
            ),
        )


def _plan_exchange(
    texts: DataFrame, layout: SuffixLayout, run_length: int, fan_out: int
) -> _Exchange:
    total_bytes = texts.select(F.sum(F.octet_length("text"))).first()[0] or 0
    num_tasks = max(1, math.ceil(2 * total_bytes / (layout.reach + 2) / run_length))
    levels = max(1, math.ceil(math.log(num_tasks, fan_out)))
    hot_anchors = _find_hot_anchors(texts, layout, max(1, run_length // 4))
    return _Exchange(
        layout, run_length, math.ceil(num_tasks ** (1 / levels)), levels, hot_anchors
    )


def _find_hot_anchors(
    texts: DataFrame, layout: SuffixLayout, min_count: int
) -> np.ndarray:
    """Return the routing keys of anchors with an estimated ``min_count`` or more suffixes.

    Counts come from a sample. The selection only affects load balancing, never the result.
    """

    def extract_routes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_suffix_blocks(batches, layout):
            yield pa.record_batch({"route": block.routes().view(np.int64)})

    fraction = min(1.0, _HOT_ANCHOR_SAMPLE_COUNT / min_count)
    routes_df = texts.sample(fraction, seed=0).mapInArrow(
        extract_routes, "route bigint"
    )
    hot_df = (
        routes_df.groupBy("route")
        .count()
        .filter(F.col("count") >= fraction * min_count)
    )
    top_df = hot_df.orderBy(F.desc("count"), "route").limit(_MAX_HOT_ANCHORS)
    return np.sort(top_df.toArrow()["route"].to_numpy().view(np.uint64))


def _iter_suffix_blocks(
    batches: Iterator[pa.RecordBatch], layout: SuffixLayout
) -> Iterator[Suffixes]:
    for batch in batches:
        docs, variants = (batch[name].to_numpy() for name in DOCUMENT_KEY)
        yield from iter_anchored_suffixes(
            layout, *to_byte_buffer(batch["text"]), docs, variants
        )


def _build_span_batch(task_id: int, spans: dict[str, np.ndarray]) -> pa.RecordBatch:
    return _build_shuffle_batch(task=np.full(len(spans["doc"]), task_id), **spans)


def _build_shuffle_batch(**columns) -> pa.RecordBatch:
    types = {
        "task": pa.int32(),
        "run": pa.binary(),
        "doc": pa.int64(),
        "variant": pa.int64(),
        "start": pa.int32(),
        "end": pa.int32(),
    }
    nulls = {
        name: pa.nulls(len(columns["task"]), dtype) for name, dtype in types.items()
    }
    return pa.record_batch(
        nulls | {name: pa.array(columns[name], types[name]) for name in columns}
    )


def _merge_adjacent_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans. Assumes no span contains another."""
    # Each merge task holds a few spans from many documents, so map-side aggregation would not help.
    packed = spans.select(
        *DOCUMENT_KEY,
        (F.shiftleft(F.col("start").cast("bigint"), 32) + F.col("end")).alias("span"),
    ).repartition(*DOCUMENT_KEY)
    grouped = packed.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_list("span")).alias("spans")
    )

    def has_gap(prev_span: Column, next_span: Column) -> Column:
        return F.coalesce(F.shiftright(next_span, 32) > prev_span % 2**32, F.lit(True))

    start_spans = F.filter(
        "spans", lambda x, index: has_gap(F.get("spans", index - 1), x)
    )
    end_spans = F.filter(
        "spans", lambda x, index: has_gap(x, F.get("spans", index + 1))
    )
    merged = F.zip_with(
        start_spans, end_spans, lambda a, b: span(F.shiftright(a, 32), b % 2**32)
    )
    return grouped.select(*DOCUMENT_KEY, merged.alias("removed_spans"))
