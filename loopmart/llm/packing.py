"""Pack document pieces into training sequences with minimal padding."""

from collections import Counter
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loopmart.llm.columns import quoted, unique_column_name, expand_struct
from loopmart.llm.packing_plan import Pattern, plan_patterns
from loopmart.llm.scratch import checkpoint_and_release_shuffles

_PIECES_PER_SHARD_BITS = 14
_SLOT_SCHEMA = pa.schema(
    (name, pa.int64())
    for name in ("length", "first", "end", "per_sequence", "sequence", "offset")
)


def pack_pieces(pieces: DataFrame, max_tokens: int = 1024) -> DataFrame:
    """Assign a ``sequence_id`` and an ``offset`` to each piece based on its ``length``.

    The pieces of a sequence are contiguous from offset 0 and total at most ``max_tokens``. A single
    plan is built from the length histogram of the whole corpus (see ``packing_plan``), and the
    n-th piece of a length is assigned the n-th slot for that length. Pieces are numbered per shard
    to avoid skew: full-length pieces, often half of the data, would otherwise go to a single task.

    Duplicate rows each get their own slot. A length that is null or outside 1 to ``max_tokens``
    raises an error. Other columns are preserved and shuffled once.
    """
    shard_col, rank_col, slot_col = (
        unique_column_name(pieces, name) for name in ("_shard", "_rank", "_seat")
    )
    output_template = pieces.withColumns(
        dict.fromkeys(["sequence_id", "offset"], F.lit(0))
    )
    pieces = checkpoint_and_release_shuffles(
        pieces.withColumn(rank_col, F.monotonically_increasing_id())
    ).withColumn(shard_col, F.shiftright(rank_col, _PIECES_PER_SHARD_BITS))
    counts = checkpoint_and_release_shuffles(
        pieces.groupBy("length", shard_col).count()
    )
    histogram = counts.groupBy(F.zeroifnull("length")).agg(F.sum("count")).collect()
    slots = pieces.sparkSession.createDataFrame(
        _build_slot_table(plan_patterns(dict(histogram), max_tokens))
    )

    running_count = F.sum("count").over(Window.partitionBy("length").orderBy(shard_col))
    shard_offsets = counts.select(
        "length", shard_col, (running_count - F.col("count")).alias(slot_col)
    )
    rank_in_shard = (
        F.row_number().over(Window.partitionBy("length", shard_col).orderBy(rank_col))
        - 1
    )
    ranked = (
        pieces.withColumn(rank_col, rank_in_shard)
        .join(shard_offsets, ["length", shard_col])
        .withColumn(rank_col, F.col(rank_col) + F.col(slot_col))
        .drop(slot_col)
    )
    slot = F.col(slot_col)
    slot_index = F.col(rank_col) - F.col(slot_col)["first"]
    join_condition = (
        (slot["length"] == F.col("length"))
        & (slot_index >= 0)
        & (F.col(rank_col) < slot["end"])
    )
    assignment = F.struct(
        (slot["sequence"] + F.floor(slot_index / slot["per_sequence"])).alias(
            "sequence_id"
        ),
        (slot["offset"] + slot_index % slot["per_sequence"] * slot["length"]).alias(
            "offset"
        ),
    )
    # Safe to broadcast: the plan has a few rows per possible length, regardless of corpus size.
    assigned = ranked.join(
        F.broadcast(slots.select(F.struct("*").alias(slot_col))), join_condition
    )
    return expand_struct(assigned, assignment).select(
        *map(quoted, output_template.columns)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), parts.alias("parts"))
        .select(
            "sequence_id",
            "length",
            ids.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _build_slot_table(plan: Mapping[Pattern, int]) -> pa.Table:
    """Map each (pattern, length) to its range of piece ranks, first sequence id and offset."""
    rows, allocated, sequence_id = [], Counter(), 0
    for pattern, n_sequences in sorted(plan.items(), reverse=True):
        offset = 0
        for length, per_sequence in Counter(pattern).items():
            first_rank, allocated[length] = (
                allocated[length],
                allocated[length] + per_sequence * n_sequences,
            )
            rows.append(
                (
                    length,
                    first_rank,
                    allocated[length],
                    per_sequence,
                    sequence_id,
                    offset,
                )
            )
            offset += per_sequence * length
        sequence_id += n_sequences
    return pa.Table.from_pylist(
        [dict(zip(_SLOT_SCHEMA.names, row)) for row in rows], _SLOT_SCHEMA
    )
