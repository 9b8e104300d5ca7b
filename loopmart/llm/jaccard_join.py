"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Identical texts are deduplicated before the join.
2. Texts of similar size that share one of their rarest shingles form a *block*. Every similar pair
   appears in at least one block.
3. Blocks are split into *tiles* that fit in a task, and each tile is self-joined twice using a
   signature tree: first on small hashed bitmaps, which prunes most texts without shuffling their
   shingles, then on exact bitmaps.

Words are split on whitespace and A-Z are lower-cased. A text shorter than the shingle width forms a
single shingle. Shingles are compared by 64-bit hash. A text that is null or has no words has no
shingles and matches nothing, not even its exact duplicates.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loopmart.llm.columns import unique_column_name, expand_struct
from loopmart.llm.scratch import scratch_tables, checkpoint_and_release_shuffles
from loopmart.llm.shingles import (
    count_common_shingles,
    packed_shingles,
    shingle_signature,
)
from loopmart.llm.signature_tree import (
    Signatures,
    exact_leaves,
    hashed_leaves,
    self_join,
)
from loopmart.operators.components import min_connected_node_ids, with_component
from loopmart.operators.materialize import broadcast_if_small

TILE_SIZE = 1024

_FULL_TILE_SHINGLES_PER_TEXT = 1024
_BAND_RATIO = 4 / 3
_BROADCAST_BYTES = 16 << 20
_BLOCKING_KEY = ["leader", "band"]


def find_near_duplicate_groups(
    docs: DataFrame, threshold: float = 0.75, width: int = 5, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return each input row's ``doc_id``, ``text_digest``, ``n_shingles`` and duplicate group.

    ``component_id`` is the smallest id in the connected component, and ``is_first`` flags the
    document with that id. ``copy_of`` is the smallest id with identical text. Null ids sort last,
    and ties on id are broken by digest. Cost is linear in the size of a near-duplicate group,
    however large, because texts that are already connected need not be compared.
    """
    with _open_similarity_join(docs, threshold, width, tile_size) as join:
        labelled = checkpoint_and_release_shuffles(
            join.components().join(join.profiles.drop("bitmap", "rarest"), "node")
        )
    sort_key = F.struct(F.col("copy_of").isNull(), "copy_of", "text_digest")
    representatives = checkpoint_and_release_shuffles(
        labelled.groupBy("component").agg(F.min(sort_key).alias("first"))
    )
    is_empty = F.col("size") == 0
    is_first = F.col("doc_id").eqNullSafe(F.col("first.copy_of")) & (
        F.col("text_digest") == F.col("first.text_digest")
    )
    return (
        docs.select("doc_id", _text_digest().alias("text_digest"))
        .join(labelled.join(representatives, "component"), "text_digest", "left")
        .select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.when(is_empty, F.col("doc_id"))
            .otherwise(F.col("first.copy_of"))
            .alias("component_id"),
            F.when(is_empty, F.col("doc_id"))
            .otherwise(F.col("copy_of"))
            .alias("copy_of"),
            (is_empty | is_first).alias("is_first"),
            "text_digest",
        )
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Keep the first row of each group from ``find_near_duplicate_groups``, with all columns."""

    def build_dedup_key(digest: Column) -> Column:
        return F.concat_ws(":", F.hex(digest), "doc_id")

    key_col = unique_column_name(docs, "_identity")
    representatives = find_near_duplicate_groups(docs, threshold, width).filter(
        "is_first"
    )
    retained_keys = representatives.select(
        build_dedup_key(F.col("text_digest")).alias(key_col)
    ).distinct()
    return (
        docs.withColumn(key_col, build_dedup_key(_text_digest()))
        .dropDuplicates([key_col])
        .join(retained_keys, key_col, "left_semi")
        .drop(key_col)
    )


def find_similar_pairs(
    docs: DataFrame, threshold: float = 0.75, width: int = 5, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return ``doc_id``, ``other_id``, ``n_common`` and ``jaccard`` for every similar pair.

    Only distinct texts are paired, each identified by the smallest id among its exact duplicates.
    Output size is quadratic in the size of the largest near-duplicate group, so prefer
    ``find_near_duplicate_groups`` unless the individual pairs are needed.
    """
    with _open_similarity_join(docs, threshold, width, tile_size) as join:
        node_attrs = join.profiles.select("node", F.struct("copy_of", "size"))
        return checkpoint_and_release_shuffles(
            join.all_links()
            .join(node_attrs.toDF("src", "a"), "src")
            .join(node_attrs.toDF("dst", "b"), "dst")
            .withColumn("ids", F.array_sort(F.array("a.copy_of", "b.copy_of")))
            .selectExpr(
                "ids[0] AS doc_id",
                "ids[1] AS other_id",
                "overlap AS n_common",
                "overlap / (a.size + b.size - overlap) AS jaccard",
            )
        )


def count_similar_documents(
    docs: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Return each input row's ``doc_id`` and ``n_links``, the number of other rows similar to it.

    Exact duplicates are counted without generating pairs, but near-duplicates cost as much as in
    ``find_similar_pairs``.
    """
    doc_digests = docs.select("doc_id", _text_digest().alias("text_digest"))
    with _open_similarity_join(docs, threshold, width, TILE_SIZE) as join:
        texts = checkpoint_and_release_shuffles(
            join.profiles.select("node", "size", "text_digest").join(
                doc_digests.groupBy("text_digest").count(), "text_digest"
            )
        )
        neighbour_counts = (
            join.all_links()
            .selectExpr("stack(2, src, dst, dst, src) AS (owner, node)")
            .join(texts, "node")
            .groupBy(F.col("owner").alias("node"))
            .agg(F.sum("count").alias("partners"))
        )
        counts = checkpoint_and_release_shuffles(
            texts.join(neighbour_counts, "node", "left").selectExpr(
                "text_digest",
                "IF(size = 0, 0, count - 1 + zeroifnull(partners)) AS n_links",
            )
        )
    return doc_digests.join(counts, "text_digest").select("doc_id", "n_links")


@contextmanager
def _open_similarity_join(
    docs: DataFrame, threshold: float, width: int, tile_size: int
) -> Iterator["_Join"]:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    with scratch_tables(docs.sparkSession, "jaccard") as materialize:
        texts = materialize(
            docs.groupBy(_text_digest().alias("text_digest"))
            .agg(F.min("doc_id").alias("copy_of"), F.first("text").alias("text"))
            .fillna({"text": ""})
            .withColumn("node", F.monotonically_increasing_id())
        )
        profiles = expand_struct(
            texts,
            shingle_signature(
                width, exact_threshold, count_common_shingles(texts, width)
            ),
        )
        yield _Join(
            texts, materialize(profiles.drop("text")), exact_threshold, width, tile_size
        )


class _Join:
    """Stages of a similarity join over materialized distinct texts, keyed by ``node`` id."""

    def __init__(
        self,
        texts: DataFrame,
        profiles: DataFrame,
        threshold: Fraction,
        width: int,
        tile_size: int,
    ):
        self.profiles = profiles
        self._texts = texts
        self._threshold = threshold
        self._width = width
        self._tile_size = tile_size
        self._members = self._neighbourhoods()
        self._sizes = checkpoint_and_release_shuffles(
            self._members.groupBy(*_BLOCKING_KEY).count()
        )

    def components(self) -> DataFrame:
        """Return the connected ``component`` of every node.

        Joining each slice of a block with the next one connects a large near-duplicate group. Texts
        outside the block's largest component are then joined with all its other texts.
        """
        num_slices = self._slices(F.col("count"))
        slice_id = F.pmod(F.xxhash64("node", *_BLOCKING_KEY), num_slices)
        last_tile = F.greatest(num_slices - 2, F.lit(0))
        tile_ids = F.sequence(
            F.greatest(slice_id - 1, F.lit(0)), F.least(slice_id, last_tile)
        )
        members = self._members.join(self._sizes, _BLOCKING_KEY)
        candidates = self._screen(members.withColumn("tile", F.explode(tile_ids)))
        edges = self._link(candidates.withColumn("end", F.col("node")), _spanning_edges)
        labels = with_component(self.profiles.select("node"), edges)
        large_blocks = self._sizes.filter(num_slices > 2)
        if large_blocks.isEmpty():
            return labels

        large_block_members = checkpoint_and_release_shuffles(
            self._members.join(large_blocks, _BLOCKING_KEY).join(labels, "node")
        )
        component_sizes = large_block_members.groupBy(*_BLOCKING_KEY, "component").agg(
            F.count("*").alias("share")
        )
        largest_components = component_sizes.groupBy(*_BLOCKING_KEY).agg(
            F.max("share").alias("insiders"),
            F.max_by("component", "share").alias("main"),
        )
        tiles = self._tiles_of_outsiders(
            large_block_members.join(
                broadcast_if_small(largest_components, _BROADCAST_BYTES), _BLOCKING_KEY
            ),
            insiders=F.col("insiders"),
            is_insider=F.col("component") == F.col("main"),
        )
        candidates = self._screen(tiles).join(
            labels.withColumnRenamed("component", "end"), "node"
        )
        component_edges = self._link(candidates, _spanning_edges)
        merged = with_component(labels.toDF("member", "node"), component_edges)
        return merged.selectExpr("member AS node", "component")

    def all_links(self) -> DataFrame:
        """Return ``src``, ``dst`` and ``overlap`` for every similar pair of nodes."""
        members = self._members.join(self._sizes, _BLOCKING_KEY)
        tiles = self._tiles_of_outsiders(
            members, insiders=F.lit(0), is_insider=F.lit(False)
        )
        candidates = self._screen(tiles).withColumn("end", F.col("node"))
        return self._link(candidates, _all_edges, ("src", "dst", "overlap")).distinct()

    def _neighbourhoods(self) -> DataFrame:
        """Assign nodes to blocks keyed by size ``band`` and ``leader``, using prefix filtering.

        Each set belongs to its own size band and is replicated to the bands of smaller sets it
        could match. The smaller set of a pair has the first common shingle within an even shorter
        prefix. Sets that share a shingle are assigned to the block of their smallest node id, so
        near-duplicates, which share many shingles, appear together in only a few blocks.
        """
        numerator, denominator = self._threshold.as_integer_ratio()
        postings = self.profiles.select(
            "node", "size", F.posexplode("rarest").alias("place", "shingle")
        )
        shared_shingles = checkpoint_and_release_shuffles(
            postings.groupBy("shingle").count().filter("count > 1").select("shingle")
        )
        min_match_size = F.expr(
            f"(size * {numerator} + {denominator - 1}) DIV {denominator}"
        )
        band_postings = checkpoint_and_release_shuffles(
            postings.join(shared_shingles, "shingle", "left_semi")
        ).withColumn(
            "band",
            F.explode(
                F.sequence(_size_band(min_match_size), _size_band(F.col("size")))
            ),
        )
        in_index_prefix = F.expr(
            f"BIGINT(place) * {denominator + numerator} <= size * {denominator - numerator}"
        )
        has_index_posting = F.bool_or(
            in_index_prefix & (F.col("band") == _size_band(F.col("size")))
        )
        shingle_blocks = checkpoint_and_release_shuffles(
            band_postings.groupBy("shingle", "band")
            .agg(
                F.min("node").alias("leader"),
                (has_index_posting & (F.count("*") > 1)).alias("met"),
            )
            .filter("met")
        )
        members = band_postings.join(shingle_blocks, ["shingle", "band"])
        return checkpoint_and_release_shuffles(
            members.select(*_BLOCKING_KEY, "node").distinct()
        )

    def _slices(self, count: Column) -> Column:
        """Return the number of slices for ``count`` texts in a band. Two slices form a tile."""
        max_set_size = F.pow(_BAND_RATIO, F.col("band") + 1) / float(self._threshold)
        weight = F.greatest(max_set_size / _FULL_TILE_SHINGLES_PER_TEXT, F.lit(1))
        return F.least(F.ceil(2 * count * weight / self._tile_size), count)

    def _tiles_of_outsiders(
        self, members: DataFrame, insiders: Column, is_insider: Column
    ) -> DataFrame:
        """Build tiles covering every pair in a block, except where both satisfy ``is_insider``."""
        outsider_slices = self._slices(F.col("count") - insiders)
        insider_slices = self._slices(insiders)
        node_hash = F.xxhash64("node", *_BLOCKING_KEY)
        slice_id = F.when(
            is_insider, outsider_slices + F.pmod(node_hash, insider_slices)
        ).otherwise(F.pmod(node_hash, outsider_slices))
        partner_slices = F.when(is_insider, outsider_slices).otherwise(
            F.greatest(outsider_slices + insider_slices, F.lit(2))
        )
        return (
            members.filter(outsider_slices > 0)
            .withColumn("partner", F.explode(F.sequence(F.lit(0), partner_slices - 1)))
            .filter(F.col("partner") != slice_id)
            .withColumn("tile", F.sort_array(F.array(slice_id, "partner")))
        )

    def _screen(self, tiles: DataFrame) -> DataFrame:
        """Prefilter each tile by hashed bitmap, keeping the nodes that may have a match in it."""
        # Hash collisions are harmless: the colliding tiles are just processed as one.
        assignments = tiles.select(
            "node", F.xxhash64(*_BLOCKING_KEY, "tile").alias("tile")
        )
        bitmaps = assignments.join(self.profiles, "node").withColumnRenamed(
            "bitmap", "content"
        )
        return self._traverse(bitmaps, hashed_leaves, _candidate_nodes, ("node",))

    def _link(
        self,
        candidates: DataFrame,
        build_output: Callable,
        columns: tuple[str, ...] = ("src", "dst"),
    ) -> DataFrame:
        """Run the exact join on each tile's candidates, using ``end`` as the edge endpoint id."""
        shingle_sets = (
            self._texts.join(broadcast_if_small(candidates, _BROADCAST_BYTES), "node")
            .select("tile", "end", packed_shingles(self._width))
            .toDF("tile", "node", "content")
            .withColumn("size", F.expr("length(content) DIV 8"))
        )
        return checkpoint_and_release_shuffles(
            self._traverse(shingle_sets, exact_leaves, build_output, columns).drop(
                "tile"
            )
        )

    def _traverse(
        self,
        tile_members: DataFrame,
        make_leaves: Callable[[list[bytes], np.ndarray], Signatures],
        build_output: Callable,
        columns: tuple[str, ...],
    ) -> DataFrame:
        """Self-join each tile's signature tree. ``build_output`` converts the pairs to columns."""
        threshold = self._threshold
        names = ["tile", *columns]

        def join_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                results = []
                for tile, members in zip(batch["tile"].to_pylist(), batch["members"]):
                    nodes, sizes, contents = members.values.flatten()
                    leaves = make_leaves(contents.to_pylist(), sizes.to_numpy())
                    values = build_output(
                        nodes.to_numpy(), *self_join(leaves, threshold)
                    )
                    results.append([np.full(len(values[0]), tile), *values])
                yield pa.record_batch(
                    [np.concatenate(parts) for parts in zip(*results)], names
                )

        return (
            tile_members.select(
                "tile", F.struct("node", "size", "content").alias("member")
            )
            .repartition("tile")
            .groupBy("tile")
            .agg(F.collect_list("member").alias("members"))
            .mapInArrow(join_tiles, ", ".join(f"{name} bigint" for name in names))
        )


def _candidate_nodes(
    nodes: np.ndarray, left: np.ndarray, right: np.ndarray, _: np.ndarray
) -> list:
    return [nodes[np.flatnonzero(np.bincount(np.append(left, right)))]]


def _spanning_edges(
    nodes: np.ndarray, left: np.ndarray, right: np.ndarray, _: np.ndarray
) -> list:
    roots = nodes[min_connected_node_ids(left, right, len(nodes))]
    return [nodes[nodes != roots], roots[nodes != roots]]


def _all_edges(
    nodes: np.ndarray, left: np.ndarray, right: np.ndarray, overlap: np.ndarray
) -> list:
    return [*np.sort([nodes[left], nodes[right]], axis=0), overlap]


def _size_band(size: Column) -> Column:
    return F.floor(F.log(_BAND_RATIO, size)).cast("int")


def _text_digest() -> Column:
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
