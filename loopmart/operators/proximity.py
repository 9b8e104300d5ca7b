"""Cluster points within a distance threshold without an all-pairs comparison.

Points are bucketed into a 3D grid whose cell diagonal equals the threshold, so points in the same
cell always share a cluster. Two neighbouring cells are connected if any pair of their points is
within the threshold. A few representative points per cell almost always decide this. Unresolved
pairs involving dense cells are subdivided until they are resolved, so the result is exact.
"""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loopmart.functions.geo import chord_miles, cartesian_position
from loopmart.functions.vectors import euclidean_distance, length
from loopmart.operators.components import with_component
from loopmart.operators.latest import top_n_per_key
from loopmart.operators.materialize import checkpoint

MAX_REPRESENTATIVE_POINTS = 32

# Cells up to two steps apart can be connected. Using half the offsets visits each cell pair once.
_NEIGHBOUR_OFFSETS = [
    offset for offset in product(range(-2, 3), repeat=3) if offset > (0, 0, 0)
]


def with_proximity_group(
    df: DataFrame,
    keys: Sequence[str],
    max_miles: float,
    sample_size: int = MAX_REPRESENTATIVE_POINTS,
) -> DataFrame:
    """Add a ``component`` id shared by same-key rows connected by hops of at most ``max_miles``.

    Rows must have a valid ``latitude`` and ``longitude``, and keys must not be null.
    """
    max_distance = chord_miles(max_miles)
    cell_size = max_distance / math.sqrt(3)
    located_df = checkpoint(df.withColumn("point", cartesian_position()))
    points_df = located_df.select(*keys, "point").distinct()
    cells_df = checkpoint(
        _build_grid_cells(points_df, keys, cell_size, sample_size).withColumn(
            "node", F.monotonically_increasing_id()
        )
    )
    edges_df = _find_connected_cells(
        points_df,
        _find_neighbour_cells(cells_df, keys),
        keys,
        cell_size,
        max_distance,
        sample_size,
    )
    components_df = with_component(cells_df.select(*keys, "cube", "node"), edges_df)
    return (
        located_df.withColumn("cube", _point_to_cell(cell_size))
        .join(components_df, [*keys, "cube"])
        .drop("point", "cube", "node")
    )


def _find_connected_cells(
    points_df: DataFrame,
    pairs_df: DataFrame,
    keys: Sequence[str],
    cell_size: float,
    max_distance: float,
    sample_size: int,
) -> DataFrame:
    """Return (src, dst) edges for candidate cell pairs with points within ``max_distance``."""

    def has_nearby_point(point: Column) -> Column:
        return F.exists(
            "other_seen", lambda other: euclidean_distance(point, other) <= max_distance
        )

    cell_gap = F.zip_with(
        "cube", "other_cube", lambda a, b: F.greatest(F.abs(a - b) - 1, F.lit(0))
    )
    edge_dfs = []
    while True:
        evaluated_df = checkpoint(
            pairs_df.filter(length(cell_gap) * cell_size <= max_distance)
            .withColumn("is_linked", F.exists("seen", has_nearby_point))
            .filter("is_linked OR is_crowded OR other_is_crowded")
            .select(*keys, "src", "dst", "cube", "other_cube", "is_linked")
        )
        edge_dfs.append(evaluated_df.filter("is_linked").select("src", "dst"))
        unresolved_df = evaluated_df.filter("NOT is_linked").join(
            edge_dfs[-1], ["src", "dst"], "left_anti"
        )
        if unresolved_df.isEmpty():
            return reduce(DataFrame.unionByName, edge_dfs)
        cell_size /= 2
        pairs_df = _subdivide_cell_pairs(
            unresolved_df,
            _build_grid_cells(points_df, keys, cell_size, sample_size),
            keys,
        )


def _point_to_cell(cell_size: float) -> Column:
    return F.transform("point", lambda coordinate: F.floor(coordinate / cell_size))


def _build_grid_cells(
    points_df: DataFrame, keys: Sequence[str], cell_size: float, sample_size: int
) -> DataFrame:
    """Return non-empty cells with their representative points: all points, or a sample if dense."""
    bucketed_df = points_df.withColumn("cube", _point_to_cell(cell_size))
    return (
        top_n_per_key(
            bucketed_df,
            [*keys, "cube"],
            [F.xxhash64("point")],
            sample_size + 1,
            "_rank",
        )
        .groupBy(*keys, "cube")
        .agg(
            F.collect_list("point").alias("seen"),
            (F.count("*") > sample_size).alias("is_crowded"),
        )
    )


def _find_neighbour_cells(cells_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    offsets_sql = ", ".join(f"array{offset}" for offset in _NEIGHBOUR_OFFSETS)
    return (
        cells_df.withColumn("offset", F.expr(f"explode(array({offsets_sql}))"))
        .withColumn(
            "other_cube",
            F.zip_with("cube", "offset", lambda index, offset: index + offset),
        )
        .join(_with_other_prefix(cells_df, keys), [*keys, "other_cube"])
        .withColumnsRenamed({"node": "src", "other_node": "dst"})
    )


def _subdivide_cell_pairs(
    pairs_df: DataFrame, subcells_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Expand each cell pair into all pairs of their non-empty octants."""
    octants_df = subcells_df.withColumn(
        "whole", F.expr("transform(cube, x -> shiftright(x, 1))")
    )
    return (
        pairs_df.selectExpr(
            *keys, "src", "dst", "cube AS whole", "other_cube AS other_whole"
        )
        .join(octants_df, [*keys, "whole"])
        .join(_with_other_prefix(octants_df, keys), [*keys, "other_whole"])
    )


def _with_other_prefix(cells_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return cells_df.withColumnsRenamed(
        {name: f"other_{name}" for name in cells_df.columns if name not in keys}
    )
