"""Exact nearest-neighbour join with no distance limit and no cross join.

A sample of the targets partitions space into tiles with similar target counts; each target belongs to one tile.
The nearest sampled target gives an upper bound on a point's distance and a tile's bounding box gives a lower
bound, so a point is sent only to tiles that could contain its nearest target. Sampling affects only the
partitioning, never the result.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotterlake.config import get_max_task_rows
from blotterlake.operators.box_tree import (
    BoundingBoxes,
    BoxTree,
    required_depth,
    axes_to_positions,
)
from blotterlake.operators.lookup import Lookup
from blotterlake.sources.scratch import materialise_to_parquet

_AXES = ("x", "y", "z")
_SAMPLES_PER_TILE = 500

# Caps the sample at about 12 MB, which is enough to define 65,536 tiles.
_MAX_SAMPLE_SIZE = 500_000


def find_nearest_targets(points: DataFrame, targets: DataFrame) -> DataFrame:
    """Join each point to its nearest target by Euclidean distance, breaking ties by lowest ``target_id``.

    Args:
        points: ``x``, ``y``, ``z`` and other columns. The other columns must uniquely identify a point.
        targets: ``target_id``, ``x``, ``y``, ``z`` and any other columns. Should be materialised, as it is
            scanned several times.

    Returns:
        The columns of both inputs except the coordinates. Target columns are null if ``targets`` is empty.
    """
    point_attrs = points.drop(*_AXES)
    target_attrs = targets.drop(*_AXES)
    if not (target_count := targets.count()):
        return point_attrs.unionByName(target_attrs.limit(0), allowMissingColumns=True)

    # A task holds one tile's targets and an equal number of points, with headroom for sampling error.
    rows_per_tile = math.ceil(get_max_task_rows(points.sparkSession) / 4)
    level = required_depth(target_count, rows_per_tile)
    fraction = (
        min(_SAMPLES_PER_TILE << level, _MAX_SAMPLE_SIZE, target_count) / target_count
    )
    sample_tree = BoxTree(
        axes_to_positions(
            *targets.select(*_AXES).sample(fraction, seed=0).toArrow().columns
        )
    )
    level = min(level, sample_tree.depth)

    tiled_targets = _assign_tiles(targets, sample_tree, level)
    tiled_points = materialise_to_parquet(
        _assign_candidate_tiles(
            points, sample_tree, _compute_tile_bounds(tiled_targets, level)
        )
    )
    best_match = F.min(
        F.struct(
            "squared_distance", "target_id", *target_attrs.drop("target_id").columns
        )
    ).alias("best")
    matches = (
        _search_tiles(tiled_points, tiled_targets, rows_per_tile)
        .groupBy(*point_attrs.columns)
        .agg(best_match)
    )
    return matches.select(*point_attrs.columns, "best.*").drop("squared_distance")


def _assign_tiles(targets: DataFrame, sample_tree: BoxTree, level: int) -> DataFrame:
    @F.arrow_udf("bigint")
    def find_tile(x: pa.Array, y: pa.Array, z: pa.Array) -> pa.Array:
        return pa.array(sample_tree.node_of(axes_to_positions(x, y, z), level))

    return targets.withColumn("tile", find_tile(*_AXES))


def _compute_tile_bounds(tiled_targets: DataFrame, level: int) -> BoundingBoxes:
    """Compute each tile's bounding box from all of its targets, not just the sampled ones."""
    low = np.full((len(_AXES), 2**level), np.inf)
    high = np.full((len(_AXES), 2**level), -np.inf)
    corners = (F.array(*map(agg_func, _AXES)) for agg_func in (F.min, F.max))
    for tile, min_corner, max_corner in (
        tiled_targets.groupBy("tile").agg(*corners).collect()
    ):
        low[:, tile], high[:, tile] = min_corner, max_corner
    return BoundingBoxes(low, high)


def _assign_candidate_tiles(
    points: DataFrame, sample_tree: BoxTree, tile_bounds: BoundingBoxes
) -> DataFrame:
    """Return one row per point and ``tile`` that may contain its nearest target. Every point has at least one."""

    @F.arrow_udf("array<bigint>")
    def find_candidate_tiles(x: pa.Array, y: pa.Array, z: pa.Array) -> pa.Array:
        xyz = axes_to_positions(x, y, z)
        point_indices, tiles = map(
            np.concatenate,
            zip(*tile_bounds.candidates(xyz, sample_tree.nearest(xyz)[0])),
        )
        offsets = np.concatenate(
            [[0], np.bincount(point_indices, minlength=len(x)).cumsum()]
        )
        return pa.ListArray.from_arrays(offsets, tiles[point_indices.argsort()])

    return points.withColumn("tile", F.explode_outer(find_candidate_tiles(*_AXES)))


def _search_tiles(
    tiled_points: DataFrame, tiled_targets: DataFrame, rows_per_tile: int
) -> DataFrame:
    """Find each point's nearest target per tile. Tiles with many points are salted and their targets replicated."""
    point_schema, target_schema = (
        df.drop("tile", *_AXES).schema for df in (tiled_points, tiled_targets)
    )
    schema = (
        StructType([*point_schema, *target_schema])
        .add("squared_distance", "double")
        .toNullable()
    )

    def search(points: pa.Table, targets: pa.Table) -> pa.Table:
        targets = targets.sort_by("target_id")
        tree = BoxTree(axes_to_positions(*targets.select(_AXES).columns))
        sq_distances, indices = tree.nearest(
            axes_to_positions(*points.select(_AXES).columns)
        )
        columns = [
            *points.select(point_schema.names).columns,
            *targets.select(target_schema.names).take(indices).columns,
            sq_distances,
        ]
        return pa.table(columns, schema.names)

    salt_counts = Lookup(
        tiled_points.groupBy("tile").agg(
            F.ceil(F.count("*") / rows_per_tile).alias("parts")
        ),
        ["tile"],
    )
    salted = salt_counts.join(tiled_points).withColumn(
        "part", F.pmod(F.xxhash64(*point_schema.names), "parts")
    )
    replicated = salt_counts.join(tiled_targets).withColumn(
        "part", F.expr("explode(sequence(0, parts - 1))")
    )
    left, right = (
        df.drop("parts").groupBy("tile", "part") for df in (salted, replicated)
    )
    return left.cogroup(right).applyInArrow(search, schema)
