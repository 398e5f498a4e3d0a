"""Patrol base placement by k-means clustering of offence locations, run for all cities at once.

Each city's centroids are initialised from points aggregated on a small grid, regardless of city size.
Distributed Lloyd iterations over the full data then refine them until they converge. Each iteration reads
only the rows of cities that have not yet converged.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotterlake.config import DEFAULTS, JobConfig
from blotterlake.operators.frames import union_by_name
from blotterlake.operators.kmeans import fit_kmeans
from blotterlake.operators.lookup import Lookup
from blotterlake.plans.silver.rules import COORDINATES, read_silver
from blotterlake.plans.spatial.outliers import CITY_RADIUS_M, with_city_centre
from blotterlake.sources.scratch import materialise_to_parquet

BASES_PER_CITY = 5

# A centroid has converged when it is within this distance of its cluster mean: about ten metres.
CONVERGENCE_TOLERANCE_DEGREES = 9e-5

_MAX_ITERATIONS = 1_000

# Grid cells per unit of spread (mean distance from the city centre). Arctangent scaling widens the cells away
# from the centre, so each axis has at most 202 cells regardless of city size.
_CELLS_PER_SPREAD = 64


def place_bases(silver: DataFrame, k: int = BASES_PER_CITY) -> DataFrame:
    """Return up to ``k`` centroids per city, numbered from south to north, with their row count and squared error.

    Distance is planar, in degrees. Rows beyond the city radius are excluded as geocoding errors.

    Raises:
        RuntimeError: If any city's centroids fail to converge.
    """
    points_df = materialise_to_parquet(
        with_city_centre(silver)
        .filter(F.col("distance_m") <= CITY_RADIUS_M)
        .selectExpr(
            "cidade",
            "double(latitude) AS y",
            "double(longitude) AS x",
            "centre_latitude",
            "centre_longitude",
        )
    )

    centroid_lookup = _init_centres(_aggregate_cells(points_df), k)
    converged_dfs = []
    for _ in range(_MAX_ITERATIONS):
        clusters_df = materialise_to_parquet(
            _with_convergence_status(_assign_clusters(points_df, centroid_lookup, k), k)
        )
        converged_dfs.append(clusters_df.filter("at_rest AND complete"))
        unconverged_df = clusters_df.filter("NOT (at_rest AND complete)")
        if unconverged_df.isEmpty():
            centre_no = (
                F.row_number()
                .over(Window.partitionBy("cidade").orderBy(*COORDINATES))
                .alias("centre_no")
            )
            return union_by_name(converged_dfs).select(
                "cidade", centre_no, *COORDINATES, "row_count", "squared_error"
            )
        centroid_lookup = _build_centre_lookup(_update_centres(unconverged_df))
        if not converged_dfs[-1].isEmpty():
            points_df = materialise_to_parquet(
                centroid_lookup.join(points_df.select("cidade", "y", "x"), "left_semi")
            )
    raise RuntimeError(
        f"The centres of some city were still moving after {_MAX_ITERATIONS} passes."
    )


def _aggregate_cells(points_df: DataFrame) -> DataFrame:
    """Aggregate each city's points into grid cells, with their mean position and row count as ``weight``."""
    dy = F.expr("y - centre_latitude")
    dx = F.expr("x - centre_longitude")
    # Average as decimals so that the mean distance from the centre does not depend on row order.
    spread = F.avg(F.hypot(dy, dx).cast("decimal(18,12)")).alias("spread")
    spread_lookup = Lookup(
        points_df.groupBy("cidade").agg(spread, F.count("*").alias("rows")),
        ["cidade"],
        weight="rows",
    )
    cell_cols = (
        F.floor(_CELLS_PER_SPREAD * F.atan2(offset, "spread")) for offset in (dy, dx)
    )
    grouped = spread_lookup.join(points_df).groupBy("cidade", *cell_cols)
    cells_df = grouped.agg(
        _mean("y").alias("y"), _mean("x").alias("x"), F.count("*").alias("weight")
    )
    return cells_df.select("cidade", "y", "x", "weight")


def _init_centres(cells_df: DataFrame, k: int) -> Lookup:
    """Initialise each city's centroids by running weighted k-means on its grid cells."""

    def fit_city(cells: pa.Table) -> pa.Table:
        centroids = fit_kmeans(
            np.column_stack([cells["y"], cells["x"]]), cells["weight"].to_numpy(), k
        )
        return pa.table(
            {
                "cidade": pa.repeat(cells["cidade"][0], len(centroids)),
                "y": centroids[:, 0],
                "x": centroids[:, 1],
            }
        )

    return _build_centre_lookup(
        cells_df.groupBy("cidade").applyInArrow(
            fit_city, "cidade string, y double, x double"
        )
    )


def _build_centre_lookup(centroids_df: DataFrame) -> Lookup:
    centroid_array = F.sort_array(F.collect_set(F.struct("y", "x"))).alias("centres")
    return Lookup(centroids_df.groupBy("cidade").agg(centroid_array), ["cidade"])


def _assign_clusters(
    points_df: DataFrame, centroid_lookup: Lookup, k: int
) -> DataFrame:
    """Assign each point to its city's nearest centroid and return statistics for each non-empty cluster."""
    squared_distances = (
        F.expr(f"pow(y - get(centres, {i}).y, 2) + pow(x - get(centres, {i}).x, 2)")
        for i in range(k)
    )
    return (
        centroid_lookup.join(points_df, "inner")
        .withColumn("squares", F.array(*squared_distances))
        .withColumn(
            "centre",
            F.expr("centres[int(array_position(squares, array_min(squares))) - 1]"),
        )
        .groupBy(
            "cidade",
            F.col("centre.y").alias("latitude"),
            F.col("centre.x").alias("longitude"),
        )
        .agg(
            F.count("*").alias("row_count"),
            F.sum(F.array_min("squares")).alias("squared_error"),
            _mean("y").alias("mean_y"),
            _mean("x").alias("mean_x"),
            (F.max("y") - F.min("y")).alias("height"),
            (F.max("x") - F.min("x")).alias("width"),
        )
    )


def _mean(axis: str) -> Column:
    """Return the mean, avoiding floating-point error when all values are identical."""
    return F.when(F.min(axis) == F.max(axis), F.min(axis)).otherwise(F.avg(axis))


def _with_convergence_status(clusters_df: DataFrame, k: int) -> DataFrame:
    """Add per-city flags: ``at_rest`` if all centroids have converged, ``complete`` if no more can be added."""
    city_window = Window.partitionBy("cidade")
    is_converged = (
        F.max(F.expr("hypot(mean_y - latitude, mean_x - longitude)")).over(city_window)
        <= CONVERGENCE_TOLERANCE_DEGREES
    )
    only_single_points = F.max(F.col("height") + F.col("width")).over(city_window) == 0
    is_complete = (F.count("*").over(city_window) == k) | only_single_points
    return clusters_df.withColumns({"at_rest": is_converged, "complete": is_complete})


def _update_centres(clusters_df: DataFrame) -> DataFrame:
    """Move each centroid to its cluster mean, splitting the widest cluster of any city with too few centroids."""
    extent_window = Window.partitionBy("cidade").orderBy(
        F.expr("height + width").desc(), *COORDINATES
    )
    return (
        clusters_df.withColumn(
            "splits", (F.row_number().over(extent_window) == 1) & ~F.col("complete")
        )
        .withColumn(
            "nudge", F.expr("explode(if(splits, array(-0.01D, 0.01D), array(0D)))")
        )
        .selectExpr(
            "cidade",
            "mean_y + if(height >= width, nudge * height, 0) AS y",
            "mean_x + if(height < width, nudge * width, 0) AS x",
        )
    )


def patrol_centres(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULTS
) -> DataFrame:
    """Place up to five patrol bases per city at the centroids of its offence clusters.

    Returns one row per base, located at the mean position of the ``row_count`` rows assigned to it.
    """
    return place_bases(
        read_silver(spark, data_dir, config, "row_id", "cidade", *COORDINATES)
    )
