"""Aggregate offences on a spatial grid with cells of about 500 metres."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotterlake.config import DEFAULTS, JobConfig
from blotterlake.functions.aggregates import most_frequent
from blotterlake.functions.geo import is_located, map_cell
from blotterlake.functions.text import nullify_placeholders
from blotterlake.operators.components import connected_components
from blotterlake.operators.lookup import Lookup
from blotterlake.plans.silver.rules import COORDINATES, REPORT_DATE, read_silver
from blotterlake.sources.scratch import checkpoint_rows

# A hotspot cell has at least this multiple of the mean row count of non-empty cells.
HOTSPOT_FACTOR = 2

# Cell IDs are row-major. The row length exceeds the globe's width in cells, so adjacency never wraps across rows.
_ROW_LENGTH = 100_000
_FORWARD_NEIGHBOUR_OFFSETS = [1, _ROW_LENGTH - 1, _ROW_LENGTH, _ROW_LENGTH + 1]


def build_heat_map(silver: DataFrame) -> DataFrame:
    """Compute the row count, surrounding 3 x 3 block count and most frequent offence category per year and cell."""
    cells = (
        silver.filter(is_located())
        .dropna(subset=REPORT_DATE)
        .groupBy(
            F.year(REPORT_DATE).alias("report_year"),
            *map_cell(),
            nullify_placeholders("rubrica").alias("rubrica"),
        )
        .count()
        .groupBy("cell_x", "cell_y", "report_year")
        .agg(
            F.sum("count").alias("row_count"),
            most_frequent("rubrica", "count").alias("top_rubrica"),
        )
    )
    # Replicate each cell to the grid rows above and below, then sum adjacent columns with a range window.
    block_window = (
        Window.partitionBy("strip", "report_year").orderBy("cell_x").rangeBetween(-1, 1)
    )
    return (
        cells.withColumn("strip", F.expr("explode(sequence(cell_y - 1, cell_y + 1))"))
        .withColumn("block_count", F.sum("row_count").over(block_window))
        .filter("strip = cell_y")
        .select(
            "report_year", "cell_y", "cell_x", "row_count", "block_count", "top_rubrica"
        )
    )


def find_hot_zones(silver: DataFrame) -> DataFrame:
    """Label each hotspot cell with its zone: a connected component of hotspot cells sharing edges or corners."""
    cells = checkpoint_rows(
        silver.filter(is_located())
        .groupBy(*map_cell())
        .agg(F.count("*").alias("row_count"))
    )
    hotspot_threshold = cells.selectExpr(
        f"({HOTSPOT_FACTOR} * sum(row_count) + count(*) - 1) DIV count(*)"
    ).scalar()
    cell_id = F.col("cell_y").cast("bigint") * _ROW_LENGTH + F.col("cell_x")
    hotspot_cells = cells.filter(F.col("row_count") >= hotspot_threshold).withColumn(
        "node", cell_id
    )

    neighbour_offsets = hotspot_cells.select(
        "node", F.explode(F.lit(_FORWARD_NEIGHBOUR_OFFSETS)).alias("step")
    )
    edges = neighbour_offsets.selectExpr("node AS a", "node + step AS b").join(
        hotspot_cells.selectExpr("node AS b"), "b"
    )
    labelled = hotspot_cells.join(connected_components(edges), "node", "left")
    zone_cells = checkpoint_rows(
        labelled.withColumn("component", F.coalesce("component", "node"))
    )

    zones = zone_cells.groupBy("component").agg(
        F.min_by("cell_y", "node").alias("zone_y"),
        F.min_by("cell_x", "node").alias("zone_x"),
        F.count("*").alias("zone_cells"),
        F.sum("row_count").alias("zone_rows"),
    )
    return Lookup(zones, ["component"]).join(zone_cells).drop("node", "component")


def grid_heat_map(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULTS
) -> DataFrame:
    """Build a yearly crime heat map with each cell's smoothed count and most frequent offence.

    Returns one row per report year and cell with geolocated rows. ``block_count`` smooths the map by
    summing the cell and its eight neighbours.
    """
    return build_heat_map(
        read_silver(spark, data_dir, config, *COORDINATES, REPORT_DATE, "rubrica")
    )


def hotspot_zones(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULTS
) -> DataFrame:
    """Merge adjacent high-crime grid cells into hotspot zones of any shape.

    Returns one row per cell with at least twice the mean row count. A zone is identified by its southernmost
    cell, with ties going to the westernmost.
    """
    return find_hot_zones(read_silver(spark, data_dir, config, *COORDINATES))
