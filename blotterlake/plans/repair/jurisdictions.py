"""Impute the responsible station for offences where it is missing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotterlake.config import DEFAULTS, JobConfig
from blotterlake.functions.geo import cartesian, great_circle_m, is_located
from blotterlake.functions.text import cleaned, is_missing
from blotterlake.operators.lookup import Lookup
from blotterlake.operators.nearest import find_nearest_targets
from blotterlake.plans.silver.rules import COORDINATES, read_silver
from blotterlake.sources.scratch import materialise_to_parquet

RESPONSIBLE_STATION = "nome_delegacia_circunscricao"


def impute_stations(silver_df: DataFrame) -> DataFrame:
    """Return geolocated rows with no responsible station, imputing it from the nearest row that has one.

    The search runs once per distinct position. Among donors at the same position, the lowest ``row_id`` is used.
    """
    station = F.when(
        ~is_missing(RESPONSIBLE_STATION), cleaned(RESPONSIBLE_STATION)
    ).alias("responsible")
    located_df = materialise_to_parquet(
        silver_df.filter(is_located()).select("row_id", *COORDINATES, station)
    )
    is_station_missing = F.isnull("responsible")
    positions_df = located_df.groupBy(*COORDINATES).agg(
        F.count_if(is_station_missing).alias("lacking"),
        F.min(F.when(~is_station_missing, F.struct("row_id", "responsible"))).alias(
            "donor"
        ),
    )
    positions_df = materialise_to_parquet(positions_df).withColumns(cartesian())
    query_points_df = positions_df.filter("lacking > 0").drop("donor")
    target_columns = {
        "target_id": F.col("donor.row_id"),
        "donor": F.struct("donor.row_id", "donor.responsible", *COORDINATES),
    }
    targets_df = (
        positions_df.filter("donor IS NOT NULL")
        .withColumns(target_columns)
        .drop(*COORDINATES, "lacking")
    )

    donors_df = find_nearest_targets(query_points_df, targets_df)
    donor_lookup = Lookup(
        donors_df.select(*COORDINATES, "lacking", "donor"),
        COORDINATES,
        weight="lacking",
    )
    distance_m = F.when(
        F.isnotnull("donor"),
        great_circle_m(*COORDINATES, "donor.latitude", "donor.longitude"),
    )
    imputed_df = donor_lookup.join(located_df.filter(is_station_missing)).withColumn(
        "distance_m", distance_m
    )
    return imputed_df.selectExpr(
        "row_id",
        *COORDINATES,
        "donor.row_id AS donor_row_id",
        "donor.responsible",
        "distance_m"
    )


def jurisdiction_backfill(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULTS
) -> DataFrame:
    """Backfill each missing responsible station from the nearest offence that has one.

    Returns one row per geolocated row with a missing station. The search radius is unbounded, so use
    ``distance_m`` to judge how reliable the imputed value is.
    """
    return impute_stations(
        read_silver(
            spark, data_dir, config, "row_id", *COORDINATES, RESPONSIBLE_STATION
        )
    )
