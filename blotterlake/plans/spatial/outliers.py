"""Detect coordinates that lie implausibly far from their city's median centre."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotterlake.config import DEFAULTS, JobConfig
from blotterlake.functions.casts import DECIMAL
from blotterlake.functions.geo import great_circle_m, is_located
from blotterlake.functions.text import has_valid_names
from blotterlake.operators.lookup import Lookup
from blotterlake.operators.selection import select_by_rank
from blotterlake.plans.silver.rules import COORDINATES, read_silver
from blotterlake.sources.scratch import checkpoint_rows

CITY_RADIUS_M = 50_000

# Coordinates have ten decimal places, so they scale to exact integers; 2 ** 26 units are about 750 metres.
_UNITS_PER_DEGREE = 10**10
_BUCKET_BITS = 26


def compute_median_positions(geolocated: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the exact lower median latitude and longitude per group, which are robust to outliers.

    Returns the keys, both coordinates and the row count ``group_rows``. The input is scanned multiple times.
    """
    scaled_coordinates = F.array(
        *((F.col(name) * _UNITS_PER_DEGREE).cast("bigint") for name in COORDINATES)
    )
    axis_values = geolocated.select(
        *keys, F.posexplode(scaled_coordinates).alias("axis", "value")
    )
    medians = select_by_rank(
        axis_values, [*keys, "axis"], F.expr("(group_rows + 1) DIV 2"), _BUCKET_BITS
    )
    median_columns = (
        _axis_to_degrees(axis).alias(name) for axis, name in enumerate(COORDINATES)
    )
    return medians.groupBy(*keys).agg(
        *median_columns, F.max("group_rows").alias("group_rows")
    )


def with_city_centre(silver: DataFrame) -> DataFrame:
    """Return geolocated rows with a valid city, adding its median centre, ``city_rows`` and ``distance_m``."""
    geolocated = checkpoint_rows(
        silver.filter(is_located() & has_valid_names("cidade")).select(
            "row_id", "cidade", *COORDINATES
        )
    )
    centres = compute_median_positions(geolocated, ["cidade"]).toDF(
        "cidade", "centre_latitude", "centre_longitude", "city_rows"
    )
    distance = great_circle_m(
        "latitude", "longitude", "centre_latitude", "centre_longitude"
    )
    return (
        Lookup(centres, ["cidade"], weight="city_rows")
        .join(geolocated, "inner")
        .withColumn("distance_m", distance)
    )


def _axis_to_degrees(axis: int) -> Column:
    scaled_value = F.max(F.when(F.col("axis") == axis, F.col("value")))
    return (scaled_value.cast("decimal(18,0)") / _UNITS_PER_DEGREE).cast(DECIMAL)


def coordinate_outliers(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULTS
) -> DataFrame:
    """Find the occurrences that lie more than 50 km from the centre of their city.

    The usual cause is a missing sign or digit. Each row is returned with the centre and its distance from it.
    """
    with_distance = with_city_centre(
        read_silver(spark, data_dir, config, "row_id", "cidade", *COORDINATES)
    )
    return with_distance.filter(F.col("distance_m") > CITY_RADIUS_M).drop("city_rows")
