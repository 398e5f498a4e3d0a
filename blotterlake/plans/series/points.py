"""Read, validate and deduplicate the fetched data points of the per-city series."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotterlake.config import DEFAULTS
from blotterlake.functions.casts import read_day_first_date, read_decimal
from blotterlake.functions.periods import month_start
from blotterlake.operators.frames import keep_top_row_per_key, evaluate_once
from blotterlake.sources.landed import read_landed

SERIES_KEY = ("cidade", "serie")
OBSERVATION_KEY = (*SERIES_KEY, "data")
RECENCY_ORDER = ("fetched_at", "point_id")


def read_points(spark: SparkSession, data_dir: str, *series: str) -> DataFrame:
    """Read the fetched points from ``data_dir``, optionally filtered to the given series."""
    points = read_landed(spark, data_dir, "local_series")
    return points.filter(F.col("serie").isin(*series)) if series else points


def parse_point_dates(points: DataFrame) -> DataFrame:
    """Parse ``data_obs`` into the date column ``data``. Anything but a valid dd/MM/yyyy date becomes null."""
    return points.select(
        "*", evaluate_once(read_day_first_date(F.col("data_obs")).alias("data"))
    )


def filter_valid_points(
    points: DataFrame, start: date = DEFAULTS.series_start
) -> DataFrame:
    """Keep points dated between ``start`` and their fetch date, inclusive."""
    return (
        parse_point_dates(points)
        .filter(f"data BETWEEN DATE '{start}' AND date(fetched_at)")
        .drop("data_obs")
    )


def get_current_observations(
    points: DataFrame, start: date = DEFAULTS.series_start
) -> DataFrame:
    """Return the most recently fetched valid point per city, series and date, even if its value is null."""
    return keep_top_row_per_key(
        filter_valid_points(points, start), OBSERVATION_KEY, RECENCY_ORDER
    )


def get_month_end_values(
    points: DataFrame, start: date = DEFAULTS.series_start
) -> DataFrame:
    """Return the latest observation per city, series and ``month`` as a decimal ``value``, null if unparseable."""
    with_month = filter_valid_points(points, start).withColumn(
        "month", month_start("data")
    )
    latest = keep_top_row_per_key(
        with_month, [*SERIES_KEY, "month"], ["data", *RECENCY_ORDER]
    )
    return latest.select(
        *SERIES_KEY, "month", read_decimal(F.col("valor")).alias("value")
    )
