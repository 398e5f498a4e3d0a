"""Resample the per-city series onto regular daily and monthly grids."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotterlake.config import DEFAULTS, JobConfig
from blotterlake.functions.periods import frequency_class, month_number
from blotterlake.operators.daily_fill import fill_by_frequency_class, pivot_on_anchor
from blotterlake.plans.series.points import (
    OBSERVATION_KEY,
    SERIES_KEY,
    get_current_observations,
    get_month_end_values,
    read_points,
)
from blotterlake.sources.tables import Namespace

# A city's monthly series, in priority order for choosing its anchor series.
MONTHLY_SERIES = (
    "Precos_Mensal",
    "Aluguel_Mensal",
    "Emprego_Mensal",
    "Meta_Obras_Mensal",
)

# Series whose values are month-over-month percentage changes.
PERCENT_CHANGE_SERIES = ("Precos_Mensal", "Aluguel_Mensal")


def build_daily_grid(observations: DataFrame) -> DataFrame:
    """Resample each series with a frequency class to daily rows, with each value's source date in ``observed_on``."""
    classified = observations.withColumn("classe", frequency_class("serie")).filter(
        "classe IS NOT NULL"
    )
    return fill_by_frequency_class(classified, SERIES_KEY).select(
        *OBSERVATION_KEY, "classe", "observed_on", "valor"
    )


def build_city_lookup(observations: DataFrame, series: Sequence[str]) -> DataFrame:
    """Pivot ``series`` into columns by city and day, using the dates of each city's first available series."""
    priority = F.array_position(F.lit(list(series)), F.col("serie"))
    ranked = observations.withColumns(
        {"classe": frequency_class("serie"), "posicao": priority}
    ).filter("posicao > 0")
    return pivot_on_anchor(ranked, ["cidade"], {name: name.lower() for name in series})


def compound_yearly(monthly: DataFrame) -> DataFrame:
    """Compound monthly percentages over a rolling twelve calendar months; null unless all twelve have values."""
    window_12m = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy(month_number("month"))
        .rangeBetween(-11, 0)
    )
    factor = F.product(F.expr("double(100 + value) / 100")).over(window_12m)
    return monthly.select(
        *SERIES_KEY,
        F.col("month").alias("obs_month"),
        F.col("value").alias("monthly_pct"),
        F.when(F.count("value").over(window_12m) == 12, factor).alias("factor_12m"),
    )


def series_daily_fill(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULTS
) -> DataFrame:
    """Forward-fill each city's monthly, quarterly and annual values onto a daily grid.

    A series ends at its last observation, an observed null is carried forward like any other value, and
    daily series are not filled. Series whose name does not indicate a frequency are excluded.
    """
    return build_daily_grid(
        get_current_observations(read_points(spark, data_dir), config.series_start)
    )


def series_anchor_wide(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULTS
) -> DataFrame:
    """Write a wide lookup table of each city's monthly series, sorted by date within each city.

    Overwrites ``city_indicators_mensal``. A city's dates come from its ``anchor``, the first available series.
    """
    observations = get_current_observations(
        read_points(spark, data_dir, *MONTHLY_SERIES), config.series_start
    )
    table = Namespace.open(spark, config.namespace).table("city_indicators_mensal")
    return table.overwrite(
        build_city_lookup(observations, MONTHLY_SERIES).sortWithinPartitions(
            "cidade", "data"
        )
    )


def series_twelve_month_change(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULTS
) -> DataFrame:
    """Compound each city's monthly price and rent changes into twelve-month factors.

    Returns one row per observed month. A missing or unparseable month is not filled, so the factor is null
    for all twelve windows that include it.
    """
    points = read_points(spark, data_dir, *PERCENT_CHANGE_SERIES)
    return compound_yearly(get_month_end_values(points, config.series_start))
