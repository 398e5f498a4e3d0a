"""Standardise neighbourhood spellings and detect typos in street names."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotterlake.config import DEFAULTS, JobConfig
from blotterlake.functions.text import has_valid_names, normalize_text
from blotterlake.operators.edit_distance import find_similar_names
from blotterlake.plans.silver.rules import read_silver

MAX_TYPO_EDITS = 2


def canonicalise_neighbourhoods(silver: DataFrame) -> DataFrame:
    """Map each neighbourhood spelling to the most frequent one with the same normalized city and name."""
    neighbourhood_window = Window.partitionBy("city_key", "name_key")
    spellings = _count_spellings(silver, "bairro").repartition("city_key", "name_key")
    spelling_counts = spellings.groupBy("city_key", "name_key", "bairro").agg(
        F.sum("count").alias("row_count")
    )
    return spelling_counts.select(
        "city_key",
        "bairro",
        "row_count",
        F.first("bairro")
        .over(neighbourhood_window.orderBy(F.desc("row_count"), "bairro"))
        .alias("canonical_bairro"),
        F.sum("row_count").over(neighbourhood_window).alias("neighbourhood_rows"),
    )


def find_likely_street_typos(
    silver: DataFrame, max_edits: int = MAX_TYPO_EDITS
) -> DataFrame:
    """Return same-city pairs of normalized street names within edit distance ``max_edits``, with row counts."""
    street_counts = (
        _count_spellings(silver, "logradouro")
        .groupBy("city_key", "name_key")
        .sum("count")
    )
    pairs = find_similar_names(
        street_counts.toDF("scope", "name", "payload"), max_edits
    )
    return pairs.selectExpr(
        "scope AS city_key",
        "name_a AS street_a",
        "name_b AS street_b",
        "distance",
        "payload_a AS rows_a",
        "payload_b AS rows_b",
    )


def _count_spellings(silver: DataFrame, column: str) -> DataFrame:
    """Count rows per raw spelling of city and ``column``. Aggregating first avoids normalizing every row."""
    counts = (
        silver.filter(has_valid_names("cidade", column))
        .groupBy("cidade", column)
        .count()
    )
    return counts.select(
        normalize_text("cidade").alias("city_key"),
        column,
        normalize_text(column).alias("name_key"),
        "count",
    )


def neighbourhood_spelling_map(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULTS
) -> DataFrame:
    """Map every spelling of a neighbourhood to its most common form.

    Spellings are grouped if they differ only in accents, case and whitespace. Typos are not merged.
    """
    return canonicalise_neighbourhoods(
        read_silver(spark, data_dir, config, "cidade", "bairro")
    )


def street_near_matches(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULTS
) -> DataFrame:
    """List pairs of street names in the same city that differ by a likely typo.

    Returns every pair within two edits, with the row count of each name, for manual review.
    """
    return find_likely_street_typos(
        read_silver(spark, data_dir, config, "cidade", "logradouro")
    )
