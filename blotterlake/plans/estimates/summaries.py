"""Approximate aggregations using bounded-size summaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotterlake.config import DEFAULTS, JobConfig
from blotterlake.functions.text import has_valid_names
from blotterlake.plans.silver.rules import (
    EVENT_DATE,
    REPORT_KEY,
    REPORT_DATE,
    read_silver,
)
from blotterlake.sources.tables import Namespace

# A sketch of 2 ** 14 registers takes at most 16 KB and has a standard error of 0.8%.
SKETCH_BITS = 14

# A quantile's rank error is at most 1 / 2000 of the group size.
QUANTILE_ACCURACY = 2000

# A street is frequent if it accounts for more than one in this many rows.
FREQUENT_ONE_IN = 10_000


def report_sketches(silver_df: DataFrame) -> DataFrame:
    """Compute the exact ``row_count`` and a HyperLogLog ``sketch`` of report keys per city and report year."""
    # xxhash64 skips nulls, so add a flag to distinguish a null station from a null year.
    report_hash = F.xxhash64(F.isnull("nome_delegacia"), *REPORT_KEY)
    return silver_df.groupBy("cidade", F.year(REPORT_DATE).alias("report_year")).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(report_hash, SKETCH_BITS).alias("sketch"),
    )


def roll_up_sketches(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct report counts overall (``depth`` 0), per city (1) and per city and year (2)."""
    rollup_df = sketches_df.rollup("cidade", "report_year").agg(
        (2 - F.bit_count(F.grouping_id())).alias("depth"),
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_reports"),
    )
    return rollup_df.select(
        "depth", "cidade", "report_year", "row_count", "approx_reports"
    )


def compute_delay_quantiles(silver_df: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 event-to-report delay in days per city and offence category."""
    quantiles = F.approx_percentile("delay", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        silver_df.withColumn("delay", F.datediff(REPORT_DATE, EVENT_DATE))
        .filter("delay >= 0")
        .groupBy("cidade", "rubrica")
        .agg(F.count("*").alias("row_count"), quantiles.alias("days"))
        .selectExpr(
            "cidade",
            "rubrica",
            "row_count",
            "days[0] AS p50",
            "days[1] AS p90",
            "days[2] AS p99",
        )
    )


def find_frequent_streets(
    silver_df: DataFrame, one_in: int = FREQUENT_ONE_IN
) -> DataFrame:
    """Return the streets that account for more than one in ``one_in`` rows.

    The counts are exact despite the column name: partial counts merge in parallel across the cluster,
    whereas sketches of this precision would all have to be merged in a single task.
    """
    street_key = ("cidade", "logradouro")
    street_counts_df = (
        silver_df.filter(has_valid_names(*street_key))
        .groupBy(*street_key)
        .agg(F.count("*").alias("approx_rows"))
    )
    with_total_df = street_counts_df.withColumn(
        "total_rows", street_counts_df.select(F.sum("approx_rows")).scalar()
    )
    return with_total_df.filter(f"approx_rows > total_rows DIV {one_in}")


def approx_distinct_reports(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULTS
) -> DataFrame:
    """Store a report sketch per city and year, and estimate distinct counts from the stored sketches.

    Overwrites the table ``report_sketches``. Unlike distinct counts, sketches can be merged across
    overlapping groups, so any rollup can be computed without rescanning silver.
    """
    sketches_df = report_sketches(
        read_silver(spark, data_dir, config, *REPORT_KEY, "cidade", REPORT_DATE)
    )
    return roll_up_sketches(
        Namespace.open(spark, config.namespace)
        .table("report_sketches")
        .overwrite(sketches_df)
    )


def approx_delay_quantiles(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULTS
) -> DataFrame:
    """Estimate the median and tail quantiles of reporting delay per city and offence category.

    Each quantile is a delay in days observed in its group. Negative delays are excluded.
    """
    return compute_delay_quantiles(
        read_silver(
            spark, data_dir, config, "cidade", "rubrica", REPORT_DATE, EVENT_DATE
        )
    )


def approx_frequent_streets(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULTS
) -> DataFrame:
    """Find the heavy-hitter streets by offence count.

    Returns one row per street above 1 / 10,000 of ``total_rows``, the rows with a valid city and street.
    """
    return find_frequent_streets(
        read_silver(spark, data_dir, config, "cidade", "logradouro")
    )
