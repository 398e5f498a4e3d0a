"""Offence counts for publication, with small-cell suppression to prevent re-identification of victims."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotterlake.config import DEFAULTS, JobConfig
from blotterlake.functions.text import nullify_placeholders
from blotterlake.operators.frames import union_by_name
from blotterlake.plans.silver.rules import REPORT_DATE, read_silver
from blotterlake.sources.scratch import checkpoint_rows

MIN_PUBLISHED_COUNT = 5

# Ordered from least to most identifying; the last column is suppressed first.
_DETAIL_COLUMNS = ("report_year", "rubrica", "cidade", "bairro")


def pool_small_groups(
    df: DataFrame, dimensions: Sequence[str], min_group_size: int = MIN_PUBLISHED_COUNT
) -> DataFrame:
    """Count each row once, in the most granular group that has at least ``min_group_size`` rows.

    Groups below the threshold are repeatedly rolled up by dropping their last dimension. ``depth`` is
    the number of dimensions retained; the others are null. The remainder at depth 0 has no identifying
    attributes, so it is exempt from the threshold.
    """
    publishable_dfs = []
    remaining_df = df.withColumn("row_count", F.lit(1))
    for depth in range(len(dimensions), -1, -1):
        counts_df = checkpoint_rows(
            remaining_df.groupBy(*dimensions[:depth]).agg(
                F.sum("row_count").alias("row_count")
            )
        )
        meets_threshold = F.col("row_count") >= (min_group_size if depth else 1)
        publishable_dfs.append(
            counts_df.filter(meets_threshold).withColumn("depth", F.lit(depth))
        )
        remaining_df = counts_df.filter(~meets_threshold)
    return union_by_name(publishable_dfs).select("depth", *dimensions, "row_count")


def publishable_counts(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULTS
) -> DataFrame:
    """Count offences per year, category, city and neighbourhood for publication, suppressing small groups.

    Groups with fewer than five rows are rolled up into "other neighbourhoods", then "other cities" and
    so on, so the counts still sum to the silver row count.
    """
    silver_df = read_silver(spark, data_dir, config, REPORT_DATE, *_DETAIL_COLUMNS[1:])
    dimension_exprs = {"report_year": F.year(REPORT_DATE)} | {
        name: nullify_placeholders(name) for name in _DETAIL_COLUMNS[1:]
    }
    return pool_small_groups(silver_df.withColumns(dimension_exprs), _DETAIL_COLUMNS)
