"""Column-level audits: file profiling, cast failures and enrichment coverage."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotterlake.config import DEFAULTS, JobConfig
from blotterlake.functions.aggregates import most_frequent, sum_if
from blotterlake.functions.names import (
    find_name_collisions,
    normalize_header,
    rename_year_header,
)
from blotterlake.functions.periods import frequency_of, month_start
from blotterlake.functions.text import is_missing
from blotterlake.operators.frames import create_local_df, union_by_name
from blotterlake.plans.indicators.lookups import (
    INDICATOR_SERIES,
    INDICATORS,
    read_landed_downloads,
    build_stacked_lookups,
)
from blotterlake.plans.silver.rules import (
    REPORT_DATE,
    read_silver,
    reading_of,
    silver_value,
)
from blotterlake.sources.archive import Archive, ArchiveFile
from blotterlake.sources.landed import DELIVERY_TABLES, read_delivery, read_landed

_HEADER_SCHEMA = """file_name string, ordinal int, header_text string,
    silver_name string, silver_type string, collides boolean"""


def audit_cast_failures(extract_df: DataFrame) -> DataFrame:
    """Count missing, converted and uncastable values per file and typed column, with the most frequent failure.

    Successfully cast values are counted as one group, so only the strings that fail to cast are shuffled.
    """
    typed_columns = [
        name for name in extract_df.columns if reading_of(name.upper()).kind != "string"
    ]
    stack_args = ", ".join(
        f"'{name}', {name}_reads, if({name}_reads, NULL, {name})"
        for name in typed_columns
    )
    value_counts_df = (
        extract_df.withColumns(
            {f"{name}_reads": F.isnotnull(silver_value(name)) for name in typed_columns}
        )
        .selectExpr(
            "file_year",
            f"stack({len(typed_columns)}, {stack_args}) AS (column_name, reads, text)",
        )
        .groupBy("file_year", "column_name", "reads", "text")
        .count()
        .withColumn("lost_text", F.when(~is_missing("text"), F.col("text")))
    )
    return value_counts_df.groupBy("file_year", "column_name").agg(
        sum_if("NOT reads AND lost_text IS NULL").alias("missing"),
        sum_if("reads").alias("converted"),
        sum_if("lost_text IS NOT NULL").alias("lost"),
        most_frequent("lost_text", "count").alias("top_lost"),
    )


def profile_columns(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute null, placeholder and exact distinct counts and the maximum length per ``keys`` and string column."""
    unpivoted_df = df.unpivot(list(keys), None, "column_name", "text")
    value_counts_df = (
        unpivoted_df.groupBy(*unpivoted_df.columns)
        .count()
        .withColumn("missing", is_missing("text"))
    )
    return value_counts_df.groupBy(*keys, "column_name").agg(
        F.sum("count").alias("row_count"),
        sum_if("text IS NULL").alias("null_count"),
        sum_if("missing AND text IS NOT NULL").alias("placeholders"),
        F.count_if(~F.col("missing")).alias("distinct_values"),
        F.max(F.when(~F.col("missing"), F.length("text"))).alias("max_length"),
        F.bool_and(F.isnull("text")).alias("absent"),
    )


def audit_headers(archive: Archive) -> DataFrame:
    """Return each header field's silver name and type, name collision flag and count of non-missing values."""
    filled_counts_df = (
        archive.split_lines()
        .filter("defect IS NULL")
        .selectExpr("file_name", "posexplode(cells) AS (position, text)")
        .filter(~is_missing("text"))
        .groupBy("file_name", F.expr("position + 1 AS ordinal"))
        .agg(F.count("*").alias("filled_cells"))
    )
    header_rows = (row for file in archive.files for row in _describe_header(file))
    headers_df = create_local_df(
        filled_counts_df.sparkSession, header_rows, _HEADER_SCHEMA
    )
    return headers_df.join(filled_counts_df, ["file_name", "ordinal"], "left").fillna(
        {"filled_cells": 0}
    )


def _describe_header(file: ArchiveFile) -> Iterator[tuple]:
    silver_names = [
        header and normalize_header(header)
        for header in rename_year_header(file.header)
    ]
    collisions = find_name_collisions(silver_names)
    for ordinal, (header, name) in enumerate(zip(file.header, silver_names), start=1):
        yield file.name, ordinal, header, name, reading_of(
            name or ""
        ).kind, name in collisions


def compute_monthly_coverage(silver_df: DataFrame, lookups_df: DataFrame) -> DataFrame:
    """Count silver rows with a lookup value, and those without one by reason, per report month and indicator."""
    frequency_by_indicator = F.map_from_arrays(
        F.lit(list(INDICATORS)),
        F.lit([frequency_of(name) for name in INDICATOR_SERIES]),
    )
    indicator_value = F.coalesce(
        *(F.when(F.col("indicator") == name, F.col(name)) for name in INDICATORS)
    )
    daily_coverage_df = (
        silver_df.groupBy(F.col(REPORT_DATE).alias("data"))
        .count()
        .select("*", F.explode(frequency_by_indicator).alias("indicator", "classe"))
        .join(lookups_df.withColumn("listed", F.lit(True)), ["classe", "data"], "left")
        .withColumn("value", indicator_value)
    )
    return daily_coverage_df.groupBy(
        month_start("data").alias("report_month"), "indicator"
    ).agg(
        sum_if("data IS NULL").alias("no_date"),
        sum_if("data IS NOT NULL AND listed IS NULL").alias("no_lookup_day"),
        sum_if("listed AND value IS NULL").alias("null_value"),
        sum_if("value IS NOT NULL").alias("with_value"),
    )


def cast_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that silver's strict casts convert to null, per file and typed column.

    ``missing``, ``converted`` and ``lost`` sum to the file's row count. ``top_lost`` shows what to fix first.
    """
    return audit_cast_failures(read_landed(spark, data_dir, "occurrences"))


def column_profile_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of every yearly file to detect schema drift and degraded data quality.

    Returns one row per file and column in the merged schema of both deliveries.
    """
    deliveries_df = union_by_name(
        read_delivery(spark, data_dir, delivery_number)
        for delivery_number in DELIVERY_TABLES
    )
    return profile_columns(deliveries_df.drop("row_id"), ["delivery", "file_year"])


def archive_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how each header field maps to the silver schema before loading the archive.

    ``collides`` flags a duplicate column name within a file, which would fail the silver build.
    """
    return audit_headers(Archive.read(spark, data_dir))


def indicator_coverage(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULTS
) -> DataFrame:
    """Report how many silver rows have no indicator value and why, per month and indicator.

    Each row falls into one category: no report date, date missing from the lookup (such as a weekend),
    null lookup value, or value present.
    """
    lookups_df = build_stacked_lookups(
        read_landed_downloads(spark, data_dir, config.series_start)
    )
    return compute_monthly_coverage(
        read_silver(spark, data_dir, config, REPORT_DATE), lookups_df
    )
