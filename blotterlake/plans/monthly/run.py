"""The monthly job: ingest bronze, write the indicator lookups, then rebuild silver."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotterlake.config import DEFAULTS, JobConfig
from blotterlake.plans.bronze.ingest import update_bronze
from blotterlake.plans.indicators.lookups import (
    INDICATOR_SCHEMA,
    INDICATORS,
    read_landed_downloads,
    write_lookups,
)
from blotterlake.plans.silver.rebuild import rebuild_silver, silver_schema
from blotterlake.sources.extracts import Delivery, read_landed_delivery
from blotterlake.sources.landed import ADDED_COLUMNS, SOURCE_COLUMNS
from blotterlake.sources.tables import Namespace

log = logging.getLogger(__name__)


def run_month(
    namespace: Namespace, delivery: Delivery, downloads_df: DataFrame, config: JobConfig
) -> None:
    """Run all three stages on one delivery of yearly files and the series from ``get_latest_downloads``.

    Stages exchange data only through tables, and a failure prevents downstream stages from starting. To
    resume a failed run, call this again with the same delivery: years already written are skipped, and no
    file is ingested into bronze twice.

    Raises:
        RunInProgress: If another run is active in the namespace.
    """
    with namespace.exclusive_run():
        bronze_table = update_bronze(namespace, delivery, config)
        write_lookups(namespace, downloads_df)
        if bronze_table.exists():
            log.info("Rebuilt %s", rebuild_silver(namespace, config).name)
        else:
            log.warning(
                "There is no file for the start year %d, so there is no bronze to refine",
                config.start_year,
            )


def reconcile_layers(namespace: Namespace, config: JobConfig) -> DataFrame:
    """Count bronze rows, silver rows and rows enriched with at least one indicator, per file and ``ano``."""
    key_schema = "file_year int, ano string"
    bronze_df = namespace.table(config.bronze_table).read_as(key_schema)
    silver_df = namespace.table(config.silver_table).read_as(
        f"{key_schema}, {INDICATOR_SCHEMA}"
    )
    combined_df = bronze_df.selectExpr(
        "*", "false AS in_silver", "false AS enriched"
    ).union(
        silver_df.selectExpr(
            "file_year", "ano", "true", f"coalesce({', '.join(INDICATORS)}) IS NOT NULL"
        )
    )
    return combined_df.groupBy("file_year", "ano").agg(
        F.expr("count_if(NOT in_silver) AS bronze_rows"),
        F.expr("count_if(in_silver) AS silver_rows"),
        F.expr("count_if(enriched) AS enriched_rows"),
    )


def monthly_run(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULTS
) -> DataFrame:
    """Run the full monthly job on the first delivery and return the silver table.

    Writes bronze, the four indicator lookups and silver, in that order.
    """
    namespace = Namespace.open(spark, config.namespace)
    downloads_df = read_landed_downloads(spark, data_dir, config.series_start)
    run_month(namespace, read_landed_delivery(spark, data_dir), downloads_df, config)
    return namespace.table(config.silver_table).read_as(silver_schema())


def monthly_rerun_new_columns(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULTS
) -> DataFrame:
    """Run the monthly job on both deliveries in order and return silver with the merged schema.

    A new column's type is inferred from its name. Columns missing from a delivery are null in its rows.
    """
    namespace = Namespace.open(spark, config.namespace)
    downloads_df = read_landed_downloads(spark, data_dir, config.series_start)
    first_delivery = read_landed_delivery(spark, data_dir)
    for delivery in (
        first_delivery,
        read_landed_delivery(spark, data_dir, 2, after=first_delivery),
    ):
        run_month(namespace, delivery, downloads_df, config)
    merged_schema = silver_schema(SOURCE_COLUMNS + ADDED_COLUMNS)
    return namespace.table(config.silver_table).read_as(
        f"delivery int, {merged_schema}"
    )
