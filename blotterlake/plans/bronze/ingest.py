"""Ingest yearly files into the bronze table as raw strings, one year at a time."""

import logging
from collections.abc import Collection
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotterlake.config import DEFAULTS, JobConfig
from blotterlake.functions.names import rename_year_header
from blotterlake.operators.frames import create_local_df
from blotterlake.session import side_by_side
from blotterlake.sources.extracts import (
    Delivery,
    UnreadableYearError,
    read_landed_bronze,
    read_landed_delivery,
)
from blotterlake.sources.landed import (
    ADDED_COLUMNS,
    SOURCE_COLUMNS,
    extract_schema,
    read_landed,
)
from blotterlake.sources.scratch import checkpoint_rows
from blotterlake.sources.tables import CatalogTable, Namespace, StagedWrite
from blotterlake.sources.workbooks import read_workbook_delivery
from blotterlake.sources.year_table import PlainYearTable, YearTable, get_layer_table

log = logging.getLogger(__name__)

BRONZE_SCHEMA = extract_schema(rename_year_header(SOURCE_COLUMNS))
WIDENED_BRONZE_SCHEMA = "delivery int, " + extract_schema(
    rename_year_header(SOURCE_COLUMNS + ADDED_COLUMNS)
)
_WORKBOOK_SCHEMA = (
    "workbook_id bigint, sheet_no int, row_no int, file_year int, "
    + ", ".join(
        f"{name} string"
        for name in rename_year_header(
            [*SOURCE_COLUMNS, "descr_subtipolocal", "flagrante"]
        )
    )
)


class IngestAction(StrEnum):
    """The ingestion action for a yearly file."""

    BEFORE_START = "before_start"
    AFTER_GAP = "after_gap"
    FUTURE = "future"
    LOAD = "load"
    RELOAD = "reload"
    SKIP = "skip"


def choose_ingest_action(
    year: int,
    listed_years: Collection[int],
    loaded_years: Collection[int],
    config: JobConfig,
) -> IngestAction:
    """Choose the action for a year, given the years listed by the publisher and those already in bronze.

    Only consecutive years from the start year are eligible. A past year is loaded once; the current
    year is still receiving data and is reloaded on every run.
    """
    if year < config.start_year:
        return IngestAction.BEFORE_START
    if any(
        prior_year not in listed_years for prior_year in range(config.start_year, year)
    ):
        return IngestAction.AFTER_GAP
    if year > config.current_year:
        return IngestAction.FUTURE
    if year not in loaded_years:
        return IngestAction.LOAD
    return IngestAction.RELOAD if year == config.current_year else IngestAction.SKIP


def ingest(
    bronze: YearTable | PlainYearTable, delivery: Delivery, config: JobConfig
) -> list[int]:
    """Load pending yearly files in ascending order and return the years loaded.

    Files are staged concurrently but published in order, because a file can contain rows for a later
    year, which then counts as loaded. A failed write raises, leaving earlier years published. A year
    whose download failed is skipped and keeps its existing rows.
    """
    listed_years = delivery.years | delivery.earlier_years

    def get_pending_years(years: Collection[int]) -> list[int]:
        loaded_years = bronze.loaded_years()
        return sorted(
            y
            for y in years
            if choose_ingest_action(y, listed_years, loaded_years, config)
            in (IngestAction.LOAD, IngestAction.RELOAD)
        )

    def stage_year(year: int) -> StagedWrite | DataFrame:
        return bronze.stage(
            delivery.read(year).withColumn("delivery", F.lit(delivery.number))
        )

    published_years = []
    with side_by_side(
        bronze.spark, stage_year, get_pending_years(delivery.years)
    ) as futures:
        for year, future in futures.items():
            if isinstance(future.exception(), UnreadableYearError):
                log.warning("The year %d is skipped: %s", year, future.exception())
            elif get_pending_years([year]):
                bronze.publish_year(future.result(), year)
                published_years.append(year)
            else:
                log.warning(
                    "The file of %d is skipped: an earlier file brought rows that state this year",
                    year,
                )
    log.info(
        "Delivery %d offered %s; %s took %s",
        delivery.number,
        sorted(delivery.years),
        bronze.name,
        published_years,
    )
    return published_years


def update_bronze(
    namespace: Namespace, delivery: Delivery, config: JobConfig
) -> CatalogTable:
    """Ingest a delivery into the namespace's bronze table, recording skipped files and sheets in ``<table>_left_out``."""
    bronze = get_layer_table(namespace, config.bronze_table)
    ingested_years = ingest(bronze, delivery, config)
    if delivery.left_out:
        skipped_table = namespace.layer(f"{config.bronze_table}_left_out")
        if reason_counts := dict(
            skipped_table.overwrite(delivery.left_out(ingested_years))
            .groupBy("reason")
            .count()
            .collect()
        ):
            log.warning(
                "Files and sheets were left out, as %s lists: %s",
                skipped_table.name,
                reason_counts,
            )
    return bronze


def plan_ingestion(
    incoming_df: DataFrame, bronze_df: DataFrame, config: JobConfig
) -> DataFrame:
    """Return each incoming file's action with its total, other-year and existing bronze row counts."""
    matches_file_year = F.col("ano") == F.col("file_year").cast("string")
    file_counts_df = incoming_df.groupBy("file_year").agg(
        F.count("*").alias("file_rows"),
        F.count_if(~matches_file_year).alias("foreign_rows"),
    )
    bronze_counts_df = bronze_df.groupBy("ano").agg(F.count("*").alias("bronze_rows"))
    counts_df = checkpoint_rows(
        file_counts_df.join(bronze_counts_df, matches_file_year, "left")
        .drop("ano")
        .fillna({"bronze_rows": 0})
    )

    bronze_rows_by_year = dict(counts_df.select("file_year", "bronze_rows").collect())
    loaded_years = {
        year for year, bronze_rows in bronze_rows_by_year.items() if bronze_rows
    }
    actions = [
        (
            year,
            choose_ingest_action(year, bronze_rows_by_year, loaded_years, config).value,
        )
        for year in bronze_rows_by_year
    ]
    return counts_df.join(
        create_local_df(
            counts_df.sparkSession, actions, "file_year int, action string"
        ),
        "file_year",
    )


def bronze_first_load(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULTS
) -> DataFrame:
    """Ingest the yearly files into a new bronze table and return it with raw values unchanged.

    Loads files from the start year through the current year, stopping at the first missing year.
    """
    bronze = YearTable.named(
        Namespace.open(spark, config.namespace), config.bronze_table
    )
    ingest(bronze, read_landed_delivery(spark, data_dir), config)
    return bronze.read_as(BRONZE_SCHEMA)


def bronze_workbook_load(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULTS
) -> DataFrame:
    """Ingest yearly Excel workbooks and return bronze with each row's source workbook, sheet and row number.

    Every data sheet is read. Skipped files and sheets are recorded in ``<bronze table>_left_out``.
    """
    delivery = read_workbook_delivery(read_landed(spark, data_dir, "workbooks"), 1)
    return update_bronze(
        Namespace.open(spark, config.namespace), delivery, config
    ).read_as(_WORKBOOK_SCHEMA)


def bronze_monthly_refresh(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULTS
) -> DataFrame:
    """Ingest two monthly deliveries in order, skipping loaded past years and overwriting the current year.

    Schemas are merged: columns new in the second delivery are added, and the one it lacks is retained.
    """
    bronze = YearTable.named(
        Namespace.open(spark, config.namespace), config.bronze_table
    )
    first_delivery = read_landed_delivery(spark, data_dir)
    ingest(bronze, first_delivery, config)
    ingest(
        bronze, read_landed_delivery(spark, data_dir, 2, after=first_delivery), config
    )
    return bronze.read_as(WIDENED_BRONZE_SCHEMA)


def bronze_load_plan(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULTS
) -> DataFrame:
    """Dry-run ingestion of the first delivery into a bronze table containing only the second.

    Returns one row per yearly file with its planned ``action``. No tables are written.
    """
    return plan_ingestion(
        read_landed_bronze(spark, data_dir, 1),
        read_landed_bronze(spark, data_dir, 2),
        config,
    )
