"""Bronze maintenance jobs: historical sheet backfill, reload by source file and CSV export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotterlake.config import DEFAULTS, JobConfig
from blotterlake.functions.casts import MISSING_VALUE_TEXT
from blotterlake.operators.frames import create_local_df, align_to_schema
from blotterlake.plans.bronze.ingest import BRONZE_SCHEMA, WIDENED_BRONZE_SCHEMA
from blotterlake.sources.csv_extracts import read_csv_extracts, write_csv_extracts
from blotterlake.sources.extracts import read_landed_bronze, to_bronze
from blotterlake.sources.folders import list_partition_folders
from blotterlake.sources.landed import SCHEMAS, read_with_inferred_schema, read_landed
from blotterlake.sources.scratch import new_scratch_path
from blotterlake.sources.tables import Namespace
from blotterlake.sources.year_table import YearTable

# Sentinel delivery number: backfilled sheets are not part of any delivery.
BACKFILL_DELIVERY = 0


def backfill_sheet(bronze: YearTable, sheet_df: DataFrame, year: int) -> None:
    """Write a typed sheet to bronze for the given year, replacing that year if it is already loaded."""
    backfill_df = to_bronze(
        sheet_df.fillna(MISSING_VALUE_TEXT).withColumn("file_year", F.lit(year))
    )
    bronze.replace_year(
        backfill_df.withColumn("delivery", F.lit(BACKFILL_DELIVERY)), year
    )


def reload_file(bronze: YearTable, delivery_df: DataFrame, file_year: int) -> None:
    """Replace all rows from one yearly source file. Does nothing if the delivery lacks that file.

    Replacing by ``ano`` would duplicate the file's late-arriving reports for other years on every
    monthly reload. Replacing by source file is idempotent.
    """
    file_df = delivery_df.filter(f"file_year = {file_year}")
    if not file_df.isEmpty():
        bronze.replace_file(file_df, file_year)


def _get_or_create_bronze(
    spark: SparkSession, data_dir: str, config: JobConfig
) -> YearTable:
    """Return the bronze table, initialising it with the entire first delivery if it is not yet loaded."""
    bronze = YearTable.named(
        Namespace.open(spark, config.namespace), config.bronze_table
    )
    if not bronze.is_loaded():
        bronze.overwrite(read_landed_bronze(spark, data_dir))
    return bronze


def bronze_sheet_backfill(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULTS, year: int = 2021
) -> DataFrame:
    """Backfill an earlier year from a typed sheet and return bronze with each row's ``origin``.

    Cells are cast to strings in the yearly file format, with ``nan`` and ``NaT`` for missing values.
    """
    bronze = _get_or_create_bronze(spark, data_dir, config)
    sheet_name = f"sheet_{year}"
    backfill_sheet(bronze, read_with_inferred_schema(spark, data_dir, sheet_name), year)
    origin_sql = f"if(delivery = {BACKFILL_DELIVERY}, concat('sheet_', file_year), 'occurrences') AS origin"
    return bronze.read_as(
        f"delivery int, {BRONZE_SCHEMA}, flagrante string"
    ).selectExpr(origin_sql, "* EXCEPT (delivery)")


def bronze_reload_by_file(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULTS, reloads: int = 2
) -> DataFrame:
    """Reload the current year's file into bronze ``reloads`` times without creating duplicates.

    Returns bronze. Rows from other files are preserved, even if their ``ano`` is the current year.
    """
    bronze = _get_or_create_bronze(spark, data_dir, config)
    second_delivery_df = read_landed_bronze(spark, data_dir, 2)
    for _ in range(reloads):
        reload_file(bronze, second_delivery_df, config.current_year)
    return bronze.read_as(WIDENED_BRONZE_SCHEMA)


def extract_csv_round_trip(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the yearly files as CSV to a new folder and read them back.

    The round trip preserves nulls, empty strings, leading and trailing whitespace, quotes and newlines.
    """
    folder = folder or new_scratch_path(spark, "extracts")
    write_csv_extracts(read_landed(spark, data_dir, "occurrences"), folder)
    if not list_partition_folders(spark, folder, ["file_year"]):
        return create_local_df(spark, [], SCHEMAS["occurrences"])
    csv_df = read_csv_extracts(spark, folder).withColumn(
        "row_id", F.col("row_id").cast("bigint")
    )
    return align_to_schema(csv_df, SCHEMAS["occurrences"])
