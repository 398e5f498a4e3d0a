"""Convert yearly occurrence files to the bronze schema: string columns, including the year column ``ano``."""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotterlake.functions.casts import format_cell
from blotterlake.functions.names import (
    YEAR_COLUMN,
    YEAR_HEADER,
    quote_identifier,
    rename_year_header,
    strip_accents,
)
from blotterlake.operators.frames import union_by_name
from blotterlake.sources.landed import DELIVERY_TABLES, read_with_inferred_schema

# Lineage metadata added on landing. These columns are not part of the source file.
LINEAGE_COLUMNS = (
    "row_id",
    "file_year",
    "delivery",
    "workbook_id",
    "sheet_no",
    "row_no",
)


class UnreadableYearError(ValueError):
    """Raised when none of a delivery's files for a year contain any data."""


@dataclass(frozen=True)
class Delivery:
    """One download of the yearly files.

    Attributes:
        number: Identifies this delivery's rows. Loading a file into bronze is idempotent for a given
            delivery number.
        years: The years that have a file in this delivery.
        read: Returns the bronze rows of one year's file. Called only for files that will be loaded.
        earlier_years: Years that the publisher still lists, but that were not downloaded again.
        left_out: Takes the loaded years and returns a report of the parts of the delivery that were skipped.
    """

    number: int
    years: frozenset[int]
    read: Callable[[int], DataFrame]
    earlier_years: frozenset[int] = frozenset()
    left_out: Callable[[Collection[int]], DataFrame] | None = None


def with_published_headers(df: DataFrame) -> DataFrame:
    """Restore the uppercase source headers if landing or a catalog has lowercased every column name."""
    if any(name != name.lower() for name in df.columns):
        return df
    return df.toDF(
        *(name if name in LINEAGE_COLUMNS else name.upper() for name in df.columns)
    )


def to_bronze(df: DataFrame) -> DataFrame:
    """Convert landed rows to bronze rows, using the published headers as column names.

    Source columns are converted to strings. ``ANO_BO`` becomes ``ano``, defaulting to the file year if null or missing.
    """
    non_string_fields = [
        f
        for f in df.schema
        if f.name not in LINEAGE_COLUMNS and f.dataType.typeName() != "string"
    ]
    if non_string_fields:
        df = df.withColumns(
            {
                f.name: format_cell(F.col(quote_identifier(f.name)), f.dataType)
                for f in non_string_fields
            }
        )
    headers = rename_year_header(with_published_headers(df).columns)
    year_expr = YEAR_COLUMN if YEAR_COLUMN in headers else "NULL"
    return df.toDF(*headers).withColumn(YEAR_COLUMN, year_text(year_expr))


def raw_file_to_bronze(raw_df: DataFrame, year: int, delivery_number: int) -> DataFrame:
    """Convert one year's file to bronze rows, generating a ``row_id`` if the column is missing.

    Generated IDs end in the last two digits of the year and of the delivery number, which keeps them unique
    across the files of a delivery and across the monthly deliveries of a year.
    """
    generated_id = (
        F.monotonically_increasing_id() * 10_000
        + year % 100 * 100
        + delivery_number % 100
    )
    row_id = F.col("row_id") if "row_id" in raw_df.columns else generated_id
    return to_bronze(
        raw_df.withColumns({"row_id": row_id.cast("bigint"), "file_year": F.lit(year)})
    )


def to_landed_table(delivery: Delivery) -> DataFrame:
    """Union a delivery's files into one landed table with lowercase, unaccented column names.

    No partition mixes years, so readers filtering on one year can use file statistics to skip the others.
    """

    def normalize_header(header: str) -> str:
        return strip_accents(YEAR_HEADER if header == YEAR_COLUMN else header).lower()

    yearly_dfs = map(delivery.read, sorted(delivery.years))
    return union_by_name(
        df.toDF(*map(normalize_header, df.columns)) for df in yearly_dfs
    )


def year_text(year_expr: str) -> Column:
    """Build the ``ano`` column: ``year_expr`` unchanged, falling back to the file year when null."""
    return F.expr(f"coalesce({year_expr}, string(file_year))")


def get_file_years(df: DataFrame) -> frozenset[int]:
    """Collect the distinct ``file_year`` values (one per file), scanning only that column."""
    return frozenset(
        row.file_year for row in df.select("file_year").distinct().collect()
    )


def read_landed_bronze(
    spark: SparkSession, data_dir: str, delivery_number: int = 1
) -> DataFrame:
    """Read a landed delivery and convert all its rows to bronze rows."""
    return to_bronze(
        read_with_inferred_schema(spark, data_dir, DELIVERY_TABLES[delivery_number])
    ).withColumn("delivery", F.lit(delivery_number))


def read_landed_delivery(
    spark: SparkSession,
    data_dir: str,
    delivery_number: int = 1,
    after: Delivery | None = None,
) -> Delivery:
    """Read a landed table as a delivery with one file per ``file_year``. ``after`` is the previous delivery."""
    bronze_df = read_landed_bronze(spark, data_dir, delivery_number)
    earlier_years = after.years | after.earlier_years if after else frozenset()
    return Delivery(
        delivery_number,
        get_file_years(bronze_df),
        lambda year: bronze_df.filter(F.col("file_year") == year),
        earlier_years,
    )
