"""Read and write yearly extracts as UTF-8 CSV with headers, partitioned into ``file_year=<year>`` folders."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotterlake.functions.delimited import is_complete_record
from blotterlake.session import enable_concurrent_writers
from blotterlake.sources.extracts import Delivery, raw_file_to_bronze
from blotterlake.sources.folders import list_partition_folders

SEPARATOR = ";"

# Quotes are escaped by doubling, with no other escape character. Leading and trailing whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so cap the number of rows a single task has to read.
_ROWS_PER_FILE = 500_000

# In single-line mode Spark skips whitespace-only lines, even though they are valid records.
_WHITESPACE_ONLY_PATTERN = r"^[\x00-\x20]+\z"


def write_csv_extracts(
    extract_df: DataFrame, folder: str, separator: str = SEPARATOR
) -> None:
    """Write CSV files partitioned by year. Nulls are written as empty cells and empty strings as ``""``."""
    enable_concurrent_writers(extract_df.sparkSession)
    writer = extract_df.write.partitionBy("file_year").options(
        **_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE
    )
    writer.csv(folder, sep=separator, lineSep="\n")


def read_csv_extracts(
    spark: SparkSession,
    folder: str,
    year: int | None = None,
    separator: str = SEPARATOR,
    single_line: bool = False,
) -> DataFrame:
    """Read one year or all years as string columns named from the headers.

    Files read together must have the same header; a mismatch raises an error. With ``single_line``,
    every line must be a complete record, which lets Spark split large files across tasks.
    """
    # By default Spark reads both an empty cell and "" as null. Setting nullValue to a sentinel that
    # never appears in the data preserves "" as an empty string.
    reader = spark.read.options(
        **_CSV_OPTIONS,
        multiLine=not single_line,
        enforceSchema=False,
        nullValue=uuid.uuid4().hex,
    )
    path = folder if year is None else _year_folder(folder, year)
    return reader.option("basePath", folder).csv(path, sep=separator)


def read_csv_delivery(
    spark: SparkSession, folder: str, delivery_number: int, separator: str = SEPARATOR
) -> Delivery:
    """Read a folder of CSV extracts as a delivery, using each year's own header.

    A year's files are split across tasks if a parallel scan confirms that every line is a complete record.
    """

    def read_year(year: int) -> DataFrame:
        single_line = _lines_are_records(
            spark.read.text(_year_folder(folder, year)), separator
        )
        return raw_file_to_bronze(
            read_csv_extracts(spark, folder, year, separator, single_line),
            year,
            delivery_number,
        )

    years = frozenset(
        int(year) for (year,) in list_partition_folders(spark, folder, ["file_year"])
    )
    return Delivery(delivery_number, years, read_year)


def _year_folder(folder: str, year: int) -> str:
    return f"{folder}/file_year={year}"


def _lines_are_records(lines_df: DataFrame, separator: str) -> bool:
    line = F.col("value")
    return lines_df.filter(
        ~is_complete_record(line, separator) | line.rlike(_WHITESPACE_ONLY_PATTERN)
    ).isEmpty()
