"""Reader for the text archive: delimited yearly exports, each with its own header."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotterlake.functions.delimited import split_cells
from blotterlake.functions.names import (
    YEAR_COLUMN,
    quote_identifier,
    rename_year_header,
    make_unique_names,
)
from blotterlake.operators.frames import evaluate_once, union_by_name
from blotterlake.sources.extracts import Delivery
from blotterlake.sources.landed import read_landed
from blotterlake.sources.year_table import LOAD_COLUMNS, YEAR_KEY

_RESERVED_NAMES = ("line_id", "filled_cells", YEAR_COLUMN, YEAR_KEY, *LOAD_COLUMNS)


@dataclass(frozen=True)
class ArchiveFile:
    """The name, year and header of one archive export."""

    name: str
    year: int
    header: list[str | None]


@dataclass(frozen=True)
class Archive:
    """The archive's data lines and file headers. Headers define the schemas, so they are held on the driver."""

    files: list[ArchiveFile]
    lines: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Archive":
        """Read the landed archive from a data directory."""
        files = [
            ArchiveFile(*row)
            for row in read_landed(spark, data_dir, "archive_files").collect()
        ]
        files.sort(key=lambda file: (file.year, file.name))
        return cls(files, read_landed(spark, data_dir, "archive_lines"))

    def split_lines(self, file: ArchiveFile | None = None) -> DataFrame:
        """Split the lines of one or all files into ``cells``, setting ``defect`` on malformed lines."""
        header_widths = F.create_map(
            *(F.lit(item) for f in self.files for item in (f.name, len(f.header)))
        )
        header_width = header_widths.cast("map<string,int>")[F.col("file_name")]
        lines_df = (
            self.lines
            if file is None
            else self.lines.filter(F.col("file_name") == file.name)
        )
        split_df = lines_df.select(
            "*", evaluate_once(split_cells(F.col("line_text")).alias("cells"))
        )
        return split_df.withColumn("defect", _rejection_reason(header_width))

    def bronze_rows(self, file: ArchiveFile) -> DataFrame:
        """Return a file's valid lines as string columns named from its header, with empty cells as null."""
        column_names = rename_year_header(
            make_unique_names(file.header, _RESERVED_NAMES)
        )
        select_exprs = [
            f"nullif(cells[{i}], '') AS {quote_identifier(name)}"
            for i, name in enumerate(column_names)
        ]
        if YEAR_COLUMN not in column_names:
            select_exprs.append(f"'{file.year}' AS {YEAR_COLUMN}")
        valid_df = self.split_lines(file).filter("defect IS NULL")
        return valid_df.selectExpr(
            "line_id",
            f"{file.year} AS file_year",
            "size(array_remove(cells, '')) AS filled_cells",
            *select_exprs,
        )

    def as_delivery(self, delivery_number: int = 1) -> Delivery:
        """Return the archive as a delivery. Files from the same year are unioned and loaded together."""

        def read_year(year: int) -> DataFrame:
            return union_by_name(
                self.bronze_rows(file) for file in self.files if file.year == year
            )

        return Delivery(
            delivery_number, frozenset(file.year for file in self.files), read_year
        )


def _rejection_reason(header_width: Column) -> Column:
    return (
        F.when(F.isnull(header_width), "unknown_file")
        .when(F.isnull("line_text"), "no_text")
        .when(F.isnull("cells"), "broken_quoting")
        .when(F.size("cells") != header_width, "wrong_cell_count")
    )
