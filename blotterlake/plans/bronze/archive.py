"""Load the text archive, handling schema drift in column sets, order, casing and accents."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotterlake.config import DEFAULTS, JobConfig
from blotterlake.plans.bronze.ingest import ingest
from blotterlake.sources.archive import Archive
from blotterlake.sources.tables import Namespace
from blotterlake.sources.year_table import YearTable

_ACCENTED_COLUMNS = {
    "DATA_OCORRÊNCIA_BO": "data_ocorrencia_bo",
    "DESC_PERÍODO": "desc_periodo",
}
_MAIN_COLUMNS = """line_id bigint, file_year int, ano string, num_bo string, cidade string, bairro string,
    logradouro string, `DATA_OCORRÊNCIA_BO` string, `DESC_PERÍODO` string, descr_conduta string,
    mes_estatistica string, filled_cells int"""


def load_archive(
    namespace: Namespace, archive: Archive, config: JobConfig
) -> YearTable:
    """Ingest the archive, keeping every column of every file, and return its bronze table.

    Malformed lines from the loaded files, and lines from files without a header, are written to
    ``<bronze table>_quarantine`` with the rejection reason in ``defect``.
    """
    bronze = YearTable.named(namespace, config.bronze_table)
    loaded_years = {
        *ingest(bronze, archive.as_delivery(), config),
        *map(int, bronze.partition_values("file_year")),
    }
    skipped_files = [
        file.name for file in archive.files if file.year not in loaded_years
    ]
    filtered_archive = replace(
        archive, lines=archive.lines.filter(~F.col("file_name").isin(skipped_files))
    )
    rejected = filtered_archive.split_lines().filter("defect IS NOT NULL").drop("cells")
    namespace.table(f"{config.bronze_table}_quarantine").overwrite(rejected)
    return bronze


def bronze_archive_load(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULTS
) -> DataFrame:
    """Ingest the text archive as strings into a single table, and return its main columns.

    Files are unioned by column name, ignoring case but not accents. ``filled_cells`` counts the populated
    cells across all of a line's columns, not just those returned.
    """
    bronze = load_archive(
        Namespace.open(spark, config.namespace),
        Archive.read(spark, data_dir),
        config.for_archive(),
    )
    return bronze.read_as(_MAIN_COLUMNS).withColumnsRenamed(_ACCENTED_COLUMNS)
