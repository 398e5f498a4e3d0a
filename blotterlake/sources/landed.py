"""Schemas and I/O for landed tables, each stored as a ``<name>.parquet`` file or folder in a data directory."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The published headers of the yearly files, lowercased.
SOURCE_COLUMNS = (
    "nome_departamento",
    "nome_seccional",
    "nome_delegacia",
    "cidade",
    "num_bo",
    "ano_bo",
    "data_comunicacao_bo",
    "data_ocorrencia_bo",
    "hora_ocorrencia_bo",
    "desc_periodo",
    "descr_tipolocal",
    "bairro",
    "logradouro",
    "numero_logradouro",
    "latitude",
    "longitude",
    "nome_delegacia_circunscricao",
    "rubrica",
    "descr_conduta",
    "natureza_apurada",
    "mes_estatistica",
)

# Schema drift: the second delivery dropped one column and added these two.
ADDED_COLUMNS = ("descr_subtipolocal", "data_hora_registro")
REISSUE_COLUMNS = (
    *(name for name in SOURCE_COLUMNS if name != "descr_tipolocal"),
    *ADDED_COLUMNS,
)

# Landed table names and source columns, keyed by delivery number.
DELIVERY_TABLES = {1: "occurrences", 2: "occurrences_reissue"}
DELIVERY_COLUMNS = {1: SOURCE_COLUMNS, 2: REISSUE_COLUMNS}


def extract_schema(string_columns: Iterable[str]) -> str:
    """Build the DDL schema for a landed extract with the given string columns."""
    return ", ".join(
        [
            "row_id bigint",
            "file_year int",
            *(f"{name} string" for name in string_columns),
        ]
    )


SCHEMAS = {
    "occurrences": extract_schema(SOURCE_COLUMNS),
    "occurrences_reissue": extract_schema(REISSUE_COLUMNS),
    "workbooks": "workbook_id bigint, path string, file_year int, content binary",
    "archive_files": "file_name string, file_year int, header_cells array<string>",
    "archive_lines": "line_id bigint, file_name string, line_text string",
    "series_catalog": "serie string, codigo bigint, posicao int",
    "series_responses": "response_id bigint, codigo bigint, fetched_at timestamp_ntz, payload string",
    "local_series": (
        "point_id bigint, cidade string, serie string, data_obs string, valor string, fetched_at timestamp_ntz"
    ),
}


def read_landed(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_delivery(
    spark: SparkSession, data_dir: str, delivery_number: int
) -> DataFrame:
    """Read one delivery with its declared schema, adding its number as the ``delivery`` column."""
    return read_landed(spark, data_dir, DELIVERY_TABLES[delivery_number]).withColumn(
        "delivery", F.lit(delivery_number)
    )


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a landed table with an inferred schema, for loads that must detect added or dropped columns."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def write_landed(df: DataFrame, data_dir: str, table_name: str) -> None:
    """Write a new table to a data directory. If the table already exists, fail without modifying it."""
    df.write.parquet(f"{data_dir}/{table_name}.parquet")
