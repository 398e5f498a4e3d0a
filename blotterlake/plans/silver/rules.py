"""Bronze-to-silver transformation rules: column naming, type casting, cleaning and row filtering."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotterlake.config import JobConfig
from blotterlake.functions import casts
from blotterlake.functions.names import (
    YEAR_COLUMN,
    YEAR_HEADER,
    find_name_collisions,
    normalize_header,
    quote_identifier,
)
from blotterlake.functions.text import cleaned
from blotterlake.operators.frames import evaluate_once
from blotterlake.sources.extracts import year_text
from blotterlake.sources.landed import read_landed
from blotterlake.sources.tables import Namespace

# Report numbers restart per station and year, so a police report needs this composite key.
REPORT_KEY = ("nome_delegacia", "ano", "num_bo")
REPORT_DATE = "data_comunicacao_bo"
EVENT_DATE = "data_ocorrencia_bo"
EVENT_TIME = "hora_ocorrencia_bo"

# Columns matched by exact name for casting or cleaning.
INTEGER_COLUMNS = ("num_bo", "numero_logradouro", "mes_estatistica")
COORDINATES = ("latitude", "longitude")
NAME_COLUMNS = ("nome_delegacia", "cidade", "bairro", "rubrica", "logradouro")
MANDATORY_COLUMNS = (*INTEGER_COLUMNS, *COORDINATES, *NAME_COLUMNS, REPORT_DATE)


class HeaderError(ValueError):
    """Raised when a bronze table's column names prevent conversion to silver."""


class ColumnParser(NamedTuple):
    """A parser for a string column: the kind of value, its Spark type and the parsing function."""

    kind: str
    data_type: str
    read: Callable[[Column], Column]


IDENTITY_PARSER = ColumnParser("string", "string", lambda text: text)


def reading_of(header: str) -> ColumnParser:
    """Return the parser for a normalized header.

    Dates and times are recognised by ``DATA`` and ``HORA`` in the published, upper-case header, so new
    columns are typed without a code change. A header with both is parsed as a date and stored as a
    midnight timestamp.
    """
    if "HORA" in header:
        return ColumnParser(
            "timestamp",
            "timestamp_ntz",
            casts.read_midnight if "DATA" in header else casts.read_timestamp,
        )
    if "DATA" in header:
        return ColumnParser("date", "date", casts.read_date)
    if header.lower() in COORDINATES:
        return ColumnParser("decimal", casts.DECIMAL, casts.read_decimal)
    if header.lower() in INTEGER_COLUMNS:
        return ColumnParser("int", "int", casts.read_integer)
    return (
        ColumnParser("string", "string", cleaned)
        if header.lower() in NAME_COLUMNS
        else IDENTITY_PARSER
    )


def to_silver(bronze: DataFrame) -> DataFrame:
    """Cast and clean the columns of a bronze table, normalizing their names to lower case without accents.

    Unparseable values become null. Rows without a report number, including blank rows, are dropped.

    Raises:
        HeaderError: If column names collide after normalization or a mandatory column is missing.
    """
    headers = [normalize_header(name) for name in bronze.columns]
    if collisions := find_name_collisions(headers):
        colliding_columns = [
            name
            for name, header in zip(bronze.columns, headers)
            if header in collisions
        ]
        raise HeaderError(
            f"Columns {colliding_columns} have equal names once normalized."
        )
    names = [header.lower() for header in headers]
    if missing_columns := [name for name in MANDATORY_COLUMNS if name not in names]:
        raise HeaderError(f"Mandatory columns {missing_columns} are absent.")

    parsers = {
        name: parser
        for name, parser in zip(names, map(reading_of, headers))
        if parser is not IDENTITY_PARSER
    }
    parsed_columns = {
        name: parser.read(F.col(quote_identifier(name)))
        for name, parser in parsers.items()
    }
    return bronze.toDF(*names).withColumns(parsed_columns).filter("num_bo IS NOT NULL")


def silver_value(name: str) -> Column:
    """Return the expression that derives a silver column from the landed yearly files."""
    return (
        year_text(YEAR_HEADER)
        if name == YEAR_COLUMN
        else reading_of(name.upper()).read(F.col(name))
    )


def select_silver_columns(extract: DataFrame, *names: str) -> DataFrame:
    """Derive the given silver columns from landed yearly files, without reading or parsing unneeded columns."""
    parsed_columns = (
        silver_value(name).alias(name) for name in dict.fromkeys([*names, "num_bo"])
    )
    silver = extract.select(evaluate_once(*parsed_columns)).filter("num_bo IS NOT NULL")
    return silver if "num_bo" in names else silver.drop("num_bo")


def read_silver(
    spark: SparkSession, data_dir: str, config: JobConfig, *names: str
) -> DataFrame:
    """Read the given columns from the silver table if it exists, otherwise derive them from landed occurrences."""
    if (
        config.namespace
        and (
            table := Namespace.open(spark, config.namespace).table(config.silver_table)
        ).exists()
    ):
        column_definitions = (
            f"{name} {reading_of(name.upper()).data_type}"
            for name in dict.fromkeys(names)
        )
        return table.read_as(", ".join(column_definitions))
    return select_silver_columns(read_landed(spark, data_dir, "occurrences"), *names)
