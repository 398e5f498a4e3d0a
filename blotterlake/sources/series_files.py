"""Reader for downloaded national series: one JSON file per series, named after its code."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from blotterlake.operators.frames import create_local_df
from blotterlake.sources.landed import SCHEMAS

# National series and their Central Bank of Brazil codes. Order matters: the first series in each
# frequency class determines the dates in that class's lookup table.
NATIONAL_SERIES = {
    "SELIC_Efetiva_Diaria": 11,
    "SELIC_Meta_Anual": 432,
    "IPCA_Mensal": 433,
    "IGP_M_Mensal": 189,
    "INCC_Mensal": 192,
    "Indice_Condicoes_Econ_BR": 27574,
    "Indice_Condicoes_Econ_BR_USD": 29042,
    "Salario_Minimo": 1619,
    "IBC_BR": 24363,
    "Populacao_BR": 21774,
    "PIB_Trimestral_Real": 4380,
    "PIB_Anual_Corrente": 7326,
    "Deflator_Implicito_PIB": 1211,
}


def series_catalog(
    spark: SparkSession, series_codes: Mapping[str, int] = NATIONAL_SERIES
) -> DataFrame:
    """Build a catalog of the given series, numbering them in mapping order."""
    rows = [
        (name, code, position)
        for position, (name, code) in enumerate(series_codes.items(), start=1)
    ]
    return create_local_df(spark, rows, SCHEMAS["series_catalog"])


def read_series_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read ``<code>.json`` files as responses, using the file modification time as ``fetched_at``."""
    files_df = spark.read.text(
        folder, wholetext=True, pathGlobFilter="*.json", recursiveFileLookup=True
    )
    return files_df.selectExpr(
        "xxhash64(_metadata.file_path) AS response_id",
        "try_cast(substring_index(_metadata.file_name, '.', 1) AS bigint) AS codigo",
        "CAST(_metadata.file_modification_time AS timestamp_ntz) AS fetched_at",
        "value AS payload",
    )
