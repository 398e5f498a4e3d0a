"""Helpers for building small landed tables. All names, places and values are synthetic."""

import json
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotterlake.sources.landed import SCHEMAS

FAILURE_MESSAGE = "made-up failure"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def make_occurrence(
    row_id: int, file_year: int = 2022, **overrides: str | None
) -> dict:
    """Build a valid yearly extract row with ``row_id`` as its report number, applying any column overrides."""
    return {
        "row_id": row_id,
        "file_year": file_year,
        "nome_delegacia": "01 Distrito",
        "cidade": "Vila Alta",
        "num_bo": str(row_id),
        "data_comunicacao_bo": f"{file_year}-01-10",
        "data_ocorrencia_bo": f"{file_year}-01-09",
        "hora_ocorrencia_bo": f"{file_year}-01-09 21:30:00",
        "bairro": "Centro",
        "logradouro": "Rua das Flores",
        "numero_logradouro": "10",
        "latitude": "-22.5",
        "longitude": "-47.5",
        "rubrica": "Furto",
        "mes_estatistica": "1",
    } | overrides


def make_response(
    response_id: int,
    series_code: int,
    fetched_at: str,
    payload: dict[str, str | None] | str | None,
) -> dict:
    """Build a series API response from a raw payload or a dict of values keyed by dd/MM/yyyy date."""
    if isinstance(payload, dict):
        payload = json.dumps(
            [{"data": day, "valor": value} for day, value in payload.items()]
        )
    fetched_timestamp = datetime.fromisoformat(fetched_at)
    return {
        "response_id": response_id,
        "codigo": series_code,
        "fetched_at": fetched_timestamp,
        "payload": payload,
    }


def catalog(*series_names: str) -> list[dict]:
    """Build series catalog rows with codes and positions numbered from 1."""
    return [
        {"serie": name, "codigo": number, "posicao": number}
        for number, name in enumerate(series_names, start=1)
    ]


def with_failing_column(df: DataFrame, column: str) -> DataFrame:
    """Add a string column that raises ``FAILURE_MESSAGE`` in the task that evaluates it."""
    return df.withColumn(column, F.raise_error(FAILURE_MESSAGE).cast("string"))


def write_landed_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Append the given rows to each named table as one Parquet file, and return the data directory."""
    for name, rows in tables.items():
        fields = (declaration.split(" ") for declaration in SCHEMAS[name].split(", "))
        schema = pa.schema(
            (column, _ARROW_TYPES[data_type]) for column, data_type in fields
        )
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(rows, schema),
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(data_dir)
