"""Extend the sample tables with edge cases. The added rows and their corrupted values are synthetic."""

import json
import shutil
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.landing import write_landed_tables

MISSING_VALUES = [None, None, "", " ", "nan", "NaT", "None", "NULL", " null "]
NUMBERS = [
    "7",
    " 7 ",
    "007",
    "7.9",
    "+7",
    "-7.5",
    ".5",
    ".",
    "0",
    "12E4",
    "1,5",
    "2147483647",
    "2147483648",
    "9" * 60,
]
DATES = [
    "2024-02-29",
    "2023-02-29",
    "2022-1-1",
    "31/12/2023",
    "2024-01-01 00:00:00",
    "1923-05-06",
    "2204-12-31",
]
TIMES = [
    "23:59:59",
    "07:05",
    "24:00",
    "2018-11-04 00:30:00",
    "2024-02-30 10:00:00",
    "2024-03-01T10:00:00",
]
NAMES = ["São  José", "SAO JOSE", "Sa\N{COMBINING TILDE}o\xa0José", "são\tjosé "]
NAMES += ["A", "AB", "BA", "d'Oeste", "a/b=c%20", "\U0001f600 Ponte"]
EDGE_CASE_STRINGS = [
    'diz "olá";\\',
    "linha\r\nnova\n",
    '""',
    "\\N",
    " x ",
    "#",
    "longo " * 4000,
]

EDGE_CASE_OCCURRENCE_VALUES = {
    "num_bo": NUMBERS,
    "numero_logradouro": NUMBERS,
    "mes_estatistica": ["0", "13", "-1", "4.0"],
    "ano_bo": ["2021", "2022", "2025", "2023.0", " 2024", "20/23", "o'ito", "${x}"],
    "data_comunicacao_bo": DATES,
    "data_ocorrencia_bo": DATES,
    "hora_ocorrencia_bo": TIMES,
    "latitude": [
        "0",
        "-22,5",
        "90",
        "-90.0000000001",
        "-2.25e1",
        "-22.12345678905",
        "123456789.5",
        " -22.5 ",
    ],
    "longitude": ["0.0", "-47,5", "180", "-180", "181", "-4.75E+1", "-47.", "-475"],
    "descr_conduta": EDGE_CASE_STRINGS,
    **dict.fromkeys(
        (
            "nome_departamento",
            "nome_seccional",
            "nome_delegacia",
            "nome_delegacia_circunscricao",
        ),
        NAMES,
    ),
    **dict.fromkeys(
        ("cidade", "bairro", "logradouro", "rubrica", "natureza_apurada"), NAMES
    ),
}
EDGE_CASE_POINT_VALUES = {
    "data_obs": [
        None,
        "31/02/2023",
        "1/1/2023",
        "2023-01-01",
        "31/12/2021",
        "15/03/2023",
        "04/06/2023",
        "01/01/2099",
    ],
    "valor": [None, "", "-", "1,5", "0", "-100", "-250.5", "1e2"],
}
EDGE_CASE_PAYLOADS = [
    None,
    "",
    "[]",
    "null",
    "[null]",
    '{"erro": "limite"}',
    '[{"data": "01/03/2022"}',
    '[{"valor": "1"}]',
]
EDGE_CASE_CSV_FIELDS = ['"a;""b"""', '""', '"a"b', 'a"b', '"open', "\\", "a;b", ""]


def write_edge_case_tables(sample_dir: Path, output_dir: Path, seed: int) -> str:
    """Write the sample tables with edge-case rows added, shuffling each extended table across several files."""
    rng = Random(seed)

    def read_sample(name: str) -> list[dict]:
        return pq.read_table(sample_dir / f"{name}.parquet").to_pylist()

    tables = {
        "occurrences": _add_edge_case_occurrences(read_sample("occurrences"), rng),
        "occurrences_reissue": _add_edge_case_occurrences(
            read_sample("occurrences_reissue"), rng
        ),
        "local_series": _add_edge_case_points(read_sample("local_series"), rng),
        "series_responses": _add_edge_case_responses(
            read_sample("series_responses"), rng
        ),
        "archive_lines": _add_edge_case_lines(read_sample("archive_lines"), rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        for part in range(3):
            write_landed_tables(output_dir, **{name: rows[part::3]})
    for name in ("archive_files", "series_catalog", "sheet_2021", "workbooks"):
        shutil.copyfile(sample_dir / f"{name}.parquet", output_dir / f"{name}.parquet")
    return str(output_dir)


def _append_with_new_ids(
    rows: list[dict], new_rows: list[dict], id_column: str
) -> list[dict]:
    next_id = max(row[id_column] for row in rows) + 1
    return rows + [
        row | {id_column: new_id} for new_id, row in enumerate(new_rows, start=next_id)
    ]


def _add_edge_case_occurrences(rows: list[dict], rng: Random) -> list[dict]:
    def corrupt_row(row: dict) -> dict:
        return row | {
            name: rng.choice(values + MISSING_VALUES)
            for name, values in EDGE_CASE_OCCURRENCE_VALUES.items()
            if rng.random() < 0.15
        }

    def move_to_hotspot(row: dict, latitude: float, longitude: float) -> dict:
        occurred_at = datetime(2024, 12, 20) + timedelta(
            days=rng.choice([0, 0, 1, 7, 8, 15, 46])
        )
        occurred_at += timedelta(
            seconds=rng.choice([0, 1, 1800, 3600, 3601]) * rng.randint(-2, 2)
        )
        jittered_longitude = (
            longitude + rng.randint(-30, 30) / 10_000 + 180
        ) % 360 - 180
        return row | {
            "nome_delegacia": rng.choice(
                ["Plantão", "PLANTAO", "01 Distrito", "02 Distrito"]
            ),
            "cidade": rows[0]["cidade"],
            "logradouro": rng.choice(
                ["Rua Quente", "Rua Quente", "RUA  QUENTE", "Rua Qeunte"]
            ),
            "numero_logradouro": rng.choice(["10", "10", "12", "14"]),
            "rubrica": rng.choice(["Roubo", "Roubo", "Furto"]),
            "data_ocorrencia_bo": str(occurred_at.date()),
            "hora_ocorrencia_bo": str(occurred_at),
            "latitude": (
                f"{latitude + rng.randint(-30, 30) / 10_000:.4f}"
                if rng.random() < 0.9
                else "0"
            ),
            "longitude": f"{jittered_longitude:.4f}",
        }

    def sample_rows(fraction: float) -> list[dict]:
        return rng.choices(rows, k=int(len(rows) * fraction))

    new_rows = [corrupt_row(row) for row in sample_rows(0.6)]
    new_rows += [move_to_hotspot(row, -22.3, -48.1) for row in sample_rows(0.15)]
    new_rows += [move_to_hotspot(row, 10, 180) for row in sample_rows(0.03)] + [
        move_to_hotspot(row, 89.999, 0) for row in sample_rows(0.02)
    ]
    new_rows += [rng.choice(rows)] * 120 + [
        dict.fromkeys(rows[0]) | {"file_year": 2025}
    ] * 3
    return _append_with_new_ids(rows, new_rows, "row_id")


def _add_edge_case_points(points: list[dict], rng: Random) -> list[dict]:
    def simulate_refetch(point: dict) -> dict:
        return point | {
            "fetched_at": point["fetched_at"]
            + timedelta(hours=rng.choice([0, 4, 24, 24 * 40]))
        }

    def corrupt_point(point: dict) -> dict:
        return point | {
            name: rng.choice(values)
            for name, values in EDGE_CASE_POINT_VALUES.items()
            if rng.random() < 0.3
        }

    price_point = next(
        point for point in points if point["serie"] == "Precos_Mensal"
    ) | {"data_obs": "01/02/2022"}
    revisions = [
        price_point
        | {
            "fetched_at": datetime(2022, 3, 1) + timedelta(days=rng.randrange(150)),
            "valor": value,
        }
        for value in rng.choices(["0.5", "0.50", None], k=200)
    ]
    new_points = [
        corrupt_point(simulate_refetch(point))
        for point in rng.choices(points, k=len(points) // 4)
    ]
    points = _append_with_new_ids(points, new_points + revisions, "point_id")
    return points + rng.choices(points, k=50)


def _add_edge_case_responses(responses: list[dict], rng: Random) -> list[dict]:
    short_history = json.dumps(
        [
            {"data": "05/03/2022"},
            {"data": "31/12/2021", "valor": "9"},
            {"data": "01/03/2022"},
        ]
    )
    retried = rng.choices(responses, k=40)
    new_responses = [
        response | {"payload": rng.choice([*EDGE_CASE_PAYLOADS, short_history])}
        for response in retried
    ]
    return _append_with_new_ids(responses, new_responses, "response_id")


def _add_edge_case_lines(lines: list[dict], rng: Random) -> list[dict]:
    def corrupt_line(text: str) -> str | None:
        fields = text.split(";")
        fields[rng.randrange(len(fields))] = rng.choice(EDGE_CASE_CSV_FIELDS)
        return rng.choice([";".join(fields)] * 8 + [None, ""])

    new_lines = [
        line | {"line_text": corrupt_line(line["line_text"] or "")}
        for line in rng.choices(lines, k=100)
    ]
    return _append_with_new_ids(
        lines, [*new_lines, lines[0] | {"file_name": "unlisted.csv"}], "line_id"
    )
