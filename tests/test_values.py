"""Tests for value parsing and name normalization rules. Malformed inputs are synthetic."""

import csv
import io
import re
import unicodedata
from collections.abc import Callable, Iterable
from datetime import date, datetime
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from blotterlake.functions import casts
from blotterlake.functions.delimited import split_cells
from blotterlake.functions.names import (
    find_name_collisions,
    normalize_header,
    rename_year_header,
    make_unique_names,
)
from blotterlake.functions.periods import frequency_class, frequency_of
from blotterlake.functions.text import cleaned, normalize_text, is_missing
from blotterlake.operators.frames import create_local_df
from blotterlake.sources.series_files import NATIONAL_SERIES
from tests.running import settings

NULL_LIKE_VALUES = [None, "", " ", "nan", "NaT", "None"]

CAST_CASES = {
    casts.read_integer: (
        {
            "123": 123,
            "123.9": 123,
            "-23.55": -23,
            " 12\t": 12,
            "+0012": 12,
            ".5": 0,
            ".": 0,
            "2147483647.9": 2**31 - 1,
        },
        ["AB12", "12E4", "1,5", "2147483648", "9" * 60, "1 2", "1.2.3", "-", "١٢"],
    ),
    casts.read_decimal: (
        {
            "-23.5505199": Decimal("-23.5505199"),
            "0.12345678915": Decimal("0.1234567892"),
            " 2.5e1 ": 25,
            "5.": 5,
        }
        | {"1e-10000": 0, "0.0E+99999": 0},
        [
            "123456789.5",
            "99999999.99999999995",
            "-23,55",
            "1e999999999",
            ".",
            "Infinity",
            "1d",
            "١٢",
        ],
    ),
    casts.read_date: (
        {
            "2022-01-01": date(2022, 1, 1),
            "2024-02-29": date(2024, 2, 29),
            "1582-10-10": date(1582, 10, 10),
        },
        [
            "2022-01-01 00:00:00",
            "2022-1-1",
            "01/01/2022",
            "2023-02-29",
            " 2022-01-01",
            "2022-01-01\n",
            "0000-01-01",
        ],
    ),
    casts.read_timestamp: (
        {
            "2022-01-01 14:30:00": datetime(2022, 1, 1, 14, 30),
            "2018-11-04 00:30:00": datetime(2018, 11, 4, 0, 30),
        },
        [
            "14:30:00",
            "2022-01-01",
            "2022-01-01T14:30:00",
            "2022-01-01 24:00:00",
            "2022-01-01 14:30:00.5",
        ],
    ),
    casts.read_day_first_date: (
        {"01/02/2022": date(2022, 2, 1)},
        ["1/2/2022", "31/02/2022", "2022-02-01"],
    ),
}


def evaluate_rule(
    spark: SparkSession,
    rule: Callable[[Column], Column],
    values: Iterable,
    data_type="string",
) -> list:
    input_df = create_local_df(
        spark, ([value] for value in values), f"value {data_type}"
    )
    return input_df.select(rule(F.col("value"))).toArrow()[0].to_pylist()


def generate_random_strings(alphabet: str, max_length: int) -> list[str]:
    rng = Random(0)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))
        for _ in range(5000)
    ]


@pytest.mark.parametrize("rule", CAST_CASES)
def test_cast_parses_valid_strings_and_returns_null_otherwise(spark, rule):
    valid_cases, invalid_inputs = CAST_CASES[rule]
    expected = valid_cases | dict.fromkeys(invalid_inputs + NULL_LIKE_VALUES)
    assert dict(zip(expected, evaluate_rule(spark, rule, expected))) == expected


def test_integer_parsing_matches_spark_non_ansi_cast(spark):
    texts = generate_random_strings("0123456789..+- \tEe,", 12)
    ansi_results = evaluate_rule(spark, casts.read_integer, texts)
    with settings(spark, {"spark.sql.ansi.enabled": "false"}):
        assert ansi_results == evaluate_rule(
            spark, lambda text: text.cast("int"), texts
        )
        assert ansi_results == evaluate_rule(spark, casts.read_integer, texts)


@pytest.mark.parametrize(
    ("data_type", "texts"),
    [
        ("bigint", {12345678901: "12345678901", None: "nan"}),
        (
            "double",
            {
                12.0: "12.0",
                -23.5505199: "-23.5505199",
                float("nan"): "nan",
                None: "nan",
            },
        ),
        ("boolean", {True: "True", False: "False", None: "nan"}),
        ("date", {date(2021, 3, 4): "2021-03-04", None: "NaT"}),
        (
            "timestamp_ntz",
            {datetime(2021, 3, 4, 5, 6, 7, 8): "2021-03-04 05:06:07", None: "NaT"},
        ),
    ],
)
def test_format_cell_matches_yearly_file_format(spark, data_type, texts):
    formatted = evaluate_rule(
        spark,
        lambda cell: casts.format_cell(cell, DataType.fromDDL(data_type)),
        texts,
        data_type,
    )
    assert formatted == list(texts.values())


def test_format_cell_uses_shortest_repr_for_doubles(spark):
    rng = Random(0)
    doubles = [
        round(rng.uniform(1, 10) * 10 ** rng.randint(-2, 6), rng.randint(3, 17))
        for _ in range(20_000)
    ]
    formatted = evaluate_rule(
        spark,
        lambda cell: casts.format_cell(cell, DataType.fromDDL("double")),
        doubles,
        "double",
    )
    assert formatted == list(map(repr, doubles))


def test_cleaning_preserves_tabs_inner_spaces_and_accents(spark):
    assert evaluate_rule(spark, cleaned, ["  são  paulo \t", "nan", None]) == [
        "SÃO  PAULO \t",
        "NAN",
        None,
    ]


def test_is_missing_detects_null_like_values(spark):
    assert all(evaluate_rule(spark, is_missing, [*NULL_LIKE_VALUES, "  null "]))
    assert not any(evaluate_rule(spark, is_missing, ["\t", "nana", "0", "n an"]))


def test_normalize_text_matches_unicode_decomposition(spark):
    def normalize_in_python(text: str) -> str:
        unaccented = "".join(
            c
            for c in unicodedata.normalize("NFKD", text)
            if unicodedata.category(c)[0] != "M"
        )
        return re.sub(r"\s+", " ", unaccented.upper(), flags=re.ASCII).strip(" ")

    texts = generate_random_strings("aZ ãÇéºªßﬁ\t\n\xa0\u0301\u2028\U0001f600", 6)
    assert evaluate_rule(spark, lambda _: normalize_text("value"), [*texts, None]) == [
        *map(normalize_in_python, texts),
        None,
    ]


def test_split_cells_round_trips_csv_rows(spark):
    def to_csv_line(cells: list[str]) -> str:
        csv.writer(buffer := io.StringIO(), delimiter=";", lineterminator="").writerow(
            cells
        )
        return buffer.getvalue()

    texts = generate_random_strings('a;"\\ ', 4)
    rows = [texts[start : start + 3] for start in range(0, 3000, 3)] + [
        ['x"' * 50_000, ""]
    ]
    assert evaluate_rule(spark, split_cells, map(to_csv_line, rows)) == rows


def test_split_cells_returns_null_for_malformed_quoting(spark):
    assert (
        evaluate_rule(spark, split_cells, ['a;"open', 'a"b;c', '"a"b;c', None])
        == [None] * 4
    )


def test_normalize_header_strips_accents_and_expands_desc():
    headers = ["DESC_PERÍODO", "DESCR_LOCAL", "desc_x", "DÉSC_A_DESC_B"]
    normalized = [
        "DESCRICAO_PERIODO",
        "DESCR_LOCAL",
        "desc_x",
        "DESCRICAO_A_DESCRICAO_B",
    ]
    assert list(map(normalize_header, headers)) == normalized


def test_renames_only_first_year_header():
    assert rename_year_header([None, "Ano_Bo", "ANO_BO"]) == [None, "ano", "ANO_BO"]


def test_duplicate_and_blank_headers_get_unique_names():
    assert find_name_collisions(["A", "a", "b", None, None]) == {"A", "a"}
    assert make_unique_names(["A", "a", None, "id"], reserved=["ID"]) == [
        "A",
        "a_2",
        "unnamed_3",
        "id_4",
    ]


def test_classifies_series_by_highest_priority_frequency_keyword(spark):
    frequency_by_series = {
        "Meta_Obras_Mensal": "mensal",
        "Anual_Diaria": "diarios",
        "Meta_X": "anual",
        "indice_mensal": None,
    }
    assert evaluate_rule(
        spark, lambda _: frequency_class("value"), frequency_by_series
    ) == list(frequency_by_series.values())
    assert list(map(frequency_of, frequency_by_series)) == list(
        frequency_by_series.values()
    )
    assert sum(frequency_of(name) is not None for name in NATIONAL_SERIES) == 7
