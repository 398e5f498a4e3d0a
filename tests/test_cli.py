"""End-to-end CLI tests, from raw downloads to stored tables. All downloads are synthetic."""

from datetime import date
from pathlib import Path

import pytest

from blotterlake.cli import main
from blotterlake.config import DEFAULTS
from blotterlake.jobs import JOBS
from tests.compare import collect_sorted_tuples
from tests.landing import write_landed_tables, make_occurrence
from tests.workbooks import make_inline_string_row, write_workbook

HEADER = "NUM_BO;Ano_Bo;DATA_COMUNICAÇÃO_BO;CIDADE;NOME_DELEGACIA;BAIRRO;RUBRICA;LOGRADOURO;NUMERO_LOGRADOURO"
HEADER += ";LATITUDE;LONGITUDE;mes_estatistica"
OTHER_CELLS = "01 DP;Centro;Furto;Rua A;12.0;-22.5;-47.5;3"


def write_files(output_dir: Path, contents_by_name: dict[str, str]) -> str:
    for name, text in contents_by_name.items():
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / name).write_bytes(text.encode())
    return str(output_dir)


@pytest.fixture
def series(tmp_path):
    inflation = '[{"data": "01/03/2022", "valor": "1.62"}, {"data": "01/03/2023", "valor": "0.71"}]'
    return write_files(
        tmp_path / "series", {"433.json": inflation, "11.json": "<html>busy</html>"}
    )


def test_monthly_pipeline_runs_from_csv_files(namespace, series, tmp_path, capsys):
    def run_monthly(delivery: str, files: dict[str, str]) -> None:
        options = [
            "--format",
            "csv",
            "--run-date",
            "2023-04-10",
            "--delivery",
            delivery,
        ]
        main(
            [
                "monthly",
                namespace.name,
                write_files(tmp_path / delivery, files),
                series,
                *options,
            ]
        )

    run_monthly(
        "1",
        {
            "file_year=2022/a.csv": f"\ufeff{HEADER}\r\n1;2022;2022-03-15; são josé ;{OTHER_CELLS}\r\n",
            "file_year=2023/a.csv": f"{HEADER}\n2;2023;2023-03-01;Withdrawn;{OTHER_CELLS}\n",
        },
    )
    run_monthly(
        "2",
        {
            "file_year=2022/a.csv": f"{HEADER}\n9;2022;2022-03-15;Closed;{OTHER_CELLS}\n",
            "file_year=2023/a.csv": f"{HEADER};data_carga\n3;2023;2023-03-02;Vila Alta;{OTHER_CELLS};ontem\n",
        },
    )

    silver_df = namespace.table("silver_occurrences").read()
    columns = (
        "num_bo",
        "ano",
        "data_comunicacao_bo",
        "cidade",
        "mes_estatistica",
        "ipca_mensal",
        "data_carga",
    )
    assert collect_sorted_tuples(silver_df, *columns) == [
        (1, "2022", date(2022, 3, 15), "SÃO JOSÉ", 3, "1.62", None),
        (3, "2023", date(2023, 3, 2), "VILA ALTA", 3, None, "ontem"),
    ]

    data_dir = write_landed_tables(
        tmp_path / "landed", series_catalog=[], series_responses=[]
    )
    main(
        [
            "run",
            "monthly_crime_mart",
            data_dir,
            "--namespace",
            namespace.name,
            "--output",
            str(tmp_path / "mart"),
        ]
    )
    main(["release", namespace.name, "--run-date", "2023-04-10"])
    for table in ("monthly_crime", "release_history"):
        assert collect_sorted_tuples(
            namespace.table(table).read(), "report_month", "cidade"
        ) == [
            (date(2022, 3, 1), "SÃO JOSÉ"),
            (date(2023, 3, 1), "VILA ALTA"),
        ]

    main(["superseded", namespace.name, "silver_occurrences"])
    (superseded_path,) = capsys.readouterr().out.split()
    assert not any(
        Path(superseded_path).name in file for file in silver_df.inputFiles()
    )


def test_stages_run_individually_from_workbooks(namespace, series, tmp_path):
    lines = [HEADER, f"1;2022;2022-03-15;Vila Alta;{OTHER_CELLS}"]
    write_workbook(
        tmp_path / "files" / "occurrences_2022.xlsx",
        [make_inline_string_row(*line.split(";")) for line in lines],
    )
    write_files(tmp_path, {"catalog.json": '{"Own_Mensal": 433}'})
    main(["bronze", namespace.name, str(tmp_path / "files"), "--bronze-table", "raw"])
    main(
        [
            "indicators",
            namespace.name,
            series,
            "--catalog",
            str(tmp_path / "catalog.json"),
        ]
    )
    main(
        ["silver", namespace.name, "--bronze-table", "raw", "--silver-table", "refined"]
    )
    assert collect_sorted_tuples(
        namespace.table("refined").read(), "num_bo", "cidade", "own_mensal"
    ) == [(1, "VILA ALTA", "1.62")]


def test_monthly_pipeline_fails_without_yearly_files(namespace, series):
    with pytest.raises(FileNotFoundError, match="no yearly xlsx files"):
        main(["monthly", namespace.name, series, series])


def test_individual_job_runs_on_landed_download(spark, series, tmp_path):
    files = {
        f"file_year={y}/a.csv": f"{HEADER}\n1;;{y}-03-15;Vila Alta;{OTHER_CELLS}\n"
        for y in (2022, 2023)
    }
    data_dir = str(tmp_path / "landed")
    output_dir = str(tmp_path / "result")
    main(
        [
            "land",
            write_files(tmp_path / "files", files),
            series,
            data_dir,
            "--format",
            "csv",
        ]
    )
    main(["run", "enrich_latest_known", data_dir, "--output", output_dir])
    inflation = dict(
        spark.read.parquet(output_dir)
        .selectExpr("row_id", "double(ipca_mensal)")
        .collect()
    )
    assert sorted(inflation.values()) == [0.71, 1.62]


def test_run_applies_options_and_writes_job_result(spark, tmp_path):
    rows = [make_occurrence(year, year) for year in (2022, 2023, 2024)]
    data_dir = write_landed_tables(tmp_path, occurrences=rows, occurrences_reissue=[])
    output_dir = str(tmp_path / "plan")
    main(
        [
            "run",
            "bronze_load_plan",
            data_dir,
            "--output",
            output_dir,
            "--start-year",
            "2023",
            "--current-year",
            "2023",
        ]
    )
    actions = dict(
        spark.read.parquet(output_dir).select("file_year", "action").collect()
    )
    assert actions == {2022: "before_start", 2023: "load", 2024: "future"}


def test_config_derives_current_year_and_months_from_run_date():
    config = DEFAULTS.on(date(2027, 1, 10))
    assert (config.current_year, config.last_full_month) == (2027, date(2026, 12, 1))
    assert config.forecast_from == date(2027, 1, 1)


def test_unlock_releases_namespace_lock(namespace):
    with namespace.exclusive_run():
        main(["unlock", namespace.name])
        with namespace.exclusive_run():
            pass


def test_list_and_describe_print_job_descriptions(capsys):
    main(["list"])
    summaries = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(summaries) == list(JOBS)
    main(["describe", "release_diff"])
    assert capsys.readouterr().out.startswith(summaries["release_diff"] + "\n\n")


def test_unknown_job_is_rejected():
    with pytest.raises(SystemExit):
        main(["run", "no_such_job", "anywhere"])
