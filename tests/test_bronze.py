"""Test file selection and bad-file handling in bronze ingestion. All input files are synthetic."""

from dataclasses import replace

import pytest

from blotterlake.config import DEFAULTS
from blotterlake.operators.frames import create_local_df
from blotterlake.plans.bronze.archive import bronze_archive_load
from blotterlake.plans.bronze.ingest import choose_ingest_action, ingest, update_bronze
from blotterlake.plans.bronze.maintenance import (
    bronze_reload_by_file,
    extract_csv_round_trip,
)
from blotterlake.sources.extracts import read_landed_delivery
from blotterlake.sources.tables import Namespace
from blotterlake.sources.year_table import YearTable
from tests.compare import collect_sorted_tuples
from tests.landing import (
    FAILURE_MESSAGE,
    with_failing_column,
    write_landed_tables,
    make_occurrence,
)


@pytest.fixture
def bronze(namespace):
    return YearTable.named(namespace, DEFAULTS.bronze_table)


@pytest.mark.parametrize(
    ("year", "listed", "loaded", "action"),
    [
        (2021, [2021, 2022], [], "before_start"),
        (2024, [2022, 2024], [], "after_gap"),
        (2023, [2023], [2022], "after_gap"),
        (2026, range(2022, 2027), [], "future"),
        (2022, [2022], [], "load"),
        (2022, [2022], [2022], "skip"),
        (2025, range(2022, 2026), [2025], "reload"),
    ],
)
def test_ingest_action_depends_on_listed_and_loaded_years(year, listed, loaded, action):
    assert choose_ingest_action(year, listed, loaded, DEFAULTS) == action


def test_misfiled_row_marks_closed_year_as_loaded_and_is_overwritten_in_current_year(
    spark, bronze, tmp_path
):
    misfiled_rows = [
        make_occurrence(1, 2022, ano_bo="2023"),
        make_occurrence(2, 2022, ano_bo="2025"),
    ]
    data_dir = write_landed_tables(
        tmp_path,
        occurrences=misfiled_rows
        + [make_occurrence(year, year) for year in range(2021, 2027)],
    )
    assert ingest(bronze, read_landed_delivery(spark, data_dir), DEFAULTS) == [
        2022,
        2024,
        2025,
    ]
    assert collect_sorted_tuples(bronze.read(), "row_id") == [
        (1,),
        (2022,),
        (2024,),
        (2025,),
    ]


def test_failed_year_aborts_load_and_retry_reads_only_missing_years(
    spark, bronze, tmp_path
):
    late_reports = [
        make_occurrence(year, year, ano_bo="2020") for year in (2022, 2023, 2024)
    ]
    on_time_reports = [
        make_occurrence(year - 2000, year) for year in (2022, 2023, 2024)
    ]
    delivery = read_landed_delivery(
        spark, write_landed_tables(tmp_path, occurrences=late_reports + on_time_reports)
    )

    def make_failing_delivery(failing_year: int):
        return replace(
            delivery,
            read=lambda y: (
                with_failing_column(delivery.read(y), "X")
                if y == failing_year
                else delivery.read(y)
            ),
        )

    with pytest.raises(Exception, match=FAILURE_MESSAGE):
        ingest(bronze, make_failing_delivery(2023), DEFAULTS)
    assert collect_sorted_tuples(bronze.read(), "row_id") == [(22,), (2022,)]

    assert ingest(bronze, make_failing_delivery(2022), DEFAULTS) == [2023, 2024]
    assert bronze.read().count() == 6


def test_load_into_externally_created_table_is_idempotent(spark, namespace, tmp_path):
    qualified_namespace = Namespace.open(
        spark, f"spark_catalog.{namespace.name}", table_format="orc"
    )
    existing_df = create_local_df(
        spark, [(1, 2024), (2, 2025), (3, None)], "row_id bigint, ano int"
    )
    existing_df.write.format("orc").saveAsTable(
        f"{qualified_namespace.name}.{DEFAULTS.bronze_table}"
    )
    rows = [
        make_occurrence(4, 2024),
        make_occurrence(5, 2025),
        make_occurrence(6, 2025, ano_bo="2024.0"),
    ]
    delivery = read_landed_delivery(
        spark, write_landed_tables(tmp_path, occurrences=rows)
    )
    for _ in range(2):
        bronze = update_bronze(
            qualified_namespace, delivery, replace(DEFAULTS, start_year=2024)
        )
    assert collect_sorted_tuples(spark.table(bronze.name), "row_id", "ano") == [
        (1, "2024"),
        (3, None),
        (5, "2025"),
        (6, "2024.0"),
    ]
    assert all(file.endswith(".orc") for file in bronze.read().inputFiles())


def test_reload_is_noop_without_current_year_file(spark, tmp_path):
    data_dir = write_landed_tables(
        tmp_path,
        occurrences=[make_occurrence(1, 2025)],
        occurrences_reissue=[make_occurrence(2, 2024)],
    )
    assert collect_sorted_tuples(
        bronze_reload_by_file(spark, data_dir), "delivery", "row_id"
    ) == [(1, 1)]


def test_archive_load_unions_by_name_and_quarantines_invalid_lines(
    spark, namespace, config, tmp_path
):
    headers = {
        2015: ["NUM_BO", "CIDADE", "SEÇÃO"],
        2016: ["cidade", "Ano_Bo", "SECAO"],
        2018: ["NUM_BO"],
    }
    lines = [
        (2015, '1;"a;b";x'),
        (2015, "2;b"),
        (2015, '3;"c;x'),
        (2016, "d;;y"),
        (2016, None),
        (2018, ";"),
        (1, "e"),
    ]
    data_dir = write_landed_tables(
        tmp_path,
        archive_files=[
            {"file_name": f"{y}.csv", "file_year": y, "header_cells": header}
            for y, header in headers.items()
        ],
        archive_lines=[
            {"line_id": n, "file_name": f"{y}.csv", "line_text": text}
            for n, (y, text) in enumerate(lines)
        ],
    )
    bronze_archive_load(spark, data_dir, config)

    archive_df = namespace.table("bronze_occurrences_archive").read()
    assert collect_sorted_tuples(
        archive_df, "line_id", "ano", "NUM_BO", "CIDADE", "SEÇÃO", "SECAO"
    ) == [
        (0, "2015", "1", "a;b", "x", None),
        (3, None, None, "d", None, "y"),
    ]
    assert collect_sorted_tuples(
        namespace.table("bronze_occurrences_archive_quarantine").read(),
        "line_id",
        "defect",
    ) == [
        (1, "wrong_cell_count"),
        (2, "broken_quoting"),
        (4, "no_text"),
        (6, "unknown_file"),
    ]


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    fragments = [
        "",
        " ",
        "a",
        ";",
        '"',
        "\\",
        "\n",
        "\r",
        "\t",
        "#",
        "\x00",
        "\ufeff",
        "'",
    ]
    texts = [
        None,
        *sorted({a + b + c for a in fragments for b in fragments for c in fragments}),
    ]
    rows = [
        make_occurrence(n, descr_conduta=text, mes_estatistica=text)
        for n, text in enumerate(texts)
    ]
    round_trip_df = extract_csv_round_trip(
        spark, write_landed_tables(tmp_path, occurrences=rows)
    )
    expected = [(n, text, text) for n, text in enumerate(texts)]
    assert (
        collect_sorted_tuples(
            round_trip_df, "row_id", "descr_conduta", "mes_estatistica"
        )
        == expected
    )
