"""Tests for reading Excel workbooks. The workbooks written here, including the corrupt ones, are synthetic."""

import io
from xml.etree import ElementTree
from zipfile import ZipFile, is_zipfile

import pyarrow.parquet as pq

from blotterlake.plans.bronze.ingest import bronze_workbook_load, update_bronze
from blotterlake.plans.silver.rules import REPORT_DATE, select_silver_columns
from blotterlake.sources.landed import read_landed
from blotterlake.sources.workbooks import (
    read_workbooks,
    read_workbook_delivery,
    read_workbook_files,
)
from tests.compare import collect_sorted_tuples
from tests.workbooks import (
    DATE,
    DAYS,
    MOMENT,
    TIME,
    make_inline_string_row,
    write_workbook,
)

SHARED_STRINGS = [
    "<si/>",
    '<si><t xml:space="preserve"> São &amp; José\n</t></si>',
    '<si><r><rPr><b/></rPr><t>Rua</t></r><r><t xml:space="preserve"> </t></r><r><t>A</t></r><rPh><t>x</t></rPh></si>',
    "<x:si><x:t>a_x000D_b_x005F_x000D_c_xyz</x:t></x:si>",
]
CELL_CASES = {
    't="s"><v>0</v>': "",
    't="s"><v>1</v>': " São & José\n",
    f't="s" s="{DATE}"><v>2</v>': "Rua A",
    't="s"><v>3</v>': "a\rb_x000D_c_xyz",
    't="inlineStr"><is><t>007</t></is>': "007",
    't="str"><f>UPPER("nan")</f><v>NAN</v>': "NAN",
    't="b"><v>1</v>': "True",
    't="b"><v>0</v>': "False",
    't="e"><v>#N/A</v>': None,
    't="d"><v>2022-03-04T05:06:07.5</v>': "2022-03-04 05:06:07",
    't="n"><v>123456789012</v>': "123456789012",
    "><v>1.2E+3</v>": "1200",
    "><v>-23.550519900000001</v>": "-23.5505199",
    f's="{MOMENT}"><v>43408.020833333336</v>': "2018-11-04 00:30:00",
    f's="{MOMENT}"><v>44562</v>': "2022-01-01 00:00:00",
    f's="{DATE}"><v>44561.9999999</v>': "2022-01-01",
    f's="{DATE}"><v>44562.5</v>': "2022-01-01 12:00:00",
    f's="{TIME}"><v>0.60416666666666663</v>': "14:30:00",
    f's="{DATE}"><v>99999999999</v>': "99999999999",
    f's="{DAYS}"><v>44562</v>': "44562",
    f's="{DATE}">': None,
}


def read_cells(spark, directory):
    df, _ = read_workbooks(read_workbook_files(spark, str(directory)))
    return df.drop("workbook_id", "sheet_no", "row_no")


def test_converts_every_cell_type_to_string(spark, tmp_path):
    rows = [
        f'<row>\n<c r="A1"><v>{n}</v></c> <c r="B1" {cell}</c>\n</row>'
        for n, cell in enumerate(CELL_CASES)
    ]
    write_workbook(
        tmp_path / "2022.xlsx",
        [make_inline_string_row("num_bo", "cell"), *rows],
        SHARED_STRINGS,
    )
    values_by_id = dict(read_cells(spark, tmp_path).collect())
    assert {
        cell: values_by_id[str(n)] for n, cell in enumerate(CELL_CASES)
    } == CELL_CASES


def test_timestamp_in_date_column_does_not_affect_other_dates(spark, tmp_path):
    rows = [
        f'<row><c><v>1</v></c><c s="{DATE}"><v>{serial_date}</v></c></row>'
        for serial_date in [*range(44562, 44661), 44562.5]
    ]
    write_workbook(
        tmp_path / "2022.xlsx",
        [make_inline_string_row("NUM_BO", "DATA_COMUNICACAO_BO"), *rows],
    )
    assert (
        select_silver_columns(read_cells(spark, tmp_path), REPORT_DATE).dropna().count()
        == 99
    )


def test_unions_by_header_with_per_workbook_shared_strings_and_date_system(
    spark, tmp_path, either_method
):
    num_bo_cell = '<c t="s"><v>0</v></c>'
    date_cell = f'<c s="{DATE}"><v>44562</v></c>'
    narrow_row = f"<row>{num_bo_cell}{date_cell}</row>"
    wide_row = f'<x:row>{date_cell}{num_bo_cell}<c><v>3</v></c><x:c r="AB2"><x:v>28</x:v></x:c></x:row>'
    write_workbook(
        tmp_path / "2022_a.xlsx",
        [make_inline_string_row("NUM_BO", "DAY"), narrow_row],
        ["<si><t>A</t></si>"],
    )
    write_workbook(
        tmp_path / "2022_b.xlsx",
        [make_inline_string_row("day", "Num_Bo", "num_bo"), wide_row],
        ["<si><t>B</t></si>"],
        True,
    )

    df = read_cells(spark, tmp_path)
    assert df.columns == ["NUM_BO", "day"]
    assert collect_sorted_tuples(df) == [("A", "2022-01-01"), ("B", "2026-01-02")]


def test_reads_all_rows_of_multi_block_sheet(spark, tmp_path):
    texts = [f"{n} {'ã' * 3000}" for n in range(1000)]
    rows = [
        make_inline_string_row(text).replace("</row>", f'<c t="s"><v>{n}</v></c></row>')
        for n, text in enumerate(texts)
    ]
    write_workbook(
        tmp_path / "2022.xlsx",
        [make_inline_string_row("own", "NUM_BO"), *rows],
        [f"<si><t>{t}</t></si>" for t in texts],
    )
    assert collect_sorted_tuples(read_cells(spark, tmp_path)) == sorted(
        zip(texts, texts)
    )


def test_loads_all_data_sheets_and_reports_skipped_inputs(
    spark, namespace, config, tmp_path
):
    rows = [
        make_inline_string_row("NUM_BO", "Ano_Bo"),
        make_inline_string_row("1"),
        '<row r="4"><c><v>2</v></c></row>',
        '<row r="9"><c/></row>',
    ]
    write_workbook(
        tmp_path / "a 2022.xlsx",
        rows,
        more=[
            make_inline_string_row("ANO_BO", "num_bo"),
            make_inline_string_row("x", "3"),
        ],
    )
    write_workbook(
        tmp_path / "b_2024.xlsx",
        [make_inline_string_row("NUM_BO"), make_inline_string_row("4")],
    )
    write_workbook(
        tmp_path / "c_2024.xlsx", rows, more=['<row><c t="s"><v>7</v></c></row>']
    )
    for name in ("d_2023.xlsx", "e_2019.xlsx", "legend.xlsx"):
        (tmp_path / name).write_text("<html>not found</html>")
    bronze = update_bronze(
        namespace,
        read_workbook_delivery(read_workbook_files(spark, str(tmp_path)), 1),
        config,
    )

    assert collect_sorted_tuples(
        bronze.read(), "file_year", "sheet_no", "row_no", "NUM_BO", "ano"
    ) == [
        (2022, 1, 2, "1", "2022"),
        (2022, 1, 3, None, "2022"),
        (2022, 1, 4, "2", "2022"),
        (2022, 2, 2, "3", "x"),
        (2024, 1, 2, "4", "2024"),
    ]
    skipped_df = namespace.table("bronze_occurrences_left_out").read()
    assert collect_sorted_tuples(
        skipped_df.selectExpr("substring_index(path, '/', -1)", "sheet_no", "reason")
    ) == [
        ("b_2024.xlsx", 2, "no_data_header"),
        ("c_2024.xlsx", None, "unreadable"),
        ("d_2023.xlsx", None, "unreadable"),
        ("d_2023.xlsx", None, "year_not_loaded"),
        ("e_2019.xlsx", None, "year_not_loaded"),
        ("legend.xlsx", None, "no_year"),
    ]


def test_job_loads_all_rows_from_sample_workbooks(spark, data_root):
    expected_count = 0
    for workbook in pq.read_table(
        data_root / "sf0.01" / "workbooks.parquet"
    ).to_pylist():
        if 2022 <= workbook["file_year"] <= 2025 and is_zipfile(
            content := io.BytesIO(workbook["content"])
        ):
            sheet_paths = (
                name
                for name in ZipFile(content).namelist()
                if name.startswith("xl/worksheets/")
            )
            for rows in (
                ElementTree.parse(ZipFile(content).open(name)).findall(".//{*}row")
                for name in sheet_paths
            ):
                non_empty_rows = [
                    row
                    for row in rows
                    if row.findall("*/{*}v") or row.findall("*/{*}is")
                ]
                expected_count += (
                    int(non_empty_rows[-1].get("r")) - 1 if len(rows[0]) > 10 else 0
                )

    data_dir = str(data_root / "sf0.01")
    key_columns = ("workbook_id", "sheet_no", "row_no")
    files_df = read_landed(spark, data_dir, "workbooks").filter(
        "file_year BETWEEN 2022 AND 2025"
    )
    parsed_df = read_workbooks(files_df)[0].join(files_df, "workbook_id")
    assert (
        parsed_df.count()
        == parsed_df.select(*key_columns).distinct().count()
        == expected_count
    )

    # Loading the open year also replaces that year's rows from earlier files.
    bronze_df = bronze_workbook_load(spark, data_dir)
    assert collect_sorted_tuples(bronze_df, *key_columns) == collect_sorted_tuples(
        parsed_df.filter("file_year = 2025 OR NOT ano_bo <=> '2025'"), *key_columns
    )
    assert (
        select_silver_columns(bronze_df, REPORT_DATE).dropna().count()
        > 0.9 * expected_count
    )
