"""Read yearly extracts in their published format, Excel workbooks.

Only unzipping runs in Python. Spark distributes the rows across the cluster, parses them, converts
their cells to strings, and joins them with their sheet's column layout.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotterlake.operators.frames import create_local_df, evaluate_once, union_by_name
from blotterlake.operators.lookup import Lookup
from blotterlake.sources.extracts import (
    Delivery,
    UnreadableYearError,
    get_file_years,
    raw_file_to_bronze,
)
from blotterlake.sources.scratch import checkpoint_rows, materialise_to_parquet
from blotterlake.sources.workbook_rows import unzip_rows

# A string is either plain text or a list of rich-text runs. A cell has an address, a type and a style,
# plus a value, a shared string or an inline string.
_TEXT_SCHEMA = "struct<t: string, r: array<struct<t: string>>>"
_ROW_SCHEMA = f"struct<c: array<struct<_r: string, _t: string, _s: int, v: string, si: {_TEXT_SCHEMA}, is: {_TEXT_SCHEMA}>>>"
_XML_OPTIONS = {
    "ignoreSurroundingSpaces": "false",
    "ignoreNamespace": "true",
    "mode": "FAILFAST",
}

_SHEET_KEY = ["workbook_id", "sheet_no"]

# A sheet is a data sheet if its first row contains this header (case-insensitive).
_KEY_HEADER = "num_bo"

_SECONDS_PER_DAY = 86_400


def read_workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read a folder's ``.xlsx`` files, parsing ``file_year`` from each file name where present."""
    files_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.xlsx", recursiveFileLookup=True
    )
    # The year comes from file metadata, so filtering on it prunes other files without opening them.
    year = F.regexp_extract(
        F.url_decode("_metadata.file_name"), r"(?<!\d)\d{4}(?!\d)", 0
    ).try_cast("int")
    return files_df.select(
        F.xxhash64("path").alias("workbook_id"),
        "path",
        year.alias("file_year"),
        "content",
    )


def read_workbook_delivery(files_df: DataFrame, delivery_number: int) -> Delivery:
    """Build a ``Delivery`` from workbooks with ``workbook_id``, ``path``, ``file_year`` and ``content`` columns.

    A year may have multiple workbooks. The delivery's ``left_out`` lists every skipped file and sheet with its
    ``reason``: ``no_year``, ``year_not_loaded``, ``unreadable`` or ``no_data_header``.
    """
    skipped_dfs = [
        create_local_df(
            files_df.sparkSession, [], "workbook_id bigint, sheet_no int, reason string"
        )
    ]

    def read_year(year: int) -> DataFrame:
        raw_df, skipped_df = read_workbooks(files_df.filter(F.col("file_year") == year))
        skipped_dfs.append(skipped_df)
        if _KEY_HEADER not in map(str.lower, raw_df.columns):
            raise UnreadableYearError(
                f"No workbook of {year} has a readable data sheet."
            )
        return raw_file_to_bronze(raw_df, year, delivery_number)

    def get_skipped_inputs(loaded_years: Collection[int]) -> DataFrame:
        metadata_df = files_df.select("workbook_id", "path", "file_year")
        year = F.col("file_year")
        reason = F.when(year.isNull(), "no_year").when(
            ~year.isin(list(loaded_years)), "year_not_loaded"
        )
        skipped_files_df = metadata_df.withColumn("reason", reason).dropna(
            subset="reason"
        )
        return union_by_name(
            [
                metadata_df.join(union_by_name(skipped_dfs), "workbook_id"),
                skipped_files_df,
            ]
        )

    return Delivery(
        delivery_number,
        get_file_years(files_df.dropna(subset="file_year")),
        read_year,
        left_out=get_skipped_inputs,
    )


def read_workbooks(files_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return all data sheet rows as string columns, and the skipped sheets and corrupt files with their ``reason``.

    Each sheet is read from row 2 to its last non-empty row, and rows are tagged with ``workbook_id``, ``sheet_no``
    and ``row_no``. Sheets are unioned by case-insensitive header; columns with a missing or duplicate header are
    dropped. Each cell is formatted using only its own value and style: integers as plain digits, booleans as
    ``True`` or ``False``, dates as yyyy-MM-dd, times as HH:mm:ss, and dates whose value or style includes a time
    as both. Empty and error cells are null.
    """
    records_df = materialise_to_parquet(
        _with_cells(unzip_rows(files_df).hint("rebalance"))
    )
    sheets_df = checkpoint_rows(_describe_sheets(records_df))
    layout_lookup = Lookup(
        sheets_df.filter("reason IS NULL").select(*_SHEET_KEY, "layout", "last_row"),
        _SHEET_KEY,
        weight="last_row",
    )
    columns = (
        layout_lookup.frame.select(F.explode("layout"))
        .groupBy("key")
        .agg(F.min("value").alias("first"))
        .collect()
    )
    columns.sort(key=lambda column: column.first)

    header_keys = F.lit([column.key for column in columns]).cast("array<string>")
    cell_values = F.transform(
        header_keys, lambda key: F.col("cells")[F.col("layout")[key]["column"]]
    ).alias("texts")
    data_df = layout_lookup.join(
        records_df, "inner", F.expr("row_no BETWEEN 2 AND last_row")
    ).select("*", evaluate_once(cell_values))
    data_columns = (
        F.col("texts")[position].alias(column.first.name)
        for position, column in enumerate(columns)
    )
    return data_df.select(*_SHEET_KEY, "row_no", *data_columns), sheets_df.dropna(
        subset="reason"
    ).select(*_SHEET_KEY, "reason")


def _with_cells(records_df: DataFrame) -> DataFrame:
    """Parse each row's XML into a ``cells`` map from column number to string value, omitting empty cells."""

    def to_map_entry(cell: Column, index: Column) -> Column:
        column_number = F.coalesce(_column_number(cell["_r"]), index + 1)
        has_value = (
            F.isnotnull(cell["v"]) | F.isnotnull(cell["si"]) | F.isnotnull(cell["is"])
        )
        return F.when(has_value, F.struct(column_number, _cell_text(cell)))

    parsed_df = records_df.select(
        "*", evaluate_once(F.from_xml("xml", _ROW_SCHEMA, _XML_OPTIONS).alias("parsed"))
    )
    cells = F.map_from_entries(
        F.coalesce(F.array_compact(F.transform("parsed.c", to_map_entry)), F.array())
    )
    return parsed_df.select(*_SHEET_KEY, "row_no", cells.alias("cells"))


def _cell_text(cell: Column) -> Column:
    cell_type = F.coalesce(cell["_t"], F.lit("n"))
    value = cell["v"]
    return (
        F.when(
            (cell_type == "s") & value.isNotNull(),
            F.raise_error("A cell names its shared text in an unknown way."),
        )
        .when(cell_type == "s", _concat_text_runs(cell["si"]))
        .when(cell_type == "inlineStr", _concat_text_runs(cell["is"]))
        .when(cell_type == "str", _unescape_text(value))
        .when(cell_type == "b", F.initcap(value.try_cast("boolean").cast("string")))
        .when(
            cell_type == "d",
            _format_datetime(F.translate(F.substring(value, 1, 19), "T", " "), cell),
        )
        .when(cell_type == "n", _format_number(cell))
    )


def _format_number(cell: Column) -> Column:
    """Format a numeric cell as a date or time if it is styled as one and in range, otherwise as a number."""
    number = cell["v"].try_cast("double")
    seconds = F.round(number * _SECONDS_PER_DAY)
    timestamp_str = F.timestamp_add(
        "SECOND", seconds.cast("bigint"), F.col("epoch").cast("timestamp_ntz")
    ).cast("string")
    date_range_seconds = (
        F.datediff(F.lit("9999-12-31"), "epoch") + 1.0
    ) * _SECONDS_PER_DAY
    return (
        F.when(
            _has_style(cell, "date_styles")
            & seconds.between(0, date_range_seconds - 1),
            _format_datetime(timestamp_str, cell),
        )
        .when(
            _has_style(cell, "time_styles") & seconds.between(0, _SECONDS_PER_DAY),
            F.right(timestamp_str, F.lit(8)),
        )
        .when(
            number % 1 == 0,
            F.coalesce(number.try_cast("decimal(38,0)").cast("string"), cell["v"]),
        )
        .otherwise(number.cast("string"))
    )


def _format_datetime(timestamp_str: Column, cell: Column) -> Column:
    is_date_only = timestamp_str.endswith(" 00:00:00") & ~_has_style(
        cell, "time_styles"
    )
    return F.when(is_date_only, F.substring(timestamp_str, 1, 10)).otherwise(
        timestamp_str
    )


def _has_style(cell: Column, styles_column: str) -> Column:
    return F.array_contains(styles_column, F.coalesce(cell["_s"], F.lit(0)))


def _concat_text_runs(text: Column) -> Column:
    return F.when(
        text.isNotNull(), _unescape_text(F.concat_ws("", text["t"], text["r"]["t"]))
    )


def _unescape_text(text: Column) -> Column:
    """Decode the escape sequences that workbooks use for control characters, such as ``_x000D_``."""

    def decode_token(token: Column) -> Column:
        return F.when(
            token.startswith("_x"),
            F.decode(F.unhex(F.substring(token, 3, 4)), "UTF-16BE"),
        ).otherwise(token)

    tokens = F.regexp_extract_all(text, F.lit(r"_x\p{XDigit}{4}_|_|[^_]+"), 0)
    return F.when(
        text.contains("_x"), F.array_join(F.transform(tokens, decode_token), "")
    ).otherwise(text)


def _column_number(address: Column) -> Column:
    """Return the 1-based column number of a cell address such as ``AB12``."""
    number = F.ascii(address) - ord("A") + 1
    for position in (2, 3):
        letter_value = F.ascii(F.substring(address, position, 1)) - ord("A") + 1
        number = F.when(letter_value > 0, number * 26 + letter_value).otherwise(number)
    return number


def _describe_sheets(records_df: DataFrame) -> DataFrame:
    """Return each sheet's non-empty ``last_row``, its ``layout`` keyed by lowercase header, and any skip ``reason``."""
    sheets_df = records_df.groupBy(*_SHEET_KEY).agg(
        F.expr("max(if(size(cells) > 0, row_no, 1)) AS last_row"),
        F.expr(
            "max(if(row_no = 1, filter(map_entries(cells), cell -> cell.value != ''), NULL)) AS header"
        ),
    )
    layout_sql = """map_from_entries(transform(
        filter(header, cell -> NOT exists(header, h -> h.key < cell.key AND lower(h.value) = lower(cell.value))),
        cell -> (lower(cell.value), struct(cell.key AS column, cell.value AS name))
    ))"""
    is_corrupt = F.bool_or(F.isnull("sheet_no")).over(Window.partitionBy("workbook_id"))
    lacks_key_header = ~F.map_contains_key("layout", _KEY_HEADER)
    reason = F.when(is_corrupt, "unreadable").when(lacks_key_header, "no_data_header")
    metadata_df = sheets_df.withColumn("layout", F.expr(layout_sql)).withColumn(
        "reason", reason
    )
    return metadata_df.filter("sheet_no IS NULL OR NOT reason <=> 'unreadable'")
