"""Unzip Excel workbooks (Office Open XML, ECMA-376) into one XML record per row for Spark to parse.

Zip files are not splittable, so this is the only step where a single task processes a whole workbook. The
work is bounded by the format's limit of 1,048,576 rows per sheet.
"""

import io
import posixpath
import re
import sys
import zlib
from collections.abc import Iterator
from datetime import date
from itertools import islice
from xml.etree import ElementTree
from zipfile import BadZipFile, ZipFile

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# IDs of the built-in number formats that display a date or a time of day.
_DATE_FORMAT_IDS = frozenset([14, 15, 16, 17, 22])
_TIME_FORMAT_IDS = frozenset([18, 19, 20, 21, 22, 45, 46, 47])

# Matches a cell of type "s" through its value, which is an index into the workbook's shared strings table.
_SHARED_CELL = re.compile(
    rb"""(<(?:\w+:)?c\s[^>]*?\bt=["']s["'][^>]*>\s*(?:<(?:\w+:)?f\b[^>]*>(?:[^<]*</(?:\w+:)?f>)?\s*)?)"""
    rb"<(?:\w+:)?v>(\d+)<[^>]*>"
)
_ROW_NUMBER = re.compile(rb"""[^>]*\sr=["'](\d+)""")

_BLOCK_BYTES = 256 << 10
_BLOCK_ROWS = 1_000

# Exceptions raised when reading a file that is truncated, corrupt or not a workbook.
_CORRUPT_FILE_ERRORS = (
    BadZipFile,
    EOFError,
    LookupError,
    ElementTree.ParseError,
    ValueError,
    zlib.error,
)

_RECORD_SCHEMA = pa.schema(
    {
        "workbook_id": pa.int64(),
        "sheet_no": pa.int32(),
        "row_no": pa.int32(),
        "xml": pa.string(),
        "date_styles": pa.list_(pa.int32()),
        "time_styles": pa.list_(pa.int32()),
        "epoch": pa.date32(),
    }
)


def unzip_rows(workbooks_df: DataFrame) -> DataFrame:
    """Extract the rows of every sheet from workbooks given as a bigint ``workbook_id`` and binary ``content``.

    Sheets are numbered from 1 in tab order. Rows run from 1 to a sheet's last row, with gaps filled by empty rows.
    Each record is self-contained: it has the row's ``xml`` with shared strings inlined, plus the ``date_styles``
    and ``time_styles`` that mark numbers as days since the workbook's ``epoch``. The output for a corrupt
    workbook ends with a record whose ``sheet_no`` is null.
    """
    return workbooks_df.select("workbook_id", "content").mapInArrow(
        _unzip, from_arrow_schema(_RECORD_SCHEMA)
    )


def _unzip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for workbook_id, content in zip(
            batch["workbook_id"].to_pylist(), batch["content"]
        ):
            try:
                with ZipFile(io.BytesIO(content.as_py())) as archive:
                    yield from _iter_workbook_rows(workbook_id, archive)
            except _CORRUPT_FILE_ERRORS:
                yield pa.RecordBatch.from_pylist(
                    [{"workbook_id": workbook_id}], _RECORD_SCHEMA
                )


def _iter_workbook_rows(workbook_id: int, archive: ZipFile) -> Iterator[pa.RecordBatch]:
    workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
    members = _members(archive)
    sheet_rel_ids = [
        value
        for sheet in workbook.findall("{*}sheets/*")
        for name, value in sheet.items()
        if name.endswith("}id")
    ]
    uses_1904_epoch = any(
        item.get("date1904") in ("1", "true")
        for item in workbook.findall("{*}workbookPr")
    )
    metadata = {
        "workbook_id": workbook_id,
        "epoch": date(1904, 1, 1) if uses_1904_epoch else date(1899, 12, 30),
    }
    metadata |= _find_datetime_styles(
        archive.read(members["styles"]) if "styles" in members else b"<styleSheet/>"
    )
    string_blocks = (
        _iter_element_blocks(archive, members["sharedStrings"], "si")
        if "sharedStrings" in members
        else []
    )
    shared_strings = [text for block in string_blocks for text in block]

    for sheet_no, rel_id in enumerate(sheet_rel_ids, start=1):
        rows = enumerate(
            _iter_sheet_rows(archive, members[rel_id], shared_strings), start=1
        )
        while block := list(islice(rows, _BLOCK_ROWS)):
            records = [
                metadata | {"sheet_no": sheet_no, "row_no": row_no, "xml": xml}
                for row_no, xml in block
            ]
            yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _iter_sheet_rows(
    archive: ZipFile, member: str, shared_strings: list[bytes]
) -> Iterator[bytes]:
    last_row_no = 0
    for rows in _iter_element_blocks(archive, member, "row"):
        # XML cannot contain NUL bytes, so join on NUL to inline a whole block's shared strings in one pass.
        parts = _SHARED_CELL.split(b"\0".join(rows))
        parts[2::3] = map(shared_strings.__getitem__, map(int, parts[2::3]))
        for row in b"".join(parts).split(b"\0"):
            row_no_match = _ROW_NUMBER.match(row)
            missing_row_count = (
                max(int(row_no_match[1]) - last_row_no - 1, 0) if row_no_match else 0
            )
            yield from [b"<row/>"] * missing_row_count + [row]
            last_row_no += missing_row_count + 1


def _members(archive: ZipFile) -> dict[str, str]:
    """Map both the ID and the type of each workbook relationship to its zip member name."""
    members = {}
    for relationship in ElementTree.fromstring(
        archive.read("xl/_rels/workbook.xml.rels")
    ):
        member = posixpath.normpath(
            posixpath.join("/xl", relationship.get("Target"))
        ).lstrip("/")
        members[relationship.get("Id")] = members[
            posixpath.basename(relationship.get("Type"))
        ] = member
    return members


def _iter_element_blocks(
    archive: ZipFile, member: str, tag_name: str
) -> Iterator[list[bytes]]:
    """Stream the ``tag_name`` elements in blocks, since a sheet's XML can be gigabytes in size."""
    tag_pattern = rf"(?:\w+:)?{tag_name}"
    element_pattern = re.compile(
        rf"<{tag_pattern}\b(?:[^>]*/>|.*?</{tag_pattern}>)".encode(), re.DOTALL
    )
    with archive.open(member) as stream:
        buffer = b""
        while block := stream.read(_BLOCK_BYTES):
            buffer += block
            if matches := list(element_pattern.finditer(buffer)):
                yield [match[0] for match in matches]
                buffer = buffer[matches[-1].end() :]


def _find_datetime_styles(styles_xml: bytes) -> dict[str, list[int]]:
    """Return the indexes of date and time cell styles, ignoring literal text in custom format codes."""
    styles = ElementTree.fromstring(styles_xml)
    date_format_ids = {*_DATE_FORMAT_IDS}
    time_format_ids = {*_TIME_FORMAT_IDS}
    for custom_format in styles.findall("{*}numFmts/{*}numFmt"):
        format_chars = set(
            re.sub(
                r'"[^"]*"|\[[^]]*]|[\\_*].',
                "",
                custom_format.get("formatCode", "").lower(),
            )
        )
        # "m" means minutes if the format also has hours or seconds, and month otherwise.
        if time_chars := format_chars & set("hs"):
            time_format_ids.add(int(custom_format.attrib["numFmtId"]))
        if format_chars & set("dy" if time_chars else "dmy"):
            date_format_ids.add(int(custom_format.attrib["numFmtId"]))
    style_format_ids = [
        int(style.get("numFmtId", 0)) for style in styles.findall("{*}cellXfs/{*}xf")
    ]
    return {
        "date_styles": [
            index
            for index, format_id in enumerate(style_format_ids)
            if format_id in date_format_ids
        ],
        "time_styles": [
            index
            for index, format_id in enumerate(style_format_ids)
            if format_id in time_format_ids
        ],
    }
