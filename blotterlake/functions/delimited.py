"""Delimited text helpers for splitting archive lines and detecting incomplete records."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long cells.
_QUOTED_CELL = r'"(?:[^"]++|"")*+"'
_CELL = rf'(?>{_QUOTED_CELL}|[^;"]*+)'
_LINE = rf"^{_CELL}(?:;{_CELL})*+\z"


def split_cells(line: Column) -> Column:
    """Split a line into an array of strings, or return null if its quoting is malformed.

    Cells containing ``;`` or ``"`` are double-quoted, with embedded quotes doubled. Backslash is not
    an escape character. Spark's CSV parser is not used because it silently repairs malformed quoting.
    """
    raw_cells = F.regexp_extract_all(F.concat(line, F.lit(";")), F.lit(f"({_CELL});"))
    unquoted_case = F.when(~line.contains('"'), F.split(line, ";", -1))
    return unquoted_case.when(line.rlike(_LINE), F.transform(raw_cells, _unquote))


def is_complete_record(line: Column, separator: str) -> Column:
    """Check whether every quote belongs to a quoted cell that is closed on the same line."""
    separator_pattern = rf"\Q{separator}\E"
    cell_pattern = rf'(?>{_QUOTED_CELL}|(?:(?!{separator_pattern})[^"])*+)'
    return ~line.contains('"') | line.rlike(
        rf"^{cell_pattern}(?:{separator_pattern}{cell_pattern})*+\z"
    )


def _unquote(cell: Column) -> Column:
    unescaped = F.replace(
        F.substr(cell, F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(cell.startswith('"'), unescaped).otherwise(cell)
