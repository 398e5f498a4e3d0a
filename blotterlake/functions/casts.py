"""Parse spreadsheet strings into typed values and format typed cells as strings.

Invalid input returns null, regardless of the session's ANSI mode or time zone. Each parser
validates the format with a regex before casting: Spark's casts are more lenient than these rules,
and a failed cast is much more expensive than a failed match.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    TimestampNTZType,
    TimestampType,
)

DECIMAL = "decimal(18,10)"

# Null placeholders used in the yearly files; date and time cells have their own.
MISSING_VALUE_TEXT = "nan"
MISSING_TIME_TEXT = "NaT"

_SPACE = r"[\x00-\x20\x7f]*+"
_YEAR = r"(?!0000)\d{4}"
_WHOLE_NUMBER = rf"^{_SPACE}[+-]?\d++(?:\.\d*+)?{_SPACE}\z"
_BARE_FRACTION = rf"^{_SPACE}[+-]?\.\d*+{_SPACE}\z"
_DECIMAL_NUMBER = (
    rf"^{_SPACE}[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?0*\d{{1,4}})?{_SPACE}\z"
)
_UNDERFLOW_NUMBER = rf"^{_SPACE}[+-]?(?:(?:\d++\.?\d*+|\.\d++)[eE]-|(?:0++\.?0*+|\.0++)[eE]\+?)\d++{_SPACE}\z"
_DATE = rf"^{_YEAR}-\d\d-\d\d\z"
_TIMESTAMP = rf"^{_YEAR}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_DAY_FIRST_DATE = rf"^\d\d/\d\d/{_YEAR}\z"


def has_integer_form(text: Column) -> Column:
    """Check whether the string is digits with an optional sign and fraction, regardless of magnitude."""
    return text.rlike(_WHOLE_NUMBER)


def read_integer(text: Column) -> Column:
    """Parse a 32-bit integer. Truncate fractions, as columns with nulls arrive as ``123.0``; ``12E4`` is null."""
    integer_part = F.substring_index(text, ".", 1).try_cast("int")
    return F.when(has_integer_form(text), integer_part).when(
        text.rlike(_BARE_FRACTION), 0
    )


def read_decimal(text: Column) -> Column:
    """Parse a decimal(18,10), rounding half up. Return null for a decimal comma or over eight integer digits."""
    # Avoid casting long exponents: Spark would expand the power, only to yield zero or overflow.
    zero = F.lit(0).cast(DECIMAL)
    return F.when(text.rlike(_DECIMAL_NUMBER), text.try_cast(DECIMAL)).when(
        text.rlike(_UNDERFLOW_NUMBER), zero
    )


def read_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format."""
    return F.when(text.rlike(_DATE), text.try_cast("date"))


def read_timestamp(text: Column) -> Column:
    """Parse a timestamp without time zone in strict yyyy-MM-dd HH:mm:ss format."""
    return F.when(text.rlike(_TIMESTAMP), text.try_cast("timestamp_ntz"))


def read_midnight(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format as a timestamp at midnight."""
    return read_date(text).cast("timestamp_ntz")


def read_day_first_date(text: Column) -> Column:
    """Parse a date in strict dd/MM/yyyy format."""
    iso_date = F.concat_ws(
        "-", F.substring(text, 7, 4), F.substring(text, 4, 2), F.substring(text, 1, 2)
    )
    return F.when(text.rlike(_DAY_FIRST_DATE), iso_date.try_cast("date"))


def format_cell(cell: Column, data_type: DataType) -> Column:
    """Format a typed spreadsheet cell to match its string representation in the yearly files.

    Missing values become ``NaT`` in date and time columns and ``nan`` elsewhere, so a typed sheet
    and a text file with the same rows produce identical bronze data.
    """
    text = cell.cast("string")
    if isinstance(data_type, (DateType, TimestampType, TimestampNTZType)):
        return F.coalesce(F.substring_index(text, ".", 1), F.lit(MISSING_TIME_TEXT))
    if isinstance(data_type, BooleanType):
        text = F.initcap(text)
    elif isinstance(data_type, (FloatType, DoubleType)):
        text = F.when(~F.isnan(cell), text)
    return F.coalesce(text, F.lit(MISSING_VALUE_TEXT))
