"""Helpers for cleaning and comparing station, place and offence names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Null placeholders written by spreadsheet tools, trimmed and uppercased.
PLACEHOLDERS = ("", "NAN", "NAT", "NONE", "NULL")

# Spark has no built-in Unicode normalization function, but bundles ICU, which provides one.
_UNICODE_NORMALIZER = "com.ibm.icu.text.Normalizer"


def cleaned(text: Column | str) -> Column:
    """Trim surrounding spaces and convert to uppercase, preserving tabs, inner spaces and accents."""
    return F.upper(F.trim(text))


def normalize_text(column: str) -> Column:
    """Strip accents, convert to uppercase and collapse whitespace so spellings can be compared."""
    text = F.col(column)
    decomposed = F.java_method(
        F.lit(_UNICODE_NORMALIZER), F.lit("decompose"), text, F.lit(True)
    )
    has_non_ascii = F.octet_length(text) > F.length(text)
    unaccented = F.when(
        has_non_ascii, F.regexp_replace(decomposed, r"\p{M}+", "")
    ).otherwise(text)
    return F.trim(F.regexp_replace(F.upper(unaccented), r"\s+", " "))


def is_missing(raw: Column | str) -> Column:
    """Check whether a raw string is null or a placeholder. The result is never null."""
    fits_placeholder_length = F.octet_length(F.trim(raw)) <= max(map(len, PLACEHOLDERS))
    return F.isnull(raw) | (fits_placeholder_length & cleaned(raw).isin(*PLACEHOLDERS))


def has_valid_names(*cleaned_columns: str) -> Column:
    """Build a filter that excludes rows with a null or placeholder in any of the already cleaned columns."""
    return F.expr(
        " AND ".join(f"{name} NOT IN {PLACEHOLDERS}" for name in cleaned_columns)
    )


def nullify_placeholders(cleaned_column: str) -> Column:
    """Replace placeholders with null in an already cleaned column."""
    return F.when(has_valid_names(cleaned_column), F.col(cleaned_column))
