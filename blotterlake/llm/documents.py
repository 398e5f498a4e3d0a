"""The document schema shared by the operators, and helpers for applying their filter decisions.

A document table has ``doc_id`` and ``text`` columns. Null text is treated as empty. IDs may be null or
non-unique: the document key is the ID plus a hash of the text, and rows with the same key are duplicate rows
of one document. When selecting the smallest ID, nulls sort last and the hash breaks ties.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotterlake.operators.lookup import Lookup

DOCUMENT_KEY = ("doc_id", "text_key")

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Characters that are common in markup and spam but rare in prose.
SYMBOLS = "#*$%&|<>"


def document_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def document_key_columns() -> list[Column]:
    """Return the expressions that compute the ``DOCUMENT_KEY`` columns."""
    return [
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(document_text()).alias("text_key"),
    ]


def dedup_priority() -> Column:
    """Return a sort key over ``DOCUMENT_KEY`` whose minimum identifies the document to keep in a group."""
    return F.struct(F.isnull("doc_id").alias("unnamed"), *DOCUMENT_KEY)


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("bigint")


def symbol_count(text: Column) -> Column:
    """Count the occurrences of characters in ``SYMBOLS``."""
    return F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("bigint")


def build_document_lookup(metadata_df: DataFrame) -> Lookup:
    """Build a lookup for joining metadata on a subset of documents (one row each) to the full corpus."""
    return Lookup(metadata_df, DOCUMENT_KEY, null_keys_match=True)


def join_texts(metadata_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Inner join metadata (one row per document) to its ``text``. Duplicate rows in ``docs`` are preserved."""
    return build_document_lookup(metadata_df).join(
        docs.select(*document_key_columns(), document_text().alias("text")), "inner"
    )


def filter_documents(docs: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Return one row per document marked ``kept`` in ``decisions_df``, which has one row per row of ``docs``.

    All columns are preserved, regardless of their names. Only the exceptions are joined to the corpus:
    rejected documents, and retained documents that have duplicate rows.
    """
    summary_df = decisions_df.groupBy(*DOCUMENT_KEY).agg(
        F.bool_and("kept").alias("kept"), F.count("*").alias("repeats")
    )
    exception_lookup = build_document_lookup(
        summary_df.filter("NOT kept OR repeats > 1").drop("repeats")
    )
    keyed_df = docs.select(*document_key_columns(), F.struct("*").alias("row"))
    retained_df = exception_lookup.join(keyed_df, "left_anti").select("row")
    if not exception_lookup.frame.filter("kept").isEmpty():
        duplicate_groups = exception_lookup.join(
            keyed_df, "left_semi", F.col("kept")
        ).groupBy(*DOCUMENT_KEY)
        retained_df = retained_df.union(
            duplicate_groups.agg(
                F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
            ).select("row")
        )
    return retained_df.select("row.*")
