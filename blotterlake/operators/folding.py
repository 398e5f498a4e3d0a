"""Folding the names of many rows by folding each distinct name once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotterlake.functions.text import normalize_text
from blotterlake.operators.lookup import Lookup


def normalize_text_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Stored rows with these columns ``folded``. That calls out of generated code, and costs more than a lookup."""
    result = rows
    for column in columns:
        spellings = (
            rows.groupBy(column)
            .count()
            .select(column, "count", normalize_text(column).alias("folded"))
        )
        joined = Lookup(spellings, [column], weight="count").join(result)
        result = joined.withColumn(column, F.col("folded")).drop("count", "folded")
    return result
