"""Aggregate functions for pre-aggregated rows, weighted by a count column."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return the non-null value with the highest count, breaking ties by the smallest value."""
    return F.min(
        F.when(F.isnotnull(value_col), F.struct(-F.col(count_col), value_col))
    )[value_col]


def sum_if(condition: str, count_col: str = "count") -> Column:
    """Sum ``count_col`` over rows matching a SQL condition, returning 0 if none match."""
    return F.expr(f"sum(if({condition}, {count_col}, 0))")
