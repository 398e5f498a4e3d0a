"""As-of joins: match each row to the state that was valid on its date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotterlake.operators.lookup import Lookup

_PERIOD_DAYS = 16


def build_validity_spans(states: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Set each state's ``until`` to the next ``since`` for the same keys. ``since`` must be unique per key."""
    return states.withColumn(
        "until", F.lead("since").over(Window.partitionBy(*keys).orderBy("since"))
    )


def in_span(time_col: str) -> Column:
    """Check whether ``time_col`` is between ``since`` (inclusive) and ``until`` (exclusive, open-ended if null)."""
    return F.expr(f"{time_col} >= since AND (until IS NULL OR {time_col} < until)")


def join_as_of(
    df: DataFrame, spans: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Left-join each row on ``keys`` to the validity span, ``since`` up to ``until``, that contains its ``date_col``.

    Dates are bucketed into 16-day periods, and each span is exploded into the periods it overlaps.
    The join is on keys and period, so a row is compared with at most 16 spans. Rows are never sorted or
    grouped by key, so a skewed key does not have to fit in one task.
    """
    # The last span is open-ended. Clamping dates to today keeps its list of periods finite;
    # the choice of cutoff date does not affect the result.
    cutoff_date = date.today()

    def to_period(date_expr: str) -> str:
        return f"unix_date(least({date_expr}, DATE '{cutoff_date}')) DIV {_PERIOD_DAYS}"

    exploded = spans.withColumn(
        "period",
        F.expr(f"explode(sequence({to_period('since')}, {to_period('until - 1')}))"),
    )
    binned = df.withColumn("period", F.expr(to_period(date_col)))
    return (
        Lookup(exploded, [*keys, "period"])
        .join(binned, "left", in_span(date_col))
        .drop("period", "since", "until")
    )
