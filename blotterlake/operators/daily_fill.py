"""Resample mixed-frequency time series to daily frequency.

Each value, including null, is forward-filled until the next observation of its series. Values of a daily
series, and the last value of any series, are valid only on their own date. A series has at most one
observation per day, so the date range bounds the size of every window in this module.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotterlake.functions.periods import DAILY


def forward_fill(
    observations: DataFrame,
    series_keys: Sequence[str],
    until: date | None = None,
    only: str = "true",
) -> DataFrame:
    """Forward-fill each observation to one row per date (``data``) until the next one in its series.

    ``observed_on`` holds the original observation date.

    Args:
        observations: One row per series and date (``data``).
        series_keys: The columns that identify a series.
        until: The date through which to fill each series' last observation. By default it is not extended.
        only: SQL predicate selecting the observations to fill; the others appear only on their own date.
    """
    with_next_date = _add_next_date(observations, series_keys)
    last_day = F.coalesce(F.date_sub("following", 1), F.greatest("data", F.lit(until)))
    day_offsets = F.expr(
        f"explode(sequence(0, if({only}, datediff(last_day, data), 0)))"
    )
    daily = (
        with_next_date.withColumn("last_day", last_day)
        .withColumn("age", day_offsets)
        .withColumnRenamed("data", "observed_on")
    )
    return daily.withColumn("data", F.date_add("observed_on", "age")).drop(
        "following", "last_day", "age"
    )


def fill_by_frequency_class(
    observations: DataFrame, series_keys: Sequence[str]
) -> DataFrame:
    """Forward-fill each series from its first to its last observation, unless its ``classe`` is daily."""
    return forward_fill(observations, series_keys, only=f"classe != '{DAILY}'")


def merge_timelines(
    observations: DataFrame, keys: Sequence[str], series_columns: Mapping[str, str]
) -> DataFrame:
    """Pivot each group's series into columns, with one row per date span in which no series changes.

    A span runs from ``since`` (inclusive) to ``until`` (exclusive); a group's last span is open-ended.

    Args:
        observations: The key columns plus ``serie``, ``classe``, ``data`` and ``valor``.
        keys: The columns that identify a group of series.
        series_columns: Maps each series to pivot to its output column name.
    """
    return _build_spans(
        observations.repartition(*keys), keys, _series_changes(series_columns)
    )


def pivot_on_anchor(
    observations: DataFrame, keys: Sequence[str], series_columns: Mapping[str, str]
) -> DataFrame:
    """Pivot like ``merge_timelines``, but with one row per date (``data``) covered by the group's ``anchor``.

    The anchor is the group's series with the lowest ``posicao``. As in a left join, dates outside the
    anchor are dropped, and other series are null on dates they do not cover. Spans are exploded into
    days last, so only the observations are shuffled and sorted.
    """
    anchor = F.min(F.struct("posicao", "serie")).over(Window.partitionBy(*keys))[
        "serie"
    ]
    changes = {
        "anchor": _change_struct(F.expr("serie = anchor"), "serie"),
        **_series_changes(series_columns),
    }
    spans = _build_spans(
        observations.repartition(*keys).withColumn("anchor", anchor), keys, changes
    )
    day_offsets = F.expr("explode(sequence(0, datediff(until, since) - 1))")
    daily = (
        spans.filter("anchor IS NOT NULL")
        .withColumn("age", day_offsets)
        .withColumnRenamed("since", "data")
    )
    return daily.withColumn("data", F.date_add("data", "age")).drop("until", "age")


def _add_next_date(observations: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Add the series' next observation date as ``following``. Duplicate dates in a series fail the job."""
    next_date = F.lead("data").over(Window.partitionBy(*series_keys).orderBy("data"))
    error_sql = f"raise_error(concat_ws(' ', 'Two observations of', {', '.join(series_keys)}, 'are dated', data))"
    validated_date = F.expr(f"if(following = data, {error_sql}, following)")
    return observations.withColumn("following", next_date).withColumn(
        "following", validated_date
    )


def _build_spans(
    observations: DataFrame, keys: Sequence[str], changes: Mapping[str, Column]
) -> DataFrame:
    """Build spans from value start and expiry events, keeping the state after each day's last event."""
    expires_sql = f"following IS NULL OR (classe = '{DAILY}' AND following > data + 1)"
    events = (
        _add_next_date(observations, [*keys, "serie"])
        .withColumn(
            "begins",
            F.expr(f"explode(if({expires_sql}, array(true, false), array(true)))"),
        )
        .withColumn("since", F.expr("if(begins, data, data + 1)"))
    )
    window = Window.partitionBy(*keys).orderBy("since")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until = F.lead("since").over(window).alias("until")
    current_values = (
        F.last(change, ignorenulls=True).over(running_window)["value"].alias(name)
        for name, change in changes.items()
    )
    return events.select(*keys, "since", until, *current_values).filter(
        "until IS NULL OR until > since"
    )


def _series_changes(series_columns: Mapping[str, str]) -> dict[str, Column]:
    return {
        column: _change_struct(F.col("serie") == name, "valor")
        for name, column in series_columns.items()
    }


def _change_struct(is_series: Column, value_column: str) -> Column:
    """Wrap a series' new ``value`` in a struct, to distinguish a null on expiry from another series' row."""
    return F.when(
        is_series, F.expr(f"struct(if(begins, {value_column}, NULL) AS value)")
    )
