"""Enrich occurrences with indicators using as-of joins, as alternatives to silver's exact-date join."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotterlake.config import DEFAULTS, JobConfig
from blotterlake.functions.casts import read_decimal
from blotterlake.functions.periods import frequency_class
from blotterlake.operators.as_of import join_as_of, build_validity_spans
from blotterlake.operators.daily_fill import forward_fill, merge_timelines
from blotterlake.operators.frames import keep_top_row_per_key, evaluate_once
from blotterlake.operators.lookup import Lookup
from blotterlake.plans.indicators.lookups import INDICATOR_SERIES, INDICATORS
from blotterlake.plans.series.points import (
    RECENCY_ORDER,
    get_current_observations,
    read_points,
    filter_valid_points,
)
from blotterlake.plans.silver.rules import REPORT_DATE, read_silver
from blotterlake.sources.responses import read_landed_responses, parse_responses

# One city-level series per frequency class: credit rate, prices, output and income.
LOCAL_SERIES = (
    "Taxa_Credito_Diaria",
    "Precos_Mensal",
    "Producao_Trimestral",
    "Renda_Anual",
)


def with_latest_values(
    silver_df: DataFrame,
    responses_df: DataFrame,
    catalog_df: DataFrame,
    start_date: date = DEFAULTS.series_start,
) -> DataFrame:
    """Set each indicator to its latest valid decimal value as of the report date, with no staleness limit.

    Each series comes from its latest valid response, so a failed download does not null out its values.
    """
    parsed_df = parse_responses(
        responses_df.join(
            catalog_df.filter(F.col("serie").isin(*INDICATOR_SERIES)), "codigo"
        ),
        start_date,
    )
    valid_responses_df = parsed_df.select(
        "serie", "fetched_at", "response_id", evaluate_once("records", "defect")
    ).filter("defect IS NULL")
    records_df = keep_top_row_per_key(
        valid_responses_df, ["serie"], ["fetched_at", "response_id"]
    ).selectExpr("serie", "inline(records)")
    valid_records_df = records_df.withColumn(
        "valor", read_decimal(F.col("valor"))
    ).filter("valor IS NOT NULL")

    # There are no observations after the last fetch, so later report dates are clamped to that day.
    last_fetch_date = (
        responses_df.selectExpr("date(max(fetched_at))").first()[0] or start_date
    )
    pivot_exprs = (
        F.expr(f"max(if(serie = '{series}', valor, NULL)) AS {series.lower()}")
        for series in INDICATOR_SERIES
    )
    daily_df = (
        forward_fill(valid_records_df, ["serie"], until=last_fetch_date)
        .groupBy("data")
        .agg(*pivot_exprs)
    )
    lookup_date = F.when(
        F.col(REPORT_DATE) > last_fetch_date, last_fetch_date
    ).otherwise(F.col(REPORT_DATE))
    return (
        Lookup(daily_df, ["data"])
        .join(silver_df.drop(*INDICATORS).withColumn("data", lookup_date))
        .drop("data")
    )


def with_city_values(
    silver_df: DataFrame, observations_df: DataFrame, series: Sequence[str]
) -> DataFrame:
    """Add a string column per series with its value for the row's city as of the report date.

    A value is valid until the series' next observation. Daily values and the last value of any series
    are valid only on their own date. The series are merged into one timeline of changes per city, which
    needs only one join and no daily grid.
    """
    classified_df = observations_df.withColumn("classe", frequency_class("serie"))
    spans_df = merge_timelines(
        classified_df, ["cidade"], {name: name.lower() for name in series}
    )
    return join_as_of(silver_df, spans_df, ["cidade"], REPORT_DATE)


def with_point_in_time_value(
    silver_df: DataFrame, points_df: DataFrame, output_column: str
) -> DataFrame:
    """Add the latest valid point of one series that was fetched strictly before the report date.

    Later publications and revisions are ignored to avoid data leakage in models trained on the result.
    """
    available_df = points_df.withColumn("since", F.expr("date(fetched_at) + 1"))
    updates_df = available_df.groupBy("cidade", "since").agg(
        F.max(F.struct("data", *RECENCY_ORDER, "valor")).alias("point")
    )
    running_latest_df = updates_df.withColumn(
        "point", F.max("point").over(Window.partitionBy("cidade").orderBy("since"))
    )
    history_df = running_latest_df.selectExpr(
        "cidade",
        "since",
        "point.data AS observed_on",
        "point.fetched_at",
        f"point.valor AS {output_column}",
    )
    return join_as_of(
        silver_df, build_validity_spans(history_df, ["cidade"]), ["cidade"], REPORT_DATE
    )


def enrich_latest_known(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULTS
) -> DataFrame:
    """Enrich occurrences with each indicator's latest value, forward-filling weekend and trailing gaps.

    Returns one row per silver row, with the seven indicators as decimals. Unparseable values are skipped.
    """
    silver_df = read_silver(spark, data_dir, config, "row_id", REPORT_DATE)
    return with_latest_values(
        silver_df, *read_landed_responses(spark, data_dir), config.series_start
    )


def enrich_local_series(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULTS
) -> DataFrame:
    """Enrich occurrences with their city's daily, monthly, quarterly and annual indicators.

    Returns one row per silver row. City names must match exactly; an unmatched city or date gives nulls.
    """
    observations_df = get_current_observations(
        read_points(spark, data_dir, *LOCAL_SERIES), config.series_start
    )
    silver_df = read_silver(spark, data_dir, config, "row_id", "cidade", REPORT_DATE)
    return with_city_values(silver_df, observations_df, LOCAL_SERIES)


def enrich_point_in_time(
    spark: SparkSession,
    data_dir: str,
    config: JobConfig = DEFAULTS,
    series: str = "Precos_Mensal",
) -> DataFrame:
    """Enrich occurrences with their city's price change as it was known on the report date.

    Returns one row per silver row, with the observation date and fetch time of the matched point.
    """
    points_df = filter_valid_points(
        read_points(spark, data_dir, series), config.series_start
    )
    silver_df = read_silver(spark, data_dir, config, "row_id", "cidade", REPORT_DATE)
    return with_point_in_time_value(silver_df, points_df, series.lower())
