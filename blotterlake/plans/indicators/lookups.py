"""The four date-keyed lookup tables of national economic series: daily, monthly, quarterly, annual."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotterlake.config import DEFAULTS, JobConfig
from blotterlake.functions.names import quote_identifier
from blotterlake.functions.periods import FREQUENCIES, frequency_class
from blotterlake.operators.daily_fill import pivot_on_anchor
from blotterlake.operators.frames import (
    keep_top_row_per_key,
    create_local_df,
    union_by_name,
    align_to_schema,
)
from blotterlake.session import side_by_side
from blotterlake.sources.responses import read_landed_responses, parse_responses
from blotterlake.sources.scratch import checkpoint_rows
from blotterlake.sources.tables import Namespace, PlainTable, Table

log = logging.getLogger(__name__)

# Series included as columns in silver: interest rates, inflation indices and GDP.
INDICATOR_SERIES = (
    "SELIC_Meta_Anual",
    "PIB_Anual_Corrente",
    "IPCA_Mensal",
    "IGP_M_Mensal",
    "INCC_Mensal",
    "PIB_Trimestral_Real",
    "SELIC_Efetiva_Diaria",
)
INDICATORS = tuple(series.lower() for series in INDICATOR_SERIES)
INDICATOR_SCHEMA = ", ".join(f"{name} string" for name in INDICATORS)

_STACKED_SCHEMA = f"classe string, data date, {INDICATOR_SCHEMA}"
_SKIP_REASON_SQL = """CASE
    WHEN classe IS NULL THEN 'no_frequency_class'
    WHEN response_id IS NULL THEN 'no_response'
    WHEN size(records) = 0 THEN coalesce(defect, 'no_records_in_bounds')
END"""


def get_latest_downloads(
    responses_df: DataFrame,
    catalog_df: DataFrame,
    start_date: date,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return each catalogued series with its ``classe`` and latest parsed response, grouped by ``per`` if given.

    Superseded responses are dropped before any payload is parsed.
    """
    latest_df = keep_top_row_per_key(
        responses_df, [*per, "codigo"], ["fetched_at", "response_id"]
    )
    classified_df = catalog_df.withColumn("classe", frequency_class("serie"))
    return parse_responses(classified_df.join(latest_df, "codigo", "left"), start_date)


def build_stacked_lookups(
    downloads_df: DataFrame, series_names: Sequence[str] = INDICATOR_SERIES
) -> DataFrame:
    """Build all lookups as one DataFrame keyed by ``classe`` and date ``data``, with a string column per series."""
    observations_df = downloads_df.filter("classe IS NOT NULL").selectExpr(
        "classe", "serie", "posicao", "inline(records)"
    )
    return pivot_on_anchor(
        observations_df, ["classe"], {name: name.lower() for name in series_names}
    ).drop("anchor")


def merge_lookups_by_day(stacked_df: DataFrame) -> DataFrame:
    """Merge stacked lookups into one row per day, so that callers need one join instead of four."""
    agg_exprs = (
        F.expr(f"max({quote_identifier(name)}) AS {quote_identifier(name)}")
        for name in stacked_df.drop("classe", "data").columns
    )
    return stacked_df.groupBy("data").agg(*agg_exprs)


def build_daily_indicators(
    responses_df: DataFrame, catalog_df: DataFrame, start_date: date
) -> DataFrame:
    """Build the seven indicators' daily lookup values from responses, without writing the lookup tables."""
    return merge_lookups_by_day(
        build_stacked_lookups(
            get_latest_downloads(responses_df, catalog_df, start_date)
        )
    )


def get_lookup_table(namespace: Namespace, frequency: str) -> Table | PlainTable:
    """Return the lookup table for a frequency class."""
    return namespace.layer(f"indicators_{frequency}")


def write_lookups(namespace: Namespace, downloads_df: DataFrame) -> dict[str, str]:
    """Overwrite the lookup table of each frequency class that has observations, leaving the others unchanged.

    Returns:
        The skip reason for each skipped series. A skipped series never blocks the others.
    """
    downloads_df = checkpoint_rows(
        downloads_df.drop("payload").withColumn("left_out", F.expr(_SKIP_REASON_SQL))
    )
    catalog_rows = sorted(
        downloads_df.select("posicao", "serie", "classe", "left_out").collect()
    )
    skip_reasons = {
        series.serie: series.left_out for series in catalog_rows if series.left_out
    }
    for name, reason in skip_reasons.items():
        level = logging.INFO if reason == "no_frequency_class" else logging.WARNING
        log.log(level, "Series %s left out: %s", name, reason)

    valid_series = [series for series in catalog_rows if not series.left_out]
    stacked_df = checkpoint_rows(
        build_stacked_lookups(downloads_df, [series.serie for series in valid_series])
    )

    def write_lookup(frequency: str) -> None:
        columns = (
            quote_identifier(series.serie.lower())
            for series in valid_series
            if series.classe == frequency
        )
        # The forward fill leaves each class in a single partition, so this writes one sorted file.
        lookup_df = (
            stacked_df.filter(f"classe = '{frequency}'")
            .select("data", *columns)
            .sortWithinPartitions("data")
        )
        get_lookup_table(namespace, frequency).overwrite(lookup_df)

    with side_by_side(
        namespace.spark, write_lookup, {series.classe for series in valid_series}
    ) as futures:
        for future in futures.values():
            future.result()
    return skip_reasons


def read_stored_lookups(namespace: Namespace) -> DataFrame:
    """Read and union the lookup tables. All seven indicator columns are always present, even if entirely null."""
    tables = {
        frequency: get_lookup_table(namespace, frequency) for frequency in FREQUENCIES
    }
    lookup_dfs = [
        table.read().selectExpr("*", f"'{name}' AS classe")
        for name, table in tables.items()
        if table.exists()
    ]
    return union_by_name(
        [create_local_df(namespace.spark, [], _STACKED_SCHEMA), *lookup_dfs]
    )


def read_landed_downloads(
    spark: SparkSession, data_dir: str, start_date: date = DEFAULTS.series_start
) -> DataFrame:
    """Read the latest download of each series from ``data_dir``."""
    return get_latest_downloads(*read_landed_responses(spark, data_dir), start_date)


def read_landed_indicators(
    spark: SparkSession, data_dir: str, start_date: date = DEFAULTS.series_start
) -> DataFrame:
    """Return the seven indicators by day, built from the responses in ``data_dir``."""
    return build_daily_indicators(*read_landed_responses(spark, data_dir), start_date)


def indicator_lookups_build(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULTS
) -> DataFrame:
    """Build the four lookup tables from the latest downloads and return their union.

    Monthly, quarterly and annual values are forward-filled up to their series' last observation. Each
    ``indicators_<class>`` table has the dates of its first (anchor) series and a string column per series.
    """
    namespace = Namespace.open(spark, config.namespace)
    write_lookups(
        namespace, read_landed_downloads(spark, data_dir, config.series_start)
    )
    return align_to_schema(read_stored_lookups(namespace), _STACKED_SCHEMA)
