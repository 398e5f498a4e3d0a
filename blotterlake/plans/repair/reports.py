"""Aggregate offence rows into police reports and detect events that were reported twice."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from blotterlake.config import DEFAULTS, JobConfig
from blotterlake.functions.text import has_valid_names, nullify_placeholders
from blotterlake.operators.folding import normalize_text_columns
from blotterlake.operators.lookup import Lookup
from blotterlake.plans.silver.rules import (
    EVENT_DATE,
    EVENT_TIME,
    REPORT_KEY,
    REPORT_DATE,
    read_silver,
)
from blotterlake.sources.scratch import checkpoint_rows
from blotterlake.sources.tables import Namespace

SAME_EVENT_SECONDS = 3600

_LEAD_COLUMNS = (EVENT_DATE, "cidade", "bairro", "latitude", "longitude")
_NAME_COLUMNS = ("nome_delegacia", "cidade", "logradouro", "rubrica")
_MATCH_KEY = ("numero_logradouro", "logradouro", "cidade", "rubrica")
_ENTRY_KEY = (*_MATCH_KEY, "nome_delegacia", "second")
_WINDOWS_PER_BLOCK = 12


def collapse_reports(silver_df: DataFrame) -> DataFrame:
    """Return one row per report, with its distinct offences and the dates and location of its earliest-reported row."""
    reports_df = silver_df.groupBy(*reversed(REPORT_KEY)).agg(
        F.count("*").alias("row_count"),
        F.sort_array(F.collect_set(nullify_placeholders("rubrica"))).alias("offences"),
        F.min(
            F.struct(F.isnull(REPORT_DATE), REPORT_DATE, "row_id", *_LEAD_COLUMNS)
        ).alias("lead"),
    )
    lead_fields = (f"lead.{name}" for name in (REPORT_DATE, *_LEAD_COLUMNS))
    return reports_df.selectExpr(
        *REPORT_KEY, "row_count", "offences", "lead.row_id AS lead_row_id", *lead_fields
    )


def find_cross_station_duplicates(
    silver_df: DataFrame, tolerance_seconds: int = SAME_EVENT_SECONDS
) -> DataFrame:
    """Find rows whose offence was also registered by another station for the same address within ``tolerance_seconds``.

    Matches are counted without enumerating pairs. Rows are pre-aggregated to one entry per station and second,
    then each address's entries are partitioned into overlapping time blocks and counted with window functions.
    """
    prepared_df = checkpoint_rows(_prepare_match_rows(silver_df))
    entries_df = prepared_df.groupBy(*_ENTRY_KEY).agg(
        F.count("*").alias("rows"), F.min("row_id").alias("first_row_id")
    )

    def get_block_id(offset: int) -> Column:
        return F.floor(
            (F.col("second") + offset) / (_WINDOWS_PER_BLOCK * tolerance_seconds)
        )

    block_window = Window.partitionBy("block", *_MATCH_KEY)
    station_window = Window.partitionBy("block", *_MATCH_KEY, "nome_delegacia")
    multi_station_df = (
        entries_df.withColumn(
            "block",
            F.explode(
                F.sequence(
                    get_block_id(-tolerance_seconds), get_block_id(tolerance_seconds)
                )
            ),
        )
        .withColumn(
            "several_stations",
            F.min("nome_delegacia").over(block_window)
            != F.max("nome_delegacia").over(block_window),
        )
        .filter("several_stations")
    )
    matched_df = (
        _with_nearest_match(multi_station_df, block_window)
        .withColumn(
            "match_count",
            _count_rows_within(tolerance_seconds, block_window)
            - _count_rows_within(tolerance_seconds, station_window),
        )
        .filter((F.col("match_count") > 0) & (F.col("block") == get_block_id(0)))
        .select(*_ENTRY_KEY, "rows", "match_count", "nearest.*")
    )
    duplicates_df = Lookup(matched_df, _ENTRY_KEY, weight="rows").join(
        prepared_df, "inner"
    )
    return duplicates_df.select(
        "row_id", "match_count", "nearest_row_id", "seconds_apart"
    )


def _prepare_match_rows(silver_df: DataFrame) -> DataFrame:
    """Keep rows with a complete address and event time, normalize names and convert the time to epoch seconds."""
    complete_df = (
        silver_df.filter(has_valid_names(*_NAME_COLUMNS))
        .filter("numero_logradouro > 0")
        .dropna(subset=EVENT_TIME)
    )
    epoch_seconds = F.expr(
        f"bigint({EVENT_TIME} - TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    ).alias("second")
    return normalize_text_columns(
        checkpoint_rows(
            complete_df.select(
                "row_id", "numero_logradouro", epoch_seconds, *_NAME_COLUMNS
            )
        ),
        _NAME_COLUMNS,
    )


def _count_rows_within(tolerance_seconds: int, window: WindowSpec) -> Column:
    """Count the rows within ``tolerance_seconds`` of the current entry.

    Uses a difference of running sums, which takes linear time, unlike a sliding window frame.
    """

    def count_up_to(offset: int) -> Column:
        cumulative_window = window.orderBy("second").rangeBetween(
            Window.unboundedPreceding, offset
        )
        return F.coalesce(F.sum("rows").over(cumulative_window), F.lit(0))

    return count_up_to(tolerance_seconds) - count_up_to(-tolerance_seconds - 1)


def _with_nearest_match(entries_df: DataFrame, block_window: WindowSpec) -> DataFrame:
    """Add ``nearest``: the seconds to the closest entry from another station, and that entry's lowest ``row_id``."""
    entry = F.struct("second", "first_row_id")
    station = F.col("nome_delegacia")
    for side, sort_order in (("earlier", F.asc), ("later", F.desc)):
        ordered_window = block_window.orderBy(
            sort_order("second"), F.desc("first_row_id")
        )
        # The closest entry from another station immediately precedes this station's run of consecutive entries.
        entry_before_run = F.when(
            F.lag(station).over(ordered_window) != station,
            F.lag(entry).over(ordered_window),
        )
        entries_df = entries_df.withColumn(side, entry_before_run)
        entries_df = entries_df.withColumn(
            side, F.last(side, ignorenulls=True).over(ordered_window)
        )
    entries_df = entries_df.withColumn(
        "simultaneous",
        F.min(entry).over(block_window.orderBy("second").rangeBetween(0, 0)),
    )

    def build_candidate(other_entry: Column) -> Column:
        seconds_apart = (
            F.abs(other_entry["second"] - F.col("second"))
            .cast("int")
            .alias("seconds_apart")
        )
        is_other_entry = other_entry["first_row_id"] != F.col("first_row_id")
        return F.when(
            is_other_entry,
            F.struct(
                seconds_apart, other_entry["first_row_id"].alias("nearest_row_id")
            ),
        )

    candidates = (
        build_candidate(F.col(side)) for side in ("earlier", "later", "simultaneous")
    )
    return entries_df.withColumn("nearest", F.least(*candidates))


def reports_collapse(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULTS
) -> DataFrame:
    """Write one row per police report, giving the silver layer a table with a unique key.

    Overwrites the ``reports`` table. All dates and location fields come from the report's earliest-reported row.
    """
    silver_df = read_silver(
        spark,
        data_dir,
        config,
        "row_id",
        *REPORT_KEY,
        "rubrica",
        REPORT_DATE,
        *_LEAD_COLUMNS,
    )
    return (
        Namespace.open(spark, config.namespace)
        .table("reports")
        .overwrite(collapse_reports(silver_df))
    )


def double_registrations(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULTS
) -> DataFrame:
    """Flag offences that were probably registered at two stations, for example online and in person.

    Returns each row that matches a row from another station on address and offence heading within one hour,
    ignoring accents and spacing. The result includes the match count and the match closest in time.
    """
    silver_df = read_silver(
        spark,
        data_dir,
        config,
        "row_id",
        *_NAME_COLUMNS,
        "numero_logradouro",
        EVENT_TIME,
    )
    return find_cross_station_duplicates(silver_df)
