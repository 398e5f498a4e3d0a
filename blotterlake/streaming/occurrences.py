"""Update tables incrementally as occurrence files land. Each call resumes from the last checkpoint.

No watermarks are used, because reports can arrive over a year late and some dates are off by centuries.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotterlake.config import DEFAULTS, JobConfig
from blotterlake.operators.lookup import Lookup
from blotterlake.plans.bronze.ingest import WIDENED_BRONZE_SCHEMA
from blotterlake.plans.indicators.lookups import read_landed_indicators
from blotterlake.plans.silver.rebuild import build_indicator_lookup, silver_schema
from blotterlake.plans.silver.rules import (
    EVENT_DATE,
    REPORT_KEY,
    REPORT_DATE,
    select_silver_columns,
    to_silver,
)
from blotterlake.sources.extracts import to_bronze
from blotterlake.sources.landed import DELIVERY_COLUMNS, DELIVERY_TABLES, extract_schema
from blotterlake.sources.scratch import checkpoint_rows
from blotterlake.sources.tables import Namespace, Table
from blotterlake.sources.year_table import YearTable, get_year_keys
from blotterlake.streaming.runner import (
    BATCH_ID_COLUMN,
    append_batch,
    read_landed_stream,
    run_available_now,
    upsert_greatest,
    get_upsert_table,
)

LATE_AFTER_DAYS = 30

_OFFENCE_KEY = (*REPORT_KEY, "rubrica")
_FIRST_SEEN_COLUMNS = ("delivery", "row_id", "cidade", REPORT_DATE)
_OFFENCE_SCHEMA = f"""nome_delegacia string, ano string, num_bo int, rubrica string,
    delivery int, row_id bigint, cidade string, {REPORT_DATE} date"""


def read_occurrence_stream(
    spark: SparkSession, data_dir: str, deliveries: Sequence[int] = (1,)
) -> DataFrame:
    """Stream the landed rows of the given deliveries, using the union of their declared columns."""
    columns = dict.fromkeys(
        name for delivery in deliveries for name in DELIVERY_COLUMNS[delivery]
    )
    table_names = [DELIVERY_TABLES[delivery] for delivery in deliveries]
    source_table = F.regexp_extract(
        "_metadata.file_path", rf".*/({'|'.join(table_names)})\.parquet", 1
    )
    delivery_by_table = F.map_from_arrays(F.lit(table_names), F.lit(list(deliveries)))
    return read_landed_stream(
        spark, data_dir, table_names, extract_schema(columns)
    ).withColumn("delivery", delivery_by_table[source_table])


def append_to_bronze(stream_df: DataFrame, bronze_table: YearTable) -> None:
    """Append each incoming row to bronze exactly once. New columns are added to the table schema."""
    run_available_now(
        to_bronze(stream_df), bronze_table, partial(append_batch, bronze_table)
    )


def append_to_silver(
    stream_df: DataFrame, silver_table: Table, indicators_df: DataFrame
) -> None:
    """Cast, clean and enrich incoming rows using the batch rules, and append each to silver exactly once."""
    indicator_lookup = build_indicator_lookup(indicators_df)

    def write_enriched(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(silver_table, indicator_lookup.join(batch_df), batch_id)

    run_available_now(to_silver(to_bronze(stream_df)), silver_table, write_enriched)


def update_daily_counts(stream_df: DataFrame, counts_table: Table) -> None:
    """Upsert total and late row counts per city and event date.

    ``counts_table`` must come from ``get_upsert_table``, with ``event_year`` as its period column.
    """
    is_late = F.datediff(REPORT_DATE, EVENT_DATE) > LATE_AFTER_DAYS
    totals_df = (
        select_silver_columns(stream_df, "cidade", EVENT_DATE, REPORT_DATE)
        .dropna(subset=EVENT_DATE)
        .groupBy("cidade", F.col(EVENT_DATE).alias("event_day"))
        .agg(F.count("*").alias("row_count"), F.count_if(is_late).alias("late_rows"))
        .withColumn("event_year", F.year("event_day"))
    )

    def upsert_counts(updates_df: DataFrame, batch_id: int) -> None:
        # Running totals only increase, so the highest count is the latest.
        upsert_greatest(
            counts_table, updates_df, ["event_day", "cidade"], ["row_count"]
        )

    run_available_now(totals_df, counts_table, upsert_counts, "update")


def append_new_offences(stream_df: DataFrame, offences_table: YearTable) -> None:
    """Deduplicate by report and offence, appending the first row for each key not yet in the table.

    The table itself serves as the deduplication state. A state store would have to retain every offence
    indefinitely, and would send all duplicates of an offence to a single task.
    """

    def write_new_offences(batch_df: DataFrame, batch_id: int) -> None:
        first_seen_df = batch_df.groupBy(*reversed(REPORT_KEY), "rubrica").agg(
            F.min(F.struct(*_FIRST_SEEN_COLUMNS)).alias("first")
        )
        new_df = first_seen_df.select(*_OFFENCE_KEY, "first.*")
        if offences_table.exists():
            new_df = checkpoint_rows(new_df)
            new_df = exclude_emitted_offences(
                new_df,
                offences_table.read_years(get_year_keys(new_df)).filter(
                    F.col(BATCH_ID_COLUMN) < batch_id
                ),
            )
        append_batch(offences_table, new_df, batch_id)

    run_available_now(
        select_silver_columns(stream_df, *_OFFENCE_KEY, *_FIRST_SEEN_COLUMNS),
        offences_table,
        write_new_offences,
    )


def exclude_emitted_offences(batch_df: DataFrame, emitted_df: DataFrame) -> DataFrame:
    """Drop offences that were already emitted. The history is semi-joined to the batch keys to avoid shuffling it."""
    batch_keys = Lookup(
        batch_df.select(*_OFFENCE_KEY), _OFFENCE_KEY, null_keys_match=True
    )
    emitted_keys = Lookup(
        batch_keys.join(emitted_df.select(*_OFFENCE_KEY), "left_semi"),
        _OFFENCE_KEY,
        null_keys_match=True,
    )
    return emitted_keys.join(batch_df, "left_anti")


def _get_batch_table(spark: SparkSession, config: JobConfig, name: str) -> YearTable:
    return YearTable.named(
        Namespace.open(spark, config.namespace), name, load=(BATCH_ID_COLUMN,)
    )


def stream_bronze_append(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULTS
) -> DataFrame:
    """Stream the first delivery into an append-only bronze table, stop, then resume with both deliveries.

    Returns ``<bronze table>_stream``, which contains every landed row once. No year is skipped or replaced.
    """
    bronze_table = _get_batch_table(spark, config, f"{config.bronze_table}_stream")
    for deliveries in ([1], [1, 2]):
        append_to_bronze(
            read_occurrence_stream(spark, data_dir, deliveries), bronze_table
        )
    return bronze_table.read_as(WIDENED_BRONZE_SCHEMA)


def stream_silver_enrich(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULTS
) -> DataFrame:
    """Cast, clean and enrich occurrences as they arrive, appending them to a silver table.

    Returns ``<silver table>_stream``. Enrichment uses the indicators available at the start of the call.
    """
    silver_table = Namespace.open(spark, config.namespace).table(
        f"{config.silver_table}_stream", ["file_year", BATCH_ID_COLUMN]
    )
    indicators_df = read_landed_indicators(spark, data_dir, config.series_start)
    append_to_silver(
        read_occurrence_stream(spark, data_dir), silver_table, indicators_df
    )
    return silver_table.read_as(silver_schema())


def stream_daily_city_counts(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULTS
) -> DataFrame:
    """Update daily offence counts per city as reports arrive, no matter how late.

    Returns the ``daily_city_counts`` table. ``late_rows`` counts rows reported over 30 days after the event.
    """
    counts_table = get_upsert_table(
        Namespace.open(spark, config.namespace), "daily_city_counts", "event_year"
    )
    update_daily_counts(read_occurrence_stream(spark, data_dir), counts_table)
    return counts_table.read_as(
        "cidade string, event_day date, row_count bigint, late_rows bigint"
    )


def stream_distinct_offences(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULTS
) -> DataFrame:
    """Emit each offence of a report once, deduplicating within files and across deliveries.

    Streams the deliveries in order into ``distinct_offences``, which keeps the first-seen row per offence.
    """
    offences_table = _get_batch_table(spark, config, "distinct_offences")
    for deliveries in ([1], [1, 2]):
        append_new_offences(
            read_occurrence_stream(spark, data_dir, deliveries), offences_table
        )
    return offences_table.read_as(_OFFENCE_SCHEMA)
