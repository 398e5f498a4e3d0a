"""Incremental updates to a stored silver table. Unchanged partitions are not rewritten.

If its target table does not exist, each job first bootstraps it from the first download.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotterlake.config import DEFAULTS, JobConfig
from blotterlake.operators.frames import union_by_name
from blotterlake.operators.lookup import Lookup
from blotterlake.plans.indicators.lookups import (
    INDICATORS,
    build_daily_indicators,
    read_landed_indicators,
)
from blotterlake.plans.silver.rebuild import build_indicator_lookup, silver_schema
from blotterlake.plans.silver.rules import (
    COORDINATES,
    REPORT_KEY,
    REPORT_DATE,
    to_silver,
)
from blotterlake.sources.extracts import read_landed_bronze
from blotterlake.sources.responses import read_landed_responses
from blotterlake.sources.scratch import checkpoint_rows, materialise_to_parquet
from blotterlake.sources.tables import Namespace
from blotterlake.sources.year_table import (
    YEAR_KEY,
    YearTable,
    with_year_key,
    get_year_keys,
)


def refresh_year(
    silver: YearTable, bronze_file: DataFrame, year: int, indicators: Lookup
) -> None:
    """Replace one year of silver from a bronze file, keeping the table's existing columns."""
    enriched = indicators.join(to_silver(bronze_file))
    existing_columns = silver.read().columns
    silver.replace_year(
        enriched.drop(
            *(name for name in enriched.columns if name not in existing_columns)
        ),
        year,
    )


def merge_reports(target: YearTable, source: DataFrame) -> None:
    """Upsert by report key: replace all rows of matched reports, insert new reports and keep the rest.

    ``action`` is relative to the table's initial load: ``kept`` for a row from that load, ``updated`` for a
    replacement of one of its reports, and ``inserted`` for a report added since. This makes the merge idempotent.

    Reports are matched on their keys alone, and full rows are joined only with lookups of the exceptions.
    """
    years = get_year_keys(source)
    existing = target.read_years(years)
    combined = union_by_name(
        [
            existing.withColumn("incoming", F.lit(False)),
            source.withColumn("incoming", F.lit(True)),
        ]
    )
    report_flags = combined.groupBy(*REPORT_KEY).agg(
        F.expr("bool_or(incoming) AS sent"),
        F.expr("bool_or(NOT incoming) AS held"),
        F.expr("bool_or(NOT incoming AND action != 'inserted') IS TRUE AS known"),
    )
    report_flags = materialise_to_parquet(report_flags)
    new_reports = Lookup(
        report_flags.filter("sent AND NOT known").select(*REPORT_KEY, "known"),
        REPORT_KEY,
        null_keys_match=True,
    )
    merged = (
        union_by_name(
            [
                _exclude_resent_reports(existing, report_flags.filter("held")),
                new_reports.join(source).fillna({"known": True}),
            ]
        )
        .withColumn(
            "action",
            F.coalesce(
                "action", F.when(F.col("known"), "updated").otherwise("inserted")
            ),
        )
        .drop("known")
    )
    target.replace(merged, lambda partition: int(partition[YEAR_KEY]) in years)


def _exclude_resent_reports(existing: DataFrame, report_flags: DataFrame) -> DataFrame:
    """Return the existing rows whose report is not marked ``sent`` in ``report_flags``.

    A download resends nearly all reports of its open year and few from other years. To stay small, the
    lookup holds only the reports whose ``sent`` flag differs from the majority for their year.
    """
    report_flags = with_year_key(report_flags)
    year_flags = report_flags.groupBy(YEAR_KEY).agg(
        F.expr("2 * count_if(sent) > count(*) AS mostly_sent")
    )
    is_mostly_resent = F.col(YEAR_KEY).isin(
        [row[YEAR_KEY] for row in year_flags.filter("mostly_sent").collect()]
    )
    exceptions = report_flags.filter(F.col("sent") != is_mostly_resent).select(
        *REPORT_KEY, "sent"
    )
    flagged = Lookup(exceptions, REPORT_KEY, null_keys_match=True).join(existing)
    return flagged.filter(~F.coalesce("sent", is_mostly_resent)).drop("sent")


def patch_indicators(silver: YearTable, indicators: DataFrame) -> DataFrame:
    """Update silver with the given daily indicators and return the changed rows with their new values.

    Changes are detected against the stored values, so it does not matter how many refreshes the table has missed.
    """
    latest_indicators = build_indicator_lookup(
        indicators.select("data", F.struct(*INDICATORS).alias("latest"))
    )
    filled_count_sql = " + ".join(
        f"int({name} IS NULL AND latest.{name} IS NOT NULL)" for name in INDICATORS
    )
    revised_count_sql = " + ".join(
        f"int({name} IS NOT NULL AND NOT {name} <=> latest.{name})"
        for name in INDICATORS
    )
    changed = checkpoint_rows(
        latest_indicators.join(silver.read())
        .withColumns(
            {"filled": F.expr(filled_count_sql), "revised": F.expr(revised_count_sql)}
        )
        .filter("filled + revised > 0")
        .select(
            "row_id", REPORT_DATE, "latest.*", "filled", "revised", *silver.partition_by
        )
    )
    affected = latest_indicators.join(silver.read_partitions_of(changed))
    staged = silver.stage_loads(
        affected.drop(*INDICATORS).select("*", "latest.*").drop("latest")
    )
    silver.publish(staged, lambda partition: False)
    return changed.drop(*silver.partition_by)


def silver_incremental_refresh(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULTS
) -> DataFrame:
    """Load the reissued current year into silver without rebuilding the other years.

    Returns the whole table, which matches a full rebuild from the updated bronze data.
    """
    silver = YearTable.named(
        Namespace.open(spark, config.namespace), config.silver_table
    )
    indicators = build_indicator_lookup(
        read_landed_indicators(spark, data_dir, config.series_start)
    )
    if not silver.is_loaded():
        silver.overwrite(
            indicators.join(to_silver(read_landed_bronze(spark, data_dir)))
        )
    reissued = read_landed_bronze(spark, data_dir, 2).filter(
        F.col("file_year") == config.current_year
    )
    if not reissued.isEmpty():
        refresh_year(silver, reissued, config.current_year, indicators)
    return silver.read_as(f"delivery int, {silver_schema()}")


def silver_upsert_reports(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULTS
) -> DataFrame:
    """Upsert the second download into the first by report key, so that no report mixes rows from both.

    Stores full rows in ``<silver table>_merged`` and returns their main columns along with ``action``.
    """
    target = YearTable.named(
        Namespace.open(spark, config.namespace),
        f"{config.silver_table}_merged",
        load=(),
    )
    if not target.is_loaded():
        target.overwrite(
            to_silver(read_landed_bronze(spark, data_dir)).withColumn(
                "action", F.lit("kept")
            )
        )
    merge_reports(target, to_silver(read_landed_bronze(spark, data_dir, 2)))
    offence_columns = (
        REPORT_DATE,
        "cidade",
        "bairro",
        "logradouro",
        *COORDINATES,
        "rubrica",
        "natureza_apurada",
    )
    return target.read().select(
        "delivery", "row_id", *REPORT_KEY, *offence_columns, "action"
    )


def silver_indicator_patch(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULTS
) -> DataFrame:
    """Update only the silver rows whose indicators the latest refresh published, revised or withdrew.

    Returns one row per changed silver row, with its new values. ``filled`` counts changed indicators that were
    null before, and ``revised`` counts the other changes. A new table is bootstrapped as of the previous refresh.
    """
    responses, catalog = read_landed_responses(spark, data_dir)
    silver = YearTable.named(
        Namespace.open(spark, config.namespace), config.silver_table
    )
    if not silver.is_loaded():
        fetch_date = F.col("fetched_at").cast("date")
        earlier_responses = responses.filter(
            fetch_date < responses.select(F.max(fetch_date)).scalar()
        )
        previous_indicators = build_indicator_lookup(
            build_daily_indicators(earlier_responses, catalog, config.series_start)
        )
        silver.overwrite(
            previous_indicators.join(to_silver(read_landed_bronze(spark, data_dir)))
        )
    return patch_indicators(
        silver, build_daily_indicators(responses, catalog, config.series_start)
    )
