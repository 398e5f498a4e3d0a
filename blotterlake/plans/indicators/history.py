"""Parse the full history of series API responses and replay past lookup refreshes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotterlake.config import DEFAULTS, JobConfig
from blotterlake.functions.periods import DAILY, FREQUENCIES, frequency_class
from blotterlake.plans.indicators.lookups import get_latest_downloads, write_lookups
from blotterlake.sources.responses import read_landed_responses, parse_responses
from blotterlake.sources.scratch import checkpoint_rows
from blotterlake.sources.tables import Namespace, Table


def unpack_responses(
    responses_df: DataFrame,
    catalog_df: DataFrame,
    quarantine_table: Table,
    start_date: date,
) -> DataFrame:
    """Return one row per series, valid response and record. Quarantine other responses with a reason."""
    parsed_df = checkpoint_rows(
        parse_responses(responses_df.join(catalog_df, "codigo", "left"), start_date)
    )
    with_reason_df = parsed_df.select(
        *responses_df.columns,
        F.expr("if(serie IS NULL, 'uncatalogued', defect) AS reason"),
    )
    quarantine_table.overwrite(with_reason_df.filter("reason IS NOT NULL"))
    records_df = parsed_df.filter("serie IS NOT NULL").selectExpr(
        "response_id", "serie", "fetched_at", "inline(records)"
    )
    classified_df = records_df.withColumn("classe", frequency_class("serie"))
    return classified_df.select(
        "response_id", "serie", "data", "classe", "valor", "fetched_at"
    )


def replay_refreshes(
    namespace: Namespace,
    responses_df: DataFrame,
    catalog_df: DataFrame,
    start_date: date,
) -> DataFrame:
    """Summarise each lookup's state after every refresh and write the final lookup tables.

    A refresh consists of all responses fetched on one day and overwrites the lookups it has observations
    for. A lookup's state depends only on its latest write, so all refreshes can be computed in one pass.
    """
    responses_df = responses_df.withColumn("run_date", F.col("fetched_at").cast("date"))
    downloads_df = checkpoint_rows(
        get_latest_downloads(
            responses_df, catalog_df, start_date, per=["run_date"]
        ).drop("payload")
    )
    downloads_df = downloads_df.filter("classe IS NOT NULL AND size(records) > 0")
    writes_df = _describe_writes(downloads_df)

    last_writes_df = writes_df.groupBy("classe").agg(
        F.max("run_date").alias("run_date")
    )
    write_lookups(
        namespace,
        downloads_df.join(last_writes_df, ["classe", "run_date"], "left_semi"),
    )

    refreshes_df = (
        responses_df.select("run_date")
        .distinct()
        .selectExpr("*", f"explode(array{FREQUENCIES}) AS classe")
    )
    latest_write = F.last("write", ignorenulls=True).over(
        Window.partitionBy("classe").orderBy("run_date")
    )
    states_df = refreshes_df.join(writes_df, ["run_date", "classe"], "left").withColumn(
        "write", latest_write
    )
    return states_df.filter("write IS NOT NULL").select("run_date", "classe", "write.*")


def _describe_writes(downloads_df: DataFrame) -> DataFrame:
    anchor_sql = """min(struct(posicao, serie, size(records) AS observations,
        array_min(records.data) AS first_day, array_max(records.data) AS last_day)) AS anchor"""
    class_stats_df = downloads_df.groupBy("run_date", "classe").agg(
        F.expr(anchor_sql), F.expr("int(count(*)) AS series_count")
    )
    day_count_sql = f"if(classe = '{DAILY}', anchor.observations, datediff(anchor.last_day, anchor.first_day) + 1)"
    write_summary_sql = f"""struct(run_date AS written_on, anchor.serie AS anchor, series_count,
        bigint({day_count_sql}) AS day_count, anchor.first_day, anchor.last_day) AS write"""
    return class_stats_df.selectExpr("run_date", "classe", write_summary_sql)


def series_response_records(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULTS
) -> DataFrame:
    """Parse all fetched payloads into a long-format table of observations, quarantining invalid ones.

    A response with any validation error yields no rows and is written to ``series_responses_quarantine``.
    """
    quarantine_table = Namespace.open(spark, config.namespace).table(
        "series_responses_quarantine"
    )
    responses_df, catalog_df = read_landed_responses(spark, data_dir)
    return unpack_responses(
        responses_df, catalog_df, quarantine_table, config.series_start
    )


def indicator_refresh_replay(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULTS
) -> DataFrame:
    """Report each lookup's state after every past refresh, including those with failed downloads.

    Returns one row per refresh and lookup. A ``written_on`` before ``run_date`` means the lookup was
    stale, and a change of ``anchor`` series means its date coverage changed.
    """
    responses_df, catalog_df = read_landed_responses(spark, data_dir)
    return replay_refreshes(
        Namespace.open(spark, config.namespace),
        responses_df,
        catalog_df,
        config.series_start,
    )
