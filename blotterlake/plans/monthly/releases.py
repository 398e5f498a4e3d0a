"""Run the monthly job as of a given date and track the history of released figures."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotterlake.config import DEFAULTS, JobConfig
from blotterlake.functions.periods import month_start
from blotterlake.operators.frames import create_local_df, union_by_name
from blotterlake.plans.indicators.lookups import get_latest_downloads
from blotterlake.plans.monthly.run import run_month
from blotterlake.plans.silver.rules import REPORT_DATE
from blotterlake.sources.extracts import Delivery, read_landed_delivery
from blotterlake.sources.responses import read_landed_responses
from blotterlake.sources.tables import Namespace, Table

# Run dates replayed by ``monthly_release_history``: one per delivery, plus one after the year rollover.
RUN_DATES = (date(2025, 10, 10), date(2025, 11, 10), date(2026, 1, 10))

_FIGURE_KEY = ("report_month", "cidade", "rubrica")
_HISTORY_SCHEMA = """run_date date, report_month date, cidade string, rubrica string,
    row_count bigint, ipca_rows bigint, revision bigint"""


def run_release(
    namespace: Namespace,
    delivery: Delivery,
    responses_df: DataFrame,
    catalog_df: DataFrame,
    config: JobConfig = DEFAULTS,
    run_date: date | None = None,
) -> None:
    """Run the monthly job as of ``run_date`` (default: today) and publish figures for all complete months.

    The year of ``run_date`` is treated as the current year, and responses fetched after that date are ignored.
    """
    run_date = run_date or date.today()
    as_of_responses_df = responses_df.filter(
        F.col("fetched_at").cast("date") <= run_date
    )
    run_month(
        namespace,
        delivery,
        get_latest_downloads(as_of_responses_df, catalog_df, config.series_start),
        config.on(run_date),
    )
    publish_figures(namespace, config, run_date)


def publish_figures(namespace: Namespace, config: JobConfig, run_date: date) -> None:
    """Count the silver table's rows by month, city and offence heading, and write them to the release history.

    Only the partition for ``run_date`` is overwritten. Releases are also recorded in the ``release_dates``
    table, because the next run could not otherwise detect an empty release.
    """
    with namespace.exclusive_run():
        history_table = _get_history_table(namespace)
        dates_table = namespace.table("release_dates", partition_by=["run_date"])
        last_full_month = config.on(run_date).last_full_month
        previous_run_date = max(
            (
                day
                for day in dates_table.partition_values("run_date")
                if day < str(run_date)
            ),
            default=None,
        )

        silver_df = namespace.layer(config.silver_table).read_as(
            f"{REPORT_DATE} date, cidade string, rubrica string, ipca_mensal string"
        )
        current_df = silver_df.withColumn(
            "report_month", month_start(REPORT_DATE)
        ).filter(F.col("report_month") <= last_full_month)
        previous_df = (
            history_table.read_as(_HISTORY_SCHEMA)
            .filter(F.col("run_date") == previous_run_date)
            .filter("row_count > 0")
        )
        input_dfs = [
            current_df.withColumn("now", F.lit(1)),
            previous_df.selectExpr(*_FIGURE_KEY, "row_count AS before"),
        ]
        revision = F.when(
            F.lit(previous_run_date is not None),
            F.expr("count(now) - coalesce(sum(before), 0)"),
        )
        figures_df = (
            union_by_name(input_dfs)
            .groupBy(F.lit(run_date).alias("run_date"), *_FIGURE_KEY)
            .agg(
                F.count("now").alias("row_count"),
                F.count("ipca_mensal").alias("ipca_rows"),
                revision.alias("revision"),
            )
        )
        history_table.replace(
            figures_df, lambda partition: partition["run_date"] == str(run_date)
        )
        dates_table.replace(
            create_local_df(
                dates_table.spark,
                [(run_date, last_full_month)],
                "run_date date, last_full_month date",
            )
        )


def _get_history_table(namespace: Namespace) -> Table:
    return namespace.table("release_history", partition_by=["run_date"])


def monthly_release_history(
    spark: SparkSession,
    data_dir: str,
    config: JobConfig = DEFAULTS,
    run_dates: tuple[date, ...] = RUN_DATES,
) -> DataFrame:
    """Replay the monthly job across a year boundary and show how each release revised the figures.

    The first run uses the first delivery and all later runs use the second. Returns ``release_history``, with one
    row per figure present in a release or its predecessor. ``revision`` is null in the first release.
    """
    namespace = Namespace.open(spark, config.namespace)
    first_delivery = read_landed_delivery(spark, data_dir)
    second_delivery = read_landed_delivery(spark, data_dir, 2, after=first_delivery)
    for run_number, run_date in enumerate(run_dates, start=1):
        delivery = (
            first_delivery
            if run_number == 1
            else replace(second_delivery, number=run_number)
        )
        run_release(
            namespace,
            delivery,
            *read_landed_responses(spark, data_dir),
            config,
            run_date,
        )
    return _get_history_table(namespace).read_as(_HISTORY_SCHEMA)
