"""Audit the per-city series for conflicts, gaps and revisions that a forward fill would hide."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotterlake.config import DEFAULTS, JobConfig
from blotterlake.functions.casts import read_decimal
from blotterlake.functions.periods import DAILY, frequency_class, count_started_periods
from blotterlake.operators.frames import keep_top_row_per_key
from blotterlake.operators.lookup import Lookup
from blotterlake.operators.ordered_scan import RunningAggregate, scan_groups
from blotterlake.operators.skew import has_hot_key
from blotterlake.plans.series.points import (
    OBSERVATION_KEY,
    SERIES_KEY,
    get_current_observations,
    parse_point_dates,
    read_points,
    filter_valid_points,
)
from blotterlake.sources.tables import Namespace


def find_duplicate_dates(points: DataFrame) -> DataFrame:
    """Find series dates with multiple rows, flagging conflicting values within a single fetch."""
    # Most dates have one row. Filter them out with a plain count before the expensive distinct counts.
    raw_key = [*SERIES_KEY, "data_obs"]
    row_counts = points.groupBy(*raw_key).agg(F.count("*").alias("row_count"))
    duplicate_dates = Lookup(
        parse_point_dates(row_counts.filter("row_count > 1")).filter(
            "data IS NOT NULL"
        ),
        raw_key,
    )
    return (
        duplicate_dates.join(points, "inner")
        .groupBy(*OBSERVATION_KEY, "row_count")
        .agg(
            F.expr("count(DISTINCT point_id) AS points"),
            F.expr("count(DISTINCT struct(valor)) AS distinct_values"),
            F.expr(
                "count(DISTINCT struct(fetched_at, valor)) > count(DISTINCT fetched_at) AS same_fetch_conflict"
            ),
        )
    )


def audit_series_gaps(
    points: DataFrame, start: date = DEFAULTS.series_start
) -> DataFrame:
    """Report unparseable values, the longest gap, skipped periods and staleness in days for each series."""
    previous_date = F.lag("data").over(Window.partitionBy(*SERIES_KEY).orderBy("data"))
    observations = get_current_observations(points, start).withColumns(
        {"previous": previous_date, "classe": frequency_class("serie")}
    )
    # An observation covers the last period started since the previous one, unless it is daily and on a weekend.
    covers_period = F.expr(f"int(classe != '{DAILY}' OR weekday(data) < 5)")
    skipped_periods = F.greatest(
        count_started_periods("classe", "data")
        - count_started_periods("classe", "previous")
        - covers_period,
        F.lit(0),
    )
    audit = observations.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("observations"),
        F.min("data").alias("first_obs"),
        F.max("data").alias("last_obs"),
        F.count_if(F.isnull(read_decimal(F.col("valor")))).alias("unreadable"),
        F.max(F.datediff("data", "previous")).alias("longest_gap_days"),
        F.sum(F.when(F.isnotnull("classe"), skipped_periods))
        .cast("int")
        .alias("skipped_periods"),
    )
    last_fetch_date = points.selectExpr("date(max(fetched_at))").scalar()
    return audit.withColumn("stale_days", F.datediff(last_fetch_date, "last_obs"))


def build_value_history(
    points: DataFrame, start: date = DEFAULTS.series_start
) -> DataFrame:
    """Build an SCD Type 2 history of each observation's values, with version numbers and validity intervals."""
    is_skewed = has_hot_key(points, [*SERIES_KEY, "data_obs"])
    fetches = keep_top_row_per_key(
        filter_valid_points(points, start),
        [*OBSERVATION_KEY, "fetched_at"],
        ["point_id"],
    )
    scan_in_fetch_order = partial(
        scan_groups, keys=OBSERVATION_KEY, order=["fetched_at"], split=is_skewed
    )
    with_previous = scan_in_fetch_order(
        fetches, previous=RunningAggregate("max", F.struct("fetched_at", "valor"))
    )
    changes = with_previous.filter(
        "previous IS NULL OR NOT previous.valor <=> valor"
    ).drop("previous", "point_id")
    versions = scan_in_fetch_order(
        changes,
        earlier=RunningAggregate("sum", F.lit(1)),
        valid_to=RunningAggregate("min", F.col("fetched_at"), after=True),
    )
    return versions.selectExpr(
        *OBSERVATION_KEY,
        "int(coalesce(earlier, 0) + 1) AS version_no",
        "valor",
        "fetched_at AS valid_from",
        "valid_to",
    )


def series_duplicate_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series dates with multiple observations, which must be deduplicated before a forward fill.

    Returns one row per duplicated date, distinguishing resent rows, revisions and conflicts within a fetch.
    """
    return find_duplicate_dates(read_points(spark, data_dir))


def series_gap_audit(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULTS
) -> DataFrame:
    """Report the skipped periods, unparseable values and staleness of every series.

    Returns one row per city and series. A period is a working day, month, quarter or year, depending on
    the series' frequency class.
    """
    return audit_series_gaps(read_points(spark, data_dir), config.series_start)


def series_revision_history(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULTS
) -> DataFrame:
    """Store every published version of each observation with its validity interval.

    Overwrites the ``series_history`` table. A fetch that repeats the previous value does not create a version.
    """
    table = Namespace.open(spark, config.namespace).table("series_history")
    return table.overwrite(
        build_value_history(read_points(spark, data_dir), config.series_start)
    )
