"""Offence counts over time.

Window functions run over per-period aggregates rather than raw rows, so window partition size is
bounded by the number of periods regardless of city size.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotterlake.config import DEFAULTS, JobConfig
from blotterlake.functions.periods import month_number, month_start
from blotterlake.functions.text import has_valid_names
from blotterlake.plans.silver.rules import (
    EVENT_DATE,
    EVENT_TIME,
    REPORT_DATE,
    read_silver,
)

TRAILING_DAYS = (7, 28)

# Weekly spike thresholds: minimum row count, and standard deviations above the mean of the preceding weeks.
SPIKE_MIN_ROWS = 5
SPIKE_DEVIATIONS = 3
BASELINE_WEEKS = 8


def compute_year_over_year(silver: DataFrame) -> DataFrame:
    """Compare monthly and year-to-date row counts with the prior year, per city, category and report month."""
    dated_df = silver.dropna(subset=REPORT_DATE)
    monthly_df = dated_df.groupBy(
        "cidade", "rubrica", month_start(REPORT_DATE).alias("month")
    ).count()
    # Emit each month again, shifted forward 12 months, to supply the prior-year count.
    stack_expr = "stack(2, month, count, 0L, add_months(month, 12), 0L, count) AS (report_month, row_count, prior)"
    ytd_window = Window.partitionBy(
        "cidade", "rubrica", F.year("report_month")
    ).orderBy("report_month")
    prior_count = F.sum("prior").over(ytd_window.rangeBetween(0, 0))
    comparison_df = monthly_df.selectExpr("cidade", "rubrica", stack_expr).withColumns(
        {
            "prior_count": prior_count,
            "change_ratio": F.try_divide(F.col("row_count") - prior_count, prior_count),
            "ytd_count": F.sum("row_count").over(ytd_window),
            "prior_ytd_count": F.sum("prior").over(ytd_window),
        }
    )
    return comparison_df.filter("row_count > 0").drop("prior")


def compute_trailing_totals(silver: DataFrame) -> DataFrame:
    """Compute zero-filled daily counts and rolling 7- and 28-day totals per city, omitting days where all are 0."""
    city_window = Window.partitionBy("cidade").orderBy("day")
    fill_end_day = (
        F.least(F.lead("day").over(city_window), F.col("day") + max(TRAILING_DAYS)) - 1
    )
    totals = (
        F.sum("row_count").over(city_window.rangeBetween(1 - n, 0)).alias(f"last_{n}")
        for n in TRAILING_DAYS
    )
    return (
        silver.dropna(subset=EVENT_DATE)
        .groupBy("cidade", F.unix_date(EVENT_DATE).alias("day"))
        .count()
        .withColumn("last_quiet_day", fill_end_day)
        .selectExpr(
            "cidade", "count", "posexplode(sequence(day, last_quiet_day)) AS (age, day)"
        )
        .withColumn("row_count", F.expr("if(age = 0, count, 0)"))
        .select(
            "cidade",
            F.date_from_unix_date("day").alias("event_day"),
            "row_count",
            *totals,
        )
    )


def count_by_weekday_and_hour(silver: DataFrame) -> DataFrame:
    """Count rows per category, weekday (Monday is 1) and hour, with their share of the category's timestamped rows."""
    time_cols = (F.weekday(EVENT_TIME) + 1).alias("weekday"), F.hour(EVENT_TIME).alias(
        "hour_of_day"
    )
    hourly_df = silver.groupBy("rubrica", *time_cols).agg(
        F.count("*").alias("row_count")
    )
    count_with_time = F.when(F.isnotnull("weekday"), F.col("row_count"))
    return hourly_df.withColumn(
        "share",
        count_with_time / F.sum(count_with_time).over(Window.partitionBy("rubrica")),
    )


def build_delay_triangle(silver: DataFrame) -> DataFrame:
    """Compute incremental and cumulative row counts per category, event month and reporting lag in months."""
    lag = month_number(REPORT_DATE) - month_number(EVENT_DATE)
    cohort_window = Window.partitionBy("rubrica", "event_month")
    return (
        silver.filter(F.col(REPORT_DATE) >= F.col(EVENT_DATE))
        .groupBy(
            "rubrica",
            month_start(EVENT_DATE).alias("event_month"),
            lag.alias("lag_months"),
        )
        .agg(F.count("*").alias("row_count"))
        .withColumn(
            "known_count", F.sum("row_count").over(cohort_window.orderBy("lag_months"))
        )
        .withColumn(
            "known_share", F.col("known_count") / F.sum("row_count").over(cohort_window)
        )
    )


def detect_weekly_spikes(silver: DataFrame) -> DataFrame:
    """Return the weeks whose count is anomalously high against the rolling baseline for that city and category."""
    weekly_df = (
        silver.filter(has_valid_names("cidade", "rubrica"))
        .dropna(subset=EVENT_DATE)
        .groupBy(
            "cidade",
            "rubrica",
            F.date_sub(EVENT_DATE, F.weekday(EVENT_DATE)).alias("week_start"),
        )
        .agg(F.count("*").alias("row_count"))
    )
    series_window = Window.partitionBy("cidade", "rubrica").orderBy(
        F.unix_date("week_start")
    )
    baseline = F.collect_list("row_count").over(
        series_window.rangeBetween(-7 * BASELINE_WEEKS, -7)
    )
    # Multiply the inequality by the number of weeks and square it so that it needs only integer arithmetic.
    n, int_type = BASELINE_WEEKS, "decimal(38,0)"
    return (
        weekly_df.withColumn("baseline", baseline)
        .filter(F.col("row_count") >= SPIKE_MIN_ROWS)
        .withColumn(
            "total",
            F.expr(f"aggregate(baseline, 0::{int_type}, (sum, rows) -> sum + rows)"),
        )
        .withColumn(
            "squares",
            F.expr(
                f"aggregate(baseline, 0::{int_type}, (sum, rows) -> sum + rows::{int_type} * rows)"
            ),
        )
        .selectExpr(
            "*",
            f"{n} * row_count - total AS excess",
            f"{n} * squares - total * total AS variance",
        )
        .filter(f"excess > 0 AND excess * excess > {SPIKE_DEVIATIONS**2} * variance")
        .selectExpr(
            *weekly_df.columns,
            f"double(total) / {n} AS baseline_mean",
            f"sqrt(variance) / {n} AS baseline_sd",
        )
    )


def year_over_year_change(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULTS
) -> DataFrame:
    """Compare monthly and year-to-date offence counts with the prior year, per city and category.

    Returns one row per report month with data. ``change_ratio`` is null if the prior-year count is zero.
    """
    return compute_year_over_year(
        read_silver(spark, data_dir, config, "cidade", "rubrica", REPORT_DATE)
    )


def rolling_daily_counts(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULTS
) -> DataFrame:
    """Build a daily offence series per city with trailing 7-day and 28-day totals.

    Counts are by event date. Days with no offences are included as long as their 28-day total is non-zero.
    """
    return compute_trailing_totals(
        read_silver(spark, data_dir, config, "cidade", EVENT_DATE)
    )


def weekday_hour_profile(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULTS
) -> DataFrame:
    """Compute the distribution of each offence category by weekday and hour.

    Times are used as recorded. Rows with a null time form one group per category, with a null ``share``.
    """
    return count_by_weekday_and_hour(
        read_silver(spark, data_dir, config, "rubrica", EVENT_TIME)
    )


def reporting_delay_triangle(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULTS
) -> DataFrame:
    """Break down each month's offences by reporting lag, to show how complete recent figures are.

    Returns one row per category, event month and lag in calendar months. Rows with a report date
    before the event date are excluded.
    """
    return build_delay_triangle(
        read_silver(spark, data_dir, config, "rubrica", REPORT_DATE, EVENT_DATE)
    )


def weekly_spike_alerts(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULTS
) -> DataFrame:
    """Flag spikes in weekly offence counts per city and category.

    A week is flagged if it has at least five rows and is more than three standard deviations above
    the mean of the preceding eight weeks. Weeks with no rows count as zero.
    """
    return detect_weekly_spikes(
        read_silver(spark, data_dir, config, "cidade", "rubrica", EVENT_DATE)
    )
