"""Nowcast of final offence counts for recent months, accounting for late-arriving reports.

Uses the actuarial chain-ladder method. Development factors between consecutive lags are estimated from
older months, and each recent month's known count is multiplied by the factors for its remaining lags.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotterlake.config import DEFAULTS, JobConfig
from blotterlake.functions.aggregates import sum_if
from blotterlake.functions.periods import month_number, month_start
from blotterlake.functions.text import has_valid_names
from blotterlake.plans.silver.rules import EVENT_DATE, REPORT_DATE, read_silver
from blotterlake.sources.scratch import checkpoint_rows

# Months below this age are estimated. Longer lags are too rare to fit individually, so they share a tail factor.
SETTLED_AFTER_MONTHS = 14
_TAIL_LAG = SETTLED_AFTER_MONTHS + 1


def nowcast_recent_months(
    silver: DataFrame, first_month: date, cut_off: date
) -> DataFrame:
    """Return the count known at the cut-off and the final ``estimate`` per category and recent event month.

    Months before ``first_month`` are excluded because the source files contain only their late reports.
    ``later_count`` counts rows reported since the cut-off and is not used in the estimate. The two counts
    sum to the month's total: rows with a null report date, or reported before the event, get lag 0.
    """
    lags = range(_TAIL_LAG)
    # ``age`` is the maximum lag observable for an event month at the cut-off.
    age = month_number(F.lit(cut_off)) - month_number(EVENT_DATE) - 1
    triangle_df = checkpoint_rows(
        silver.filter(has_valid_names("rubrica") & (F.col(EVENT_DATE) >= first_month))
        .withColumns(
            {
                "age": age,
                "lag": F.greatest(
                    month_number(REPORT_DATE) - month_number(EVENT_DATE), F.lit(0)
                ),
            }
        )
        .filter("age >= 0")
        .groupBy("rubrica", month_start(EVENT_DATE).alias("event_month"), "age", "lag")
        .count()
        .groupBy("rubrica", "event_month", "age")
        .agg(
            F.array(
                *(sum_if(f"lag <= least({lag}, age)") for lag in lags),
                sum_if("lag <= age"),
            ).alias("known"),
            sum_if("lag > age").alias("later_count"),
        )
    )
    recent_df = triangle_df.filter(F.col("age") < SETTLED_AFTER_MONTHS).join(
        _compute_development_factors(triangle_df), ["rubrica", "age"]
    )
    return recent_df.selectExpr(
        "rubrica",
        "event_month",
        "known[age] AS known_count",
        "known[age] * growth AS estimate",
        "later_count",
    )


def _compute_development_factors(triangle_df: DataFrame) -> DataFrame:
    """Compute the cumulative development factor per category and ``age``, defaulting to 1 where there is no data."""
    link_ratio = F.try_divide(
        sum_if("lag < age", "known[lag + 1]"), sum_if("lag < age", "known[lag]")
    )
    remaining_lags_window = Window.partitionBy("rubrica").orderBy(F.desc("lag"))
    return (
        triangle_df.withColumn("lag", F.explode(F.lit(list(range(_TAIL_LAG)))))
        .groupBy("rubrica", "lag")
        .agg(F.coalesce(link_ratio, F.lit(1.0)).alias("step"))
        .select(
            "rubrica",
            F.col("lag").alias("age"),
            F.product("step").over(remaining_lags_window).alias("growth"),
        )
    )


def offence_count_nowcast(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULTS
) -> DataFrame:
    """Estimate final offence counts for recent months that are still receiving late reports.

    Without this correction, the latest months always look like a fall in crime. Returns one row per category and month.
    """
    silver = read_silver(spark, data_dir, config, "rubrica", REPORT_DATE, EVENT_DATE)
    return nowcast_recent_months(silver, config.covered_months[0], config.forecast_from)
