"""Correlations and regressions of offence counts against economic indicators, per offence category.

Rows are first aggregated to counts per period. Periods without rows count as zero.
"""

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotterlake.config import DEFAULTS, JobConfig
from blotterlake.functions.aggregates import sum_if
from blotterlake.functions.casts import read_decimal
from blotterlake.functions.periods import month_start
from blotterlake.functions.text import has_valid_names
from blotterlake.operators.lookup import Lookup
from blotterlake.operators.poisson import fit_poisson
from blotterlake.plans.indicators.lookups import INDICATORS, read_landed_indicators
from blotterlake.plans.series.points import get_month_end_values, read_points
from blotterlake.plans.silver.rules import REPORT_DATE, read_silver

MAX_LAG_MONTHS = 6
MIN_ACTIVE_DAYS = 100

_COVARIATES = ("selic", "ipca", "weekend")
_COEFFICIENTS = ("intercept", *(f"{name}_coef" for name in _COVARIATES))


def compute_lagged_correlations(
    silver_df: DataFrame, indicators_df: DataFrame, study_period: tuple[date, date]
) -> DataFrame:
    """Compute Pearson correlations between monthly counts per offence category and lagged indicator means.

    ``study_period`` is the first and last month of counts. The correlation is null if fewer than three
    months overlap or either variable is constant.
    """
    study_month = F.explode(
        F.sequence(*map(F.lit, study_period), F.expr("INTERVAL 1 MONTH"))
    )
    means_lookup = Lookup(_compute_lagged_means(indicators_df, study_month), ["month"])
    pairs_df = means_lookup.join(
        _compute_monthly_counts(silver_df, study_month)
    ).withColumn("y", F.when(F.isnotnull("x"), F.col("count")))
    is_defined = F.expr("count(x) >= 3 AND min(x) < max(x) AND min(y) < max(y)")
    pearson = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    return pairs_df.groupBy("rubrica", "indicator", "lag_months").agg(
        F.count("x").cast("int").alias("months"),
        F.when(is_defined, pearson).alias("correlation"),
    )


def _compute_lagged_means(indicators_df: DataFrame, study_month: Column) -> DataFrame:
    """Return the lagged monthly mean ``x`` for each indicator, lag and study month."""
    monthly_means_df = (
        indicators_df.unpivot("data", list(INDICATORS), "indicator", "valor")
        .groupBy("indicator", month_start("data").alias("earlier"))
        .agg(F.avg(read_decimal(F.col("valor"))).cast("double").alias("x"))
    )
    return (
        indicators_df.sparkSession.range(0, MAX_LAG_MONTHS + 1, numPartitions=1)
        .select(
            F.col("id").cast("int").alias("lag_months"),
            F.explode(F.lit(list(INDICATORS))).alias("indicator"),
        )
        .withColumn("month", study_month)
        .withColumn("earlier", F.add_months("month", -F.col("lag_months")))
        .join(monthly_means_df, ["indicator", "earlier"], "left")
    )


def _compute_monthly_counts(silver_df: DataFrame, study_month: Column) -> DataFrame:
    """Return the ``count`` per offence category and study month, filling missing months with zero."""
    month_count_entry = F.when(F.isnotnull("month"), F.struct("month", "count"))
    return (
        silver_df.filter(has_valid_names("rubrica"))
        .groupBy("rubrica", month_start(REPORT_DATE).alias("month"))
        .count()
        .groupBy("rubrica")
        .agg(F.map_from_entries(F.collect_list(month_count_entry)).alias("by_month"))
        .withColumn("month", study_month)
        .selectExpr("rubrica", "month", "coalesce(by_month[month], 0) AS count")
    )


def fit_within_city_slopes(
    silver_df: DataFrame, monthly_values_df: DataFrame, study_period: tuple[date, date]
) -> DataFrame:
    """Fit the OLS slope of monthly counts on ``value`` per offence category, with city fixed effects.

    After demeaning the values within each city, the slope is sum(x * y) / sum(x * x). Months without
    rows add nothing to the numerator, so the panel need not be zero-filled for every category.
    """
    city_window = Window.partitionBy("cidade")
    value = F.col("value")
    month_count = F.col("months")
    demeaned_df = (
        monthly_values_df.filter(
            F.col("month").between(*study_period) & value.isNotNull()
        ).withColumn("months", F.count("*").over(city_window).cast("int"))
        # Use decimal arithmetic so that a value equal to its city's mean gives exactly zero.
        .withColumn(
            "x",
            (value * month_count - F.sum(value).over(city_window)).cast("double")
            / month_count,
        )
    )
    panel_lookup = Lookup(
        demeaned_df.select("cidade", "month", "x"), ["cidade", "month"]
    )
    city_count, observation_count, sum_of_squares = panel_lookup.frame.selectExpr(
        "count(DISTINCT cidade)", "count(*)", "sum(x * x)"
    ).first()

    valid_df = silver_df.filter(has_valid_names("rubrica"))
    counts_df = panel_lookup.join(
        valid_df.groupBy(
            "rubrica", "cidade", month_start(REPORT_DATE).alias("month")
        ).count()
    )
    return counts_df.groupBy("rubrica").agg(
        F.lit(city_count).cast("bigint").alias("cities"),
        F.lit(observation_count).cast("bigint").alias("entries"),
        sum_if("x IS NOT NULL").alias("row_count"),
        F.try_divide(
            F.expr("sum(coalesce(x, 0) * count)"), F.lit(sum_of_squares or 0.0)
        ).alias("slope"),
    )


def fit_daily_count_models(
    silver_df: DataFrame,
    indicators_df: DataFrame,
    min_active_days: int = MIN_ACTIVE_DAYS,
) -> DataFrame:
    """Fit a Poisson regression of daily counts on interest rate, inflation and weekends per offence category.

    Days with identical covariates are grouped, which leaves the likelihood unchanged. There are at most
    as many groups as days in the lookups, so each category is fitted in a single task.
    """
    covariates_df = indicators_df.select(
        F.col("data").alias(REPORT_DATE),
        read_decimal(F.col("selic_meta_anual")).cast("double").alias("selic"),
        read_decimal(F.col("ipca_mensal")).cast("double").alias("ipca"),
        (F.weekday("data") >= 5).cast("double").alias("weekend"),
    )
    covariate_lookup = Lookup(covariates_df.dropna(), [REPORT_DATE])
    covariate_groups = np.array(
        sorted(covariate_lookup.frame.groupBy(*_COVARIATES).count().collect())
    )

    def fit_category(category_table: pa.Table) -> pa.Table:
        features = covariate_groups[:, :-1]
        exposure_days = covariate_groups[:, -1]
        counts_by_covariates = {
            tuple(row[name] for name in _COVARIATES): row["rows"]
            for row in category_table.to_pylist()
        }
        counts = np.array(
            [counts_by_covariates.get(tuple(covariates), 0) for covariates in features]
        )
        beta = pa.array(
            [fit_poisson(features, exposure_days, counts)], pa.list_(pa.float64())
        )
        totals = {
            "day_count": [int(exposure_days.sum())],
            "row_count": [int(counts.sum())],
        }
        return pa.table(
            {"rubrica": category_table["rubrica"][:1], **totals, "beta": beta}
        )

    daily_counts_df = (
        silver_df.filter(has_valid_names("rubrica"))
        .groupBy("rubrica", REPORT_DATE)
        .count()
    )
    fitted_df = (
        covariate_lookup.join(daily_counts_df, "inner")
        .groupBy("rubrica", *_COVARIATES)
        .agg(F.sum("count").alias("rows"), F.count("*").alias("days"))
        .withColumn("active_days", F.sum("days").over(Window.partitionBy("rubrica")))
        .filter(F.col("active_days") >= min_active_days)
        .groupBy("rubrica")
        .applyInArrow(
            fit_category,
            "rubrica string, day_count bigint, row_count bigint, beta array<double>",
        )
    )
    return fitted_df.withColumns(
        {name: F.col("beta")[i] for i, name in enumerate(_COEFFICIENTS)}
    ).drop("beta")


def indicator_lag_correlation(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULTS
) -> DataFrame:
    """Correlate monthly offence counts with each indicator at lags of up to six months.

    Returns one row per offence category, indicator and lag, with the sample size in ``months``.
    """
    silver_df = read_silver(spark, data_dir, config, "rubrica", REPORT_DATE)
    return compute_lagged_correlations(
        silver_df,
        read_landed_indicators(spark, data_dir, config.series_start),
        config.covered_months,
    )


def city_panel_regression(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULTS
) -> DataFrame:
    """Regress monthly offence counts on local employment within cities.

    Returns one row per offence category. City fixed effects keep city size from confounding the slope.
    """
    silver_df = read_silver(spark, data_dir, config, "rubrica", "cidade", REPORT_DATE)
    employment_df = get_month_end_values(
        read_points(spark, data_dir, "Emprego_Mensal"), config.series_start
    )
    return fit_within_city_slopes(silver_df, employment_df, config.covered_months)


def indicator_count_regression(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULTS
) -> DataFrame:
    """Regress daily offence counts on the interest rate target and inflation, controlling for weekends.

    Returns one row per offence category seen on at least 100 days that have both indicators. The
    coefficients come from a log-linear Poisson model and are null when not identifiable from the data.
    """
    silver_df = read_silver(spark, data_dir, config, "rubrica", REPORT_DATE)
    return fit_daily_count_models(
        silver_df, read_landed_indicators(spark, data_dir, config.series_start)
    )
