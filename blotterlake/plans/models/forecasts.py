"""Three-month forecasts from a cut-off date, with actuals for comparison.

Both models estimate each location's level from its own exponentially weighted history, and effects shared
by all locations from the overall total, which is less noisy. Rows reported on or after the cut-off are
held out and used only as actuals.
"""

from collections.abc import Mapping
from datetime import date
from statistics import median

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotterlake.config import DEFAULTS, JobConfig
from blotterlake.functions.geo import is_located, map_cell
from blotterlake.functions.periods import month_number
from blotterlake.functions.text import has_valid_names
from blotterlake.operators.frames import evaluate_once
from blotterlake.plans.silver.rules import COORDINATES, REPORT_DATE, read_silver
from blotterlake.sources.scratch import checkpoint_rows

HORIZON_MONTHS = 3

# Exponential decay factor per month, used to weight a city's history when estimating its level.
MONTHLY_DECAY = 0.9

# Candidate decay factors per quarter for estimating a cell's share; a backtest selects the best.
QUARTERLY_DECAYS = (0.9, 0.8, 0.7, 0.5, 0.3, 1.0)


def forecast_cities(
    silver: DataFrame, cut_off: date, first_month: date = DEFAULTS.covered_months[0]
) -> DataFrame:
    """Return the ``forecast``, ``actual`` and ``last_year`` counts per city and forecast month.

    A city's level is the weighted median of its seasonally adjusted monthly counts since its first report.
    This avoids biasing a new city towards zero and is robust to a month inflated by duplicate rows,
    without capping any counts. Months before ``first_month`` are not fully covered by the source files.
    """
    valid_df = silver.filter(has_valid_names("cidade")).dropna(subset=REPORT_DATE)
    monthly_df = checkpoint_rows(
        valid_df.groupBy("cidade", _month_offset(cut_off).alias("offset")).count()
    )
    start_offset = min(
        12 * (first_month.year - cut_off.year) + first_month.month - cut_off.month, -1
    )
    training_df = monthly_df.filter(F.col("offset").between(start_offset, -1))
    seasonal_factors = compute_seasonal_factors(
        dict(training_df.groupBy("offset").sum("count").collect())
    )

    def get_count(offset: Column) -> Column:
        return F.coalesce(F.col("counts")[offset], F.lit(0))

    def build_adjusted_observation(offset: Column) -> Column:
        value = get_count(offset) / F.lit(seasonal_factors)[F.pmod(offset, 12)]
        return F.struct(
            value.alias("value"), F.pow(MONTHLY_DECAY, -offset).alias("weight")
        )

    cities_df = monthly_df.groupBy("cidade").agg(
        F.min("offset").alias("first"),
        F.map_from_entries(F.collect_list(F.struct("offset", "count"))).alias("counts"),
    )
    observations = F.transform(
        F.sequence(F.greatest("first", F.lit(start_offset)), F.lit(-1)),
        build_adjusted_observation,
    )
    history_df = cities_df.filter("first < 0").select(
        "cidade", "counts", evaluate_once(F.sort_array(observations).alias("months"))
    )
    forecasts = (
        F.struct(
            F.add_months(F.lit(cut_off.replace(day=1)), months_ahead).alias(
                "forecast_month"
            ),
            (F.col("level") * seasonal_factors[months_ahead]).alias("forecast"),
            get_count(F.lit(months_ahead)).alias("actual"),
            get_count(F.lit(months_ahead - 12)).alias("last_year"),
        )
        for months_ahead in range(HORIZON_MONTHS)
    )
    return history_df.withColumn("level", _weighted_median(F.col("months"))).select(
        "cidade", F.inline(F.array(*forecasts))
    )


def compute_seasonal_factors(totals: Mapping[int, int]) -> list[float]:
    """Compute seasonal factors for the twelve months from the cut-off, given past totals keyed by month offset.

    Each year before the cut-off with data in every month contributes each month's ratio to that year's median.
    The factor is the median of these ratios and a neutral 1, which rejects an outlier given at least two years.
    """
    years = (
        [totals.get(start + month, 0) for month in range(12)]
        for start in range(-12, min([0, *totals]) - 1, -12)
    )
    ratios = [[total / median(year) for total in year] for year in years if all(year)]
    return [median(month_ratios) for month_ratios in zip([1.0] * 12, *ratios)]


def _weighted_median(sorted_items: Column) -> Column:
    """Return the first ``value`` in an ascending array at which the cumulative ``weight`` reaches half the total."""

    def merge(acc: Column, item: Column) -> Column:
        updated = F.struct(
            (acc.missing - item.weight).alias("missing"), item.value.alias("value")
        )
        return F.when(acc.missing > 0, updated).otherwise(acc)

    half_weight = (
        F.aggregate(sorted_items, F.lit(0.0), lambda acc, item: acc + item.weight) / 2
    )
    return F.aggregate(
        sorted_items,
        F.struct(half_weight.alias("missing"), F.lit(0.0).alias("value")),
        merge,
    ).value


def score_cells(silver: DataFrame, cut_off: date) -> DataFrame:
    """Return each grid cell's next-quarter forecast as ``score``, with its ``last_quarter`` and ``actual`` counts.

    Uses the decay factor whose cell shares, computed a quarter earlier, best fit the last quarter.
    """
    age = F.col("quarters_ago")
    decay_weights = {
        f"older_{i}": F.when(age > 1, F.pow(decay, age - 1))
        for i, decay in enumerate(QUARTERLY_DECAYS)
    }
    cells_df = checkpoint_rows(
        silver.filter(is_located())
        .dropna(subset=REPORT_DATE)
        .withColumn("quarters_ago", F.ceil(-_month_offset(cut_off) / HORIZON_MONTHS))
        .groupBy(*map_cell())
        .agg(
            F.count_if(age == 1).alias("last_quarter"),
            F.count_if(age == 0).alias("actual"),
            F.bool_or(age > 0).alias("has_past"),
            *(
                F.sum(weight.otherwise(0)).alias(name)
                for name, weight in decay_weights.items()
            ),
        )
        .filter("has_past")
    )
    backtests = cells_df.select(
        *(_backtest(F.col(name)).alias(name) for name in decay_weights)
    ).first()
    best_col = max(decay_weights, key=lambda name: backtests[name].fit or 0)
    score = (F.col("last_quarter") + F.col(best_col)) * backtests[best_col].scale
    return cells_df.select(
        "cell_y", "cell_x", score.alias("score"), "last_quarter", "actual"
    )


def _backtest(decayed_count: Column) -> Column:
    """Return the decayed counts' ``fit`` to the last quarter, and the ``scale`` from all counts to one quarter."""
    last_quarter = F.col("last_quarter")
    one = F.lit(1)
    fit = F.try_divide(
        F.sum(decayed_count * last_quarter),
        F.sqrt(F.sum(decayed_count * decayed_count)),
    )
    scale = F.greatest(F.sum(last_quarter), one) / F.greatest(
        F.sum(last_quarter + decayed_count), one
    )
    return F.struct(fit.alias("fit"), scale.alias("scale"))


def _month_offset(cut_off: date) -> Column:
    return month_number(REPORT_DATE) - month_number(F.lit(cut_off))


def city_month_forecast(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULTS
) -> DataFrame:
    """Forecast each city's monthly offence counts three months ahead, with actuals for comparison.

    Returns three rows per city with data before the cut-off. ``last_year`` is the seasonal naive baseline.
    """
    silver = read_silver(spark, data_dir, config, "cidade", REPORT_DATE)
    return forecast_cities(silver, config.forecast_from, config.covered_months[0])


def cell_risk_model(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULTS
) -> DataFrame:
    """Score grid cells by their expected offences in the next quarter, to direct patrols.

    Returns one row per cell with data before the cut-off. ``last_quarter`` is the naive baseline.
    """
    return score_cells(
        read_silver(spark, data_dir, config, *COORDINATES, REPORT_DATE),
        config.forecast_from,
    )
