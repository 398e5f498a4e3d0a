"""Offence and report totals by place, station and offence category (``rubrica``).

Every job aggregates before any join or window, so partial aggregation reduces a skewed city or category
to a few counts per task before the shuffle.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotterlake.config import DEFAULTS, JobConfig
from blotterlake.functions.casts import read_decimal
from blotterlake.functions.periods import month_start
from blotterlake.functions.text import has_valid_names, cleaned
from blotterlake.operators.as_of import in_span, build_validity_spans
from blotterlake.operators.frames import keep_top_row_per_key
from blotterlake.operators.lookup import Lookup
from blotterlake.plans.indicators.lookups import read_landed_indicators
from blotterlake.plans.series.points import get_current_observations, read_points
from blotterlake.plans.silver.rules import REPORT_KEY, REPORT_DATE, read_silver
from blotterlake.sources.scratch import checkpoint_rows
from blotterlake.sources.tables import Namespace

TOP_STREETS = 10

_HIERARCHY = ("ano", "nome_departamento", "nome_seccional", "nome_delegacia")


def count_reports(silver: DataFrame, *keys: str) -> DataFrame:
    """Return the ``row_count`` and the exact number of distinct ``reports`` per group."""
    reports_df = silver.groupBy(*dict.fromkeys([*keys, *REPORT_KEY])).count()
    return reports_df.groupBy(*keys).agg(
        F.sum("count").alias("row_count"), F.count("*").alias("reports")
    )


def compute_monthly_totals(silver: DataFrame, indicators_df: DataFrame) -> DataFrame:
    """Count rows and reports per month, city and category, and join the month-start inflation and interest rates."""
    rate_cols = (
        read_decimal(F.col(name)).alias(name)
        for name in ("ipca_mensal", "selic_meta_anual")
    )
    rates_df = indicators_df.filter("day(data) = 1").select(
        F.col("data").alias("report_month"), *rate_cols
    )
    offences_df = silver.withColumn("report_month", month_start(REPORT_DATE))
    return Lookup(rates_df, ["report_month"]).join(
        count_reports(offences_df, "report_month", "cidade", "rubrica")
    )


def compute_hierarchy_totals(silver: DataFrame) -> DataFrame:
    """Roll up row and exact distinct report counts, from ``depth`` 0 (grand total) to depth 4 (station).

    A report's rows may span several departments or sections. Flagging its first occurrence overall and
    within each department makes the counts additive, whereas a distinct count per level would shuffle
    every report five times.
    """
    unit_cols = ("nome_departamento", "nome_seccional")
    report_window = Window.partitionBy(*reversed(REPORT_KEY)).orderBy(*unit_cols)
    is_first = F.row_number().over(report_window) == 1
    same_department = (
        F.lag("nome_departamento")
        .over(report_window)
        .eqNullSafe(F.col("nome_departamento"))
    )
    stations_df = (
        silver.withColumns({name: cleaned(name) for name in unit_cols})
        .groupBy(*_HIERARCHY, "num_bo")
        .count()
        .withColumns(
            {
                "first_overall": is_first,
                "first_in_department": is_first | ~same_department,
            }
        )
        .groupBy(*_HIERARCHY)
        .agg(
            F.sum("count").alias("row_count"),
            F.count_if("first_overall").alias("overall"),
            F.count_if("first_in_department").alias("in_department"),
            F.count("*").alias("in_section"),
        )
    )
    rollup_df = stations_df.rollup(*_HIERARCHY).agg(
        (len(_HIERARCHY) - F.bit_count(F.grouping_id())).alias("depth"),
        *(
            F.sum(name).alias(name)
            for name in ("row_count", "overall", "in_department", "in_section")
        ),
    )
    reports_expr = "CASE WHEN depth < 2 THEN overall WHEN depth = 2 THEN in_department ELSE in_section END AS reports"
    return rollup_df.selectExpr("depth", *_HIERARCHY, "row_count", reports_expr)


def rank_top_streets(silver: DataFrame, top_n: int = TOP_STREETS) -> DataFrame:
    """Return each city's top streets by report count, with their cumulative share of the city total."""
    streets_df = count_reports(
        silver.filter(has_valid_names("cidade", "logradouro")), "cidade", "logradouro"
    ).drop("row_count")
    rank_window = Window.partitionBy("cidade").orderBy(F.desc("reports"), "logradouro")
    # A rank-only window lets Spark apply the top-N limit in each task before the shuffle.
    top_df = streets_df.withColumn(
        "street_rank", F.row_number().over(rank_window)
    ).filter(F.col("street_rank") <= top_n)
    city_totals_df = streets_df.groupBy("cidade").agg(
        F.sum("reports").alias("city_reports")
    )
    share = (F.sum("reports").over(rank_window) / F.col("city_reports")).alias(
        "cumulative_share"
    )
    return top_df.join(city_totals_df, "cidade").select(
        "cidade", "street_rank", "logradouro", "reports", share
    )


def compute_yearly_rates(silver: DataFrame, populations_df: DataFrame) -> DataFrame:
    """Count rows per city, year and category, with the rate per 100,000 based on the population as of that year."""
    population = read_decimal(F.col("valor")).alias("population")
    observations_df = populations_df.select(
        "cidade", F.year("data").alias("since"), "data", population
    ).filter("population > 0")
    spans_df = build_validity_spans(
        keep_top_row_per_key(observations_df, ["cidade", "since"], ["data"]), ["cidade"]
    )
    totals_df = (
        silver.dropna(subset=REPORT_DATE)
        .groupBy("cidade", F.year(REPORT_DATE).alias("report_year"), "rubrica")
        .agg(F.count("*").alias("row_count"))
    )
    joined_df = Lookup(spans_df, ["cidade"]).join(
        totals_df, "left", in_span("report_year")
    )
    return joined_df.selectExpr(
        *totals_df.columns, "population", "1e5 * row_count / double(population) AS rate"
    )


def compute_registration_flows(silver: DataFrame) -> DataFrame:
    """Count reports per responsible and registering station, with their share of the responsible station's total."""
    station_cols = ("responsible", "nome_delegacia")
    valid_df = silver.withColumn(
        "responsible", cleaned("nome_delegacia_circunscricao")
    ).filter(has_valid_names(*station_cols))
    flows_df = checkpoint_rows(count_reports(valid_df, *station_cols).drop("row_count"))
    totals_lookup = Lookup(
        flows_df.groupBy("responsible").agg(F.sum("reports").alias("total")),
        ["responsible"],
    )
    return totals_lookup.join(flows_df).selectExpr(
        "responsible",
        "nome_delegacia AS registered_at",
        "reports",
        "reports / total AS share",
    )


def compute_heading_cooccurrence(silver: DataFrame) -> DataFrame:
    """Compute joint and individual report counts and lift for each pair of categories that co-occur in a report.

    Reports are first aggregated by category set, which has low cardinality, so pairs are generated
    once per distinct set rather than once per report or row.
    """
    itemsets_df = checkpoint_rows(
        silver.filter(has_valid_names("rubrica"))
        .groupBy(*reversed(REPORT_KEY))
        .agg(F.sort_array(F.collect_set("rubrica")).alias("headings"))
        .groupBy("headings")
        .count()
    )
    exploded_df = itemsets_df.selectExpr(
        "*", "posexplode(headings) AS (position, rubrica)"
    )
    totals_lookup = Lookup(
        exploded_df.groupBy("rubrica").agg(F.sum("count").alias("reports")), ["rubrica"]
    )
    pairs_df = (
        exploded_df.withColumn(
            "rubrica_b",
            F.expr("explode(slice(headings, position + 2, size(headings)))"),
        )
        .groupBy(F.col("rubrica").alias("rubrica_a"), "rubrica_b")
        .agg(F.sum("count").alias("reports_both"))
    )
    for side in "ab":
        keyed_df = pairs_df.withColumn("rubrica", F.col(f"rubrica_{side}"))
        pairs_df = (
            totals_lookup.join(keyed_df)
            .withColumnRenamed("reports", f"reports_{side}")
            .drop("rubrica")
        )
    expected_count = (
        F.expr("double(reports_a) * reports_b")
        / itemsets_df.select(F.sum("count")).scalar()
    )
    return pairs_df.withColumn("lift", F.col("reports_both") / expected_count)


def monthly_crime_mart(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULTS
) -> DataFrame:
    """Write monthly offence counts per city and category, with that month's inflation and interest rates.

    Overwrites the ``monthly_crime`` table. Rows with a null date or name form their own groups, so the
    counts reconcile with silver.
    """
    silver = read_silver(
        spark, data_dir, config, *REPORT_KEY, REPORT_DATE, "cidade", "rubrica"
    )
    mart_df = compute_monthly_totals(
        silver, read_landed_indicators(spark, data_dir, config.series_start)
    )
    return (
        Namespace.open(spark, config.namespace)
        .table("monthly_crime")
        .overwrite(mart_df)
    )


def police_hierarchy_totals(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULTS
) -> DataFrame:
    """Count offences and reports by year, department, section and station, with subtotals.

    ``depth`` is the number of grouping columns, which distinguishes a subtotal from a group with a null name.
    """
    return compute_hierarchy_totals(
        read_silver(spark, data_dir, config, *_HIERARCHY, "num_bo")
    )


def top_streets_per_city(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULTS
) -> DataFrame:
    """Rank each city's top ten streets by report count to show how concentrated crime is.

    Ties are broken by street name. ``cumulative_share`` is relative to all streets in the city.
    """
    return rank_top_streets(
        read_silver(spark, data_dir, config, *REPORT_KEY, "cidade", "logradouro")
    )


def rates_per_100k(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULTS
) -> DataFrame:
    """Convert yearly offence counts to rates per 100,000 inhabitants, so that cities can be compared.

    Returns one row per city, report year and category. Cities with no known population get a null rate.
    """
    populations_df = get_current_observations(
        read_points(spark, data_dir, "Populacao"), config.series_start
    )
    return compute_yearly_rates(
        read_silver(spark, data_dir, config, "cidade", "rubrica", REPORT_DATE),
        populations_df,
    )


def jurisdiction_flows(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULTS
) -> DataFrame:
    """Show where offences in each station's jurisdiction are registered: locally, at another station or online.

    Returns one row per responsible and registering station. Shares sum to 1 per responsible station.
    """
    return compute_registration_flows(
        read_silver(
            spark, data_dir, config, *REPORT_KEY, "nome_delegacia_circunscricao"
        )
    )


def offence_pairs(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULTS
) -> DataFrame:
    """Find offences that co-occur in a report more often than expected by chance.

    Returns one row per pair of co-occurring categories. A ``lift`` above 1 indicates a positive association.
    """
    return compute_heading_cooccurrence(
        read_silver(spark, data_dir, config, *REPORT_KEY, "rubrica")
    )
