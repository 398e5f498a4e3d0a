"""Test model predictions against held-out data and check for data leakage."""

import math
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotterlake.config import DEFAULTS
from blotterlake.operators.frames import create_local_df
from blotterlake.operators.poisson import fit_poisson
from blotterlake.plain_sql import prepend_dependency_ctes
from blotterlake.plans.economy.associations import indicator_count_regression
from blotterlake.plans.models.forecasts import (
    cell_risk_model,
    city_month_forecast,
    forecast_cities,
    score_cells,
    compute_seasonal_factors,
)
from blotterlake.plans.models.nowcast import offence_count_nowcast
from blotterlake.plans.models.offence_class import offence_class_model
from blotterlake.plans.silver.rules import COORDINATES, REPORT_DATE, read_silver
from tests.compare import (
    assert_same_rows,
    group_rows,
    get_physical_plan,
    query_files,
    query_silver,
    collect_dicts,
    collect_sorted_tuples,
)
from tests.landing import write_landed_tables, make_occurrence


def test_city_forecasts_include_actual_counts(spark, odd_dir):
    sql = """SELECT city AS cidade, forecast_month, count(*) FILTER (WHERE month = forecast_month) AS actual,
                    count(*) FILTER (WHERE month = forecast_month - INTERVAL 1 YEAR) AS last_year
             FROM (SELECT city, date_trunc('month', data_comunicacao_bo) AS month,
                          unnest(['2025-07-01', '2025-08-01', '2025-09-01']::DATE[]) AS forecast_month
                   FROM silver_rows WHERE city IS NOT NULL)
             GROUP BY ALL HAVING min(month) < DATE '2025-07-01'"""
    forecasts = collect_dicts(city_month_forecast(spark, odd_dir))
    assert all(0 <= row.pop("forecast") < math.inf for row in forecasts)
    assert_same_rows(forecasts, query_silver(odd_dir, sql))


@pytest.mark.parametrize("copies_of_one_row", [0, 100_000])
@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_city_forecasts_beat_seasonal_naive_baseline(
    spark, data_root, size, copies_of_one_row
):
    silver_df = read_silver(
        spark, str(data_root / size), DEFAULTS, "cidade", REPORT_DATE
    )
    duplicates_df = spark.range(copies_of_one_row).select(
        F.lit(silver_df.first().cidade), F.lit(date(2025, 3, 4))
    )
    forecasts_df = forecast_cities(
        silver_df.union(duplicates_df), DEFAULTS.forecast_from
    )
    model_error, baseline_error = forecasts_df.selectExpr(
        "sum(abs(forecast - actual))", "sum(abs(last_year - actual))"
    ).first()
    assert model_error < baseline_error


def make_reports_df(spark, city: str, monthly_counts: dict[date, int]):
    counts_df = create_local_df(
        spark,
        [(city, day, n) for day, n in monthly_counts.items()],
        "cidade string, day date, n int",
    )
    return counts_df.select(
        "cidade", F.explode(F.array_repeat("day", F.col("n"))).alias(REPORT_DATE)
    )


def test_seasonal_factors_are_robust_to_level_shifts_and_outliers():
    doubled_julys = {
        month: (200 if month % 12 == 0 else 100) * (3 if month >= -12 else 1)
        for month in range(-24, 0)
    }
    assert (
        compute_seasonal_factors(doubled_julys)
        == compute_seasonal_factors(doubled_julys | {-5: 10**6})
        == [2] + [1] * 11
    )
    assert (
        compute_seasonal_factors({-1: 10, -2: 20})
        == compute_seasonal_factors({})
        == [1] * 12
    )


def test_late_reports_predating_first_file_are_excluded_from_training(spark):
    monthly_counts = {
        date(year, month, 9): 40 if year == 2025 else 1
        for year in (2023, 2024, 2025)
        for month in range(1, 13)
    }
    forecasts_df = forecast_cities(
        make_reports_df(spark, "OLD", monthly_counts),
        DEFAULTS.forecast_from,
        date(2025, 1, 1),
    )
    assert collect_sorted_tuples(forecasts_df, "forecast", "last_year") == [(40, 1)] * 3


@pytest.mark.parametrize("per_month", [10, 11, 500])
def test_new_city_is_forecast_at_its_own_level(spark, data_root, per_month):
    silver_df = read_silver(
        spark, str(data_root / "sf0.01"), DEFAULTS, "cidade", REPORT_DATE
    )
    new_city_df = make_reports_df(
        spark, "NEW", {date(2025, month, 9): per_month for month in (4, 5, 6)}
    )
    forecasts_df = forecast_cities(
        silver_df.union(new_city_df), DEFAULTS.forecast_from
    ).filter("cidade = 'NEW'")
    assert [row.forecast for row in forecasts_df.collect()] == pytest.approx(
        [per_month] * 3, rel=0.2
    )


def test_cell_scores_include_actual_counts(spark, odd_dir):
    sql = """SELECT floor(latitude * 200)::INT AS cell_y, floor(longitude * 200)::INT AS cell_x,
                    count(*) FILTER (WHERE data_comunicacao_bo BETWEEN '2025-04-01' AND '2025-06-30') AS last_quarter,
                    count(*) FILTER (WHERE data_comunicacao_bo BETWEEN '2025-07-01' AND '2025-09-30') AS actual
             FROM silver_rows WHERE located GROUP BY ALL HAVING min(data_comunicacao_bo) < '2025-07-01'"""
    cells = collect_dicts(cell_risk_model(spark, odd_dir))
    assert all(0 <= row.pop("score") < math.inf for row in cells)
    assert_same_rows(cells, query_silver(odd_dir, sql))


def test_top_decile_cells_capture_more_offences_than_last_quarter_baseline(
    spark, large_dir
):
    def count_top_decile_offences(rank_column: str) -> int:
        ranked = sorted(
            cells, key=lambda cell: (-cell[rank_column], cell["cell_y"], cell["cell_x"])
        )
        return sum(cell["actual"] for cell in ranked[: math.ceil(len(cells) / 10)])

    cells = collect_dicts(cell_risk_model(spark, large_dir))
    assert count_top_decile_offences("score") > count_top_decile_offences(
        "last_quarter"
    )


@pytest.mark.parametrize("model", [forecast_cities, score_cells])
def test_rows_after_cutoff_do_not_leak_into_predictions(spark, odd_dir, model):
    cutoff = DEFAULTS.forecast_from
    silver_df = read_silver(
        spark, odd_dir, DEFAULTS, "cidade", *COORDINATES, REPORT_DATE
    )
    expected_df = model(silver_df.filter(F.col(REPORT_DATE) < cutoff), cutoff)
    assert_same_rows(
        collect_dicts(model(silver_df, cutoff).drop("actual")),
        collect_dicts(expected_df.drop("actual")),
    )


def test_nowcast_is_closer_to_final_count_than_known_count_is(spark, large_dir):
    latest_month_df = offence_count_nowcast(spark, large_dir).filter(
        F.col("event_month") == date(2025, 6, 1)
    )
    known_count, estimate, later_count = (
        latest_month_df.groupBy().sum("known_count", "estimate", "later_count").first()
    )
    assert abs(known_count + later_count - estimate) < later_count / 2


def test_nowcast_counts_all_reporting_lags_and_models_the_tail(spark, tmp_path):
    historical_dates = [("2022-01-05", "2022-01-06")] * 4 + [
        ("2022-01-05", "2024-12-01")
    ]
    recent_dates = [
        ("2024-06-05", day)
        for day in ("2024-06-06", "2024-06-01", "2025-06-30", None, "2026-03-01")
    ]
    rows = [
        make_occurrence(
            n, data_ocorrencia_bo=event_date, data_comunicacao_bo=report_date
        )
        for n, (event_date, report_date) in enumerate(historical_dates + recent_dates)
    ]
    nowcast_df = offence_count_nowcast(
        spark, write_landed_tables(tmp_path, occurrences=rows)
    )
    assert collect_sorted_tuples(nowcast_df) == [("FURTO", date(2024, 6, 1), 4, 5.0, 1)]


def test_scored_rows_are_shuffled_at_most_once(spark, odd_dir, large_data_methods):
    plan = get_physical_plan(offence_class_model(spark, odd_dir))
    assert plan.count(") SortMergeJoin") == 1 and plan.count(") Exchange") == 2


def test_offence_classifier_is_as_accurate_as_majority_class_per_heading_and_conduct(
    spark, large_dir
):
    def get_most_common_label(examples: list[dict]) -> str:
        return min(
            Counter(row["label"] for row in examples).items(),
            key=lambda item: (-item[1], item[0]),
        )[0]

    sql = """SELECT row_id, file_year, rubrica, upper(trim(descr_conduta, ' ')) AS conduct,
                    upper(trim(natureza_apurada, ' ')) AS given,
                    if(given IN ('', 'NAN', 'NAT', 'NONE', 'NULL'), NULL, given) AS label
             FROM silver_rows"""
    rows = query_silver(large_dir, sql)
    training_rows = [row for row in rows if row["label"] and row["file_year"] < 2025]
    scoring_rows = [row for row in rows if not row["label"] or row["file_year"] >= 2025]
    predictions = {
        row["row_id"]: row
        for row in collect_dicts(offence_class_model(spark, large_dir))
    }

    assert {row_id: row["label"] for row_id, row in predictions.items()} == {
        row["row_id"]: row["label"] for row in scoring_rows
    }
    assert {row["predicted"] for row in predictions.values()} <= {
        row["label"] for row in training_rows
    }
    assert all(0 <= row["confidence"] <= 1 for row in predictions.values())

    baseline_labels = {
        k: get_most_common_label(v)
        for k, v in group_rows(training_rows, "rubrica", "conduct").items()
    }
    fallback = get_most_common_label(training_rows)
    holdout_rows = [row for row in scoring_rows if row["label"]]
    baseline_correct = sum(
        baseline_labels.get((row["rubrica"], row["conduct"]), fallback) == row["label"]
        for row in holdout_rows
    )
    assert sum(
        predictions[row["row_id"]]["predicted"] == row["label"] for row in holdout_rows
    ) >= baseline_correct - 0.01 * len(holdout_rows)


def test_unseen_features_fall_back_and_holdout_labels_do_not_leak(
    spark, tmp_path, either_method
):
    training_rows = [make_occurrence(n, natureza_apurada=" furto ") for n in (1, 2)]
    training_rows.append(make_occurrence(3, rubrica="Roubo", natureza_apurada="Roubo"))
    scoring_rows = [
        make_occurrence(
            n, 2025, rubrica="roubo", descr_conduta="New", natureza_apurada="Dano"
        )
        for n in (4, 5)
    ]
    scoring_rows.append(make_occurrence(6, rubrica=None, natureza_apurada="nan"))
    predictions_df = offence_class_model(
        spark, write_landed_tables(tmp_path, occurrences=training_rows + scoring_rows)
    )
    expected = [(4, "DANO", "ROUBO"), (5, "DANO", "ROUBO"), (6, None, "FURTO")]
    assert (
        collect_sorted_tuples(predictions_df, "row_id", "label", "predicted")
        == expected
    )


def test_predictions_are_null_without_training_rows(spark, tmp_path):
    predictions_df = offence_class_model(
        spark,
        write_landed_tables(
            tmp_path, occurrences=[make_occurrence(1, 2025, natureza_apurada="Dano")]
        ),
    )
    assert collect_sorted_tuples(predictions_df) == [(1, "DANO", None, None)]


def test_count_regressions_converge_to_maximum_likelihood(spark, odd_dir):
    sql = """-- uses: indicators_by_day
        SELECT data, 1 AS constant, TRY_CAST(selic_meta_anual AS DECIMAL(18, 10)) AS selic,
               TRY_CAST(ipca_mensal AS DECIMAL(18, 10)) AS ipca, isodow(data) > 5 AS weekend
        FROM indicators_by_day WHERE selic IS NOT NULL AND ipca IS NOT NULL"""
    features_by_day = {
        row.pop("data"): list(row.values())
        for row in query_files(odd_dir, prepend_dependency_ctes(sql))
    }
    design_matrix = np.array(list(features_by_day.values()), dtype=float)
    offences = query_silver(
        odd_dir,
        "SELECT heading, data_comunicacao_bo FROM silver_rows WHERE heading IS NOT NULL",
    )
    daily_counts = Counter(tuple(row.values()) for row in offences)
    counts_by_heading = {
        heading: np.array([daily_counts[heading, day] for day in features_by_day])
        for heading in {heading for heading, _ in daily_counts}
    }

    fitted_models = indicator_count_regression(spark, odd_dir).collect()
    assert fitted_models and {row.rubrica for row in fitted_models} == {
        heading for heading, y in counts_by_heading.items() if (y > 0).sum() >= 100
    }
    for row in fitted_models:
        assert (row.day_count, row.row_count) == (
            len(features_by_day),
            counts_by_heading[row.rubrica].sum(),
        )
        log_likelihood_gradient = design_matrix.T @ (
            counts_by_heading[row.rubrica] - np.exp(design_matrix @ np.array(row[3:]))
        )
        assert log_likelihood_gradient == pytest.approx(np.zeros(4), abs=1e-6)


@pytest.mark.parametrize(
    ("inputs", "counts"),
    [
        pytest.param([[1, 0], [1, 1], [1, 2]], [1, 2, 3], id="constant input"),
        pytest.param([[0, 0], [1, 2], [2, 4]], [1, 2, 3], id="collinear inputs"),
        pytest.param(
            [[0, 0], [1, 0], [0, 1], [1, 1]], [4, 5, 0, 0], id="never on one side"
        ),
        pytest.param(
            [[0, 0], [1, 0], [0, 1], [1, 1]], [4, 0, 0, 0], id="only in a corner"
        ),
    ],
)
def test_fit_poisson_returns_none_on_collinearity_or_separation(inputs, counts):
    assert (
        fit_poisson(
            np.array(inputs, dtype=float), np.ones(len(counts)), np.array(counts)
        )
        is None
    )


def test_fit_poisson_estimates_slope_with_zero_counts_on_both_sides():
    coefficients = fit_poisson(
        np.array([[-1.0], [0.0], [1.0]]), np.ones(3), np.array([0, 6, 0])
    )
    assert coefficients == pytest.approx([math.log(2), 0])
