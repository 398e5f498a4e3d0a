"""Test jobs against hand-computed results on small inputs, and check invariants that hold for any input."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from blotterlake.jobs import JOBS
from tests.compare import query_silver, collect_dicts, collect_sorted_tuples
from tests.landing import catalog, write_landed_tables, make_occurrence, make_response


@pytest.fixture
def run_on(spark, tmp_path):
    """Return a function that runs a job with one occurrence per dict of column overrides."""

    def run_job(job: str, row_overrides: list[dict], **tables: list[dict]):
        rows = [
            make_occurrence(n, **overrides)
            for n, overrides in enumerate(row_overrides, start=1)
        ]
        return JOBS[job](
            spark, write_landed_tables(tmp_path, occurrences=rows, **tables)
        )

    return run_job


def make_point(
    point_id: int, series_name: str, observation_date: str, value: str | None
) -> dict:
    fields = {
        "cidade": "VILA ALTA",
        "serie": series_name,
        "data_obs": observation_date,
        "valor": value,
    }
    return {"point_id": point_id, "fetched_at": datetime(2025, 12, 1), **fields}


def test_jump_to_new_number_block_is_not_counted_as_missing_reports(run_on):
    gaps_df = run_on(
        "report_number_gaps",
        [{"num_bo": number} for number in ("1", "2", "4", "300001", "300002")],
    )
    actual = collect_sorted_tuples(
        gaps_df, "first_missing", "last_missing", "skipped", "kind", "missing"
    )
    assert actual == [(3, 3, 1, "gap", 1), (5, 300_000, 299_996, "jump", 0)]


def test_duplicate_registration_requires_different_station_within_one_hour(run_on):
    entries = [
        ("Sé", "10:00:00"),
        ("SE", "10:10:00"),
        ("Online", "11:00:00"),
        ("Lapa", "12:00:01"),
    ]
    overrides = [
        {"nome_delegacia": station, "hora_ocorrencia_bo": f"2022-01-09 {time}"}
        for station, time in entries
    ]
    assert collect_sorted_tuples(run_on("double_registrations", overrides)) == [
        (1, 1, 3, 3600),
        (2, 1, 3, 3000),
        (3, 2, 2, 3000),
    ]


def test_nearest_duplicate_is_also_flagged(spark, odd_dir):
    flagged = {
        row["row_id"]: row
        for row in collect_dicts(JOBS["double_registrations"](spark, odd_dir))
    }
    assert flagged
    assert all(
        flagged[row["nearest_row_id"]]["seconds_apart"] <= row["seconds_apart"]
        for row in flagged.values()
    )


def test_each_row_contributes_to_7_and_28_rolling_totals(spark, odd_dir):
    daily_df = JOBS["rolling_daily_counts"](spark, odd_dir)
    total_rows, total_7d, total_28d = (
        daily_df.groupBy().sum("row_count", "last_7", "last_28").first()
    )
    assert total_rows > 0 and (total_7d, total_28d) == (7 * total_rows, 28 * total_rows)


def test_published_groups_meet_minimum_size_and_preserve_total_count(spark, odd_dir):
    groups = collect_dicts(JOBS["publishable_counts"](spark, odd_dir))
    assert min(group["row_count"] for group in groups if group["depth"] > 0) >= 5
    assert sum(group["row_count"] for group in groups) == len(
        query_silver(odd_dir, "SELECT 1 FROM silver_rows")
    )


def test_report_in_two_departments_is_counted_once_in_rollup(run_on):
    overrides = [
        {"nome_departamento": name, "num_bo": number}
        for name, number in (("a", "1"), ("A ", "1"), ("B", "1"))
    ]
    totals_df = run_on("police_hierarchy_totals", [*overrides, {}]).filter(
        "depth IN (0, 2)"
    )
    actual = collect_sorted_tuples(
        totals_df, "depth", "nome_departamento", "row_count", "reports"
    )
    assert actual == [(0, None, 4, 2), (2, None, 1, 1), (2, "A", 2, 1), (2, "B", 1, 1)]


def test_prior_year_to_date_total_carries_forward_over_empty_months(run_on):
    months = ["2022-01"] * 2 + ["2022-03"] + ["2023-01"] * 3 + ["2023-02"]
    changes_df = run_on(
        "year_over_year_change",
        [{"data_comunicacao_bo": f"{month}-15"} for month in months],
    )
    assert collect_sorted_tuples(changes_df.drop("cidade", "rubrica"))[2:] == [
        (date(2023, 1, 1), 3, 2, 0.5, 3, 2),
        (date(2023, 2, 1), 1, 0, None, 4, 2),
    ]


def test_spike_must_exceed_three_standard_deviations(run_on):
    weekly_counts = {"Level": [4, 0] * 4 + [8], "Above": [4, 0] * 4 + [9]}
    overrides = [
        {
            "cidade": city,
            "data_ocorrencia_bo": str(date(2022, 1, 5) + timedelta(weeks=week)),
        }
        for city, counts in weekly_counts.items()
        for week, count in enumerate(counts)
        for _ in range(count)
    ]
    assert collect_sorted_tuples(run_on("weekly_spike_alerts", overrides)) == [
        ("ABOVE", "FURTO", date(2022, 2, 28), 9, 2, 2)
    ]


def test_series_audit_reports_missing_months_and_staleness(run_on):
    values = {"01/06/2025": "1", "01/09/2025": "-", "01/10/2025": "2"}
    points = [
        make_point(n, "Precos_Mensal", *observation)
        for n, observation in enumerate(values.items())
    ]
    (audit,) = collect_sorted_tuples(
        run_on("series_gap_audit", [], local_series=points)
    )
    assert audit == (
        "VILA ALTA",
        "Precos_Mensal",
        3,
        date(2025, 6, 1),
        date(2025, 10, 1),
        1,
        92,
        2,
        61,
    )


def test_panel_regression_zero_fills_months_without_offences(run_on):
    points = [
        make_point(month, "Emprego_Mensal", f"01/0{month}/2022", str(4 * month))
        for month in (1, 2, 3)
    ]
    overrides = [
        {"data_comunicacao_bo": f"2022-0{month}-15"} for month in (2, 3, 3, 3, 3)
    ]
    regression_df = run_on("city_panel_regression", overrides, local_series=points)
    assert collect_sorted_tuples(regression_df) == [
        ("FURTO", 1, 3, 5, pytest.approx(0.5))
    ]


def test_counts_correlate_with_indicator_at_matching_lag(run_on):
    inflation = make_response(
        1, 1, "2022-04-01", {"01/01/2022": "1", "01/02/2022": "3", "01/03/2022": "2"}
    )
    overrides = [
        {"data_comunicacao_bo": f"2022-0{month}-15"} for month in (2, 3, 3, 3, 4, 4)
    ]
    series_tables = {
        "series_catalog": catalog("IPCA_Mensal"),
        "series_responses": [inflation],
    }
    correlations_df = run_on(
        "indicator_lag_correlation", overrides, **series_tables
    ).filter("indicator = 'ipca_mensal'")
    by_lag = dict(
        correlations_df.filter("months = 3")
        .select("lag_months", "correlation")
        .collect()
    )
    assert (by_lag[0], by_lag[1], by_lag[4]) == (
        pytest.approx(math.sqrt(3 / 28)),
        pytest.approx(1),
        None,
    )


def test_values_in_alternative_formats_are_recovered_and_counted(run_on):
    overrides = {
        "data_ocorrencia_bo": "09/01/2022",
        "hora_ocorrencia_bo": "21:30",
        "latitude": "-22,5",
        "longitude": "x",
    }
    assert collect_sorted_tuples(run_on("lenient_value_recovery", [overrides])) == [
        (
            1,
            date(2022, 1, 10),
            date(2022, 1, 9),
            datetime(2022, 1, 9, 21, 30),
            Decimal("-22.5"),
            None,
            3,
        )
    ]


def test_jurisdiction_backfill_leaves_station_null_without_donor_row(run_on):
    backfilled_df = run_on(
        "jurisdiction_backfill", [{"nome_delegacia_circunscricao": "nan"}]
    )
    assert collect_sorted_tuples(backfilled_df) == [
        (1, Decimal("-22.5"), Decimal("-47.5"), None, None, None)
    ]
