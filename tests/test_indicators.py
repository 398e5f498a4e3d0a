"""Test building lookup tables from series API responses. All responses are synthetic."""

from datetime import date

import pytest

from blotterlake.operators.daily_fill import forward_fill
from blotterlake.operators.frames import create_local_df
from blotterlake.plans.indicators.history import (
    indicator_refresh_replay,
    series_response_records,
)
from blotterlake.plans.indicators.lookups import (
    read_landed_downloads,
    get_lookup_table,
    write_lookups,
)
from tests.compare import collect_sorted_tuples
from tests.landing import catalog, write_landed_tables, make_response

CATALOG = catalog("A_Mensal", "B_Mensal", "C_Diaria", "D_Anual", "Unclassified")
FEBRUARY_RESPONSES = [
    make_response(
        1,
        1,
        "2022-02-10",
        {"05/01/2022": "3", "01/01/2022": "1", "03/01/2022": None, "31/12/2021": "0"},
    ),
    make_response(2, 2, "2022-02-10", {"02/01/2022": "x", "09/01/2022": "y"}),
    make_response(
        3, 3, "2022-02-10", {"07/01/2022": "5", "10/01/2022": "6", "11/02/2022": "7"}
    ),
]
MARCH_RESPONSES = [
    make_response(4, 1, "2022-03-10", "<html>busy</html>"),
    make_response(5, 2, "2022-03-10", {"01/02/2022": "z"}),
    make_response(6, 3, "2022-03-10", "[]"),
]


def january_date(day: int) -> date:
    return date(2022, 1, day)


def test_lookup_has_sorted_anchor_series_dates_and_one_column_per_series(
    spark, namespace, tmp_path
):
    data_dir = write_landed_tables(
        tmp_path, series_catalog=CATALOG, series_responses=FEBRUARY_RESPONSES
    )
    skipped_series = write_lookups(namespace, read_landed_downloads(spark, data_dir))

    assert skipped_series == {
        "D_Anual": "no_response",
        "Unclassified": "no_frequency_class",
    }
    monthly_df = get_lookup_table(namespace, "mensal").read()
    assert monthly_df.columns == ["data", "a_mensal", "b_mensal"]
    expected_values = [("1", None), ("1", "x"), (None, "x"), (None, "x"), ("3", "x")]
    assert monthly_df.collect() == [
        (january_date(day), *pair) for day, pair in enumerate(expected_values, start=1)
    ]
    assert get_lookup_table(namespace, "diarios").read().collect() == [
        (january_date(7), "5"),
        (january_date(10), "6"),
    ]
    assert not get_lookup_table(namespace, "anual").exists()


@pytest.mark.parametrize("replayed", [False, True])
def test_failed_series_is_skipped_and_empty_frequency_class_keeps_existing_table(
    spark, namespace, config, tmp_path, replayed
):
    data_dir = write_landed_tables(tmp_path, series_catalog=CATALOG)
    for responses in (FEBRUARY_RESPONSES, MARCH_RESPONSES):
        write_landed_tables(tmp_path, series_responses=responses)
        if not replayed:
            write_lookups(namespace, read_landed_downloads(spark, data_dir))
    if replayed:
        indicator_refresh_replay(spark, data_dir, config)

    monthly_df = get_lookup_table(namespace, "mensal").read_as(
        "data date, a_mensal string, b_mensal string"
    )
    assert monthly_df.collect() == [(date(2022, 2, 1), None, "z")]
    assert get_lookup_table(namespace, "diarios").read().collect() == [
        (january_date(7), "5"),
        (january_date(10), "6"),
    ]


def test_invalid_responses_yield_no_records_and_are_quarantined_with_reason(
    spark, namespace, config, tmp_path
):
    record = '{"data": "01/01/2022", "valor": "1"}'
    reason_by_payload = {
        None: "no_payload",
        record: "not_an_array_of_records",
        f"[{record}": "not_an_array_of_records",
        f"[{record}] and more": "not_an_array_of_records",
        f"[{record}],[{record}]": "not_an_array_of_records",
        f"[{record}, 5]": "not_an_array_of_records",
        f"[{record}]".replace('"', "'"): "not_an_array_of_records",
        "[]": "no_records",
        f'[{record}, {{"data": "30/02/2022"}}]': "malformed_date",
        f"[{record}, null]": "malformed_date",
        f"[{record}, {record}]": "repeated_date",
    }
    responses = [
        make_response(n, 1, "2022-03-10", payload)
        for n, payload in enumerate(reason_by_payload)
    ]
    responses.append(
        make_response(
            98,
            1,
            "2022-03-10",
            ' [{"data": "01/01/2022", "valor": 0.45, "note": {}}]\n',
        )
    )
    responses.append(make_response(99, 99, "2022-03-10", f"[{record}]"))
    records_df = series_response_records(
        spark,
        write_landed_tables(
            tmp_path, series_catalog=CATALOG, series_responses=responses
        ),
        config,
    )

    assert collect_sorted_tuples(records_df, "response_id", "valor") == [(98, "0.45")]
    quarantined = collect_sorted_tuples(
        namespace.table("series_responses_quarantine").read(), "response_id", "reason"
    )
    assert quarantined == [*enumerate(reason_by_payload.values()), (99, "uncatalogued")]


def test_forward_fill_rejects_duplicate_dates(spark):
    duplicates_df = create_local_df(
        spark, [("a", january_date(1))] * 2, "serie string, data date"
    )
    with pytest.raises(Exception, match="Two observations of a are dated 2022-01-01"):
        forward_fill(duplicates_df, ["serie"]).collect()
