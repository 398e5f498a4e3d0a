"""Test upserting a batch of reports that is too large to broadcast. All reports are synthetic."""

import pytest
from pyspark.sql import functions as F

from blotterlake.config import BROADCAST_BYTES_SETTING
from blotterlake.operators.frames import create_local_df
from blotterlake.plans.silver.updates import merge_reports
from blotterlake.sources.year_table import YearTable
from tests.compare import collect_sorted_tuples
from tests.running import measure_shuffle_and_spill_bytes, settings

STORED_KEYS = {(year, number) for year in ("2024", "2025") for number in range(1000)}
INCOMING_KEYS = {
    ("2024", 7),
    ("2024", 1000),
    *(("2025", number) for number in range(5, 1020)),
}
EXPECTED_MERGE_RESULT = sorted(
    (
        *key,
        (
            "kept"
            if key not in INCOMING_KEYS
            else "updated" if key in STORED_KEYS else "inserted"
        ),
    )
    for key in STORED_KEYS | INCOMING_KEYS
)
TEXT_BYTES = 1024


def make_reports_df(spark, report_keys):
    text_expr = f"array_join(transform(sequence(1, {TEXT_BYTES // 64}), n -> sha2(concat(ano, num_bo, ':', n), 256)), '')"
    keys_df = create_local_df(spark, sorted(report_keys), "ano string, num_bo int")
    return keys_df.selectExpr(
        "*",
        "if(num_bo % 2 = 0, 'CENTRO', NULL) AS nome_delegacia",
        f"{text_expr} AS descr_conduta",
    )


@pytest.fixture
def target(spark, namespace):
    table = YearTable.named(namespace, "merged", load=())
    table.overwrite(
        make_reports_df(spark, STORED_KEYS).withColumn("action", F.lit("kept"))
    )
    return table


def test_redelivered_year_is_merged_without_shuffling_full_rows(spark, target):
    with settings(spark, {BROADCAST_BYTES_SETTING: "10000"}):
        shuffle_and_spill_bytes = measure_shuffle_and_spill_bytes(
            spark, lambda: merge_reports(target, make_reports_df(spark, INCOMING_KEYS))
        )
    assert (
        sorted(collect_sorted_tuples(target.read(), "ano", "num_bo", "action"))
        == EXPECTED_MERGE_RESULT
    )
    assert shuffle_and_spill_bytes < len(STORED_KEYS) * TEXT_BYTES / 10


def test_merge_produces_same_rows_above_broadcast_threshold(
    spark, target, large_data_methods
):
    merge_reports(target, make_reports_df(spark, INCOMING_KEYS))
    assert (
        sorted(collect_sorted_tuples(target.read(), "ano", "num_bo", "action"))
        == EXPECTED_MERGE_RESULT
    )
