"""Test sketch-based estimates and stratified samples against exact results."""

import math
from random import Random

import pytest

from blotterlake.operators.frames import create_local_df
from blotterlake.plans.estimates.sampling import (
    stratified_audit_sample,
    stratified_sample,
)
from blotterlake.plans.estimates.summaries import (
    approx_delay_quantiles,
    approx_distinct_reports,
)
from tests.compare import group_rows, query_silver, collect_dicts, collect_sorted_tuples


@pytest.fixture(params=["odd_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_sketch_size_is_bounded_and_distinct_counts_are_within_tolerance(
    spark, namespace, config, data_dir
):
    keys = ("depth", "cidade", "report_year")
    sql = """SELECT 2 - bit_count(grouping(cidade, report_year)) AS depth, cidade, report_year,
                    count(*) AS row_count, count(DISTINCT report) AS reports
             FROM (SELECT *, year(data_comunicacao_bo) AS report_year FROM silver_rows)
             GROUP BY ROLLUP (cidade, report_year)"""
    exact = group_rows(query_silver(data_dir, sql), *keys)
    estimated = group_rows(
        collect_dicts(approx_distinct_reports(spark, data_dir, config)), *keys
    )

    assert estimated.keys() == exact.keys()
    for key, (expected,) in exact.items():
        (estimate,) = estimated[key]
        assert estimate["row_count"] == expected["row_count"]
        assert estimate["approx_reports"] == pytest.approx(
            expected["reports"], rel=0.05, abs=2
        )
    assert (
        namespace.table("report_sketches")
        .read()
        .filter("length(sketch) > 17000")
        .isEmpty()
    )


def test_quantiles_are_observed_delays_within_rank_tolerance(spark, data_dir):
    sql = "SELECT cidade, rubrica, data_comunicacao_bo - data_ocorrencia_bo AS delay FROM silver_rows WHERE delay >= 0"
    exact = group_rows(query_silver(data_dir, sql), "cidade", "rubrica")
    estimated = group_rows(
        collect_dicts(approx_delay_quantiles(spark, data_dir)), "cidade", "rubrica"
    )

    assert estimated.keys() == exact.keys()
    for key, (estimate,) in estimated.items():
        delays = [row["delay"] for row in exact[key]]
        assert estimate["row_count"] == len(delays)
        assert estimate["p50"] <= estimate["p90"] <= estimate["p99"]
        for column, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert estimate[column] in delays
            assert (
                sum(delay < estimate[column] for delay in delays)
                <= (quantile + 0.005) * len(delays) + 1
            )
            assert (
                sum(delay <= estimate[column] for delay in delays)
                >= (quantile - 0.005) * len(delays) - 1
            )


def test_each_stratum_has_exact_proportional_sample_size(spark, odd_dir, either_method):
    strata = group_rows(
        query_silver(odd_dir, "FROM silver_rows"), "file_year", "rubrica"
    )
    samples = group_rows(
        collect_dicts(stratified_audit_sample(spark, odd_dir)), "file_year", "rubrica"
    )

    assert samples.keys() == strata.keys()
    for key, rows in strata.items():
        expected_size = math.ceil(len(rows) / 100)
        sampled_ids = {row["row_id"] for row in samples[key]}
        assert len(samples[key]) == len(sampled_ids) == expected_size
        assert sampled_ids <= {row["row_id"] for row in rows}
        assert {(row["stratum_rows"], row["sample_rows"]) for row in samples[key]} == {
            (len(rows), expected_size)
        }


def test_sample_is_uniform_and_independent_of_row_order_and_partitioning(spark):
    def draw_sample(ids: list[int], num_partitions: int) -> list[tuple]:
        df = create_local_df(
            spark, [(row_id, "one") for row_id in ids], "row_id bigint, stratum string"
        )
        return collect_sorted_tuples(
            stratified_sample(df.repartition(num_partitions), ["stratum"], one_in=10),
            "row_id",
        )

    sample = draw_sample(list(range(5000)), num_partitions=1)
    assert sample == draw_sample(Random(0).sample(range(5000), 5000), num_partitions=7)
    assert 0.42 < sum(row_id < 2500 for (row_id,) in sample) / len(sample) < 0.58
