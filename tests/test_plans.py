"""Test physical query plans and each job's handling of empty input tables."""

import re

import pyarrow.parquet as pq
import pytest

from blotterlake.jobs import JOBS
from blotterlake.plans.indicators.lookups import read_landed_indicators
from blotterlake.plans.silver.rebuild import build_indicator_lookup
from blotterlake.plans.silver.rules import to_silver
from blotterlake.sources.extracts import read_landed_bronze, read_landed_delivery
from blotterlake.sources.landed import SCHEMAS
from tests.compare import get_physical_plan
from tests.running import run_selected_jobs


@pytest.fixture(scope="module")
def results_of_no_rows(request, spark, data_root, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table in (*SCHEMAS, "sheet_2021"):
        schema = pq.read_schema(data_root / "sf0.001" / f"{table}.parquet")
        pq.write_table(schema.empty_table(), data_dir / f"{table}.parquet")
    return run_selected_jobs(request, spark, str(data_dir))


@pytest.mark.parametrize("job", JOBS)
def test_empty_input_produces_empty_output(results_of_no_rows, job):
    assert results_of_no_rows[job].result() == []


def test_silver_is_built_in_one_pass_without_shuffle(spark, odd_dir):
    plan = get_physical_plan(
        build_indicator_lookup(read_landed_indicators(spark, odd_dir)).join(
            to_silver(read_landed_bronze(spark, odd_dir))
        )
    )
    assert "BroadcastHashJoin" in plan and not re.search(r"\bExchange\b|Python", plan)


def test_file_year_filter_is_pushed_down_to_scan(spark, odd_dir):
    assert "EqualTo(file_year,2023)" in get_physical_plan(
        read_landed_delivery(spark, odd_dir).read(2023)
    )


def test_analysis_prunes_columns_and_casts_each_once(spark, odd_dir):
    plan = get_physical_plan(JOBS["grid_heat_map"](spark, odd_dir))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"(\w+):", read_schema)) == {
        "num_bo",
        "data_comunicacao_bo",
        "latitude",
        "longitude",
        "rubrica",
    }
    assert plan.count("try_cast(latitude") == 1


def test_top_streets_applies_window_group_limit_before_shuffle(spark, odd_dir):
    assert "row_number(), 10, Partial" in get_physical_plan(
        JOBS["top_streets_per_city"](spark, odd_dir)
    )
