"""Test that nearest-neighbour search is exact across tiles, with low shuffle and spill. All positions are synthetic."""

import numpy as np
import pytest

from blotterlake.operators.frames import create_local_df
from blotterlake.operators.nearest import find_nearest_targets
from blotterlake.plans.repair.jurisdictions import RESPONSIBLE_STATION, impute_stations
from tests.compare import collect_sorted_tuples
from tests.running import measure_shuffle_and_spill_bytes


@pytest.mark.parametrize("target_count", [1, 900])
def test_finds_nearest_target_for_clustered_tied_and_distant_points(
    spark, either_method, target_count
):
    rng = np.random.default_rng(1)
    lattice = rng.integers(0, 20, (400, 3)) * [2, 2, 0]
    targets = np.concatenate(
        [lattice, rng.normal(500, 0.01, (400, 3)), rng.normal(0, 1e5, (100, 3))]
    )
    targets = targets[:target_count]
    points = np.concatenate(
        [lattice + 1, rng.normal(500, 0.001, (300, 3)), rng.normal(0, 1e7, (100, 3))]
    )

    def make_points_df(id_column, xyz):
        rows = [(point_id, *position) for point_id, position in enumerate(xyz.tolist())]
        return create_local_df(
            spark, rows, f"{id_column} bigint, x double, y double, z double"
        )

    expected = ((points[:, None] - targets) ** 2).sum(axis=2).argmin(axis=1).tolist()
    nearest_df = find_nearest_targets(
        make_points_df("point_id", points), make_points_df("target_id", targets)
    )
    assert sorted(collect_sorted_tuples(nearest_df)) == list(enumerate(expected))


def test_dense_city_shuffles_and_spills_under_300_bytes_per_row(spark):
    session, row_count = spark.newSession(), 20_000
    session.conf.unset("spark.sql.objectHashAggregate.sortBased.fallbackThreshold")
    silver_df = session.range(row_count).selectExpr(
        "id AS row_id",
        "cast(-22.5 + pmod(xxhash64(id, 1), 1000000) / 1e7 AS decimal(18,10)) AS latitude",
        "cast(-47.5 + pmod(xxhash64(id, 2), 1000000) / 1e7 AS decimal(18,10)) AS longitude",
        f"if(id % 2 = 0, 'Centro', NULL) AS {RESPONSIBLE_STATION}",
    )
    imputed_rows = []
    assert (
        measure_shuffle_and_spill_bytes(
            session, lambda: imputed_rows.extend(impute_stations(silver_df).collect())
        )
        < 300 * row_count
    )
    assert [row.responsible for row in imputed_rows] == ["CENTRO"] * (row_count // 2)
