"""Test patrol base and neighbourhood profile clustering by recomputing each cluster from its rows."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotterlake.config import DEFAULTS
from blotterlake.plain_sql import prepend_dependency_ctes
from blotterlake.plans.models.patrols import patrol_centres, place_bases
from blotterlake.plans.models.profiles import neighbourhood_profiles
from blotterlake.plans.silver.rules import COORDINATES, read_silver
from tests.compare import group_rows, query_files, query_silver, collect_dicts
from tests.landing import write_landed_tables, make_occurrence


def scatter(points: np.ndarray) -> float:
    return np.square(points - points.mean(axis=0)).sum() if len(points) else 0.0


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.square(points[:, None] - centroids).sum(axis=2)


def assert_valid_bases(bases: list[dict], data_dir: str) -> None:
    sql = """-- uses: silver_rows, coordinate_outliers
        SELECT city, latitude::DOUBLE AS y, longitude::DOUBLE AS x
        FROM silver_rows ANTI JOIN coordinate_outliers USING (row_id) WHERE located AND city IS NOT NULL"""
    rows_by_city = group_rows(
        query_files(data_dir, prepend_dependency_ctes(sql)), "city"
    )
    bases_by_city = group_rows(bases, "cidade")
    assert bases_by_city.keys() == rows_by_city.keys()

    baseline_error = 0.0
    for city, rows in rows_by_city.items():
        points = np.array(sorted((row["y"], row["x"]) for row in rows))
        city_bases = sorted(
            bases_by_city[city], key=lambda base: (base["latitude"], base["longitude"])
        )
        assert [base["centre_no"] for base in city_bases] == [1, 2, 3, 4, 5][
            : len(np.unique(points, axis=0))
        ]
        centroids = np.array(
            [(base["latitude"], base["longitude"]) for base in city_bases]
        )
        labels = squared_distances(points, centroids).argmin(axis=1)
        for label, (base, centroid) in enumerate(zip(city_bases, centroids)):
            members = points[labels == label]
            assert base["row_count"] == len(members) > 0
            assert base["squared_error"] == pytest.approx(
                np.square(members - centroid).sum(), abs=1e-12
            )
            assert np.linalg.norm(members.mean(axis=0) - centroid) <= 1e-4
        baseline_error += sum(map(scatter, np.array_split(points, 5)))
    assert sum(base["squared_error"] for base in bases) <= baseline_error


def check_profiles(assignments: list[dict], data_dir: str) -> float:
    """Validate profile assignments and return the fraction of variance in offence distributions left unexplained."""
    sql = "SELECT city, neighbourhood, heading FROM silver_rows WHERE (city || neighbourhood || heading) IS NOT NULL"
    neighbourhoods = group_rows(query_silver(data_dir, sql), "city", "neighbourhood")
    counts = {
        key: Counter(row["heading"] for row in rows)
        for key, rows in neighbourhoods.items()
        if len(rows) >= 30
    }
    keys = [(assignment["cidade"], assignment["bairro"]) for assignment in assignments]
    assert sorted(keys) == sorted(counts)
    assert [assignment["row_count"] for assignment in assignments] == [
        counts[key].total() for key in keys
    ]

    offence_types = sorted(set().union(*counts.values()))
    features = np.array(
        [
            [counts[key][offence] / counts[key].total() for offence in offence_types]
            for key in keys
        ]
    )
    labels = np.array([assignment["profile"] - 1 for assignment in assignments])
    assert set(labels) == set(range(min(5, len(np.unique(features, axis=0)))))
    sq_distances = squared_distances(
        features,
        np.array([features[labels == n].mean(axis=0) for n in sorted(set(labels))]),
    )
    squared_errors = sq_distances[np.arange(len(features)), labels]
    assert [assignment["distance"] for assignment in assignments] == pytest.approx(
        np.sqrt(squared_errors), abs=1e-7
    )
    assert np.mean(squared_errors <= sq_distances.min(axis=1) + 1e-12) >= 0.98
    return squared_errors.sum() / (scatter(features) or 1)


def test_bases_are_centroids_of_their_nearest_points(spark, odd_dir, either_method):
    assert_valid_bases(collect_dicts(patrol_centres(spark, odd_dir)), odd_dir)


def test_cities_get_all_bases_when_grid_is_too_coarse(spark, tmp_path):
    offsets_by_city = {
        "Tiny": [0, 1, 2, 30, 50, 70, 71],
        "Pair": [0, 0, 0, 5],
        "Long": range(0, 6000, 100),
    }
    positions = [
        (city, f"-22.5{offset + 10:04}")
        for city, offsets in offsets_by_city.items()
        for offset in offsets
    ]
    # One distant point widens the grid cells so much that the city's other points fall into just one or two cells.
    positions += [("Tiny", "-22.9"), ("Pair", "-22.9")]
    rows = [
        make_occurrence(n, cidade=city, latitude=latitude)
        for n, (city, latitude) in enumerate(positions)
    ]
    data_dir = write_landed_tables(tmp_path, occurrences=rows, occurrences_reissue=[])
    silver_df = read_silver(spark, data_dir, DEFAULTS, "row_id", "cidade", *COORDINATES)
    assert_valid_bases(collect_dicts(place_bases(silver_df)), data_dir)


def test_bases_are_independent_of_city_row_count(spark):
    positions_df = spark.range(300).selectExpr(
        "cast(-22.5 + sin(id) / 50 AS decimal(18,10)) AS latitude",
        "cast(-47.5 + sin(id * id) / 50 AS decimal(18,10)) AS longitude",
        "explode(concat(array('SMALL'), array_repeat('LARGE', 100))) AS cidade",
    )
    bases = group_rows(
        collect_dicts(
            place_bases(positions_df.withColumn("row_id", F.lit(0))).orderBy(
                "centre_no"
            )
        ),
        "cidade",
    )
    assert [100 * base["row_count"] for base in bases["SMALL",]] == [
        base["row_count"] for base in bases["LARGE",]
    ]


def test_profiles_explain_at_least_30_percent_of_variance(spark, large_dir):
    assert (
        check_profiles(
            collect_dicts(neighbourhood_profiles(spark, large_dir)), large_dir
        )
        <= 0.7
    )


@pytest.mark.parametrize(
    "robberies",
    [[7], [0, 0, 10, 10, 30], [0, 0, 0, 1, 2, 3, 30, 30]],
    ids=["1", "3", "5"],
)
def test_one_profile_per_distinct_offence_distribution_up_to_five(
    spark, tmp_path, robberies
):
    rows = [
        make_occurrence(
            100 * neighbourhood + n,
            bairro=f"Bairro {neighbourhood}",
            rubrica="Roubo" if n < count else "Furto",
        )
        for neighbourhood, count in enumerate(robberies)
        for n in range(30)
    ]
    rows += [make_occurrence(-1, bairro="Small"), make_occurrence(-2, bairro="nan")]
    data_dir = write_landed_tables(tmp_path, occurrences=rows, occurrences_reissue=[])
    check_profiles(collect_dicts(neighbourhood_profiles(spark, data_dir)), data_dir)
