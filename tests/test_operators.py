"""Test distributed operators against brute-force implementations on random inputs with skewed keys."""

import math
from collections import Counter
from datetime import date, timedelta
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from blotterlake.config import BROADCAST_BYTES_SETTING
from blotterlake.operators.as_of import join_as_of, build_validity_spans
from blotterlake.operators.components import connected_components
from blotterlake.operators.edit_distance import find_similar_names
from blotterlake.operators.frames import create_local_df, union_by_name
from blotterlake.operators.lookup import Lookup
from blotterlake.operators.ordered_scan import RunningAggregate, scan_groups
from blotterlake.operators.selection import select_by_rank
from blotterlake.operators.skew import has_hot_key
from tests.compare import (
    group_rows,
    get_physical_plan,
    collect_dicts,
    collect_sorted_tuples,
)
from tests.running import settings

SITE_SCHEMA = (
    "site_id bigint, weight bigint, kind string, day int, x double, y double, z double"
)

# AQE thresholds for splitting skewed partitions, scaled down to the test data.
SMALL_SKEW_LIMITS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
}


@pytest.fixture
def random():
    return Random(0)


def test_union_by_name_is_case_insensitive(spark):
    dfs = [
        create_local_df(spark, [(1, "a")], "id int, mes string"),
        create_local_df(spark, [("b", 2)], "MES string, x int"),
    ]
    assert collect_sorted_tuples(union_by_name(dfs)) == [(None, "b", 2), (1, "a", None)]


@pytest.mark.parametrize("null_keys_match", [False, True])
def test_lookup_join_matches_dict_lookup(spark, random, either_method, null_keys_match):
    value_by_key = {None: "null", 1: "crowded", 2: "rare", 9: "unused"}
    rows = list(
        enumerate(random.choices([None, 1, 2, 3], weights=[30, 60, 1, 9], k=400))
    )
    lookup = Lookup(
        create_local_df(spark, value_by_key.items(), "key int, value string"),
        ["key"],
        null_keys_match,
    )
    joined_df = lookup.join(create_local_df(spark, rows, "id int, key int"))
    assert collect_sorted_tuples(joined_df) == [
        (n, key, value_by_key.get(key) if key or null_keys_match else None)
        for n, key in rows
    ]


def test_lookup_is_broadcast_only_when_measured_size_is_within_threshold(spark):
    def get_join_plan(text_length: int) -> str:
        lookup = Lookup(
            spark.range(10).withColumn("text", F.repeat(F.lit("x"), text_length)),
            ["id"],
        )
        return get_physical_plan(lookup.join(spark.range(100)))

    with settings(spark, {BROADCAST_BYTES_SETTING: "5000"}):
        assert "SortMergeJoin" not in get_join_plan(10)
        assert "SortMergeJoin" in get_join_plan(1000)


@pytest.mark.parametrize("weight", ["count", None])
def test_hot_key_rows_are_distributed_across_tasks(spark, large_data_methods, weight):
    skewed_df = spark.range(3000, numPartitions=40).selectExpr(
        "if(id % 3 = 0, id, 0) AS key", "sha2(string(id), 512) AS id"
    )
    assert has_hot_key(skewed_df, ["key"]) and not has_hot_key(skewed_df, ["id"])
    with settings(spark, {} if weight else SMALL_SKEW_LIMITS):
        joined_df = Lookup(
            skewed_df.groupBy("key").count(), ["key"], weight=weight
        ).join(skewed_df, "inner")
        rows_per_task = Counter(
            row.task
            for row in joined_df.withColumn("task", F.spark_partition_id()).collect()
        )
    assert rows_per_task.total() == 3000 and max(rows_per_task.values()) < 1000


@pytest.mark.parametrize("weight", ["count", None])
def test_large_lookup_join_evaluates_large_side_once(spark, large_data_methods, weight):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    lookup = Lookup(
        spark.range(500).selectExpr("id", "id AS count"), ["id"], weight=weight
    )
    assert (
        len(lookup.join(spark.range(500).mapInArrow(count_rows, "id bigint")).collect())
        == row_counter.value
        == 500
    )


@pytest.mark.parametrize("split", [False, True])
def test_running_aggregates_carry_across_partitions_of_a_group(
    spark, random, large_data_methods, split
):
    rows = [
        (
            random.choice([None, 1, 1, 1, 2]),
            n,
            random.choice([None, random.randint(-9, 99)]),
        )
        for n in range(300)
    ]
    value = F.col("value")
    scanned_df = scan_groups(
        create_local_df(spark, rows, "key int, n int, value int"),
        ["key"],
        ["n"],
        split,
        total=RunningAggregate("sum", value),
        highest=RunningAggregate("max", value),
        lowest_later=RunningAggregate("min", value, after=True),
    )
    assert len(results := scanned_df.collect()) == len(rows)
    for row in results:
        group = [
            (n, value) for key, n, value in rows if key == row.key and value is not None
        ]
        preceding = [v for n, v in group if n < row.n]
        following = [v for n, v in group if n > row.n]
        assert row[3:] == (
            sum(preceding) if preceding else None,
            max(preceding, default=None),
            min(following, default=None),
        )


def test_select_by_rank_finds_exact_medians(spark, random, either_method):
    groups = {
        None: [-(2**63), 2**63 - 1],
        "copies": [7] * 200 + [8] * 150,
        "narrow": [random.randint(-50, 50) for _ in range(301)],
        "wide": [random.randint(-(2**62), 2**62) for _ in range(300)],
    }
    pairs = [(key, value) for key, values in groups.items() for value in values]
    df = create_local_df(
        spark,
        [(n, *pair) for n, pair in enumerate(pairs)],
        "row_id bigint, key string, value bigint",
    )
    medians_df = select_by_rank(
        df, ["key"], F.expr("(group_rows + 1) DIV 2"), low_bits=40
    )
    assert collect_sorted_tuples(medians_df) == [
        (key, len(v), sorted(v)[(len(v) - 1) // 2]) for key, v in groups.items()
    ]


def test_connected_components_handles_long_chain_star_and_pairs(
    spark, random, either_method
):
    nodes = random.sample(range(-(10**12), 10**12), 400)
    chain = nodes[:200]
    star = nodes[200:380]
    pairs = list(zip(nodes[380:390], nodes[390:]))
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[0]) for leaf in star),
        *pairs,
        *pairs,
        (5, 5),
    ]
    rows_by_component = group_rows(
        collect_dicts(
            connected_components(create_local_df(spark, edges, "a bigint, b bigint"))
        ),
        "component",
    )
    components = {
        frozenset(row["node"] for row in members)
        for members in rows_by_component.values()
    }
    assert components == set(map(frozenset, [chain, star, *pairs]))


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for source_char in source:
        previous, costs = costs, [costs[0] + 1]
        for i, target_char in enumerate(target):
            costs.append(
                min(
                    previous[i] + (source_char != target_char),
                    previous[i + 1] + 1,
                    costs[i] + 1,
                )
            )
    return costs[-1]


@pytest.mark.parametrize("bucket_names", [8, 1000])
def test_find_similar_names_matches_brute_force(spark, random, bucket_names):
    def make_random_word(max_length: int) -> str:
        return "".join(random.choices("ABÃ\U0001f600", k=random.randint(0, max_length)))

    names = {("short", make_random_word(5)) for _ in range(120)} | {
        ("long", f"{make_random_word(2)}AVENIDA {make_random_word(4)}")
        for _ in range(150)
    }
    distances = [
        (a, b, edit_distance(a[1], b[1]))
        for a, b in combinations(sorted(names), 2)
        if a[0] == b[0]
    ]
    expected = [
        (a[0], a[1], len(a[1]), b[1], len(b[1]), edits)
        for a, b, edits in distances
        if edits <= 2
    ]
    names_df = create_local_df(spark, names, "scope string, name string").withColumn(
        "payload", F.length("name")
    )
    assert (
        collect_sorted_tuples(find_similar_names(names_df, 2, bucket_names)) == expected
    )


def find_connected_components(edges: list[tuple[int, int]]) -> set[frozenset]:
    component_by_node = {}
    for a, b in edges:
        if a not in component_by_node.get(b, ()):
            merged = frozenset(
                {*component_by_node.get(a, [a]), *component_by_node.get(b, [b])}
            )
            component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def test_as_of_join_returns_effective_state_even_for_extreme_dates(
    spark, random, either_method
):
    days = [
        None,
        date(1900, 1, 1),
        date(9999, 1, 1),
        *(date.today() + timedelta(n) for n in range(-40, 40)),
    ]
    start_dates = sorted(random.sample(days[3:], 12))
    states_df = create_local_df(
        spark, [(1, day, day) for day in start_dates], "key int, since date, state date"
    )
    spans_df = build_validity_spans(states_df, ["key"])
    joined_df = join_as_of(
        create_local_df(spark, [(1, day) for day in days], "key int, day date"),
        spans_df,
        ["key"],
        "day",
    )
    expected = {
        day: day and max((start for start in start_dates if start <= day), default=None)
        for day in days
    }
    assert len(rows := joined_df.collect()) == len(days)
    assert {row.day: row.state for row in rows} == expected
