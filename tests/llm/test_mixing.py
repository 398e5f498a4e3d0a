"""Test source mix targets against hand-computed allocations, and check the sampling invariants."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from blotterlake.llm.jobs import source_mix_plan
from blotterlake.llm.mixing import MixSettings, SourceMix, assign_cyclic_weights
from blotterlake.operators.frames import create_local_df
from tests.compare import (
    group_rows,
    get_physical_plan,
    collect_dicts,
    collect_sorted_tuples,
)
from tests.llm.corpora import documents, make_edge_case_rows, generate_text, split_words

SCHEMA = "doc_id bigint, text string, source string"


def make_weights(spark, weights: dict):
    return create_local_df(spark, weights.items(), "source string, weight double")


def reference_allocation(
    sizes: dict, weights: dict, budget: float, max_epochs: int
) -> dict:
    """Allocate the budget by weight, capping each source at ``max_epochs`` and redistributing the excess."""
    targets = {
        source: budget * weights[source] / sum(map(weights.get, sizes))
        for source in sizes
    }
    capped = {
        source: max_epochs * size
        for source, size in sizes.items()
        if targets[source] > max_epochs * size
    }
    uncapped = {source: size for source, size in sizes.items() if source not in capped}
    return (
        capped
        | reference_allocation(
            uncapped, weights, budget - sum(capped.values()), max_epochs
        )
        if capped
        else targets
    )


def test_weights_cycle_over_sources_in_code_point_order_with_nulls_last(
    spark, either_method
):
    sources = ["B", *(f"a{n:02}" for n in range(60)), "é", "\uffff", "😀", None]
    actual_df = assign_cyclic_weights(
        documents(spark, [(source,) for source in sources * 2], "source string"),
        (5, 2, 1),
    )
    assert dict(actual_df.collect()) == {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sources)
    }


def test_redistributes_excess_budget_from_capped_source(spark, random, either_method):
    counts = {"small": 10, "middle": 60, None: 300, "unweighted": 30}
    rows = [
        (n, generate_text(random, 10), source)
        for n, source in enumerate(Counter(counts).elements())
    ]
    weights = make_weights(
        spark, {"small": 5.0, "middle": 1.0, None: 2.0, "absent": 9.0}
    )
    mix = SourceMix(documents(spark, rows, SCHEMA), weights, MixSettings(0.8, 2))
    by_source = group_rows(collect_dicts(mix.report()), "source")

    actual = {
        source: (group[0]["target"], Counter(row["copies"] for row in group))
        for (source,), group in by_source.items()
    }
    assert actual == {
        "small": (200, {2: 10}),
        "middle": (1000, {1: 20, 2: 40}),
        None: (2000, {0: 100, 1: 200}),
        "unweighted": (0, {0: 30}),
    }


def test_samples_documents_in_proportion_to_quality(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "'word' AS text", "'a' AS source", "id % 3 * 2 - 1 AS grade"
    )
    settings = MixSettings(budget=0.05, quality=lambda size: F.col("grade"))

    def collect_sample(df, settings) -> list[tuple]:
        return collect_sorted_tuples(
            SourceMix(df, make_weights(spark, {"a": 1.0}), settings).documents(),
            "doc_id",
            "grade",
        )

    baseline = collect_sample(docs, settings)
    grade_counts = Counter(grade for _, grade in baseline)
    assert (
        grade_counts.total() == 1500
        and grade_counts[-1] == 0
        and grade_counts[3] / grade_counts[1] == pytest.approx(2.9, rel=0.15)
    )
    assert (
        collect_sample(docs.repartition(5), settings)
        == baseline
        != collect_sample(docs, replace(settings, seed=1))
    )


def test_mix_repeats_edge_case_rows_as_reported_without_shuffling_text(spark):
    docs = documents(spark, [(*row, None) for row in make_edge_case_rows()], SCHEMA)
    mix = SourceMix(docs, make_weights(spark, {None: 1.0}), MixSettings(1.5, 2))
    assert (
        mix.documents().dtypes == docs.dtypes
        and "hashpartitioning" not in get_physical_plan(mix.documents())
    )

    expected = Counter()
    for row in mix.report().collect():
        assert row.copies in ((1, 2) if row.size else (0,))
        expected[row.doc_id, row.size] += row.copies
    assert (
        Counter(
            (row.doc_id, len(split_words(row.text)))
            for row in mix.documents().collect()
        )
        == expected
    )


def test_job_meets_every_target_within_half_a_document(spark, sample_dir):
    plan = group_rows(collect_dicts(source_mix_plan(spark, sample_dir)), "source")
    sizes = {source: sum(row["size"] for row in rows) for source, rows in plan.items()}
    weights = {source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted(plan))}
    for source, target in reference_allocation(
        sizes, weights, 1.5 * sum(sizes.values()), 2
    ).items():
        rows, epochs = plan[source], int(target / sizes[source])
        assert all(
            row["target"] == pytest.approx(target)
            and row["source_size"] == sizes[source]
            for row in rows
        )
        assert all(epochs <= row["copies"] <= min(epochs + 1, 2) for row in rows)
        assert (
            abs(sum(row["taken"] for row in rows) - target)
            <= max(row["size"] for row in rows) / 2
        )
