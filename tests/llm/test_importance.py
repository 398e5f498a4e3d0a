"""Test importance weights against hand-computed values and held-out labels, and check the sampling distribution."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotterlake.llm.importance import (
    ImportanceModel,
    resample,
    sample_target_documents,
)
from blotterlake.llm.jobs import importance_sample
from blotterlake.sources.landed import read_with_inferred_schema
from tests.compare import collect_dicts, collect_sorted_tuples
from tests.llm.corpora import documents, make_edge_case_rows, generate_text


def make_documents_from_counts(spark, counts: dict[str, int]):
    return documents(spark, enumerate(Counter(counts).elements()))


def test_sampling_frequency_follows_likelihood_ratio(spark):
    raw_df = make_documents_from_counts(spark, {"left": 20_000, "right": 20_000})
    model = ImportanceModel.fit(
        make_documents_from_counts(spark, {"left": 20_000, "right": 10_000}),
        raw_df,
        buckets=64,
    )
    report = collect_dicts(resample(raw_df, model, 0.03))

    # Each text has two features, its unigram and its initial bigram, each 4/3 or 2/3 as likely in the target.
    log_weights = {row["doc_id"] < 20_000: row["log_weight"] for row in report}
    assert log_weights == pytest.approx(
        {True: 2 * math.log(4 / 3), False: 2 * math.log(2 / 3)}, abs=0.02
    )
    selected_counts = Counter(row["doc_id"] < 20_000 for row in report if row["kept"])
    assert selected_counts.total() == 1200 and selected_counts[True] / selected_counts[
        False
    ] == pytest.approx(4, rel=0.2)


def test_resampling_agrees_with_held_out_labels(spark, large_dir):
    docs, labels = (
        read_with_inferred_schema(spark, large_dir, table)
        for table in ("documents", "labels")
    )
    model = ImportanceModel.fit(
        sample_target_documents(docs, labels.filter("quality = 1 AND doc_id % 2 = 0")),
        docs,
    )
    held_out_df = resample(docs, model, 0.85).join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    selection_rates = dict(
        held_out_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert selection_rates[1] > 0.95 and selection_rates[0] < 0.15


def test_resampling_weights_every_edge_case_row_and_is_deterministic(spark, random):
    rows = [
        *make_edge_case_rows(),
        *((n, generate_text(random, 30)) for n in range(40)),
    ]
    docs = documents(spark, rows)
    model = ImportanceModel.fit(docs.filter("doc_id >= 0"), docs)
    report = resample(docs, model, 0.5)
    assert collect_sorted_tuples(report) == collect_sorted_tuples(
        resample(docs.coalesce(1), model, 0.5)
    )

    report = collect_dicts(report)
    selected, rejected = (
        [row for row in report if row["n_features"] and row["kept"] == is_selected]
        for is_selected in (True, False)
    )
    assert len(report) == len(rows) and abs(len(selected) - len(rows) / 2) <= 1.5
    assert min(row["gumbel_key"] for row in selected) > max(
        row["gumbel_key"] for row in rejected
    )
    assert [
        (row["log_weight"], row["kept"]) for row in report if not row["n_features"]
    ] == [(0, False)] * 4
    assert max(row["n_features"] for row in report) == 400_000


def test_empty_target_gives_uniform_weights(spark):
    model = ImportanceModel.fit(
        make_documents_from_counts(spark, {}),
        make_documents_from_counts(spark, {"some words": 3}),
    )
    assert np.allclose(model.log_ratios, 0)


def test_target_is_bounded_sample_of_listed_documents(spark):
    docs = spark.range(9000).selectExpr("id AS doc_id", "'word' AS text")
    sampled_ids = [
        row.doc_id
        for row in sample_target_documents(
            docs, docs.filter("doc_id < 5000"), sample_size=500
        ).collect()
    ]
    assert 420 < len(sampled_ids) < 580 and max(sampled_ids) < 5000


def test_job_sampling_fraction_matches_positive_label_rate(spark, sample_dir):
    positive_rate = (
        read_with_inferred_schema(spark, sample_dir, "labels")
        .agg(F.avg("quality"))
        .first()[0]
    )
    report = collect_dicts(importance_sample(spark, sample_dir))
    assert len(report) == 1000 and sum(row["kept"] for row in report) == round(
        1000 * positive_rate
    )
