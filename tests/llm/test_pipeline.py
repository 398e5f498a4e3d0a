"""Test the pipeline stages in sequence and in isolation, and every job on empty tables."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from blotterlake.llm import jobs
from blotterlake.session import side_by_side
from blotterlake.sources.scratch import materialise_to_parquet
from corpus_pipeline import STAGES, run
from tests.compare import collect_dicts
from tests.llm.corpora import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)

SCHEMA = "doc_id bigint, text string, source string"

JOBS = [
    jobs.token_round_trip,
    jobs.exact_copy_groups,
    jobs.source_mix_plan,
    jobs.importance_sample,
    jobs.license_report,
    jobs.quality_report,
    jobs.secret_report,
    jobs.url_verdicts,
    jobs.near_copy_components,
    run,
]


def test_each_stage_processes_previous_stage_output(spark, random):
    clean_texts = [generate_text(random, 200) for _ in range(20)]
    texts = [
        *clean_texts,
        "too short",
        "again and " * 100,
        clean_texts[0].replace(" ", "\n"),
        replace_random_words(random, clean_texts[1], 2),
    ]
    docs = input_df = documents(
        spark, [(n, text, "web") for n, text in enumerate(texts)], SCHEMA
    )
    ids_by_stage = {}
    for name, stage in STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = materialise_to_parquet(stage(spark, docs, ""))
        ids_by_stage[name] = sorted(row.doc_id for row in docs.collect())

    assert ids_by_stage["quality_rules"] == [*range(20), 22, 23]
    assert ids_by_stage["exact_dedup"] == [*range(20), 23]
    assert ids_by_stage["near_dedup"] == [*range(20)]
    assert Counter(Counter(ids_by_stage["mix_sources"]).values()) == {1: 10, 2: 10}
    assert ids_by_stage["tokenize"] == ids_by_stage["mix_sources"]
    assert all(len(row.token_ids) == 4 * row.n_tokens > 0 for row in docs.collect())


def test_each_stage_handles_edge_case_rows_in_isolation(spark):
    docs = documents(spark, [(*row, None) for row in make_edge_case_rows()], SCHEMA)
    stages = dict(STAGES)
    with side_by_side(
        spark, lambda name: len(collect_dicts(stages[name](spark, docs, ""))), stages
    ) as futures:
        row_counts = {name: future.result() for name, future in futures.items()}
    assert 9 <= row_counts.pop("mix_sources") <= 18
    assert row_counts == {
        "quality_rules": 6,
        "exact_dedup": 9,
        "near_dedup": 11,
        "tokenize": 13,
    }


@pytest.fixture(scope="module")
def results_of_no_rows(spark, sample_dir, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("empty")
    for table in ("documents", "labels", "pages"):
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{table}.parquet").empty_table(),
            input_dir / f"{table}.parquet",
        )
    with side_by_side(
        spark, lambda job: collect_dicts(job(spark, str(input_dir))), JOBS
    ) as futures:
        return futures


@pytest.mark.parametrize("job", JOBS)
def test_empty_input_returns_no_rows(results_of_no_rows, job):
    assert results_of_no_rows[job].result() == []
