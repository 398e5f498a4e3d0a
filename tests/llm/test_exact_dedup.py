"""Test quotient filters against Counter and exact deduplication against a dictionary-based reference."""

import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from blotterlake.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_duplicate_fingerprints,
)
from blotterlake.llm.jobs import exact_copy_groups
from blotterlake.llm.quotient_filter import QuotientFilter
from blotterlake.plain_sql import load_sql
from tests.compare import (
    assert_same_rows,
    query_files,
    collect_dicts,
    collect_sorted_tuples,
)
from tests.llm.corpora import (
    documents,
    min_id,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)


def normalise_whitespace(text: str | None) -> str:
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def group_ids_by_text(rows: list[tuple]) -> dict[str, list]:
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(normalise_whitespace(text), []).append(doc_id)
    return groups


@pytest.fixture
def rows(random):
    variants = ["a b", "a  b", "a\tb", "a \r\nb", " a b", "a b ", "A b", "a\u00a0b"]
    texts = [
        *variants,
        *[generate_text(random, 20)] * 150,
        *(generate_text(random, 20) for _ in range(200)),
    ]
    return [*enumerate(random.sample(texts, len(texts))), *make_edge_case_rows()]


@pytest.mark.parametrize("bits", [1, 3, 9, 33, 60])
def test_filters_of_any_size_merge_without_loss(random, bits):
    common = [random.getrandbits(bits) for _ in range(50)] + [0, 2**bits - 1]
    parts = [
        random.choices(common, k=n) + [random.getrandbits(bits) for _ in range(n)]
        for n in (0, 1, 7, 3000)
    ]
    parts.append([common[0]] * 70_000)
    serialised = [
        QuotientFilter.of(np.array(part, np.int64), bits).to_bytes() for part in parts
    ]
    fingerprints, counts = QuotientFilter.merge(
        map(QuotientFilter.from_bytes, serialised), bits
    ).counts()
    assert list(zip(fingerprints, counts)) == sorted(
        Counter(value for part in parts for value in part).items()
    )
    assert len(serialised[-1]) < 64


def test_finds_only_duplicate_fingerprints_across_partitions(spark):
    fingerprints = spark.range(1003, numPartitions=7).selectExpr(
        "id % 1000 * 1000003 AS fingerprint"
    )
    assert collect_sorted_tuples(find_duplicate_fingerprints(fingerprints, 30)) == [
        (0, 2),
        (1000003, 2),
        (2000006, 2),
    ]


@pytest.mark.parametrize("fingerprint_bits", [4, 60])
def test_groups_by_normalised_text_despite_fingerprint_collisions(
    spark, rows, fingerprint_bits
):
    groups, expected = group_ids_by_text(rows), []
    for doc_id, text in rows:
        ids = groups[normalise_whitespace(text)]
        digest = sha256(normalise_whitespace(text).encode()).digest()
        expected.append((doc_id, min_id(ids), len(ids), doc_id == min_id(ids), digest))
    actual_df = find_exact_duplicates(documents(spark, rows), fingerprint_bits)
    assert collect_sorted_tuples(actual_df.drop("text_key")) == sort_rows(expected)


def test_deduplication_keeps_one_full_row_per_text(spark, rows, either_method):
    rows += [(999, "same id"), (999, "same  id")]
    docs = documents(spark, rows)
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    actual = [
        (row.doc_id, normalise_whitespace(row.text), row.kept)
        for row in deduplicated_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (min_id(ids), text, "extra") for text, ids in group_ids_by_text(rows).items()
    )


def test_job_matches_reference_sql(spark, sample_dir):
    expected = query_files(sample_dir, load_sql("exact_copy_groups"))
    assert_same_rows(collect_dicts(exact_copy_groups(spark, sample_dir)), expected)
