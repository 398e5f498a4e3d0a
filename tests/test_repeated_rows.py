"""Test that deduplication is exact and does not shuffle unique rows. All rows are synthetic."""

from blotterlake.operators.frames import create_local_df
from blotterlake.plans.quality.rows import deduplicate_rows
from tests.compare import collect_sorted_tuples
from tests.running import measure_shuffle_and_spill_bytes


def test_hash_collisions_are_not_treated_as_duplicates(spark, either_method):
    # Spark's hash functions skip nulls, so the first three rows have the same hash.
    rows = [
        ("a", None),
        (None, "a"),
        ("a", None),
        (None, None),
        (None, None),
        ("", None),
    ]
    extract_df = create_local_df(
        spark,
        [(n, *row) for n, row in enumerate(rows)],
        "row_id bigint, a string, b string",
    )
    assert collect_sorted_tuples(deduplicate_rows(extract_df), "row_id", "copies") == [
        (0, 2),
        (1, 1),
        (3, 2),
        (5, 1),
    ]


def test_unique_rows_are_not_shuffled(spark):
    text_expr = "array_join(transform(sequence(1, 16), n -> sha2(concat(id % 1990, ':', n), 256)), '') AS text"
    extract_df = spark.range(2000).selectExpr("id AS row_id", text_expr)
    deduplicated_rows = []
    shuffle_and_spill_bytes = measure_shuffle_and_spill_bytes(
        spark, lambda: deduplicated_rows.extend(deduplicate_rows(extract_df).collect())
    )
    assert sorted((row.row_id, row.copies) for row in deduplicated_rows) == [
        (n, 2 if n < 10 else 1) for n in range(1990)
    ]
    assert (
        shuffle_and_spill_bytes < sum(len(row.text) for row in deduplicated_rows) / 10
    )
