"""Test that a publisher's delimited files are read without data loss, and split across tasks only when safe."""

import csv

import pytest
from pyspark.sql import functions as F

from blotterlake.sources.csv_extracts import read_csv_delivery
from tests.running import settings

HEADER = ["NUM_BO", "CIDADE", "DESCR_CONDUTA"]
SMALL_SPLITS = {"spark.sql.files.maxPartitionBytes": "4k"}


@pytest.mark.parametrize(
    "separator, odd_record, is_split",
    [
        (";", [None, None, None], True),
        ("|", HEADER, True),
        (";", ["7", "Vila Alta", 'first line\n8;"second";line'], False),
        ("\t", [None, None, None], False),
    ],
    ids=["blank_record", "repeated_header", "line_break", "only_tabs"],
)
def test_file_is_split_across_tasks_only_if_each_line_is_a_record(
    spark, tmp_path, separator, odd_record, is_split
):
    records = [
        [f"{n:04}", " são josé ", f'a "b"{separator} c\\' if n % 3 else None]
        for n in range(600)
    ]
    records.insert(500, odd_record)
    (tmp_path / "file_year=2024").mkdir()
    with open(
        tmp_path / "file_year=2024" / "a.csv", "w", encoding="utf-8-sig", newline=""
    ) as file:
        csv.writer(file, delimiter=separator, lineterminator="\n").writerows(
            [HEADER, *records]
        )

    with settings(spark, SMALL_SPLITS):
        bronze_df = read_csv_delivery(spark, str(tmp_path), 1, separator).read(2024)
        rows = sorted(
            bronze_df.select(
                "row_id", F.spark_partition_id().alias("task"), *HEADER
            ).collect()
        )
    assert [list(row[2:]) for row in rows] == records
    assert len({row.row_id for row in rows}) == len(records)
    assert (len({row.task for row in rows}) > 1) == is_split
