"""Tests for long-lived table maintenance: scheduled releases, star schema loads and compaction."""

from dataclasses import replace
from datetime import date
from itertools import pairwise
from math import ceil

import pytest
from pyspark.sql import functions as F

from blotterlake.plain_sql import load_sql, prepend_dependency_ctes
from blotterlake.plans.marts.star import (
    DIMENSIONS,
    check_referential_integrity,
    star_schema_load,
)
from blotterlake.plans.monthly.releases import (
    RUN_DATES,
    monthly_release_history,
    publish_figures,
)
from blotterlake.plans.quality.rows import ReconciliationError
from blotterlake.plans.silver.compaction import compact
from blotterlake.plans.silver.rebuild import silver_schema
from blotterlake.plans.silver.rules import REPORT_DATE
from blotterlake.sources.tables import Table
from blotterlake.streaming.occurrences import stream_silver_enrich
from blotterlake.streaming.runner import append_batch
from tests.compare import (
    assert_same_rows,
    group_rows,
    query_files,
    collect_dicts,
    collect_sorted_tuples,
)
from tests.landing import catalog, write_landed_tables, make_occurrence, make_response


def test_releases_follow_schedule_and_track_revisions(
    spark, namespace, config, tmp_path
):
    def make_report(
        row_id: int, file_year: int, report_date: str, city: str = "A"
    ) -> dict:
        return make_occurrence(
            row_id, file_year, data_comunicacao_bo=report_date, cidade=city
        )

    data_dir = write_landed_tables(
        tmp_path,
        occurrences=[
            make_report(1, 2025, "2025-09-01"),
            make_report(2, 2025, "2025-09-02", "B"),
        ],
        occurrences_reissue=[
            make_report(n, 2025, f"2025-{month:02}-01")
            for n, month in enumerate((9, 9, 11))
        ]
        + [make_report(3, 2026, "2025-12-31"), make_report(4, 2026, "2026-01-02")],
        series_catalog=catalog("IPCA_Mensal"),
        series_responses=[
            make_response(
                1, 1, "2025-11-10 20:00", {"01/08/2025": "0.5", "01/10/2025": "0.6"}
            )
        ],
    )
    config, (october, november, january) = replace(config, start_year=2025), RUN_DATES
    expected = [
        (october, date(2025, 9, 1), "A", "FURTO", 1, 0, None),
        (october, date(2025, 9, 1), "B", "FURTO", 1, 0, None),
        (november, date(2025, 9, 1), "A", "FURTO", 2, 2, 1),
        (november, date(2025, 9, 1), "B", "FURTO", 0, 0, -1),
        (january, date(2025, 9, 1), "A", "FURTO", 2, 2, 0),
        (january, date(2025, 11, 1), "A", "FURTO", 1, 0, 1),
        (january, date(2025, 12, 1), "A", "FURTO", 1, 0, 1),
    ]
    history_df = monthly_release_history(spark, data_dir, config)
    assert collect_sorted_tuples(history_df) == expected
    publish_figures(namespace, config, january)
    assert (
        collect_sorted_tuples(
            namespace.table("release_history").read(), *history_df.columns
        )
        == expected
    )


def test_star_schema_preserves_attributes_with_contiguous_surrogate_keys(
    spark, namespace, config, odd_dir
):
    facts = collect_dicts(star_schema_load(spark, odd_dir, config))
    for dimension, columns in DIMENSIONS.items():
        members = collect_dicts(namespace.table(f"dim_{dimension}").read())
        assert sorted(member[f"{dimension}_key"] for member in members) == [
            *range(1, len(members) + 1)
        ]
        assert len(group_rows(members, *columns)) == len(members)
        initial_load_sql = prepend_dependency_ctes(
            f"-- uses: silver_rows\nSELECT DISTINCT {', '.join(columns)} FROM silver_rows"
        )
        initial_members = group_rows(
            (member for member in members if member["first_key"] == 1), *columns
        )
        assert (
            initial_members.keys()
            == group_rows(query_files(odd_dir, initial_load_sql), *columns).keys()
        )
        assert all(fact.pop(f"{dimension}_key") for fact in facts)

    sql = f"""-- uses: typed_rows
        SELECT coalesce(strftime(data_comunicacao_bo, '%Y%m%d')::INT, 0) AS date_key,
               {", ".join(name for name in facts[0] if name != "date_key")}
        FROM typed_rows WHERE num_bo IS NOT NULL AND (delivery = 2) = (file_year = 2025)"""
    assert_same_rows(facts, query_files(odd_dir, prepend_dependency_ctes(sql)))


def test_referential_integrity_check_detects_orphan_fact(spark):
    with pytest.raises(ReconciliationError, match="id 2 has 0 members"):
        check_referential_integrity(spark.range(3), spark.range(2), "id")


def test_streaming_table_is_compacted_once_without_data_loss(
    spark, namespace, config, odd_dir, monkeypatch
):
    stream_silver_enrich(spark, odd_dir, config)
    table = namespace.stored_table("silver_occurrences_stream")
    files_before = sorted(table.read().inputFiles())
    original_stage = Table.stage
    with monkeypatch.context() as patch, pytest.raises(ReconciliationError):
        patch.setattr(
            Table,
            "stage",
            lambda table, df, limit: original_stage(
                table, df.filter("row_id % 9 > 0"), limit
            ),
        )
        compact(table, file_rows=400)
    assert sorted(table.read().inputFiles()) == files_before

    assert compact(table, file_rows=400) > 0 and table.superseded_folders() == []
    assert_same_rows(
        collect_dicts(table.read_as(silver_schema())),
        query_files(odd_dir, load_sql("silver_rebuild")),
    )
    compacted_rows = collect_dicts(
        table.read_version().select("file_year", REPORT_DATE, "_metadata.file_path")
    )
    for year_rows in group_rows(compacted_rows, "file_year").values():
        dates_per_file = [
            sorted(row[REPORT_DATE] or date.min for row in rows)
            for rows in group_rows(year_rows, "file_path").values()
        ]
        date_ranges = sorted((dates[0], dates[-1]) for dates in dates_per_file)
        assert max(map(len, dates_per_file)) <= 400 and len(dates_per_file) <= ceil(
            len(year_rows) / 200
        )
        assert all(earlier[1] <= later[0] for earlier, later in pairwise(date_ranges))

    # Compaction must skip this batch: the stream has not committed it and may still replay it.
    append_batch(table, table.read().filter(F.col("row_id") % 9 == 0), 1)
    assert compact(table, file_rows=400) == 0
