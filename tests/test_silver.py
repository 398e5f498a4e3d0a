"""Tests for silver table builds and updates, both standalone and within the monthly job."""

from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from blotterlake.plain_sql import load_sql
from blotterlake.plans.indicators.lookups import read_landed_downloads, get_lookup_table
from blotterlake.plans.monthly.run import monthly_run, reconcile_layers, run_month
from blotterlake.plans.quality.rows import ReconciliationError, reconcile_row_counts
from blotterlake.plans.silver.rebuild import (
    rebuild_silver,
    silver_rebuild,
    silver_schema,
    silver_year_month_folders,
)
from blotterlake.plans.silver.rules import HeaderError, to_silver
from blotterlake.plans.silver.updates import (
    merge_reports,
    silver_incremental_refresh,
    silver_indicator_patch,
    silver_upsert_reports,
)
from blotterlake.sources.extracts import read_landed_bronze, read_landed_delivery
from blotterlake.sources.tables import RunInProgressError, Table
from blotterlake.sources.year_table import YearTable
from tests.compare import (
    assert_same_rows,
    get_physical_plan,
    query_files,
    collect_dicts,
    collect_sorted_tuples,
)
from tests.landing import (
    FAILURE_MESSAGE,
    catalog,
    with_failing_column,
    write_landed_tables,
    make_occurrence,
    make_response,
)


@pytest.fixture
def data_dir(tmp_path):
    """Land one report per year, a reissue with one update and one insert, and a series refresh into 2025."""
    return write_landed_tables(
        tmp_path,
        occurrences=[make_occurrence(year, year) for year in range(2022, 2026)],
        occurrences_reissue=[
            make_occurrence(1, 2025, num_bo="2025", rubrica="Roubo"),
            make_occurrence(2, 2025),
        ],
        series_catalog=catalog("IPCA_Mensal"),
        series_responses=[
            make_response(
                1, 1, "2025-01-10", {"01/01/2022": "0.5", "01/12/2024": "0.6"}
            ),
            make_response(
                2,
                1,
                "2025-03-10",
                {"01/01/2022": "0.5", "01/12/2024": "0.6", "01/02/2025": "0.7"},
            ),
        ],
    )


def get_write_ids_by_year(table: Table) -> list[str]:
    """Return the ID of the write that produced each year's rows, ordered by year."""
    write_id_col = F.regexp_extract("_metadata.file_path", r"write=\w+", 0)
    return [
        write_id
        for _, write_id in collect_sorted_tuples(
            table.read_version().select("ano", write_id_col).distinct()
        )
    ]


def test_infers_new_column_types_from_uppercase_names(spark, data_dir):
    new_columns = {
        name: F.lit("2022-03-04")
        for name in ("DATA_PRISÃO", "DATA_HORA_X", "HORA_X", "data_carga", "a.b")
    }
    row = to_silver(
        read_landed_bronze(spark, data_dir).withColumns(new_columns)
    ).first()
    assert (row.data_prisao, row.data_hora_x, row.hora_x) == (
        date(2022, 3, 4),
        datetime(2022, 3, 4),
        None,
    )
    assert row.data_carga == row["a.b"] == "2022-03-04"


def test_header_error_lists_missing_and_colliding_columns(spark, data_dir):
    bronze_df = read_landed_bronze(spark, data_dir)
    with pytest.raises(HeaderError, match="latitude.*absent"):
        to_silver(bronze_df.drop("LATITUDE"))
    with pytest.raises(HeaderError, match="RUBRICA.*RÚBRICA.*equal names"):
        to_silver(bronze_df.withColumn("RÚBRICA", F.lit("")))


def test_rebuilds_from_third_party_bronze_table_without_lookups(
    spark, namespace, config, data_dir
):
    third_party_df = read_landed_bronze(spark, data_dir).drop(
        "row_id", "file_year", "delivery"
    )
    third_party_df.write.saveAsTable(f"{namespace.name}.foreign_rows")
    silver = rebuild_silver(namespace, replace(config, bronze_table="foreign_rows"))
    assert collect_sorted_tuples(silver.read(), "num_bo", "ipca_mensal") == [
        (year, None) for year in range(2022, 2026)
    ]


@pytest.mark.parametrize("job", [silver_incremental_refresh, silver_indicator_patch])
def test_unchanged_years_are_not_rewritten(spark, namespace, config, data_dir, job):
    job(spark, data_dir, config)
    *closed_year_write_ids, open_year_write_id = get_write_ids_by_year(
        namespace.table(config.silver_table)
    )
    assert (
        len(closed_year_write_ids) == 3
        and len(set(closed_year_write_ids)) == 1
        and open_year_write_id not in closed_year_write_ids
    )


def test_indicator_patch_matches_full_rebuild(spark, namespace, config, odd_dir):
    silver_indicator_patch(spark, odd_dir, config)
    patched_df = namespace.table(config.silver_table).read_as(silver_schema())
    assert_same_rows(
        collect_dicts(patched_df), query_files(odd_dir, load_sql("silver_rebuild"))
    )
    assert silver_indicator_patch(spark, odd_dir, config).isEmpty()


def test_repeated_or_failed_merge_leaves_table_unchanged(
    spark, namespace, config, data_dir
):
    merged_rows = collect_sorted_tuples(
        silver_upsert_reports(spark, data_dir, config), "row_id", "action"
    )
    assert merged_rows == [
        (1, "updated"),
        (2, "inserted"),
        (2022, "kept"),
        (2023, "kept"),
        (2024, "kept"),
    ]

    target = YearTable.named(namespace, "silver_occurrences_merged", load=())
    source_df = to_silver(read_landed_bronze(spark, data_dir, 2))
    merge_reports(target, source_df)
    with pytest.raises(Exception, match=FAILURE_MESSAGE):
        merge_reports(target, with_failing_column(source_df, "rubrica"))
    assert collect_sorted_tuples(target.read(), "row_id", "action") == merged_rows


def test_month_partitioning_is_idempotent_and_supports_pruning(
    spark, namespace, config, data_dir
):
    silver_year_month_folders(spark, data_dir, config)
    partition_counts_df = silver_year_month_folders(spark, data_dir, config)
    assert collect_sorted_tuples(partition_counts_df, "ano", "mes", "row_count") == [
        (str(year), 1, 1) for year in range(2022, 2026)
    ]
    month_df = (
        namespace.table("silver_occurrences_by_month")
        .read()
        .filter("ano = '2023' AND mes = 1")
    )
    assert "PartitionFilters" in get_physical_plan(
        month_df
    ) and "PushedFilters" not in get_physical_plan(month_df)


def test_month_partitions_store_each_row_once_with_malformed_years(
    spark, namespace, config, tmp_path
):
    years = sorted(
        [
            "2023",
            "2023.0",
            "9" * 300,
            "é" * 200,
            "__HIVE_DEFAULT_PARTITION__",
            "a\x00/b",
        ]
    )
    data_dir = write_landed_tables(
        tmp_path,
        occurrences=[make_occurrence(n, ano_bo=year) for n, year in enumerate(years)],
    )
    silver_year_month_folders(spark, data_dir, config)
    assert collect_sorted_tuples(
        silver_year_month_folders(spark, data_dir, config), "ano", "row_count"
    ) == [(y, 1) for y in years]
    partitioned_df = spark.read.parquet(
        namespace.table("silver_occurrences_by_month").location()
    )
    assert collect_sorted_tuples(partitioned_df, "row_id", "mes") == [
        (n, 1) for n in range(len(years))
    ]


def test_reconciliation_detects_missing_row(spark, data_dir):
    bronze_df = read_landed_bronze(spark, data_dir)
    with pytest.raises(ReconciliationError, match="2023: -1"):
        reconcile_row_counts(
            bronze_df,
            bronze_df.filter("file_year < 2023"),
            bronze_df.filter("file_year > 2023"),
        )


def test_monthly_stages_run_only_after_upstream_stages_succeed(
    spark, namespace, config, data_dir
):
    delivery = read_landed_delivery(spark, data_dir)
    downloads_df = read_landed_downloads(spark, data_dir)
    bronze = namespace.table(config.bronze_table)
    silver = namespace.table(config.silver_table)
    tables = [bronze, get_lookup_table(namespace, "mensal"), silver]

    with pytest.raises(Exception, match=FAILURE_MESSAGE):
        run_month(
            namespace,
            replace(
                delivery,
                read=lambda year: with_failing_column(delivery.read(year), "X"),
            ),
            downloads_df,
            config,
        )
    assert [table.exists() for table in tables] == [False, False, False]

    with pytest.raises(Exception, match=FAILURE_MESSAGE):
        run_month(
            namespace, delivery, with_failing_column(downloads_df, "serie"), config
        )
    assert [table.exists() for table in tables] == [True, False, False]

    run_month(namespace, delivery, downloads_df, config)
    assert collect_sorted_tuples(reconcile_layers(namespace, config)) == [
        (year, str(year), 1, 1, 1) for year in range(2022, 2026)
    ]


def test_monthly_job_rejects_concurrent_run(spark, namespace, config, data_dir):
    with namespace.exclusive_run(), pytest.raises(RunInProgressError):
        monthly_run(spark, data_dir, config)
    assert not namespace.table(config.bronze_table).exists()
