"""Tests for table storage: write failures, schema evolution, partitioning and locking."""

from collections.abc import Iterator
from contextlib import contextmanager, suppress
from itertools import count

import pytest
from pyspark.sql import functions as F

from blotterlake.operators.frames import create_local_df
from blotterlake.plans.silver.updates import merge_reports
from blotterlake.sources.tables import Namespace, RunInProgressError, Table
from blotterlake.sources.year_table import YearTable
from tests.compare import get_physical_plan, collect_sorted_tuples
from tests.landing import FAILURE_MESSAGE, with_failing_column


@contextmanager
def failing_at(spark, monkeypatch, number: int) -> Iterator[None]:
    """Simulate a killed run by failing every DDL statement from zero-based index `number` onward."""
    original_sql, ddl_counter = spark.sql, count()

    def run_sql_or_fail(statement: str):
        if (
            statement.startswith(("CREATE", "ALTER", "DROP"))
            and next(ddl_counter) >= number
        ):
            raise OSError(FAILURE_MESSAGE)
        return original_sql(statement)

    with monkeypatch.context() as patch:
        patch.setattr(spark, "sql", run_sql_or_fail)
        yield


@pytest.fixture(params=[(), ("part",)], ids=["whole", "partitioned"])
def table(request, spark, namespace):
    sample_table = namespace.table("things", partition_by=request.param)
    sample_table.overwrite(
        create_local_df(spark, [("a", "x"), ("b", "y")], "name string, part string")
    )
    return sample_table


def test_failed_overwrite_preserves_rows_and_schema(table):
    with pytest.raises(Exception, match=FAILURE_MESSAGE):
        table.overwrite(with_failing_column(table.read(), "added"))
    assert collect_sorted_tuples(table.read()) == [("a", "x"), ("b", "y")]


LOAD_SCHEMA = "id int, ano string, file_year int, delivery int"

# Each operation adds a column, replaces some partitions, and adds and drops others.
WRITE_OPERATIONS = {
    "overwrite": lambda table, df: table.overwrite(df),
    "refresh": lambda table, df: table.replace_year(df, 2023),
    "reload": lambda table, df: table.replace_file(df, 2023),
    "merge": lambda table, df: merge_reports(table, df.drop("action")),
}


@pytest.mark.parametrize("change", WRITE_OPERATIONS)
def test_publish_is_atomic_when_any_ddl_statement_fails(
    spark, namespace, monkeypatch, change
):
    def make_reports(rows):
        df = create_local_df(spark, rows, LOAD_SCHEMA)
        return df.selectExpr(
            "*", "1 AS num_bo", "'A' AS nome_delegacia", "'kept' AS action"
        )

    table = YearTable.named(namespace, "years")
    publish_args = []
    for _ in range(2):
        original_rows = collect_sorted_tuples(
            table.overwrite(
                make_reports(
                    [(1, "2022", 2022, 1), (2, "2023", 2023, 1), (3, "2023", 2023, 2)]
                )
            )
        )
    with monkeypatch.context() as patch:
        patch.setattr(Table, "publish", lambda *args: publish_args.extend(args))
        WRITE_OPERATIONS[change](
            table,
            make_reports([(4, "2023", 2023, 2), (5, "2021", 2023, 2)]).withColumn(
                "added", F.lit(1)
            ),
        )

    for failure_index in count():
        with suppress(OSError), failing_at(spark, monkeypatch, failure_index):
            Table.publish(*publish_args)
            break
        assert collect_sorted_tuples(spark.table(table.name)) == original_rows
    assert failure_index > 2
    assert collect_sorted_tuples(spark.table(table.name), "id", "added") == [
        (1, None)
    ] * (change != "overwrite") + [(4, 1), (5, 1)]


def test_plain_table_loses_no_rows_when_any_ddl_statement_fails(
    spark, namespace, monkeypatch
):
    orc_namespace = Namespace.open(spark, namespace.name, "orc")
    spark.range(1).write.format("orc").saveAsTable(f"{orc_namespace.name}.numbers")
    for failure_index in count():
        with suppress(OSError), failing_at(spark, monkeypatch, failure_index):
            orc_namespace.layer("numbers").overwrite(spark.range(5, 7))
            break
        assert collect_sorted_tuples(orc_namespace.layer("numbers").read()) in (
            [(0,)],
            [(5,), (6,)],
        )
    assert failure_index > 2 and collect_sorted_tuples(
        orc_namespace.layer("numbers").read()
    ) == [(5,), (6,)]


def test_ddl_statement_count_does_not_grow_with_partition_count(
    spark, namespace, monkeypatch
):
    table = namespace.table("many", partition_by=["part"])
    for _ in range(2):
        with failing_at(spark, monkeypatch, 5):
            table.overwrite(
                spark.range(20, numPartitions=1).withColumn("part", F.col("id"))
            )
    assert table.read().count() == 20


def test_self_overwrite_supports_schema_evolution(table):
    rewritten_df = table.overwrite(
        table.read().filter("part = 'x'").selectExpr("part", "upper(name) AS added")
    )
    assert collect_sorted_tuples(rewritten_df, "name", "part", "added") == [
        (None, "x", "A")
    ]
    assert len(table.superseded_folders()) == 1


def test_namespace_accepts_catalog_qualified_name(spark, namespace):
    table = Namespace.open(spark, f"spark_catalog.{namespace.name}").table("numbers")
    assert [
        table.overwrite(spark.range(row_count)).count() for row_count in (1, 2, 3)
    ] == [1, 2, 3]


def test_overwrite_with_empty_dataframe_empties_table(table):
    assert table.overwrite(table.read().limit(0)).isEmpty()


def test_overwrite_rejects_column_type_change(table):
    with pytest.raises(ValueError, match="differ in type"):
        table.overwrite(table.read().selectExpr("1 AS name", "part"))


def test_overwrite_rejects_partitioning_change(namespace, table):
    with pytest.raises(ValueError, match=r"not by \(name\)"):
        namespace.table("things", partition_by=["name"]).overwrite(table.read())


def test_overwrite_rejects_table_created_by_another_tool(spark, namespace):
    managed_table = namespace.table("managed")
    spark.range(1).write.saveAsTable(managed_table.name)
    with pytest.raises(ValueError, match="made by another tool"):
        managed_table.overwrite(spark.range(5))
    assert managed_table.read().count() == 1


def test_partition_values_support_nulls_and_special_characters(spark, namespace):
    partition_values = [
        None,
        " 2024",
        "${x}",
        "2023.0",
        "a/b=c%20",
        "back\\slash",
        "o'ito",
    ]
    table = namespace.table("odd_partitions", partition_by=["part"])
    for version in (1, 2):
        table.overwrite(
            create_local_df(
                spark,
                [(version, part) for part in partition_values],
                "version int, part string",
            )
        )
    assert collect_sorted_tuples(table.read()) == [
        (2, part) for part in partition_values
    ]

    pruned_df = table.read_partitions_of(
        create_local_df(spark, [[None], ["o'ito"], ["absent"]], "part string")
    )
    assert collect_sorted_tuples(pruned_df, "part") == [(None,), ("o'ito",)]
    assert "PartitionFilters" in get_physical_plan(pruned_df)


def test_replace_year_appends_to_other_years_without_rewriting_them(spark, namespace):
    schema = "id int, ano string, file_year int, delivery int"
    table = YearTable.named(namespace, "years")
    original_rows = [
        (1, "2022", 2022, 1),
        (2, "2023", 2023, 1),
        (3, None, 2023, 1),
        (4, "2023.0", 2023, 1),
    ]
    files_2022 = {
        file
        for file in table.overwrite(
            create_local_df(spark, original_rows, schema)
        ).inputFiles()
        if "=2022/" in file
    }
    table.replace_year(
        create_local_df(spark, [(8, "2022", 2023, 2), (9, "2023", 2023, 2)], schema),
        2023,
    )

    assert collect_sorted_tuples(table.read(), "id") == [(1,), (3,), (4,), (8,), (9,)]
    assert table.loaded_years() == {2022, 2023}
    assert files_2022 and files_2022 <= set(table.read().inputFiles())


def test_namespace_lock_is_exclusive_and_released_on_error(namespace):
    with pytest.raises(ZeroDivisionError), namespace.exclusive_run():
        with pytest.raises(RunInProgressError), namespace.exclusive_run():
            pass
        with pytest.raises(RunInProgressError), namespace.exclusive_run():
            pass
        raise ZeroDivisionError
    with namespace.exclusive_run():
        pass
