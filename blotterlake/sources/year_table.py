"""Bronze and silver tables, partitioned so that one year or source file can be replaced without rewriting the rest."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotterlake.functions.names import YEAR_COLUMN
from blotterlake.operators.frames import union_by_name
from blotterlake.session import OPEN_WRITERS_SETTING, RECOMMENDED_SETTINGS
from blotterlake.sources.extracts import with_published_headers
from blotterlake.sources.folders import path_exists, remove_folder
from blotterlake.sources.tables import Namespace, PlainTable, StagedWrite, Table

YEAR_KEY = "year_key"

# Partition value for rows whose ``ano`` is not exactly a four-digit year, such as ``2023.0`` or ``nan``.
OTHER_YEARS = 0

# Temporary partition value, used during a write, for rows whose year is far from their file year.
_OUTLIER_YEARS = -1

# Late reports date back up to two years, and a few rows are already dated the following year.
_IS_OUTLIER_YEAR = f"{YEAR_KEY} != {OTHER_YEARS} AND try_cast(file_year AS int) NOT BETWEEN {YEAR_KEY} - 1 AND {YEAR_KEY} + 2"

# A task that writes to more partitions than this falls back to sorting all its remaining rows.
_MAX_FOLDERS_PER_TASK = int(RECOMMENDED_SETTINGS[OPEN_WRITERS_SETTING]) - 1

# Columns that identify the load a row came from.
LOAD_COLUMNS = ("file_year", "delivery")


def with_year_key(df: DataFrame) -> DataFrame:
    """Add the year key parsed from ``ano``. The raw column is free text and would create unbounded partitions."""
    raw_year = F.col(YEAR_COLUMN)
    return df.withColumn(
        YEAR_KEY,
        F.when(raw_year.rlike(r"^[1-9]\d{3}\z"), raw_year.cast("int")).otherwise(
            OTHER_YEARS
        ),
    )


def get_year_keys(df: DataFrame) -> list[int]:
    """Collect the distinct year keys. There is at most one per four-digit year."""
    return [
        row[YEAR_KEY] for row in with_year_key(df).select(YEAR_KEY).distinct().collect()
    ]


@dataclass(frozen=True)
class YearTable(Table):
    """A table partitioned by each row's year and by the load it came from.

    A file includes late reports from other years, so loading it appends to those years and replaces its
    own. Because the load is part of the partition key, both only add or drop whole partitions.
    """

    @classmethod
    def named(
        cls, namespace: Namespace, name: str, load: Sequence[str] = LOAD_COLUMNS
    ) -> "YearTable":
        """Return the named table, partitioned by year key and the ``load`` columns."""
        table = namespace.table(name)
        return cls(table.spark, table.name, table.folder, (YEAR_KEY, *load))

    def overwrite(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with rows from any number of loads, then read it back."""
        self.publish(self.stage_loads(df), lambda partition: True)
        return self.read()

    def stage_loads(self, df: DataFrame) -> StagedWrite:
        """Like ``stage``, but for any number of loads, which together may span too many partitions for one task.

        Partitions are listed first, reading only the partition columns. The loads are then written in enough passes
        that no task has to sort. Each pass is a filter, so the scan skips files that contain only other loads.
        """
        first_df, *remaining_dfs = self._groups_of_loads(df)
        staged = self.stage(first_df)
        for group_df in remaining_dfs:
            self._add_to(staged, _bucket_outlier_years(with_year_key(group_df)))
            self._place_strays(staged)
        return staged

    def stage(self, df: DataFrame, rows_per_file: int | None = None) -> StagedWrite:
        """Write the rows, partitioned by year and load, to a staging location not yet visible to readers.

        Every mistyped year adds a partition, and a task that writes too many partitions sorts all its remaining
        rows. Outlier years therefore share one temporary partition, and only those rows are then shuffled to their
        final partitions. Input that the caller has already arranged into files of ``rows_per_file`` rows, or that
        has no ``file_year`` column, is written as is.
        """
        df = with_year_key(df)
        if rows_per_file or "file_year" not in df.columns:
            return super().stage(df, rows_per_file)
        staged = super().stage(_bucket_outlier_years(df))
        self._place_strays(staged)
        return staged

    def is_loaded(self) -> bool:
        """Return whether the table contains any rows."""
        return bool(self.partition_values(YEAR_KEY))

    def loaded_years(self) -> set[int]:
        """Return the distinct ``ano`` values that are exact four-digit years."""
        return {int(year) for year in self.partition_values(YEAR_KEY)} - {OTHER_YEARS}

    def read_years(self, keys: Sequence[int]) -> DataFrame:
        """Read the rows with the given year keys. Other partitions are neither listed nor read."""
        return self.read().filter(F.col(YEAR_KEY).isin(list(keys)))

    def publish_year(self, staged: StagedWrite, year: int) -> None:
        """Delete rows whose ``ano`` exactly matches ``year``, and add all staged rows regardless of their year."""
        self.publish(staged, lambda partition: partition[YEAR_KEY] == str(year))

    def replace_year(self, df: DataFrame, year: int) -> None:
        """Stage and publish the rows, replacing the given year."""
        self.publish_year(self.stage(df), year)

    def replace_file(self, df: DataFrame, file_year: int) -> None:
        """Replace all rows loaded from the given year's file, regardless of their ``ano``."""
        self.replace(df, lambda partition: partition["file_year"] == str(file_year))

    def _groups_of_loads(self, df: DataFrame) -> list[DataFrame]:
        """Split the rows into groups of whole loads, each within a task's limit on open partition writers."""
        load_columns = self.partition_by[1:]
        if "file_year" not in load_columns:
            return [df]
        partitions = (
            _bucket_outlier_years(with_year_key(df))
            .select(*self.partition_by)
            .distinct()
            .collect()
        )
        predicates, remaining_capacity = [], 0
        for load_key, partition_count in sorted(
            Counter(partition[1:] for partition in partitions).items(), key=str
        ):
            if partition_count > remaining_capacity:
                predicates.append(F.lit(False))
                remaining_capacity = _MAX_FOLDERS_PER_TASK
            predicates[-1] |= reduce(
                and_,
                (
                    F.col(column).eqNullSafe(value)
                    for column, value in zip(load_columns, load_key)
                ),
            )
            remaining_capacity -= partition_count
        return (
            [df.filter(predicate) for predicate in predicates]
            if len(predicates) > 1
            else [df]
        )

    def _add_to(self, staged: StagedWrite, df: DataFrame) -> None:
        df.write.partitionBy(*self.partition_by).parquet(staged.folder, mode="append")

    def _place_strays(self, staged: StagedWrite) -> None:
        """Move any staged rows from the temporary outlier partition to their own year partitions."""
        outlier_path = f"{staged.folder}/{YEAR_KEY}={_OUTLIER_YEARS}"
        if path_exists(self.spark, outlier_path):
            outliers_df = with_year_key(
                self.read_staged(staged).filter(F.col(YEAR_KEY) == _OUTLIER_YEARS)
            )
            self._add_to(staged, outliers_df.hint("rebalance", *self.partition_by))
            remove_folder(self.spark, outlier_path)


@dataclass(frozen=True)
class PlainYearTable(PlainTable):
    """An unpartitioned table that is loaded like a ``YearTable`` but fully rewritten for each year.

    If another writer stored ``ano`` as a number, the first update converts it to a string.
    """

    def loaded_years(self) -> set[int]:
        """Return the distinct ``ano`` values that are exact four-digit years."""
        return (
            set(get_year_keys(with_year_as_text(self.read()))) - {OTHER_YEARS}
            if self.exists()
            else set()
        )

    def stage(self, df: DataFrame) -> DataFrame:
        """Return the input unchanged, since it can only be written together with the existing rows."""
        return df

    def publish_year(self, staged_df: DataFrame, year: int) -> None:
        """Delete rows whose ``ano`` exactly matches ``year``, and add all staged rows regardless of their year.

        Rows left by an earlier attempt at the same load are also deleted.
        """
        if self.exists():
            existing_df = union_by_name(
                [
                    staged_df.limit(0),
                    with_year_as_text(with_published_headers(self.read())),
                ]
            )
            is_replaced = F.col(YEAR_COLUMN).eqNullSafe(str(year))
            if load_key := staged_df.select(*LOAD_COLUMNS).first():
                is_replaced |= F.struct(*LOAD_COLUMNS) == F.struct(
                    *map(F.lit, load_key)
                )
            staged_df = staged_df.unionByName(
                existing_df.filter(~is_replaced), allowMissingColumns=True
            )
        self.overwrite(staged_df)


def with_year_as_text(df: DataFrame) -> DataFrame:
    """Cast ``ano`` to a string, regardless of its stored type."""
    return df.withColumn(YEAR_COLUMN, F.col(YEAR_COLUMN).cast("string"))


def get_layer_table(
    namespace: Namespace, name: str, load: Sequence[str] = LOAD_COLUMNS
) -> YearTable | PlainYearTable:
    """Return the monthly job's bronze or silver table, using the namespace's table format if one is set."""
    table = namespace.layer(name)
    return (
        PlainYearTable(**vars(table))
        if isinstance(table, PlainTable)
        else YearTable.named(namespace, name, load)
    )


def _bucket_outlier_years(df: DataFrame) -> DataFrame:
    return df.withColumn(
        YEAR_KEY, F.expr(f"if({_IS_OUTLIER_YEAR}, {_OUTLIER_YEARS}, {YEAR_KEY})")
    )
