"""Catalog tables that stage writes before publishing them, so that a failure causes no data loss.

A ``Table`` is a view over its current *version*, an external Parquet table. New rows are staged in a new folder.
The next version is then registered with the staged and retained partitions, and a single ``ALTER VIEW``
makes it current. As a result, changes are atomic for readers, a table can be overwritten from its own rows,
and unchanged partitions are not rewritten. ``Table.superseded_folders`` lists the folders no longer in use.

A ``PlainTable`` is a regular table of any format, such as one created by another tool.
"""

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from blotterlake.functions.names import quote_identifier
from blotterlake.operators.frames import align_to_schema
from blotterlake.session import enable_concurrent_writers
from blotterlake.sources.folders import (
    parse_partition,
    list_partition_folders,
    remove_folder,
)
from blotterlake.sources.scratch import new_scratch_path

PartitionFilter = Callable[[dict[str, str | None]], bool]

# The first partition column of every version. It identifies the write that produced a row and is hidden by the view.
WRITE = "write"

_LOCK_VIEW = "run_in_progress"

# Folders written by this application. Only these are eligible for deletion.
_owned_folders: set[str] = set()

# Escape dollar signs too, because Spark applies variable substitution even inside string literals.
_SQL_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})


class RunInProgressError(RuntimeError):
    """Raised when another run holds the namespace lock."""


@dataclass(frozen=True)
class StagedWrite:
    """Data that is fully written but not yet published to its table."""

    folder: str
    schema: StructType


@dataclass(frozen=True)
class CatalogTable:
    """A read-only handle to a catalog table or view."""

    spark: SparkSession
    name: str

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        """Read the table as a DataFrame."""
        return self.spark.table(self.name)

    def read_as(self, schema: str) -> DataFrame:
        """Read the table aligned to ``schema``, or return an empty DataFrame if it does not exist."""
        return align_to_schema(
            self.read() if self.exists() else self.spark.range(0).drop("id"), schema
        )


@dataclass(frozen=True)
class Table(CatalogTable):
    """A versioned table whose writes are staged under ``folder`` and committed with a single catalog statement."""

    folder: str
    partition_by: Sequence[str] = ()

    def read_version(self) -> DataFrame:
        """Read the current version's underlying table, which exposes the ``write`` and file ``_metadata`` columns."""
        return self.spark.table(self._version_name(self._version()))

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read the stored partitions that match ``df`` on the partition columns it contains."""
        partition_columns = [
            column for column in self.partition_by if column in df.columns
        ]
        partition_key = F.to_json(F.struct(*partition_columns))
        affected_partitions = (
            df.select(*partition_columns).distinct().select(partition_key).collect()
        )
        return self.read().filter(
            partition_key.isin([key for (key,) in affected_partitions])
        )

    def partition_values(self, column: str) -> set[str | None]:
        """Return a partition column's distinct values as strings, using only catalog metadata."""
        return {
            self._values(path)[column]
            for path in self._partition_paths(self._version())
        }

    def location(self) -> str:
        """Return the folder of the latest write. After an ``overwrite`` it contains exactly the table's rows."""
        return self._described(self._version_name(self._version()))["Location"]

    def stored_layout(self) -> list[str]:
        """Return the stored table's partition columns."""
        return self._layout(self._version())

    def overwrite(self, rows: DataFrame) -> DataFrame:
        """Replace all rows and return the updated table."""
        self.replace(rows, lambda partition: True)
        return self.read()

    def replace(
        self, rows: DataFrame, is_superseded: PartitionFilter = lambda partition: False
    ) -> None:
        """Stage and publish the rows, replacing the partitions that match ``is_superseded``."""
        self.publish(self.stage(rows), is_superseded)

    def stage(
        self, rows: DataFrame, max_rows_per_file: int | None = None
    ) -> StagedWrite:
        """Write the rows to a staging folder that readers cannot see yet, optionally capping the rows per file."""
        # Fail before writing anything if the table was created by another tool.
        self._version()
        staging_folder = f"{self.folder}/{WRITE}={uuid.uuid4().hex}"
        write_options = (
            {"maxRecordsPerFile": max_rows_per_file} if max_rows_per_file else {}
        )
        enable_concurrent_writers(rows.sparkSession)
        rows.write.options(**write_options).parquet(
            staging_folder, partitionBy=list(self.partition_by)
        )
        _owned_folders.add(staging_folder)
        return StagedWrite(staging_folder, rows.schema)

    def read_staged(self, staged: StagedWrite) -> DataFrame:
        """Read staged rows so that they can be validated before publishing."""
        return self.spark.read.schema(staged.schema).parquet(staged.folder)

    def publish(self, staged: StagedWrite, is_superseded: PartitionFilter) -> None:
        """Commit a staged write, creating the table or adding columns as needed.

        Staged partitions overwrite existing partitions with the same values. Other existing partitions
        are dropped if they match ``is_superseded``. Columns missing from the staged rows read as null.
        The previous version stays in the catalog until the next call, so in-flight reads can finish.
        """
        version = self._version()
        if version and (stored_layout := self._layout(version)) != list(
            self.partition_by
        ):
            layouts = (
                f"({', '.join(columns)})"
                for columns in (stored_layout, self.partition_by)
            )
            raise ValueError(
                f"{self.name} is partitioned by {', not by '.join(layouts)}."
            )
        fields = (
            self._widened_fields(staged.schema) if version else staged.schema.fields
        )
        staged_partitions = list_partition_folders(
            self.spark, staged.folder, self.partition_by
        )
        retained_folders = [
            f"{self.folder}/{path}"
            for path in self._partition_paths(version)
            if parse_partition(path, len(self.partition_by)) not in staged_partitions
            and not is_superseded(self._values(path))
        ]
        if version > 1:
            self.spark.sql(f"DROP TABLE IF EXISTS {self._version_name(version - 1)}")
        self._register(
            version + 1,
            fields,
            staged.folder,
            [*retained_folders, *staged_partitions.values()],
        )
        query = f"SELECT {', '.join(quote_identifier(field.name) for field in fields)} FROM {self._version_name(version + 1)}"
        self.spark.sql(
            f"{'ALTER' if version else 'CREATE'} VIEW {self.name} AS {query}"
        )

    def superseded_folders(self) -> list[str]:
        """List folders from old or failed writes that the current version does not use. Call only between runs."""
        active_writes = {
            path.partition("/")[0] for path in self._partition_paths(self._version())
        }
        write_folders = list_partition_folders(
            self.spark, self.folder, [WRITE]
        ).values()
        return sorted(
            folder
            for folder in write_folders
            if folder.rpartition("/")[2] not in active_writes
        )

    def remove_own_superseded_folders(self) -> None:
        """Delete superseded folders written by this application. This breaks readers of earlier versions."""
        superseded = {
            f"{self.folder}/{folder.rpartition('/')[2]}"
            for folder in self.superseded_folders()
        }
        for folder in superseded & _owned_folders:
            remove_folder(self.spark, folder)

    def _version(self) -> int:
        """Return the current version number, or 0 if the table does not exist yet."""
        if not self.exists():
            return 0
        version_match = re.search(
            r"__v(\d+)$", self._described(self.name).get("View Text", "")
        )
        if not version_match:
            raise ValueError(
                f"{self.name} was made by another tool; name its table format to write to it."
            )
        return int(version_match[1])

    def _version_name(self, version: int) -> str:
        return f"{self.name}__v{version}"

    def _described(self, table_name: str) -> dict[str, str]:
        return {
            row.col_name: row.data_type
            for row in self.spark.sql(f"DESCRIBE EXTENDED {table_name}").collect()
        }

    def _layout(self, version: int) -> list[str]:
        lines = [
            row.col_name
            for row in self.spark.sql(
                f"DESCRIBE {self._version_name(version)}"
            ).collect()
        ]
        return lines[lines.index(WRITE, lines.index("# Partition Information")) + 1 :]

    def _partition_paths(self, version: int) -> list[str]:
        partition_rows = (
            self.spark.sql(f"SHOW PARTITIONS {self._version_name(version)}").collect()
            if version
            else []
        )
        return [row.partition for row in partition_rows]

    def _values(self, path: str) -> dict[str, str | None]:
        partition_columns = [WRITE, *self.partition_by]
        return dict(
            zip(partition_columns, parse_partition(path, len(partition_columns)))
        )

    def _widened_fields(self, schema: StructType) -> list[StructField]:
        stored_fields = self.read().schema.fields
        stored_types = {
            field.name.lower(): field.dataType.simpleString() for field in stored_fields
        }
        mismatched_columns = [
            f.name
            for f in schema
            if stored_types.get(f.name.lower()) not in (None, f.dataType.simpleString())
        ]
        if mismatched_columns:
            raise ValueError(
                f"Columns {mismatched_columns} differ in type from those of {self.name}."
            )
        return [
            *stored_fields,
            *(field for field in schema if field.name.lower() not in stored_types),
        ]

    def _register(
        self,
        version: int,
        fields: Sequence[StructField],
        location: str,
        folders: Sequence[str],
    ) -> None:
        """Register a version and its partitions in the catalog, replacing any table left by a failed attempt."""
        table_name = self._version_name(version)
        columns_ddl = ", ".join(
            f"{quote_identifier(field.name)} {field.dataType.simpleString()}"
            for field in fields
        )
        self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")
        self.spark.sql(
            f"CREATE TABLE {table_name} ({columns_ddl}, {WRITE} string) USING parquet"
            f" PARTITIONED BY ({', '.join([WRITE, *self.partition_by])}) LOCATION {_sql_literal(location)}"
        )
        if folders:
            self.spark.sql(
                f"ALTER TABLE {table_name} ADD {' '.join(map(self._partition_clause, folders))}"
            )

    def _partition_clause(self, folder: str) -> str:
        partition_spec = (
            f"{column} = {_sql_literal(value)}"
            for column, value in self._values(folder).items()
        )
        return (
            f"PARTITION ({', '.join(partition_spec)}) LOCATION {_sql_literal(folder)}"
        )


@dataclass(frozen=True)
class PlainTable(CatalogTable):
    """A regular unpartitioned table of a given format, fully rewritten on every change.

    New rows are saved to a staging table, which is then renamed to the target name. The previous table is
    retained as ``<name>__replaced_<id>`` instead of being dropped.
    """

    table_format: str

    def overwrite(self, rows: DataFrame) -> DataFrame:
        """Replace the data and schema, and return the updated table."""
        write_id = uuid.uuid4().hex[:12]
        rows.write.format(self.table_format).saveAsTable(
            f"{self.name}__incoming_{write_id}"
        )
        try:
            if self.exists():
                self._rename("", "__outgoing")
            self._rename(f"__incoming_{write_id}", "")
        finally:
            self.settle()
        return self.read()

    def settle(self) -> None:
        """Complete a table swap, or roll it back if it was interrupted before the staging table was renamed."""
        if self.spark.catalog.tableExists(f"{self.name}__outgoing"):
            self._rename(
                "__outgoing",
                f"__replaced_{uuid.uuid4().hex[:12]}" if self.exists() else "",
            )

    def _rename(self, old_suffix: str, new_suffix: str) -> None:
        name_without_catalog = ".".join(self.name.split(".")[-2:])
        self.spark.sql(
            f"ALTER TABLE {self.name}{old_suffix} RENAME TO {name_without_catalog}{new_suffix}"
        )


@dataclass(frozen=True)
class Namespace:
    """A catalog namespace, named ``schema`` or ``catalog.schema``, and the folder that holds its tables.

    If ``table_format`` is set, the bronze, lookup and silver tables are plain tables of that format.
    """

    spark: SparkSession
    name: str
    folder: str
    table_format: str | None = None

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        name: str | None = None,
        table_format: str | None = None,
    ) -> "Namespace":
        """Open a namespace, creating it if needed. If no name is given, create a new one in scratch space."""
        location_clause = (
            ""
            if name
            else f" LOCATION {_sql_literal(new_scratch_path(spark, 'tables'))}"
        )
        name = name or f"blotterlake_{uuid.uuid4().hex}"
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {name}{location_clause}")
        metadata = dict(spark.sql(f"DESCRIBE NAMESPACE {name}").collect())
        return cls(spark, name, metadata["Location"], table_format)

    def table(self, name: str, partition_by: Sequence[str] = ()) -> Table:
        """Return a handle to a table in this namespace, which need not exist yet. Qualified names are used as is."""
        return Table(
            self.spark,
            name if "." in name else f"{self.name}.{name}",
            f"{self.folder}/{name}",
            partition_by,
        )

    def stored_table(self, name: str) -> Table:
        """Return a handle to an existing table, with its partition columns read from the catalog."""
        return self.table(name, self.table(name).stored_layout())

    def layer(self, name: str) -> Table | PlainTable:
        """Return a table for the monthly job, using the namespace's table format if one is set."""
        if not self.table_format:
            return self.table(name)
        table = PlainTable(self.spark, self.table(name).name, self.table_format)
        table.settle()
        return table

    @contextmanager
    def exclusive_run(self) -> Iterator[None]:
        """Lock the namespace for one run. A view acts as the lock, since creating it fails if it already exists."""
        lock_holder = _sql_literal(self.spark.sparkContext.applicationId)
        try:
            self.spark.sql(
                f"CREATE VIEW {self.name}.{_LOCK_VIEW} AS SELECT {lock_holder} AS holder"
            )
        except AnalysisException as error:
            if error.getCondition() != "TABLE_OR_VIEW_ALREADY_EXISTS":
                raise
            raise RunInProgressError(
                f"Another run holds {self.name}. If it was killed, unlock the namespace."
            ) from error
        try:
            yield
        finally:
            self.release()

    def release(self) -> None:
        """Release the lock acquired by ``exclusive_run``. Call this directly only if that run was killed."""
        self.spark.sql(f"DROP VIEW IF EXISTS {self.name}.{_LOCK_VIEW}")


def _sql_literal(value: str | None) -> str:
    return "NULL" if value is None else f"'{value.translate(_SQL_ESCAPES)}'"
