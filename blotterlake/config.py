"""Job configuration and the size thresholds at which operators switch to large-data strategies."""

from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import SparkSession

BROADCAST_BYTES_SETTING = "spark.blotterlake.broadcastBytes"
TASK_ROWS_SETTING = "spark.blotterlake.taskRows"
STREAM_BATCH_BYTES_SETTING = "spark.blotterlake.streamBatchBytes"
UPSERT_BUCKETS_SETTING = "spark.blotterlake.upsertBuckets"


@dataclass(frozen=True)
class JobConfig:
    """Configuration shared by all stages of a run.

    Attributes:
        namespace: Catalog namespace of the tables. ``None`` creates an isolated namespace in the
            shared scratch directory, which is useful for experiments and ad hoc analysis.
        start_year: First yearly file to ingest.
        current_year: The year in progress. Its file is still growing and is reloaded on every run.
        series_start: Economic series observations before this date are ignored.
        bronze_table: Name of the raw, all-string table. A qualified name may refer to another namespace.
        silver_table: Name of the typed and enriched table.
        archive_start_year: First year to ingest from the text archive, which uses separate tables.
        last_full_month: First day of the latest month fully covered by the source files.
        forecast_from: First month to forecast. Models train only on earlier reports.
    """

    namespace: str | None = None
    start_year: int = 2022
    current_year: int = 2025
    series_start: date = date(2022, 1, 1)
    bronze_table: str = "bronze_occurrences"
    silver_table: str = "silver_occurrences"
    archive_start_year: int = 2015
    last_full_month: date = date(2025, 9, 1)
    forecast_from: date = date(2025, 7, 1)

    @property
    def covered_months(self) -> tuple[date, date]:
        """The first and last months fully covered by the source files."""
        return date(self.start_year, 1, 1), self.last_full_month

    def on(self, run_date: date) -> "JobConfig":
        """Return a copy with the current year, last full month and forecast start derived from ``run_date``."""
        run_month = run_date.replace(day=1)
        last_full_month = (run_month - timedelta(days=1)).replace(day=1)
        return replace(
            self,
            current_year=run_date.year,
            last_full_month=last_full_month,
            forecast_from=run_month,
        )

    def for_archive(self) -> "JobConfig":
        """Return a copy that uses the text archive's start year and ``<table>_archive`` table names."""
        return replace(
            self,
            start_year=self.archive_start_year,
            bronze_table=f"{self.bronze_table}_archive",
            silver_table=f"{self.silver_table}_archive",
        )


DEFAULTS = JobConfig()


def get_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(64 << 20)))


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task should process."""
    return int(spark.conf.get(TASK_ROWS_SETTING, "500000"))


def get_stream_batch_bytes(spark: SparkSession) -> int:
    """Return the input size per micro-batch in bytes, which bounds reprocessing after a restart."""
    return int(spark.conf.get(STREAM_BATCH_BYTES_SETTING, str(1 << 40)))


def get_upsert_buckets(spark: SparkSession) -> int:
    """Return the number of buckets per year for streaming upserts. Updating a row rewrites its bucket."""
    return int(spark.conf.get(UPSERT_BUCKETS_SETTING, "8"))
