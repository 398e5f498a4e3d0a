"""Compact the small files left by silver appends, clustering by report date to enable data skipping."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotterlake.operators.lookup import Lookup
from blotterlake.plans.quality.rows import reconcile_row_counts
from blotterlake.plans.silver.rules import REPORT_DATE
from blotterlake.sources.scratch import checkpoint_rows
from blotterlake.sources.tables import Table
from blotterlake.streaming.runner import BATCH_ID_COLUMN, get_uncommitted_batches

MAX_ROWS_PER_FILE = 500_000

# Sentinel batch ID for compacted rows. Streams never assign it.
COMPACTED_BATCH = -1

# A high-volume day is hash-distributed across its files, so leave headroom for uneven file sizes.
_TARGET_FILL_RATIO = 0.75


def compact(table: Table, file_rows: int = MAX_ROWS_PER_FILE) -> int:
    """Compact the partitions of a silver table that need it, and return how many were rewritten.

    All streaming batches in a partition are compacted together. A partition is skipped if no file exceeds
    ``file_rows`` rows, it has no more files than it would if they were half full, and their report date ranges
    do not overlap. New files are published atomically, and only if the row count of each yearly source file is
    unchanged. Batches that a stream may still replay are left untouched. Do not run concurrently with other writes.

    Superseded folders are deleted if this application wrote them. ``Table.superseded_folders`` lists the others.

    Raises:
        ReconciliationError: If rows were lost or added. The table is left unchanged.
    """
    if "file_year" not in table.partition_by:
        raise ValueError(f"{table.name} is not partitioned by file_year.")
    partition_columns = [
        column for column in table.partition_by if column != BATCH_ID_COLUMN
    ]
    uncommitted_batches = (
        get_uncommitted_batches(table)
        if BATCH_ID_COLUMN in table.partition_by
        else set()
    )
    is_committed = (
        ~F.col(BATCH_ID_COLUMN).isin(list(map(int, uncommitted_batches)))
        if uncommitted_batches
        else F.lit(True)
    )

    partitions_to_compact = checkpoint_rows(
        _find_parts_to_compact(
            table.read_version().filter(is_committed), partition_columns, file_rows
        )
    )
    partition_values = set(
        map(
            tuple,
            partitions_to_compact.select(
                *(F.col(name).cast("string") for name in partition_columns)
            ).collect(),
        )
    )
    if not partition_values:
        return 0

    df = table.read_partitions_of(partitions_to_compact).filter(is_committed)
    merged = (
        df.withColumn(BATCH_ID_COLUMN, F.lit(COMPACTED_BATCH).cast("bigint"))
        if BATCH_ID_COLUMN in table.partition_by
        else df
    )
    staged = table.stage(
        _repartition_for_files(
            merged, partition_columns, math.ceil(_TARGET_FILL_RATIO * file_rows)
        ),
        file_rows,
    )
    reconcile_row_counts(df, table.read_staged(staged))
    table.publish(
        staged,
        lambda partition: tuple(map(partition.get, partition_columns))
        in partition_values
        and partition.get(BATCH_ID_COLUMN) not in uncommitted_batches,
    )
    table.remove_own_superseded_folders()
    return len(partition_values)


def _find_parts_to_compact(
    stored: DataFrame, partition_columns: list[str], file_rows: int
) -> DataFrame:
    # Wrap the date in a struct so that min and max treat null as the earliest value instead of ignoring it.
    date_struct = F.struct(REPORT_DATE)
    file_stats = stored.groupBy(*partition_columns, "_metadata.file_path").agg(
        F.count("*").alias("rows"),
        F.min(date_struct).alias("first"),
        F.max(date_struct).alias("last"),
    )
    overlaps = F.lag("last").over(
        Window.partitionBy(*partition_columns).orderBy("first", "last")
    ) > F.col("first")
    needs_rewrite = F.coalesce(overlaps, F.lit(False)) | (F.col("rows") > file_rows)
    files_by_partition = file_stats.withColumn("is_faulty", needs_rewrite).groupBy(
        *partition_columns
    )
    needs_compaction = F.expr(
        f"bool_or(is_faulty) OR count(*) > ceil(2 * sum(rows) / {file_rows}) AS untidy"
    )
    return (
        files_by_partition.agg(needs_compaction)
        .filter("untidy")
        .select(*partition_columns)
    )


def _repartition_for_files(
    df: DataFrame, partition_columns: list[str], target_file_rows: int
) -> DataFrame:
    """Repartition to one task per output file, using daily row counts to avoid sorting a whole table partition."""
    daily_counts = checkpoint_rows(df.groupBy(*partition_columns, REPORT_DATE).count())
    file_counts = daily_counts.groupBy(*partition_columns).agg(
        F.ceil(F.sum("count") / target_file_rows).alias("files")
    )
    file_offset = F.sum("files").over(Window.orderBy(*partition_columns)) - F.col(
        "files"
    )
    partition_offsets = Lookup(
        file_counts.withColumn("first_file", file_offset),
        partition_columns,
        null_keys_match=True,
    )
    row_offset = F.sum("count").over(
        Window.partitionBy(*partition_columns).orderBy(REPORT_DATE)
    ) - F.col("count")
    daily_offsets = Lookup(
        partition_offsets.join(daily_counts.withColumn("earlier", row_offset)),
        [*partition_columns, REPORT_DATE],
        null_keys_match=True,
    )

    with_offsets = daily_offsets.join(
        df.select(*partition_columns, REPORT_DATE, F.struct("*").alias("row"))
    )
    file_id = F.expr(
        f"int(first_file + (earlier + pmod(xxhash64(row), count)) DIV {target_file_rows})"
    )
    repartitioned = with_offsets.repartitionById(
        partition_offsets.frame.agg(F.sum("files")).first()[0], file_id
    ).select("row.*")
    return repartitioned.sortWithinPartitions(
        *partition_columns, *{BATCH_ID_COLUMN} & set(df.columns), REPORT_DATE
    )
