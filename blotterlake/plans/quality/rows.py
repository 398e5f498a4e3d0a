"""Row-level audits: duplicates, key violations, rejected rows, sequence gaps and changes between deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotterlake.config import DEFAULTS, JobConfig
from blotterlake.functions.casts import has_integer_form, read_integer
from blotterlake.functions.text import has_valid_names, is_missing
from blotterlake.operators.folding import normalize_text_columns
from blotterlake.operators.frames import union_by_name
from blotterlake.operators.lookup import Lookup
from blotterlake.operators.ordered_scan import RunningAggregate, scan_groups
from blotterlake.operators.skew import find_hot_keys
from blotterlake.plans.silver.rules import (
    REPORT_KEY,
    read_silver,
    select_silver_columns,
    silver_value,
)
from blotterlake.sources.extracts import LINEAGE_COLUMNS
from blotterlake.sources.landed import (
    REISSUE_COLUMNS,
    SOURCE_COLUMNS,
    read_delivery,
    read_landed,
)
from blotterlake.sources.scratch import checkpoint_rows
from blotterlake.sources.tables import Namespace

# Minimum skipped numbers to count as a jump to a new number block, however few reports a station has.
MIN_JUMP_LENGTH = 10


class ReconciliationError(RuntimeError):
    """Raised when rows are lost or double-counted between two layers."""


def find_duplicate_report_numbers(silver_df: DataFrame) -> DataFrame:
    """Return each ``num_bo`` that occurs in multiple rows, with its count of distinct ``reports``."""
    return (
        silver_df.groupBy(*REPORT_KEY)
        .agg(F.count("*").alias("rows"), F.min("row_id").alias("row_id"))
        .groupBy("num_bo")
        .agg(
            F.sum("rows").alias("row_count"),
            F.count("*").alias("reports"),
            F.min("row_id").alias("first_row_id"),
        )
        .filter("row_count > 1")
    )


def find_report_number_gaps(silver_df: DataFrame) -> DataFrame:
    """Find the ranges skipped between existing report numbers, per ``station`` and ``report_year``.

    Station names are normalized and years cast to integers, so that a report filed under another spelling
    is not counted as missing. Stations also switch number blocks, so a range whose ``skipped`` count exceeds
    the numbers the station used that year, and is at least ``MIN_JUMP_LENGTH``, has ``kind`` set to ``jump`` and
    no ``missing`` reports. Any other range is a ``gap``, and all of its numbers count as missing.
    """
    sequence_keys = ["station", "report_year"]
    valid_df = silver_df.filter(has_valid_names("nome_delegacia")).filter("num_bo > 0")
    report_year = read_integer(F.col("ano")).alias("report_year")
    raw_numbers_df = checkpoint_rows(
        valid_df.select(
            F.col("nome_delegacia").alias("station"), report_year, "num_bo"
        ).dropna()
    )
    numbers_df = checkpoint_rows(
        normalize_text_columns(raw_numbers_df, ["station"]).distinct()
    )

    count_lookup = Lookup(
        numbers_df.groupBy(*sequence_keys).count(), sequence_keys, weight="count"
    )
    has_hot_keys = not find_hot_keys(
        count_lookup.frame, sequence_keys, F.col("count")
    ).isEmpty()
    with_previous_df = scan_groups(
        numbers_df,
        sequence_keys,
        ["num_bo"],
        has_hot_keys,
        previous=RunningAggregate("max", F.col("num_bo")),
    )
    return count_lookup.join(
        with_previous_df.filter("num_bo - previous > 1")
    ).selectExpr(
        *sequence_keys,
        "previous + 1 AS first_missing",
        "num_bo - 1 AS last_missing",
        "num_bo - previous - 1 AS skipped",
        f"if(skipped > greatest(count, {MIN_JUMP_LENGTH - 1}), 'jump', 'gap') AS kind",
        "if(kind = 'gap', skipped, 0) AS missing",
    )


def get_rejected_rows(extract_df: DataFrame) -> DataFrame:
    """Return the landed rows that silver rejects, unchanged except for an added ``reason`` column."""
    report_number = F.col("num_bo")
    reason = (
        F.when(
            F.isnull(F.coalesce(*extract_df.drop(*LINEAGE_COLUMNS).columns)),
            "blank_row",
        )
        .when(is_missing(report_number), "missing_number")
        .when(has_integer_form(report_number), "overflow")
        .otherwise("not_a_number")
    )
    return extract_df.filter(F.isnull(silver_value("num_bo"))).withColumn(
        "reason", reason
    )


def reconcile_row_counts(source_df: DataFrame, *output_dfs: DataFrame) -> None:
    """Raise ``ReconciliationError`` unless the output row counts sum to the source row count for every file."""
    source_deltas_df = source_df.selectExpr("file_year", "-1 AS rows")
    deltas_df = union_by_name(
        [
            source_deltas_df,
            *(df.selectExpr("file_year", "1 AS rows") for df in output_dfs),
        ]
    )
    count_diffs_df = deltas_df.groupBy("file_year").agg(F.sum("rows").alias("surplus"))
    if mismatches := dict(count_diffs_df.filter("surplus != 0").collect()):
        raise ReconciliationError(
            f"Rows too many (or too few) per file year: {mismatches}"
        )


def deduplicate_rows(extract_df: DataFrame) -> DataFrame:
    """Deduplicate rows that differ only in ``row_id``, keeping the lowest ID and the number of ``copies``.

    Row hashes are counted first, and only rows with a duplicate hash are grouped. Grouping uses the
    actual column values, so hash collisions do not affect the result.
    """
    value_columns = extract_df.drop("row_id").columns
    hashed_df = extract_df.withColumn("cells_hash", F.xxhash64(*value_columns))
    duplicate_hash_lookup = Lookup(
        hashed_df.groupBy("cells_hash").count().filter("count > 1").drop("count"),
        ["cells_hash"],
    )
    unique_df = duplicate_hash_lookup.join(hashed_df, "left_anti").select(
        *extract_df.columns, F.lit(1).cast("bigint").alias("copies")
    )
    duplicate_groups = duplicate_hash_lookup.join(hashed_df, "left_semi").groupBy(
        *value_columns
    )
    return unique_df.unionByName(
        duplicate_groups.agg(
            F.min("row_id").alias("row_id"), F.count("*").alias("copies")
        )
    )


def diff_reports(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the reports added, withdrawn or amended between two silver DataFrames with the same columns.

    A report is amended if any of its distinct rows occurs a different number of times in the two inputs.
    """
    combined_df = old_df.withColumn("is_new", F.lit(False)).unionByName(
        new_df.withColumn("is_new", F.lit(True))
    )
    row_counts_df = combined_df.groupBy(*old_df.columns).agg(
        F.count_if(~F.col("is_new")).alias("old_rows"),
        F.count_if("is_new").alias("new_rows"),
    )
    reports_df = row_counts_df.groupBy(*REPORT_KEY).agg(
        F.bool_or(F.col("old_rows") != F.col("new_rows")).alias("differs"),
        F.sum("old_rows").alias("old_rows"),
        F.sum("new_rows").alias("new_rows"),
    )
    change_expr = "CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'withdrawn' ELSE 'amended' END AS change"
    return reports_df.filter("differs").selectExpr(
        *REPORT_KEY, change_expr, "old_rows", "new_rows"
    )


def silver_key_violations(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULTS
) -> DataFrame:
    """List the report numbers that violate the uniqueness of silver's declared key.

    ``reports`` is 1 when one report has multiple rows, and greater when different reports share a number.
    """
    return find_duplicate_report_numbers(
        read_silver(spark, data_dir, config, "row_id", *REPORT_KEY)
    )


def report_number_gaps(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULTS
) -> DataFrame:
    """List the gaps in each station's yearly sequence of report numbers.

    Stations number their reports consecutively, so a gap indicates reports withheld by the publisher or
    dropped by silver. Returns one row per contiguous skipped range, flagging jumps to another number block.
    """
    return find_report_number_gaps(read_silver(spark, data_dir, config, *REPORT_KEY))


def silver_quarantine(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULTS
) -> DataFrame:
    """Quarantine the rows that silver rejects, with the reason, and reconcile row counts against the source.

    Writes full rows to ``<silver table>_quarantine`` and returns their identifying columns and reason.
    """
    extract_df = read_landed(spark, data_dir, "occurrences")
    quarantine_table = Namespace.open(spark, config.namespace).table(
        f"{config.silver_table}_quarantine"
    )
    quarantined_df = quarantine_table.overwrite(get_rejected_rows(extract_df))
    reconcile_row_counts(
        extract_df, select_silver_columns(extract_df, "file_year"), quarantined_df
    )
    return quarantined_df.select(
        "row_id", "file_year", "num_bo", "nome_delegacia", "cidade", "reason"
    )


def repeated_row_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the rows within each yearly file, keeping one copy and a count.

    Rows are duplicates only if all their raw string values are equal. The lowest ``row_id`` is kept.
    """
    return deduplicate_rows(read_landed(spark, data_dir, "occurrences"))


def release_diff(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULTS
) -> DataFrame:
    """List the reports that differ between two deliveries of the current year's file.

    Rows are compared by their silver values, on the columns common to both deliveries.
    """
    common_columns = [
        name for name in SOURCE_COLUMNS if name in REISSUE_COLUMNS and name != "ano_bo"
    ]

    def read_current_year(delivery_number: int) -> DataFrame:
        df = read_delivery(spark, data_dir, delivery_number).filter(
            F.col("file_year") == config.current_year
        )
        return select_silver_columns(df, "ano", *common_columns)

    return diff_reports(read_current_year(1), read_current_year(2))
