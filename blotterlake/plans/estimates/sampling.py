"""Deterministic stratified sampling of silver for manual audits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotterlake.config import DEFAULTS, JobConfig
from blotterlake.operators.lookup import Lookup
from blotterlake.operators.selection import select_by_rank
from blotterlake.plans.silver.rules import read_silver
from blotterlake.sources.scratch import checkpoint_rows

SAMPLE_ONE_IN = 100

# The initial histogram of the 64-bit hashes has 2 ** 8 buckets per stratum.
_BUCKET_BITS = 56


def stratified_sample(
    df: DataFrame, strata: Sequence[str], one_in: int = SAMPLE_ONE_IN, seed: int = 0
) -> DataFrame:
    """Sample exactly one in ``one_in`` rows per stratum, rounded up, and add the stratum and sample sizes.

    Selects the rows with the lowest hashes of their unique ``row_id``. The hash is collision-free for
    these ids and independent of row order and file layout. Only the cutoff hash needs to be found, so
    no stratum is sorted.
    """
    hashed_df = checkpoint_rows(
        df.withColumn("value", F.xxhash64(F.lit(seed), "row_id"))
    )
    sample_size = F.expr(f"(group_rows + {one_in - 1}) DIV {one_in}")
    cutoffs_df = (
        select_by_rank(hashed_df, strata, sample_size, _BUCKET_BITS)
        .withColumn("sample_rows", sample_size)
        .withColumnsRenamed({"group_rows": "stratum_rows", "value": "highest_lot"})
    )
    sampled_df = Lookup(cutoffs_df, strata, null_keys_match=True).join(
        hashed_df, "inner", F.col("value") <= F.col("highest_lot")
    )
    return sampled_df.drop("value", "highest_lot")


def stratified_audit_sample(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULTS
) -> DataFrame:
    """Draw a deterministic 1% sample of silver, stratified by source file and offence category.

    Every stratum contributes at least one row, and the same input always gives the same sample.
    """
    silver_df = read_silver(spark, data_dir, config, "row_id", "file_year", "rubrica")
    return stratified_sample(silver_df, ["file_year", "rubrica"])
