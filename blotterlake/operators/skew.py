"""Detect data skew by finding hot keys, which exceed the per-task row limit."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotterlake.config import get_max_task_rows

# Expected number of sampled rows for a key that is exactly at the limit.
_SAMPLE_ROWS_AT_LIMIT = 200

# Caps the hot key list at 12 MB. Exceeding it at the default row limit would take half a trillion rows,
# and only the least skewed keys would be omitted.
_MAX_HOT_KEYS = 1_000_000


def find_hot_keys(
    key_counts: DataFrame, keys: Sequence[str], row_count: Column
) -> DataFrame:
    """Return the ``key_hash`` of each hot key and the number of ``parts`` to split it into.

    ``row_count`` gives the number of rows per key. The counts affect only the partitioning, never the result.
    """
    num_parts = F.ceil(row_count / get_max_task_rows(key_counts.sparkSession)).cast(
        "int"
    )
    hot_keys = (
        key_counts.filter(num_parts > 1)
        .groupBy(F.xxhash64(*keys).alias("key_hash"))
        .agg(F.max(num_parts).alias("parts"))
    )
    return hot_keys.orderBy(F.desc("parts")).limit(_MAX_HOT_KEYS)


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> bool:
    """Estimate from a sample whether any key exceeds the per-task row limit."""
    fraction = min(1.0, _SAMPLE_ROWS_AT_LIMIT / get_max_task_rows(df.sparkSession))
    sample_counts = df.sample(fraction, seed=0).groupBy(*keys).count()
    return not find_hot_keys(sample_counts, keys, F.col("count") / fraction).isEmpty()
