"""Exact order statistics per group, without sorting any group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotterlake.config import get_max_task_rows
from blotterlake.operators.lookup import Lookup

_BITS_PER_PASS = 18


def select_by_rank(
    df: DataFrame, keys: Sequence[str], rank: Column, low_bits: int
) -> DataFrame:
    """Return each group's ``value`` at a given rank, such as the median, and its row count (``group_rows``).

    Uses radix selection: a histogram of the values' high bits locates the bucket containing the rank, and
    only that bucket is subdivided and recounted until it covers a single value. Only counts are shuffled.

    Args:
        df: The key columns and a bigint ``value``. Scanned once per pass, usually twice in total.
        keys: The grouping columns; null is treated as a distinct key.
        rank: The 1-based position in ascending order, as an expression over ``group_rows``.
        low_bits: Number of low-order bits the first histogram ignores. Aim for a few thousand
            buckets per group.
    """
    group_window = Window.partitionBy(*keys)
    rows_before = F.sum("count").over(group_window.orderBy("bucket")) - F.col("count")

    df = df.withColumn("bucket", F.shiftright("value", low_bits))
    histogram = df.groupBy(*keys, "bucket").count()
    histogram = histogram.withColumn(
        "group_rows", F.sum("count").over(group_window)
    ).withColumn("rank", rank)
    while True:
        selected_buckets = histogram.withColumn(
            "rank", F.col("rank") - rows_before
        ).filter("rank BETWEEN 1 AND count")
        if low_bits == 0:
            return selected_buckets.select(
                *keys, "group_rows", F.col("bucket").alias("value")
            )

        bucket_lookup = Lookup(
            selected_buckets, [*keys, "bucket"], null_keys_match=True
        )
        all_within_limit = bucket_lookup.frame.filter(
            f"count > {get_max_task_rows(df.sparkSession)}"
        ).isEmpty()
        low_bits = 0 if all_within_limit else max(low_bits - _BITS_PER_PASS, 0)
        df = bucket_lookup.join(df.drop("group_rows", "rank", "count"), "inner")
        df = df.withColumn("bucket", F.shiftright("value", low_bits))
        histogram = df.groupBy(*keys, "group_rows", "rank", "bucket").count()
