"""Tests for the batch size limits that bound Python worker memory."""

import pyarrow as pa
from pyspark.sql import functions as F

from blotterlake.llm.batches import (
    BATCH_BYTES_SETTING,
    limit_arrow_batch_size,
    iter_slices,
)
from tests.running import settings


def test_slices_respect_size_limits_without_splitting_texts():
    texts = pa.array(["short"] * 3000 + ["x" * 3_000_000] + ["y" * 400_000] * 9)
    slices = list(iter_slices(texts))
    assert pa.concat_arrays(slices) == texts
    assert all(
        len(chunk) <= 1024 and (chunk.nbytes <= 1 << 20 or len(chunk) == 1)
        for chunk in slices
    )


def test_limits_arrow_batch_size_unless_already_configured(spark):
    with settings(spark, {BATCH_BYTES_SETTING: "12345"}):
        limit_arrow_batch_size()
        assert spark.conf.get(BATCH_BYTES_SETTING) == "12345"

    limit_arrow_batch_size()
    texts_df = spark.range(200, numPartitions=1).select(F.repeat(F.lit("x"), 100_000))
    batch_sizes_df = texts_df.mapInArrow(
        lambda batches: (pa.record_batch({"n": [batch.nbytes]}) for batch in batches),
        "n bigint",
    )
    assert max(size for (size,) in batch_sizes_df.collect()) < 4 << 20
