"""Exact deduplication: count fingerprints with quotient filters, then compare text only where fingerprints match."""

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotterlake.llm.documents import (
    DOCUMENT_KEY,
    document_text,
    document_key_columns,
    filter_documents,
    dedup_priority,
    join_texts,
)
from blotterlake.llm.quotient_filter import MAX_FINGERPRINT_BITS, QuotientFilter
from blotterlake.operators.lookup import Lookup
from blotterlake.sources.scratch import materialise_to_parquet

# Matches any whitespace run except a single space, which needs no replacement.
_IRREGULAR_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"

_FINGERPRINTS_PER_SHARD = 1_000_000
_BATCHES_PER_FILTER = 256
_MIN_COPIES_PER_SALT = 32


def normalised_text() -> Column:
    """Return the document text with each run of ASCII whitespace collapsed to a single space."""
    return F.regexp_replace(document_text(), _IRREGULAR_SPACE, " ")


def find_exact_duplicates(
    docs: DataFrame, fingerprint_bits: int = MAX_FINGERPRINT_BITS
) -> DataFrame:
    """Assign each row to a group of rows with byte-identical normalised text.

    Null and empty texts form one group, and texts are compared in full regardless of length. The smallest ID
    in each group is kept, with nulls last. Duplicate rows each count towards ``group_size`` and get the same
    ``kept`` value. Other columns are ignored, and empty input produces empty output.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns.
        fingerprint_bits: From 2 to 60. Fewer bits cause more text comparisons but do not affect the result.

    Returns:
        A DataFrame with ``doc_id``, ``text_key``, ``keep_id``, ``group_size``, ``kept`` and ``digest``
        (the SHA-256 of the normalised text).
    """
    if not 2 <= fingerprint_bits <= MAX_FINGERPRINT_BITS:
        raise ValueError(f"A fingerprint has from 2 to {MAX_FINGERPRINT_BITS} bits.")
    digests_df = materialise_to_parquet(
        docs.select(
            *document_key_columns(),
            F.unhex(F.sha2(normalised_text(), 256)).alias("digest"),
        )
    )
    fingerprints_df = digests_df.withColumn(
        "fingerprint", F.shiftrightunsigned(F.xxhash64("digest"), 64 - fingerprint_bits)
    )
    duplicate_lookup = Lookup(
        find_duplicate_fingerprints(fingerprints_df, fingerprint_bits),
        ["fingerprint"],
        weight="count",
    )

    unique_df = duplicate_lookup.join(fingerprints_df, "left_anti")
    candidates_df = duplicate_lookup.join(fingerprints_df, "inner").distinct()
    verified_df = _group_candidates_by_text(
        materialise_to_parquet(
            join_texts(candidates_df, docs).withColumn("text", normalised_text())
        )
    )
    return verified_df.union(
        unique_df.selectExpr(*DOCUMENT_KEY, "doc_id", "1L", "true", "digest")
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row per normalised text, as selected by ``find_exact_duplicates``, preserving all columns."""
    return filter_documents(docs, find_exact_duplicates(docs))


def find_duplicate_fingerprints(df: DataFrame, fingerprint_bits: int) -> DataFrame:
    """Return each ``fingerprint`` of the given bit width that occurs more than once, with its ``count``.

    Fingerprints are split into bounded-size shards by their leading bits. Each partition builds a filter per
    shard, and only the filters are shuffled and merged. Each fingerprint uses one counter regardless of frequency.
    """
    num_shards = max(
        df.count() // _FINGERPRINTS_PER_SHARD,
        df.sparkSession.sparkContext.defaultParallelism,
    )
    local_bits = max(fingerprint_bits - num_shards.bit_length(), 1)
    filters_df = df.select("fingerprint").mapInArrow(
        partial(_build_filters, local_bits), "shard bigint, filter binary"
    )

    def merge_shard(shard_filters: pa.Table) -> pa.Table:
        merged_filter = QuotientFilter.merge(
            map(QuotientFilter.from_bytes, shard_filters["filter"].to_pylist()),
            local_bits,
        )
        fingerprints, counts = merged_filter.counts()
        shard_id = shard_filters["shard"][0].as_py()
        return pa.table(
            {
                "fingerprint": shard_id << local_bits | fingerprints[counts > 1],
                "count": counts[counts > 1],
            }
        )

    return filters_df.groupBy("shard").applyInArrow(
        merge_shard, "fingerprint bigint, count bigint"
    )


def _build_filters(
    local_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    while chunks := [
        batch["fingerprint"].to_numpy()
        for batch in islice(batches, _BATCHES_PER_FILTER)
    ]:
        fingerprints = np.sort(np.concatenate(chunks))
        shard_ids, shard_starts = np.unique(
            fingerprints >> local_bits, return_index=True
        )
        shards = np.split(fingerprints & (1 << local_bits) - 1, shard_starts)[1:]
        filters = [QuotientFilter.of(shard, local_bits).to_bytes() for shard in shards]
        yield pa.record_batch(
            {"shard": shard_ids, "filter": pa.array(filters, pa.binary())}
        )


def _group_candidates_by_text(candidates_df: DataFrame) -> DataFrame:
    """Group duplicate candidates by text, salting the join according to the fingerprint count to reduce skew."""
    copies_per_salt = F.greatest(F.sqrt("count"), F.lit(_MIN_COPIES_PER_SALT))
    candidates_df = candidates_df.withColumn(
        "salts", F.ceil(F.col("count") / copies_per_salt)
    )
    groups_df = candidates_df.groupBy("fingerprint", "salts", "text").agg(
        F.min(dedup_priority()).alias("keeper"), F.count("*").alias("group_size")
    )
    replicated_df = groups_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    )
    salted_df = candidates_df.withColumn("salt", F.pmod(F.xxhash64("doc_id"), "salts"))
    joined_df = salted_df.join(
        replicated_df.hint("merge"), ["fingerprint", "salt", "text"]
    )
    is_kept = (dedup_priority() == F.col("keeper")).alias("kept")
    return joined_df.select(
        *DOCUMENT_KEY,
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        is_kept,
        "digest",
    )
