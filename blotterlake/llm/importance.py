"""Select documents similar to a target corpus using importance resampling (Xie, Santurkar, Ma and Liang, 2023)."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotterlake.llm.batches import (
    apply_in_slices,
    limit_arrow_batch_size,
    splitmix64,
    iter_slices,
)
from blotterlake.llm.documents import document_text, document_key_columns
from blotterlake.llm.sampling import compute_budget_cutoffs, uniform
from blotterlake.llm.words import KEEPING_PUNCTUATION, Words, bounds_to_text_indices
from blotterlake.operators.lookup import Lookup
from blotterlake.sources.scratch import materialise_to_parquet

# Sentinel hashes for a consecutively repeated word and for the start of a text.
_REPEATED_WORD, _TEXT_START = 1, 2

# Interpolation weight of the raw model in the target model, so that no n-gram has zero probability.
_RAW_SHARE = 0.01


@dataclass(frozen=True)
class ImportanceModel:
    """Log probability ratios of the target model to the raw model, over hashed unigrams and bigrams."""

    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls, target_df: DataFrame, raw_df: DataFrame, buckets: int = 1 << 16
    ) -> "ImportanceModel":
        """Fit the model on n-gram counts from the untruncated ``text`` column of both DataFrames.

        Each task emits one partial count per bucket, and the driver collects one total per bucket. The target
        model is smoothed towards the raw model, so every ratio is 1 when there is no target text.
        """
        raw_counts = _count_features_by_bucket(raw_df, buckets)
        target_counts = _count_features_by_bucket(target_df, buckets)
        raw_probs = (raw_counts + 1) / (raw_counts.sum() + buckets)
        target_probs = (target_counts + buckets * raw_probs) / (
            target_counts.sum() + buckets
        )
        return cls(np.log1p((1 - _RAW_SHARE) * (target_probs / raw_probs - 1)))

    def weigh(self, text: Column) -> Column:
        """Score the full text as a struct of ``n_features`` and ``log_weight`` (higher is closer to the target)."""
        return apply_in_slices(
            partial(_compute_log_weights, self.log_ratios),
            text,
            "n_features bigint, log_weight double",
        )


def resample(
    docs: DataFrame, model: ImportanceModel, fraction: float, seed: int = 0
) -> DataFrame:
    """Sample a fraction of the rows without replacement, with probability proportional to importance weight.

    Uses Gumbel top-k sampling: noise is added to the log weights and the top k rows are marked ``kept``. The
    noise is derived from the id and text, so reruns are deterministic and duplicate rows are kept or dropped
    together. Null or empty texts have no features and are never sampled. Texts are not truncated. Ids may be
    null, other columns are ignored, and empty input produces empty output.

    Returns:
        One row per input row: ``doc_id``, ``text_key``, ``n_features``, ``log_weight``, ``gumbel_key`` and ``kept``.
    """
    gumbel_noise = -F.log(-F.log(uniform("resample", seed)))
    weighted_df = docs.select(
        *document_key_columns(),
        model.weigh(document_text()).alias("weighed"),
        gumbel_noise.alias("noise"),
    )
    keyed_df = materialise_to_parquet(
        weighted_df.selectExpr(
            "doc_id",
            "text_key",
            "weighed.*",
            "weighed.log_weight + noise AS gumbel_key",
        )
    )

    sample_size = round(fraction * keyed_df.count())
    candidates_df = keyed_df.filter("n_features > 0").selectExpr(
        "-gumbel_key AS key", "1 AS size", f"{sample_size}L AS budget"
    )
    cutoff = F.lit(compute_budget_cutoffs(candidates_df, []).first().cutoff).cast(
        "double"
    )
    is_sampled = (F.col("n_features") > 0) & (-F.col("gumbel_key") <= cutoff)
    return keyed_df.withColumn("kept", F.coalesce(is_sampled, F.lit(False)))


def sample_target_documents(
    docs: DataFrame, doc_ids: DataFrame, sample_size: int = 1_000_000
) -> DataFrame:
    """Return the documents with the given ids, downsampling to about ``sample_size`` ids if there are more."""
    doc_ids = doc_ids.select("doc_id").distinct()
    fraction = sample_size / max(doc_ids.count(), 1)
    sampled_ids_df = doc_ids.filter(uniform("target", 0, F.col("doc_id")) < fraction)
    return Lookup(sampled_ids_df, ["doc_id"]).join(
        docs.select("doc_id", "text"), "left_semi"
    )


def _hash_ngram_features(
    texts: pa.Array, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a two-row array of unigram and bigram hash buckets, and each text's offsets into it.

    Punctuation and case are preserved because they distinguish prose from junk. All consecutively repeated
    words map to one feature; otherwise each repetition would be too rare to stand out in its bucket.
    """
    words = Words.of(texts, KEEPING_PUNCTUATION)
    is_first_word = np.diff(bounds_to_text_indices(words.bounds), prepend=-1) != 0
    hashes = words.vocabulary_hashes()[words.codes]
    hashes[(np.diff(words.codes, prepend=-1) == 0) & ~is_first_word] = _REPEATED_WORD
    prev_hashes = np.where(is_first_word, np.uint64(_TEXT_START), np.roll(hashes, 1))
    return (
        np.stack([hashes, splitmix64(prev_hashes) ^ hashes]) % np.uint64(buckets)
    ).astype(np.int64), words.bounds


def _count_features_by_bucket(docs: DataFrame, buckets: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for texts in iter_slices(batch["text"]):
                counts += np.bincount(
                    _hash_ngram_features(texts, buckets)[0].ravel(), minlength=buckets
                )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    limit_arrow_batch_size()
    partial_counts_df = docs.select(document_text().alias("text")).mapInArrow(
        count_partition, "bucket long, count long"
    )
    totals = (
        partial_counts_df.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    return np.bincount(totals["bucket"].to_numpy(), totals["count"].to_numpy(), buckets)


def _compute_log_weights(log_ratios: np.ndarray, texts: pa.Array) -> pa.Array:
    features, bounds = _hash_ngram_features(texts, len(log_ratios))
    log_weights = np.bincount(
        bounds_to_text_indices(bounds), log_ratios[features].sum(axis=0), len(texts)
    ).astype(float)
    return pa.StructArray.from_arrays(
        [len(features) * np.diff(bounds), log_weights], ["n_features", "log_weight"]
    )
