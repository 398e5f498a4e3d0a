"""Mix sources to target weights using weighted sampling without replacement (Efraimidis and Spirakis, 2006)."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotterlake.config import get_max_task_rows
from blotterlake.llm.documents import document_text, symbol_count, word_count
from blotterlake.llm.sampling import compute_budget_cutoffs, uniform
from blotterlake.operators.frames import evaluate_once
from blotterlake.operators.lookup import Lookup
from blotterlake.operators.ordered_scan import RunningAggregate, scan_groups
from blotterlake.sources.scratch import materialise_to_parquet

_FULL_WEIGHT_WORDS = 50
_SYMBOL_PENALTY = 10


def prose_quality(size: Column) -> Column:
    """Return a quality weight of at most 1 for a text of ``size`` words, penalising short or symbol-heavy texts."""
    symbols_per_word = F.try_divide(symbol_count(document_text()), size)
    return F.least(size / _FULL_WEIGHT_WORDS, F.lit(1.0)) / (
        1 + _SYMBOL_PENALTY * symbols_per_word
    )


@dataclass(frozen=True)
class MixSettings:
    """Sampling budget and document weighting for a source mix.

    Attributes:
        budget: The target word count of the mix, as a multiple of the corpus word count.
        max_epochs: The maximum number of passes over a source. Any shortfall is redistributed to the others.
        quality: Computes a document's sampling weight from its word count and any other column of its row.
        seed: The random seed for sampling.
    """

    budget: float = 1.0
    max_epochs: int = 1
    quality: Callable[[Column], Column] = prose_quality
    seed: int = 0


class SourceMix:
    """A document sample in which each ``source`` contributes words in proportion to its weight.

    Each source first contributes as many full epochs as fit in its target. For the remainder, its documents get
    exponential keys divided by their quality and are selected in key order until the total is closest to the
    target. This yields one cutoff per source, so applying the sample does not shuffle any text.

    A null source is treated as a separate source. Sources without a positive weight are excluded, and a source
    with several weights uses the maximum. Null or blank texts have size 0 and are never sampled. Texts are not
    truncated. Documents without a positive quality appear only in full epochs. Duplicate rows are counted
    separately and sampled together, like any rows with equal keys. Empty input produces empty output, and
    additional columns may have any name.

    Args:
        docs: A DataFrame with ``doc_id``, ``text`` and ``source`` columns.
        weights: A DataFrame with ``source`` and ``weight`` columns.
        settings: The sampling budget and quality weighting.
    """

    def __init__(
        self, docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
    ):
        self._keyed = _keyed(docs, settings)
        self._measured = materialise_to_parquet(self._keyed.drop("row"))
        target_lookup = _build_source_lookup(
            _compute_source_targets(self._measured, weights, settings)
        )
        candidates_df = target_lookup.join(self._measured).filter(
            "key IS NOT NULL AND size > 0 AND budget > 0"
        )
        cutoff_lookup = Lookup(
            compute_budget_cutoffs(candidates_df, ["source"]),
            ["source"],
            null_keys_match=True,
        )
        self._sources = _build_source_lookup(cutoff_lookup.join(target_lookup.frame))

    def report(self) -> DataFrame:
        """Return each row's ``size`` in words, its source's size and ``target``, and its number of ``copies``."""
        return self._with_copies(self._measured).select(
            "doc_id", "source", "size", "source_size", "target", "copies"
        )

    def documents(self) -> DataFrame:
        """Return the sampled rows with all their original columns, repeated once per copy in the mix."""
        with_copies_df = self._with_copies(self._keyed)
        return with_copies_df.select(
            "row", F.explode(F.array_repeat(F.lit(True), F.col("copies")))
        ).select("row.*")

    def _with_copies(self, keyed_df: DataFrame) -> DataFrame:
        copies = F.expr("IF(size = 0, 0, epochs + IF(key <= cutoff, 1, 0))")
        return self._sources.join(keyed_df).withColumn("copies", copies)


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, with sources sorted by code point, nulls last."""
    sources_df = materialise_to_parquet(
        docs.select(F.col("source").cast("string"))
        .distinct()
        .withColumn("unnamed", F.isnull("source"))
    )
    ranked_df = scan_groups(
        sources_df,
        [],
        ["unnamed", "source"],
        _exceeds_task_rows(sources_df),
        rank=RunningAggregate("sum", F.lit(1)),
    )
    weight_index = F.coalesce("rank", F.lit(0)) % len(weight_cycle)
    return ranked_df.select(
        "source",
        F.lit([float(weight) for weight in weight_cycle])[weight_index].alias("weight"),
    )


def _keyed(docs: DataFrame, settings: MixSettings) -> DataFrame:
    size = word_count(document_text())
    quality = F.nanvl(settings.quality(size).cast("double"), F.lit(0.0))
    sampling_key = F.try_divide(
        -F.log(uniform("mix", settings.seed)), F.greatest(quality, F.lit(0.0))
    )
    columns = (
        F.col("doc_id").cast("bigint"),
        F.col("source").cast("string"),
        F.struct("*").alias("row"),
    )
    return docs.select(*columns, size.alias("size"), sampling_key.alias("key")).select(
        evaluate_once("*")
    )


def _compute_source_targets(
    doc_sizes_df: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Compute each source's ``target`` word count, split into full ``epochs`` and a remaining ``budget``.

    Uses water-filling: sources fill in proportion to their weights until they reach capacity. Assuming that the
    first k are saturated never overestimates the fill level of the rest, so the level is the maximum over all k.
    """
    source_sizes_df = doc_sizes_df.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("source_rows")
    )
    valid_weights_df = (
        weights.filter("weight > 0 AND NOT isnan(weight)")
        .groupBy("source")
        .agg(F.max("weight").alias("weight"))
    )
    sources_df = Lookup(valid_weights_df, ["source"], null_keys_match=True).join(
        source_sizes_df
    )
    sources_df = materialise_to_parquet(
        sources_df.withColumn(
            "capacity", F.col("source_size") * float(settings.max_epochs)
        )
    )
    total_budget = settings.budget * (
        sources_df.agg(F.sum("source_size")).first()[0] or 0
    )

    running_totals_df = scan_groups(
        sources_df.filter("weight > 0").withColumn(
            "full_at", F.col("capacity") / F.col("weight")
        ),
        [],
        ["full_at", "source"],
        _exceeds_task_rows(sources_df),
        supplied=RunningAggregate("sum", F.col("capacity")),
        later_weight=RunningAggregate("sum", F.col("weight"), after=True),
    )
    candidate_level = (total_budget - F.coalesce("supplied", F.lit(0))) / (
        F.col("weight") + F.coalesce("later_weight", F.lit(0))
    )
    fill_level = running_totals_df.agg(F.max(candidate_level)).first()[0] or 0.0

    targets_df = sources_df.withColumn(
        "target", F.least("capacity", fill_level * F.coalesce("weight", F.lit(0)))
    )
    targets_df = targets_df.withColumn(
        "epochs", F.expr("int(coalesce(try_divide(target, source_size), 0))")
    )
    return targets_df.withColumn(
        "budget", F.expr("target - epochs * source_size")
    ).drop("weight", "capacity")


def _build_source_lookup(sources_df: DataFrame) -> Lookup:
    return Lookup(sources_df, ["source"], null_keys_match=True, weight="source_rows")


def _exceeds_task_rows(sources_df: DataFrame) -> bool:
    return sources_df.count() > get_max_task_rows(sources_df.sparkSession)
