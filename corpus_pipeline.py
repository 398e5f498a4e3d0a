"""A five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage is a function of ``(spark, docs, sf_dir)`` that processes the full output of the previous stage. All but
the last preserve their input columns, regardless of name. Every stage treats null text as empty, never truncates
text, allows nulls in IDs and other columns, and returns empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from blotterlake.llm.exact_dedup import drop_exact_duplicates
from blotterlake.llm.jobs import build_production_mix, tokenize_documents
from blotterlake.llm.near_dedup import drop_near_duplicates
from blotterlake.llm.quality_rules import drop_low_quality
from blotterlake.sources.landed import read_with_inferred_schema
from blotterlake.sources.scratch import materialise_to_parquet


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are empty, too short, repetitive or incompressible. Duplicate rows get the same result."""
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, including empty text, keeping a single row with the smallest ID."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, linked by 80% five-word shingle overlap. Empty texts never match."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to twice for the training mix. Duplicates are sampled equally; empty texts are dropped."""
    return build_production_mix(docs).documents()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return packed token IDs and a digest of the decoded text for every row, including duplicates."""
    return tokenize_documents(
        docs, *(name for name in ("lang", "source") if name in docs.columns)
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mix_sources", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materialising each to the shared scratch directory."""
    docs = read_with_inferred_schema(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise_to_parquet(stage(spark, docs, sf_dir))
    return docs
