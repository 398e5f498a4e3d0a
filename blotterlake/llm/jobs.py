"""Corpus jobs that run each operator with its production settings on the full tables in a data directory.

Each job takes ``(spark, data_dir)`` and returns a compact report, with digests in place of texts and token ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotterlake.llm.exact_dedup import find_exact_duplicates
from blotterlake.llm.expressions import create_literal_df
from blotterlake.llm.importance import (
    ImportanceModel,
    resample,
    sample_target_documents,
)
from blotterlake.llm.license_templates import CORE_PHRASES, TEMPLATES
from blotterlake.llm.licenses import scan_licenses
from blotterlake.llm.mixing import MixSettings, SourceMix, assign_cyclic_weights
from blotterlake.llm.near_dedup import NearDedupSettings, find_near_duplicates
from blotterlake.llm.quality_rules import assess_quality
from blotterlake.llm.secret_scan import (
    PATTERNS,
    SecretModel,
    sample_labelled_tokens,
    scan_secrets,
)
from blotterlake.llm.tokenization import BpeTokenizer, token_count
from blotterlake.llm.url_filter import RULE_SCHEMA, label_page_content, classify_urls
from blotterlake.sources.landed import read_with_inferred_schema

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SETTINGS = MixSettings(budget=1.5, max_epochs=2)

URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def tokenize_documents(docs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return each row's ``doc_id``, token count, token id and decoded text digests, and packed ``token_ids``."""
    token_ids, decoded = BpeTokenizer.load().round_trip(F.col("text"))
    return docs.select(
        "doc_id",
        token_count(token_ids).alias("n_tokens"),
        F.sha2(token_ids, 256).alias("ids_sha256"),
        F.sha2(decoded, 256).alias("decoded_sha256"),
        *passthrough_cols,
        token_ids.alias("token_ids"),
    )


def build_production_mix(docs: DataFrame) -> SourceMix:
    """Build a mix of 1.5 times the corpus word count, with cyclic source weights 5, 2, 1 and at most two epochs."""
    return SourceMix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_SETTINGS)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and report its token count and the digests of both results."""
    return tokenize_documents(_read_documents(spark, data_dir)).drop("token_ids")


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates, ignoring whitespace differences."""
    groups_df = find_exact_duplicates(_read_documents(spark, data_dir))
    return groups_df.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def source_mix_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the production mix, with its source's size and target."""
    report_df = build_production_mix(_read_documents(spark, data_dir)).report()
    return report_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight documents by similarity to those labelled high quality, and sample at the positive label rate."""
    docs = _read_documents(spark, data_dir)
    labels_df = read_with_inferred_schema(spark, data_dir, "labels")
    is_high_quality = F.col("quality") == 1
    positive_rate = labels_df.agg(
        F.coalesce(F.avg(is_high_quality.cast("int")), F.lit(1.0))
    ).first()[0]
    model = ImportanceModel.fit(
        sample_target_documents(docs, labels_df.filter(is_high_quality)), docs
    )
    return resample(docs, model, positive_rate).drop("text_key")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses detected in each document, with the count and positions of core phrase matches."""

    def format_labels(matches_col: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(f"{matches_col}.label")), ",")

    core_template_ids = [TEMPLATES.index(phrase) for phrase in CORE_PHRASES]
    scanned_df = scan_licenses(_read_documents(spark, data_dir))
    return scanned_df.withColumn(
        "core",
        F.filter("matches", lambda match: match.template.isin(core_template_ids)),
    ).select(
        "doc_id",
        "n_words",
        F.size("core").cast("bigint").alias("n_base"),
        F.array_min("core.first_word").alias("first_word"),
        F.array_max("core.first_word").alias("last_word"),
        format_labels("core").alias("base_labels"),
        format_labels("matches").alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess each document's quality using word statistics and compressibility."""
    quality_df = assess_quality(_read_documents(spark, data_dir))
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return quality_df.select(*leading_cols, *quality_df.drop(*leading_cols).columns)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate the secrets in every document, with models trained on a sample of the corpus itself."""

    def filter_spans_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    docs = _read_documents(spark, data_dir)
    return scan_secrets(docs, SecretModel.fit(sample_labelled_tokens(docs))).select(
        "doc_id",
        *(
            F.size(filter_spans_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(format_spans(filter_spans_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page's URL, with host reputations learnt from the content of all pages."""
    pages_df = read_with_inferred_schema(spark, data_dir, "pages")
    return classify_urls(
        pages_df,
        label_page_content(pages_df),
        create_literal_df(spark, URL_RULES, RULE_SCHEMA),
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents into connected components, using an 80% word bigram similarity threshold."""
    return find_near_duplicates(
        _read_documents(spark, data_dir), NearDedupSettings(shingle_words=2)
    ).drop("text_key")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_with_inferred_schema(spark, data_dir, "documents")
