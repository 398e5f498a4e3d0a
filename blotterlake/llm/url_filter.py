"""Allow or block URLs using explicit rules, falling back to host reputation when no rule matches.

Uses only native Spark expressions.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotterlake.llm.documents import symbol_count, word_count
from blotterlake.llm.expressions import let
from blotterlake.llm.host_reputation import compute_host_posteriors
from blotterlake.llm.urls import (
    PUBLIC_SUFFIXES,
    host_suffixes,
    extract_host,
    extract_path,
)
from blotterlake.operators.frames import evaluate_once
from blotterlake.operators.lookup import Lookup
from blotterlake.sources.scratch import materialise_to_parquet

RULE_SCHEMA = "verdict string, host string, path string"

# Keywords typical of gambling, drug, loan and adult spam.
_SPAM_WORDS = r"(?i)\b(?:bets|betting|casino|jackpot|poker|cialis|pills|viagra|payday|escorts|porn|xxx)\b"

# Scripts, style sheets, comments, tags and character references.
_MARKUP = r"(?is)<(?:(script|style)\b.*?(?:</\1>|\z)|!--.*?(?:-->|\z)|[^<>]*>)|&#?\w+;"

_MIN_PAGE_WORDS = 50
_MIN_WORDS_PER_SYMBOL = 10


@dataclass(frozen=True)
class ReputationSettings:
    """Settings for blocking hosts by reputation.

    Attributes:
        max_bad_rate: A host is blocked when the lower bound on its bad-page rate exceeds this threshold.
        deviations: The number of posterior standard deviations subtracted from the mean to get the lower bound.
        public_suffixes: The multi-label public suffixes. Pass a complete list for a real crawl.
    """

    max_bad_rate: float = 0.5
    deviations: float = 2.0
    public_suffixes: Collection[str] = PUBLIC_SUFFIXES


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: DataFrame,
    settings: ReputationSettings = ReputationSettings(),
) -> DataFrame:
    """Classify each URL by its longest matching rule, falling back to its host's reputation.

    A rule matches its host and all subdomains if its path is a prefix of the URL's. Length ties go to block
    rules, then to the greater rule by code point. A URL that is null or lacks ``://`` has an empty host and
    path; URLs are never truncated. A host without outcomes is scored on its domain's, and with no outcomes
    at all every host is allowed. Outcomes and rules containing nulls are ignored. Rows are classified
    independently, so null and duplicate ids are harmless; duplicate outcomes each count. Other columns are
    ignored, and empty input gives empty output.

    Args:
        pages: ``page_id`` and ``url``.
        outcomes: Labelled pages with ``url`` and ``is_bad``. They need not appear in ``pages``.
        rules: Any number of ``RULE_SCHEMA`` rows, with an ``allow`` or ``block`` verdict and lowercase hosts.
        settings: Settings for blocking by reputation.

    Returns:
        ``page_id``, ``host``, ``path``, the ``rule`` if any, the ``verdict``, the registered ``domain``, and the
        host's estimated ``bad_rate`` with its ``lower_bound``.
    """
    urls = pages.select(
        "page_id",
        extract_host(F.col("url")).alias("host"),
        extract_path(F.col("url")).alias("path"),
    )
    hosts = materialise_to_parquet(_count_pages_by_host(urls, outcomes))
    bad_rate = F.col("alpha") / (F.col("alpha") + F.col("beta"))
    stddev = F.sqrt(bad_rate * (1 - bad_rate) / (F.col("alpha") + F.col("beta") + 1))
    bound = F.greatest(bad_rate - settings.deviations * stddev, F.lit(0.0))
    reputations = compute_host_posteriors(hosts, settings.public_suffixes).filter(
        "pages > 0"
    )
    reputations = reputations.select(
        "host",
        "pages",
        "domain",
        bad_rate.alias("bad_rate"),
        bound.alias("lower_bound"),
    )
    host_lookup = Lookup(
        reputations.join(_rules_by_host(hosts, rules), "host", "left"),
        ["host"],
        weight="pages",
    )

    best_match = F.array_max(
        F.filter("rules", lambda rule: F.col("path").startswith(rule.path))
    )
    reputation_verdict = F.when(
        F.col("lower_bound") > settings.max_bad_rate, "block"
    ).otherwise("allow")
    verdict = F.coalesce("fitting.verdict", reputation_verdict).alias("verdict")
    enriched = host_lookup.join(urls).withColumn("fitting", best_match)
    return enriched.select(
        "page_id",
        "host",
        "path",
        "fitting.rule",
        verdict,
        "domain",
        "bad_rate",
        "lower_bound",
    )


def label_page_content(pages: DataFrame) -> DataFrame:
    """Label each ``url`` from its full ``html``: ``is_bad`` if the visible text is too short, symbol-heavy or spam.

    A page without HTML gets no label.
    """

    def is_bad(text: Column) -> Column:
        min_words = F.greatest(
            F.lit(_MIN_PAGE_WORDS), symbol_count(text) * _MIN_WORDS_PER_SYMBOL
        )
        return (word_count(text) < min_words) | text.rlike(_SPAM_WORDS)

    visible_text = F.regexp_replace(F.col("html").cast("string"), _MARKUP, " ")
    return pages.select("url", evaluate_once(let(visible_text, is_bad).alias("is_bad")))


def _count_pages_by_host(urls: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Count the ``pages`` to classify and the ``bad`` and ``good`` outcomes per ``host``."""
    labelled = outcomes.dropna(subset="url").select(
        extract_host(F.col("url")), F.lit(0), F.col("is_bad").cast("boolean")
    )
    combined = urls.selectExpr("host", "1 AS pages", "boolean(NULL) AS is_bad").union(
        labelled
    )
    return combined.groupBy("host").agg(
        F.sum("pages").alias("pages"),
        F.count_if("is_bad").alias("bad"),
        F.count_if(~F.col("is_bad")).alias("good"),
    )


def _rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the ``rules`` for each host and its parent domains, as structs where the greatest takes precedence."""
    rules = rules.select("verdict", F.col("host").alias("ending"), "path").dropna()
    max_labels = rules.agg(F.max(F.size(F.split("ending", r"\.")))).first()[0] or 1
    ranked_rule = F.expr(
        "struct(length(ending || path) AS length, verdict, ending || path AS rule, path)"
    )
    rule_lookup = Lookup(
        rules.groupBy("ending").agg(F.collect_set(ranked_rule).alias("rules")),
        ["ending"],
    )
    suffixes = hosts.select(
        "host", F.explode(host_suffixes(F.col("host"), max_labels)).alias("ending")
    )
    return (
        rule_lookup.join(suffixes, "inner")
        .groupBy("host")
        .agg(F.flatten(F.collect_list("rules")).alias("rules"))
    )
