"""Estimate each host's bad-page rate with hierarchical empirical Bayes over host, registered domain and suffix.

Each host's rate is modelled as a beta distribution centred on its domain's rate, each domain's on its suffix's,
and each suffix's on the global rate. Dispersion is estimated from the labels at each level. Hosts with few
labelled pages shrink towards related hosts, while hosts with many are scored mostly on their own data.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotterlake.llm.urls import PUBLIC_SUFFIXES, parse_registered_domain
from blotterlake.operators.lookup import Lookup
from blotterlake.sources.scratch import materialise_to_parquet

_LEVELS = ("host", "domain", "suffix", "web")

# Bounds on the intraclass correlation of a site's labels, and the fallback when it cannot be estimated.
_LEAST_CORRELATION = 0.001
_MOST_CORRELATION = 0.9
_UNKNOWN_CORRELATION = 0.1


def compute_host_posteriors(
    hosts_df: DataFrame, public_suffixes: Collection[str] = PUBLIC_SUFFIXES
) -> DataFrame:
    """Add each host's ``domain``, ``suffix``, and the posterior ``alpha`` and ``beta`` of its bad-page rate.

    Args:
        hosts_df: One row per ``host``, with ``bad`` and ``good`` page counts, which may be 0.
        public_suffixes: Public suffixes with more than one label.
    """
    domain_parts = parse_registered_domain(F.col("host"), public_suffixes)
    hierarchy_df = hosts_df.select(
        "*", F.inline(F.array(domain_parts)), F.lit(0).alias("web")
    )
    return _compute_posteriors(hierarchy_df, _LEVELS).drop("web")


def _compute_posteriors(sites_df: DataFrame, levels: tuple[str, ...]) -> DataFrame:
    """Aggregate counts up the hierarchy, then use each parent's posterior as the prior for its children.

    Pages within a site are correlated, so counts are discounted to an effective sample size. This stops even a
    site with a third of all pages from dominating its siblings. Each site's prior excludes its own contribution
    to avoid double counting, and is widened to reflect the variance between siblings.
    """
    if len(levels) == 1:
        return sites_df.selectExpr("*", "bad + 1D AS alpha", "good + 1D AS beta")
    sites_df = materialise_to_parquet(sites_df)
    parent_keys = levels[1:]
    correlation = _estimate_correlation(sites_df, parent_keys)
    discount = 1 / (
        1 + correlation * F.greatest(F.col("bad") + F.col("good") - 1, F.lit(0))
    )
    effective_bad = F.col("bad") * discount
    effective_good = F.col("good") * discount

    parents_df = sites_df.groupBy(*parent_keys).agg(
        F.sum(effective_bad).alias("bad"),
        F.sum(effective_good).alias("good"),
        F.count("*").alias("children"),
    )
    prior_lookup = Lookup(
        _compute_posteriors(parents_df, parent_keys).drop("bad", "good"),
        parent_keys,
        weight="children",
    )
    alpha = F.col("alpha") - effective_bad
    beta = F.col("beta") - effective_good
    prior_scale = (1 - correlation) / (1 + correlation * (alpha + beta))
    site_counts_df = sites_df.select(
        *parent_keys, "bad", "good", F.struct("*").alias("site")
    )
    return prior_lookup.join(site_counts_df).select(
        "site.*",
        (alpha * prior_scale + F.col("bad")).alias("alpha"),
        (beta * prior_scale + F.col("good")).alias("beta"),
    )


def _estimate_correlation(sites_df: DataFrame, parent_keys: tuple[str, ...]) -> float:
    """Estimate the beta-binomial correlation by the method of moments, using ANOVA on sites within each parent."""
    parent_groups = (
        sites_df.withColumn("n", F.expr("double(bad + good)"))
        .filter("n > 0")
        .groupBy(*parent_keys)
    )
    anova_df = parent_groups.agg(
        F.expr("sum(bad / n * bad) - sum(bad) / sum(n) * sum(bad) AS between"),
        F.expr("count(*) - 1 AS between_freedom"),
        F.expr("sum(bad / n * good) AS within"),
        F.expr("sum(n - 1) AS within_freedom"),
        F.expr("sum(n) - sum(n * n) / sum(n) AS size"),
    )
    ms_between, ms_within, group_size = anova_df.selectExpr(
        "try_divide(sum(between), sum(between_freedom))",
        "try_divide(sum(within), sum(within_freedom))",
        "try_divide(sum(size), sum(between_freedom))",
    ).first()
    if (
        ms_between is None
        or ms_within is None
        or ms_between + (group_size - 1) * ms_within <= 0
    ):
        return _UNKNOWN_CORRELATION
    return min(
        max(
            (ms_between - ms_within) / (ms_between + (group_size - 1) * ms_within),
            _LEAST_CORRELATION,
        ),
        _MOST_CORRELATION,
    )
