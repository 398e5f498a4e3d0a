"""Rule-based classifier that predicts the offence class analysts would assign to a row.

The model is a rule table mapping each context (a prefix of the features) to its most frequent class. Prediction
backs off to the most specific context with enough support. Training is a single counting pass, with no limit
on class or feature cardinality.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotterlake.config import DEFAULTS, JobConfig
from blotterlake.functions.aggregates import most_frequent
from blotterlake.functions.text import cleaned, nullify_placeholders
from blotterlake.operators.frames import evaluate_once
from blotterlake.operators.lookup import Lookup
from blotterlake.plans.silver.rules import read_silver
from blotterlake.sources.tables import Namespace

LABEL = "natureza_apurada"

# The context at depth n is the first n of these columns; depth 0 matches all rows.
FEATURES = ("rubrica", "descr_conduta", "descr_tipolocal")

# Minimum training rows per rule, indexed by depth. Labels are noisy, so a location type rule needs
# extra support before it overrides the rule for category and conduct.
MIN_SUPPORT = [1, 1, 1, 3]

_DEPTHS = range(len(FEATURES) + 1)


def with_contexts(silver: DataFrame) -> DataFrame:
    """Return ``row_id``, ``file_year``, ``label`` and hashed ``contexts`` per row. Long strings are hashed in full."""
    cleaned_df = silver.select(
        "row_id",
        "file_year",
        *(cleaned(name).alias(name) for name in (LABEL, *FEATURES))
    )
    contexts = F.array(
        *(F.xxhash64(F.lit(depth), *FEATURES[:depth]) for depth in _DEPTHS)
    ).alias("contexts")
    return cleaned_df.fillna("").select(
        "row_id",
        "file_year",
        evaluate_once(nullify_placeholders(LABEL).alias("label"), contexts),
    )


def train_rules(training_df: DataFrame) -> DataFrame:
    """Return each context's most frequent label, its Laplace-smoothed share as ``confidence``, and the ``support``."""
    label_counts_df = (
        training_df.groupBy("contexts", "label")
        .count()
        .selectExpr("posexplode(contexts) AS (depth, context)", "label", "count")
        .groupBy("depth", "context", "label")
        .agg(F.sum("count").alias("count"))
    )
    rules_df = label_counts_df.groupBy("depth", "context").agg(
        most_frequent("label", "count").alias("predicted"),
        ((F.max("count") + 1) / (F.sum("count") + 2)).alias("confidence"),
        F.sum("count").alias("support"),
    )
    return rules_df.filter(F.col("support") >= F.lit(MIN_SUPPORT)[F.col("depth")])


def apply_rules(rules_df: DataFrame, df: DataFrame) -> DataFrame:
    """Assign each row the ``predicted`` class and ``confidence`` of its most specific matching rule.

    Rules are resolved for the distinct contexts using a separately sized lookup per depth, so the
    input rows are joined only once, with the resolved rules.
    """
    rules_df = rules_df.selectExpr(
        "depth", "context", "struct(predicted, confidence) AS rule"
    )
    default_rule = rules_df.filter("depth = 0").select("rule").scalar()
    resolved_df = df.groupBy("contexts").count().withColumn("best", default_rule)
    for depth in _DEPTHS[1:]:
        rule_lookup = Lookup(
            rules_df.filter(F.col("depth") == depth).drop("depth"), ["context"]
        )
        matched_df = rule_lookup.join(
            resolved_df.withColumn("context", F.col("contexts")[depth])
        )
        resolved_df = matched_df.withColumn("best", F.coalesce("rule", "best")).drop(
            "rule"
        )
    prediction_lookup = Lookup(
        resolved_df.drop("contexts"), ["context"], weight="count"
    )
    keyed_df = df.select(
        "row_id", "label", F.element_at("contexts", -1).alias("context")
    )
    return prediction_lookup.join(keyed_df).select("row_id", "label", "best.*")


def offence_class_model(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULTS
) -> DataFrame:
    """Train the classifier on labelled rows from prior years, save it, and score all other rows.

    The model is stored in the ``offence_class_rules`` table. Scored rows keep their original ``label``,
    if any, so that accuracy can be computed from the output.
    """
    features_df = with_contexts(
        read_silver(spark, data_dir, config, "row_id", "file_year", LABEL, *FEATURES)
    )
    is_training_row = F.isnotnull("label") & (F.col("file_year") < config.current_year)
    rules_table = Namespace.open(spark, config.namespace).table("offence_class_rules")
    rules_table.overwrite(train_rules(features_df.filter(is_training_row)))
    return apply_rules(rules_table.read(), features_df.filter(~is_training_row))
