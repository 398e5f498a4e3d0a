"""Cluster neighbourhoods by offence distribution, using k-means on sparse vectors of offence shares."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StringIndexer
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotterlake.config import DEFAULTS, JobConfig
from blotterlake.functions.text import has_valid_names
from blotterlake.operators.lookup import Lookup
from blotterlake.plans.silver.rules import read_silver
from blotterlake.sources.scratch import checkpoint_rows

NUM_PROFILES = 5
MIN_ROWS = 30

# Limits driver memory: the driver holds all heading labels and, per profile, a centroid with one value per heading.
MAX_HEADINGS = 100_000

_NEIGHBOURHOOD_KEY = ["cidade", "bairro"]
_NUM_STARTS = 10
_MAX_ITERATIONS = 200

# Squared distances below this tolerance are floating-point error and are treated as zero.
_EPSILON = 1e-14


def cluster_neighbourhoods(
    silver_df: DataFrame, num_profiles: int = NUM_PROFILES
) -> DataFrame:
    """Return the ``profile`` and centroid ``distance`` of each neighbourhood with at least ``MIN_ROWS`` rows."""
    shares_df = checkpoint_rows(_compute_heading_shares(silver_df))
    if shares_df.select("rubrica").distinct().count() > MAX_HEADINGS:
        raise ValueError(
            f"There are over {MAX_HEADINGS} distinct headings; map them to offence classes first."
        )
    indexer_model = StringIndexer(inputCol="rubrica", outputCol="heading").fit(
        shares_df
    )
    heading_share = F.struct(F.col("heading").cast("int").alias("heading"), "share")
    features_df = checkpoint_rows(
        indexer_model.transform(shares_df)
        .groupBy(*_NEIGHBOURHOOD_KEY, "row_count")
        .agg(F.sort_array(F.collect_list(heading_share)).alias("mix"))
        .withColumn(
            "features",
            _sparse_vector(
                len(indexer_model.labels), F.col("mix.heading"), F.col("mix.share")
            ),
        )
    )
    clustered_df = _assign_clusters(features_df, num_profiles)
    return _with_distance(
        clustered_df.select(
            *_NEIGHBOURHOOD_KEY,
            "row_count",
            (F.col("prediction") + 1).alias("profile"),
            "mix",
        )
    )


def _compute_heading_shares(silver_df: DataFrame) -> DataFrame:
    """Compute each offence heading's ``share`` of rows in neighbourhoods with at least ``MIN_ROWS`` rows."""
    return (
        silver_df.filter(has_valid_names(*_NEIGHBOURHOOD_KEY, "rubrica"))
        .groupBy(*_NEIGHBOURHOOD_KEY, "rubrica")
        .count()
        .withColumn(
            "row_count", F.sum("count").over(Window.partitionBy(*_NEIGHBOURHOOD_KEY))
        )
        .filter(F.col("row_count") >= MIN_ROWS)
        .selectExpr(
            *_NEIGHBOURHOOD_KEY, "row_count", "rubrica", "count / row_count AS share"
        )
    )


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector via a JSON round trip, since Spark has no function to create one from arrays."""
    fields = (
        F.lit(0).alias("type"),
        F.lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    vector_json = F.to_json(F.struct(F.struct(*fields).alias("vector")))
    return F.from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


def _assign_clusters(features_df: DataFrame, num_profiles: int) -> DataFrame:
    """Add a zero-based cluster ID as ``prediction``, ensuring that no cluster is empty.

    If there are at most ``num_profiles`` distinct distributions, each gets its own cluster.
    """
    mix_hashes = sorted(
        mix_hash
        for (mix_hash,) in features_df.select(F.xxhash64("mix"))
        .distinct()
        .take(num_profiles + 1)
    )
    if len(mix_hashes) <= num_profiles:
        return features_df.withColumn(
            "prediction",
            F.array_position(F.lit(mix_hashes), F.xxhash64("mix")).cast("int") - 1,
        )
    for seed in range(_NUM_STARTS):
        model = KMeans(
            k=num_profiles,
            initSteps=num_profiles,
            maxIter=_MAX_ITERATIONS,
            solver="row",
            seed=seed,
        ).fit(features_df)
        if all(model.summary.clusterSizes):
            return model.transform(features_df)
    raise RuntimeError(
        f"Each of {_NUM_STARTS} starts left one of the {num_profiles} profiles empty."
    )


def _with_distance(clustered_df: DataFrame) -> DataFrame:
    """Compute each neighbourhood's Euclidean ``distance`` to its cluster centroid.

    Expanding the squared distance as |mix|^2 - 2 mix.mean + |mean|^2 means that only the headings present
    in the neighbourhood are needed.
    """
    cluster_size_lookup = Lookup(
        clustered_df.groupBy("profile").agg(F.count("*").alias("places")), ["profile"]
    )
    shares_df = clustered_df.select(
        *_NEIGHBOURHOOD_KEY, "row_count", "profile", F.inline("mix")
    )
    share_totals_df = shares_df.groupBy("profile", "heading").agg(
        F.sum("share").alias("total")
    )
    centroids_df = (
        cluster_size_lookup.join(share_totals_df)
        .select("profile", "heading", (F.col("total") / F.col("places")).alias("mean"))
        .withColumn(
            "mean_square", F.sum(F.col("mean") ** 2).over(Window.partitionBy("profile"))
        )
    )
    return (
        Lookup(centroids_df, ["profile", "heading"])
        .join(shares_df)
        .groupBy(*_NEIGHBOURHOOD_KEY, "row_count", "profile")
        .agg(F.expr("sum(share * (share - 2 * mean)) + max(mean_square) AS square"))
        .selectExpr(
            *_NEIGHBOURHOOD_KEY,
            "row_count",
            "profile",
            f"if(square > {_EPSILON}, sqrt(square), 0) AS distance",
        )
    )


def neighbourhood_profiles(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULTS
) -> DataFrame:
    """Cluster neighbourhoods into five profiles by offence distribution.

    Returns one row per neighbourhood with at least 30 rows. A large ``distance`` indicates an outlier.
    """
    return cluster_neighbourhoods(
        read_silver(spark, data_dir, config, *_NEIGHBOURHOOD_KEY, "rubrica")
    )
