"""Exact edit-distance self-join by recursive partitioning (based on Pass-Join: Li et al., VLDB 2011)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotterlake.operators.frames import union_by_name
from blotterlake.operators.lookup import Lookup
from blotterlake.sources.scratch import checkpoint_rows, materialise_to_parquet

MAX_NAMES_PER_BUCKET = 256


def find_similar_names(
    names: DataFrame, max_edits: int, max_bucket_size: int = MAX_NAMES_PER_BUCKET
) -> DataFrame:
    """Return the pairs of names in the same ``scope`` that are at most ``max_edits`` edits apart.

    If a name is split into ``max_edits + 1`` segments, any match contains one of them unchanged at a
    nearby position, so only names that share a segment are compared. Common segments such as ``AVENIDA``
    cause skew; when a bucket exceeds ``max_bucket_size``, the segment is removed and the remainder is split
    again. This bounds a name's comparisons per bucket without missing any pair, regardless of length.

    Args:
        names: One row per ``scope`` and ``name``, with a pass-through ``payload`` of any type.
        max_edits: Maximum number of insertions, deletions and substitutions of single code points.
        max_bucket_size: Trades comparisons against passes; does not affect the result.

    Returns:
        ``scope``, ``name_a``, ``payload_a``, ``name_b``, ``payload_b`` and ``distance``, with
        ``name_a`` sorting before ``name_b``.
    """
    entries = checkpoint_rows(names).selectExpr(
        "scope", "name", "payload", "xxhash64(scope) AS bucket", "name AS rest"
    )
    # ``width`` is the remaining length of the shorter name; a name only probes for names no longer than itself.
    length = F.length("rest")
    indexed = entries.withColumn("width", length)
    probes = entries.withColumn(
        "width", F.explode(F.sequence(F.greatest(length - max_edits, F.lit(0)), length))
    )

    matches = []
    while True:
        indexed = _bucket_by_segment(indexed, max_edits, shifts=0)
        probes = _bucket_by_segment(probes, max_edits, shifts=max_edits)
        # Names that share all but ``max_edits`` characters always match, and cannot be split further.
        oversized = Lookup(
            _find_oversized_buckets(
                indexed.filter(F.col("width") > max_edits), max_bucket_size
            ),
            ["bucket"],
        )
        if oversized.row_count == 0:
            return union_by_name(
                [*matches, _compare_within_buckets(indexed, probes, max_edits)]
            ).distinct()

        matches.append(
            _compare_within_buckets(
                oversized.join(indexed, "left_anti"),
                oversized.join(probes, "left_anti"),
                max_edits,
            )
        )
        indexed = materialise_to_parquet(
            _trim_common_affixes(oversized.join(indexed, "inner"))
        )
        probes = materialise_to_parquet(
            _trim_common_affixes(oversized.join(probes, "inner"))
        )


def _bucket_by_segment(entries: DataFrame, max_edits: int, shifts: int) -> DataFrame:
    """Assign each entry to one bucket per segment and per shift that is feasible within the edit limit.

    Segment ``n`` only needs to be matched with at most ``n`` edits before it and the remaining edits after it.
    """
    num_segments = max_edits + 1
    positions_sql = ", ".join(
        f"struct({segment} AS piece, {shift} AS shift)"
        for segment in range(num_segments)
        for shift in range(-min(segment, shifts), min(segment, shifts) + 1)
    )
    segments = entries.selectExpr(
        "*", "length(rest) - width AS surplus", f"inline(array({positions_sql}))"
    ).selectExpr(
        "*",
        f"int(piece * width DIV {num_segments}) + shift AS start",
        f"int((piece + 1) * width DIV {num_segments} - piece * width DIV {num_segments}) AS size",
    )
    feasible_sql = f"abs(surplus - shift) <= {max_edits} - piece AND start >= 0 AND start + size <= width + surplus"
    return segments.filter(feasible_sql).selectExpr(
        "scope",
        "name",
        "payload",
        "xxhash64(bucket, width, piece, substr(rest, start + 1, size)) AS bucket",
        "concat(substr(rest, 1, start), substr(rest, start + size + 1)) AS rest",
        "width - size AS width",
    )


def _find_oversized_buckets(indexed: DataFrame, max_bucket_size: int) -> DataFrame:
    """Return oversized buckets with the common prefix (``head``) and suffix (``tail``) lengths of ``rest``."""
    buckets = indexed.groupBy("bucket").agg(
        F.count("*").alias("names"),
        _common_prefix_length(F.col("rest")).alias("head"),
        _common_prefix_length(F.reverse("rest")).alias("tail"),
    )
    return buckets.filter(F.col("names") > max_bucket_size).drop("names")


def _common_prefix_length(text: Column) -> Column:
    """Return the length of a group's longest common prefix, which equals that of its min and max strings."""
    char_matches = F.zip_with(
        F.split(F.min(text), ""),
        F.split(F.max(text), ""),
        lambda left, right: left.eqNullSafe(right),
    )
    return F.array_position(F.array_append(char_matches, False), False).cast("int") - 1


def _trim_common_affixes(entries: DataFrame) -> DataFrame:
    """Trim the common prefix and suffix. Trimming two strings equally never increases their edit distance."""
    trimmed = F.expr("substr(rest, head + 1, length(rest) - head - tail)")
    return entries.withColumns(
        {"rest": trimmed, "width": F.expr("width - head - tail")}
    ).drop("head", "tail")


def _compare_within_buckets(
    indexed: DataFrame, probes: DataFrame, max_edits: int
) -> DataFrame:
    """Return the matching pairs within each bucket.

    Comparing ``rest`` is a cheap, lossless prefilter: every matching pair passes it in at least one bucket.
    """
    left = probes.selectExpr(
        "bucket", "scope", "struct(name, payload) AS one", "rest AS one_rest"
    )
    right = indexed.selectExpr(
        "bucket", "scope", "struct(name, payload) AS other", "rest AS other_rest"
    )
    # Names of equal length match in both directions; keep only one.
    is_canonical_order = F.expr(
        "one.name > other.name OR length(one_rest) > length(other_rest)"
    )
    is_candidate = is_canonical_order & (
        F.levenshtein("one_rest", "other_rest", max_edits) >= 0
    )
    return (
        left.join(right.hint("merge"), ["bucket", "scope"])
        .withColumn(
            "distance",
            F.when(is_candidate, F.levenshtein("one.name", "other.name", max_edits)),
        )
        .filter("distance > 0")
        .withColumns({"a": F.least("one", "other"), "b": F.greatest("one", "other")})
        .select("scope", "a.*", "b.*", "distance")
        .toDF("scope", "name_a", "payload_a", "name_b", "payload_b", "distance")
    )
