"""Near-deduplication using LSH candidate generation, exact Jaccard verification and connected components.

Texts that share a sketch band fall into the same LSH *bucket*. All similar texts in a bucket end up connected,
without enumerating the bucket's pairs:

1. Texts with identical word sequences collapse into one *node*, so exact duplicates add no comparisons.
2. The most central node of a bucket is its *leader*. It is compared once with each *follower*, however many
   buckets they share. This resolves buckets of two and connects most of a large near-duplicate cluster in linear time.
3. If a leader's followers still span several components, those outside the largest (the *outliers*) are compared
   with all other followers. A large number of outliers usually means the texts share one passage. In that case,
   a linear-time count of each component's exclusive shingles first prunes the nodes that cannot gain another edge.

Comparisons run in *tiles* (block pairs) of bounded size, so a skewed bucket is spread over many tasks.
"""

import hashlib
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotterlake.llm.batches import apply_in_slices, lengths_to_offsets
from blotterlake.llm.documents import (
    DOCUMENT_KEY,
    document_text,
    document_key_columns,
    filter_documents,
    dedup_priority,
    join_texts,
)
from blotterlake.llm.similarity_sketch import band_keys, bands_needed, sketch_sets
from blotterlake.llm.words import BY_WHITE_SPACE, Windows, Words
from blotterlake.operators.components import connected_components
from blotterlake.sources.scratch import materialise_to_parquet

# Per-text overhead in a tile, on top of the text's own bytes. Also caps the number of short texts in a block.
_MEMBER_BYTES = 1_024

# Up to this many outlier blocks, direct comparison is cheaper than counting shingles. Does not affect results.
_FEW_BLOCKS = 4

# Part id for outliers that cannot match each other. Other part ids are node ids, which are never negative.
_DISSIMILAR_PART = -1


@dataclass(frozen=True)
class NearDedupSettings:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Attributes:
        shingle_words: Words per shingle. A text with fewer words forms a single shingle.
        min_percent: Minimum Jaccard similarity of two texts' shingle sets for them to match, in percent.
        band_rows: Bins per band. Higher values give fewer false-positive candidates but require more bands.
        miss_rate: Probability that a pair exactly at the threshold shares no band. Determines the number of bands.
        block_bytes: Approximate size of each of the two text blocks compared in a tile. Does not affect results.
    """

    shingle_words: int = 5
    min_percent: int = 80
    band_rows: int = 6
    miss_rate: float = 1e-6
    block_bytes: int = 256 << 10

    @property
    def bands(self) -> int:
        """The number of bands in a sketch."""
        return bands_needed(self.min_percent / 100, self.band_rows, self.miss_rate)


def find_near_duplicates(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Assign each row to a connected component of near-duplicate documents.

    Words are split on ASCII whitespace, with A to Z lowercased; texts are shingled without truncation.
    A null or blank text has no shingles and matches nothing. A component is identified by its smallest
    document id (nulls last), and that document is marked ``kept``. Duplicate rows get the same result.
    Other columns are ignored, and empty input gives empty output.

    Returns:
        ``doc_id``, ``text_key``, ``n_shingles``, ``component_id`` and ``kept``.
    """
    sketch_schema = "n_shingles bigint, digest binary, buckets array<bigint>"
    sketch = apply_in_slices(
        partial(_sketch_texts, settings), document_text(), sketch_schema
    )
    rows = materialise_to_parquet(
        docs.select(*document_key_columns(), sketch.alias("sketch")).select(
            *DOCUMENT_KEY, "sketch.*"
        )
    )
    nodes = _build_nodes(rows)

    candidates = _find_candidates(nodes, docs)
    followers = _pair_leaders_with_followers(candidates)
    leader_edges = materialise_to_parquet(
        _confirmed_links(_build_leader_tiles(followers, settings), candidates, settings)
    )
    remaining_tiles = _build_remaining_tiles(
        followers,
        materialise_to_parquet(connected_components(leader_edges)),
        candidates,
        settings,
    )
    components = connected_components(
        leader_edges.union(_confirmed_links(remaining_tiles, candidates, settings))
    )

    representative = F.coalesce("keeper", dedup_priority())
    with_representatives = rows.join(
        _select_representatives(nodes, components), "digest", "left"
    )
    is_kept = (representative == dedup_priority()).alias("kept")
    return with_representatives.select(
        *DOCUMENT_KEY,
        "n_shingles",
        representative.doc_id.alias("component_id"),
        is_kept,
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Keep one row per component, as chosen by ``find_near_duplicates``, with all columns unchanged."""
    return filter_documents(docs, find_near_duplicates(docs, settings))


def _build_nodes(rows: DataFrame) -> DataFrame:
    """Build one node per distinct word sequence, with its ``first`` document and its ``buckets``.

    The result is materialised so that the generated node ids stay stable.
    """
    by_digest = rows.filter("n_shingles > 0").groupBy("digest")
    sketch_columns = (
        F.any_value(name).alias(name) for name in ("n_shingles", "buckets")
    )
    nodes = by_digest.agg(F.min(dedup_priority()).alias("first"), *sketch_columns)
    return materialise_to_parquet(
        nodes.withColumn("node", F.monotonically_increasing_id())
    )


def _find_candidates(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Return the nodes that share ``buckets``, with their ``text`` and those buckets' total size as ``centrality``."""
    node_buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = materialise_to_parquet(
        node_buckets.groupBy("bucket").count().filter("count > 1")
    )
    colliding_nodes = node_buckets.join(shared_buckets, "bucket").groupBy("node")
    colliding_nodes = colliding_nodes.agg(
        F.collect_list("bucket").alias("buckets"), F.sum("count").alias("centrality")
    )
    with_doc_keys = colliding_nodes.join(
        nodes.select("node", "n_shingles", "first.doc_id", "first.text_key"), "node"
    )
    candidates = join_texts(with_doc_keys, docs)
    with_sizes = candidates.dropDuplicates(["node"]).withColumn(
        "bytes", F.octet_length("text") + _MEMBER_BYTES
    )
    return materialise_to_parquet(with_sizes.drop(*DOCUMENT_KEY))


def _pair_leaders_with_followers(candidates: DataFrame) -> DataFrame:
    """Return the distinct pairs of a bucket's ``leader`` (its most central node) and each other ``node`` in it."""
    members = candidates.select(
        "node", "centrality", "bytes", F.explode("buckets").alias("bucket")
    )
    leaders = materialise_to_parquet(
        members.groupBy("bucket").agg(
            F.max_by("node", F.struct("centrality", "node")).alias("leader")
        )
    )
    return materialise_to_parquet(
        members.join(leaders, "bucket")
        .filter("node != leader")
        .select("leader", "node", "bytes")
        .distinct()
    )


def _build_leader_tiles(followers: DataFrame, settings: NearDedupSettings) -> DataFrame:
    """Build tile assignments that compare each leader with every block of its followers."""
    leaders = materialise_to_parquet(
        followers.groupBy("leader").agg(
            _block_count(F.sum("bytes"), settings).alias("blocks")
        )
    )
    follower_rows = followers.join(leaders, "leader").select(
        "leader", "node", _node_block_id("blocks").alias("block")
    )
    leader_rows = leaders.selectExpr(
        "leader", "leader AS node", "explode(sequence(0, blocks - 1)) AS block"
    )
    assignment_exprs = (
        "struct(leader, block) AS tile",
        "node",
        "node AS component",
        "node = leader AS probes",
    )
    return follower_rows.union(leader_rows).selectExpr(*assignment_exprs)


def _build_remaining_tiles(
    followers: DataFrame,
    components: DataFrame,
    candidates: DataFrame,
    settings: NearDedupSettings,
) -> DataFrame:
    """Build tile assignments that compare each outlier with all other followers of its leader.

    An outlier is a follower outside its leader's largest ``part``. Followers in the same part need no comparison,
    since they are either already connected or too dissimilar. Outliers fill a leader's first blocks, and each of
    those blocks forms a tile with itself and with every later block.
    """
    component = F.coalesce("component", "node")
    members = followers.join(components, "node", "left").withColumns(
        {"component": component, "part": component}
    )
    unresolved_leaders = _find_unresolved_leaders(members, settings)
    skewed_leaders = unresolved_leaders.filter(
        F.col("stray_blocks") > _FEW_BLOCKS
    ).select("leader", "largest")
    if not skewed_leaders.isEmpty():
        pruned = _prune_members(
            materialise_to_parquet(members.join(skewed_leaders, "leader")),
            candidates,
            settings,
        )
        members = materialise_to_parquet(
            members.join(skewed_leaders, "leader", "left_anti").unionByName(
                pruned.select(members.columns)
            )
        )
        unresolved_leaders = _find_unresolved_leaders(members, settings)

    largest_part_block = F.col("stray_blocks") + _node_block_id("largest_blocks")
    block = F.when(F.col("part") == F.col("largest"), largest_part_block).otherwise(
        _node_block_id("stray_blocks")
    )
    partner_blocks = F.expr(
        "sequence(0, stray_blocks + IF(block < stray_blocks, largest_blocks, 0) - 1)"
    )
    assignments = (
        members.join(unresolved_leaders, "leader")
        .withColumn("block", block)
        .withColumn("partner", F.explode(partner_blocks))
    )
    tile_expr = (
        "struct(leader, least(block, partner), greatest(block, partner)) AS tile"
    )
    return assignments.selectExpr(
        tile_expr, "node", "component", "block <= partner AS probes"
    )


def _find_unresolved_leaders(
    members: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Return each ``leader`` with outliers, its ``largest`` part, and block counts for that part and the outliers."""
    part_sizes = members.groupBy("leader", "part").agg(F.sum("bytes").alias("bytes"))
    leaders = part_sizes.groupBy("leader").agg(
        F.max_by("part", "bytes").alias("largest"),
        _block_count(F.max("bytes"), settings).alias("largest_blocks"),
        _block_count(F.sum("bytes") - F.max("bytes"), settings).alias("stray_blocks"),
    )
    return materialise_to_parquet(leaders.filter("stray_blocks > 0"))


def _prune_members(
    members: DataFrame, candidates: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Keep only the members that could still match a member of another component.

    A node with ``n`` shingles can share at most the ``s`` that are not exclusive to its component. Given a
    similarity threshold ``t``, it has no match if ``s < t n``, and two nodes that both have ``(1 + t) s < 2 t n``
    cannot match each other. Outliers that meet the second condition are grouped into one part.
    """
    nodes = members.select("node", "component").distinct()
    with_sizes = nodes.join(candidates.select("node", "n_shingles"), "node")
    shingle_counts = with_sizes.join(
        materialise_to_parquet(_count_exclusive_shingles(nodes, candidates, settings)),
        "component",
        "left",
    )

    n_shingles = F.col("n_shingles")
    threshold = settings.min_percent
    max_overlap = n_shingles - F.coalesce("private", F.lit(0))
    is_dissimilar = (F.col("part") != F.col("largest")) & (
        (100 + threshold) * max_overlap < 2 * threshold * n_shingles
    )
    matchable = members.join(
        shingle_counts.filter(100 * max_overlap >= threshold * n_shingles).drop(
            "component"
        ),
        "node",
    )
    return matchable.withColumn(
        "part", F.when(is_dissimilar, _DISSIMILAR_PART).otherwise(F.col("part"))
    )


def _count_exclusive_shingles(
    nodes: DataFrame, candidates: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Count, as ``private``, the shingles that occur in every node of a ``component`` and in no other node.

    Shingles are compared by hash. A collision can only lower the count, so it never causes a missed match.
    """
    hashes = F.array_distinct(
        apply_in_slices(
            partial(_hash_shingles, settings), F.col("text"), "array<bigint>"
        )
    )
    shingles = nodes.join(candidates, "node").select(
        "component", F.explode(hashes).alias("shingle")
    )
    shingle_stats = shingles.groupBy("shingle").agg(
        F.min("component").alias("component"),
        F.max("component").alias("last"),
        F.count("*").alias("count"),
    )
    exclusive_counts = (
        shingle_stats.filter("component = last")
        .groupBy("component", "count")
        .agg(F.count("*").alias("private"))
    )
    return exclusive_counts.join(
        nodes.groupBy("component").count(), ["component", "count"]
    ).drop("count")


def _block_count(total_bytes: Column, settings: NearDedupSettings) -> Column:
    return F.ceil(total_bytes / settings.block_bytes)


def _node_block_id(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), block_count_col)


def _confirmed_links(
    seats: DataFrame, candidates: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect each node flagged by ``probes`` to the similar nodes in its ``tile``."""
    with_texts = seats.join(candidates.select("node", "text"), "node")
    tiles = with_texts.groupBy("tile").agg(
        F.collect_list(F.struct("node", "component", "probes", "text")).alias("members")
    )
    edges = apply_in_slices(
        partial(_find_edges_in_tiles, settings),
        F.col("members"),
        "array<struct<a bigint, b bigint>>",
    )
    return tiles.select(F.inline(edges))


def _select_representatives(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Map each ``digest`` to the representative document of its component."""
    labelled = nodes.select("node", "digest", "first").join(
        materialise_to_parquet(components), "node", "left"
    )
    representatives = materialise_to_parquet(
        labelled.dropna(subset="component")
        .groupBy("component")
        .agg(F.min("first").alias("keeper"))
    )
    with_representatives = labelled.withColumn(
        "component", F.coalesce("component", "node")
    ).join(representatives, "component", "left")
    return with_representatives.select(
        "digest", F.coalesce("keeper", "first").alias("keeper")
    )


def _build_shingles(texts: pa.Array, settings: NearDedupSettings) -> Windows:
    return Words.of(texts, BY_WHITE_SPACE, lower=True).windows(
        settings.shingle_words, short_texts=True
    )


def _hash_shingles(settings: NearDedupSettings, texts: pa.Array) -> pa.Array:
    shingles = _build_shingles(texts, settings)
    return pa.ListArray.from_arrays(shingles.bounds, shingles.hashes().view(np.int64))


def _sketch_texts(settings: NearDedupSettings, texts: pa.Array) -> pa.Array:
    shingles = _build_shingles(texts, settings)
    distinct, offsets = shingles.distinct()
    sketches = sketch_sets(
        shingles.hashes()[distinct], offsets, settings.bands * settings.band_rows
    )
    keys = band_keys(sketches, settings.band_rows).ravel()
    buckets = pa.ListArray.from_arrays(
        lengths_to_offsets(np.full(len(texts), settings.bands)), keys
    )
    digests = [
        hashlib.sha256(b" ".join(text.lower().split())).digest()
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    return pa.StructArray.from_arrays(
        [np.diff(offsets), digests, buckets], ["n_shingles", "digest", "buckets"]
    )


def _find_edges_in_tiles(settings: NearDedupSettings, tiles: pa.Array) -> pa.Array:
    """Find the edges in each tile by exact Jaccard similarity of the shingle sets.

    Every edge merges two components, so a tile yields fewer edges than it has texts.
    """
    members = tiles.flatten()
    nodes, is_probe = (
        members.field(name).to_numpy(zero_copy_only=False)
        for name in ("node", "probes")
    )
    components = members.field("component").to_numpy().copy()
    shingles = _build_shingles(members.field("text"), settings)
    distinct, offsets = shingles.distinct()
    shingle_ids = shingles.numbers(per_text=False)[distinct]
    set_sizes = np.diff(offsets)
    is_in_probe = np.zeros(len(shingle_ids), bool)

    def find_tile_edges(start: int, end: int) -> list[tuple[int, int]]:
        edges, tile_components = [], components[start:end]
        for probe in start + np.flatnonzero(is_probe[start:end]):
            if (tile_components == components[probe]).all():
                break
            probe_shingles = shingle_ids[offsets[probe] : offsets[probe + 1]]
            is_in_probe[probe_shingles] = True
            is_shared = is_in_probe[shingle_ids[offsets[start] : offsets[end]]]
            is_in_probe[probe_shingles] = False
            overlap = np.add.reduceat(is_shared, offsets[start:end] - offsets[start])
            is_similar = 100 * overlap >= settings.min_percent * (
                set_sizes[probe] + set_sizes[start:end] - overlap
            )
            for other in start + np.flatnonzero(
                is_similar & (tile_components != components[probe])
            ):
                if components[other] != components[probe]:
                    edges.append((nodes[probe], nodes[other]))
                    tile_components[tile_components == components[other]] = components[
                        probe
                    ]
        return edges

    tile_offsets = lengths_to_offsets(tiles.value_lengths().to_numpy())
    edge_type = pa.struct([("a", pa.int64()), ("b", pa.int64())])
    return pa.array(
        list(map(find_tile_edges, tile_offsets[:-1], tile_offsets[1:])),
        pa.list_(edge_type),
    )
