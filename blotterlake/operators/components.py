"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotterlake.config import get_max_task_rows
from blotterlake.operators.lookup import Lookup
from blotterlake.sources.scratch import materialise_to_parquet

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node``, given bigint edges ``a`` - ``b``. Self-loops are ignored.

    A component's ID is the ID of one of its nodes. Each iteration merges every node into the node with
    the lowest hash among itself and its neighbours. This removes a constant fraction of the nodes for any
    topology, so even a long chain takes a logarithmic number of iterations, and adjacency lists are never
    collected. Once the remaining graph fits in a single task, it is labelled in memory.
    """
    edges = _canonicalize_edges(edges)
    contractions = []
    while edges.count() > get_max_task_rows(edges.sparkSession):
        candidates = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, leader)"
        )
        priority = F.xxhash64("leader", F.lit(len(contractions)))
        contractions.append(
            Lookup(
                candidates.groupBy("node").agg(
                    F.min_by("leader", priority).alias("leader")
                ),
                ["node"],
            )
        )
        with_leader_a = contractions[-1].join(edges.selectExpr("a AS node", "b"))
        with_leaders = contractions[-1].join(
            with_leader_a.selectExpr("node AS was", "leader AS a", "b AS node")
        )
        edges = _canonicalize_edges(with_leaders.selectExpr("a", "leader AS b"))

    labels = edges.coalesce(1).mapInArrow(
        _label_remaining_components, "node bigint, component bigint"
    )
    for contraction in reversed(contractions):
        labelled = Lookup(labels.withColumnRenamed("node", "leader"), ["leader"]).join(
            contraction.frame
        )
        labels = labelled.selectExpr("node", "coalesce(component, leader) AS component")
    return labels


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return materialise_to_parquet(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _label_remaining_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.column_stack([batch["a"].to_numpy(), batch["b"].to_numpy()])
        for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, edges = np.unique(np.concatenate(edge_arrays), return_inverse=True)
    edges = edges.reshape(-1, 2)
    root = np.arange(len(nodes))
    while len(edges):
        np.minimum.at(root, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(root, root[root]):
            root = root[root]
        edges = root[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    yield pa.record_batch({"node": nodes, "component": nodes[root]})
