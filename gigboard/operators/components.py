"""Connected components by iterative graph contraction.

Each iteration repartitions the edges round-robin, so a high-degree node or a giant component does not skew one
task. Each task finds the components of its own edges; every node then takes the lowest-ranked candidate label
from any task, and only edges between different labels remain. Iteration stops when no edges are left.

The first iteration ranks nodes by ID, which collapses a star around the smallest node in one step. Later
iterations rank by a reseeded hash, which shrinks even a long chain by a constant factor, so the number of
iterations grows with the logarithm of the graph's size rather than with its diameter.
"""

import itertools
import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from gigboard.workspace import stage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return `(node, component)` for the nodes of undirected `(a, b)` edges. A component's ID is one of its nodes.

    Each iteration runs at least one task per core, and more if a task would exceed `edges_per_task`.
    """
    n_cores = edges.sparkSession.sparkContext.defaultParallelism
    edges = stage(edges.select("a", "b"), "edges")
    label_history = []
    for seed in itertools.count():
        n_edges = edges.count()
        if label_history and not n_edges:
            break
        n_tasks = max(n_cores, math.ceil(n_edges / edges_per_task))
        label_history.append(
            stage(
                _compute_component_labels(edges.repartition(n_tasks), seed), "leaders"
            )
        )
        edges = stage(_contract_edges(edges, label_history[-1]), "edges")

    # Later iterations have fewer labels, so composing them in reverse keeps all but one join small.
    labels = label_history.pop()
    for earlier_labels in reversed(label_history):
        final_labels = labels.toDF("component", "final")
        labels = earlier_labels.join(final_labels, "component", "left").select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def local_connected_components(
    src: np.ndarray, dst: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Return the smallest node index in each node's component, given one partition's edges as 0-based indices."""
    parent = np.arange(n_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        unmerged = parent[src] != parent[dst]
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
    return parent


def _compute_component_labels(edges: DataFrame, seed: int) -> DataFrame:
    def label_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = list(batches)
        if not frames:
            return
        local_edges = pd.concat(frames)
        endpoints = np.concatenate([local_edges["a"], local_edges["b"]])
        rank_order = np.argsort(
            np.concatenate([local_edges["rank_a"], local_edges["rank_b"]]),
            kind="stable",
        )
        node_indices = np.empty(len(endpoints), dtype=np.int64)
        node_indices[rank_order], nodes = pd.factorize(endpoints[rank_order])
        roots = local_connected_components(*np.split(node_indices, 2), len(nodes))
        yield pd.DataFrame({"node": nodes, "component": nodes[roots]})

    def rank(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col) if seed else col(node_col)

    ranked = edges.select(
        "a", "b", rank("a").alias("rank_a"), rank("b").alias("rank_b")
    )
    candidates = ranked.mapInPandas(
        label_partition, edges.toDF("node", "component").schema
    )
    return candidates.groupBy("node").agg(
        min_by("component", rank("component")).alias("component")
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    relabelled = (
        edges.join(labels.toDF("a", "x"), "a")
        .join(labels.toDF("b", "y"), "b")
        .where("x != y")
    )
    return relabelled.select(
        least("x", "y").alias("a"), greatest("x", "y").alias("b")
    ).distinct()
