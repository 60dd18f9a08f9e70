"""Connected components for distributed graphs and for small in-memory subgraphs within a task."""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakepipe.llm import corpus


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the edges ``(node, other)`` with a ``component``: a representative node connected to it.

    Each iteration relabels every node with the minimum of itself and its neighbours, then drops the resulting
    self-loops. Later iterations each use a new random order, which contracts any graph, including long chains, by
    a constant fraction. High-degree nodes are only aggregated and joined, so no task has to hold all their edges.
    """
    label_mappings = []
    edges = edges.filter(F.col("node") != F.col("other"))
    for iteration in itertools.count():
        sort_keys = [
            F.xxhash64(endpoint, F.lit(iteration)) if iteration else F.col(endpoint)
            for endpoint in ("node", "other")
        ]
        min_node = F.when(sort_keys[0] < sort_keys[1], F.col("node")).otherwise(
            F.col("other")
        )
        endpoints = edges.select(
            F.explode(F.array("node", "other")).alias("node"),
            min_node.alias("least"),
            F.least(*sort_keys).alias("order"),
        )
        mapping = corpus.checkpoint_lookup_with_metrics(
            endpoints.groupBy("node").agg(
                F.min_by("least", "order").alias("component")
            ),
            "names",
        )
        label_mappings.append(mapping.frame)
        contracted_edges = _relabel_nodes(
            _relabel_nodes(edges, "node", mapping.frame), "other", mapping.frame
        )
        remaining_edges = corpus.checkpoint_with_metrics(
            contracted_edges.filter(F.col("node") != F.col("other"))
            .select("node", "other")
            .distinct(),
            "links",
        )
        if not remaining_edges.figures["rows"]:
            break
        edges = remaining_edges.frame

    labels = label_mappings[0]
    for mapping in label_mappings[1:]:
        labels = _relabel_nodes(labels, "component", mapping)
    return labels


def local_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in the connected component of each of ``size`` nodes, given edges ``(left, right)``."""
    roots = np.arange(size)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return roots


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    mapping = mapping.select(
        F.col("node").alias(column), F.col("component").alias("name")
    )
    return (
        df.join(mapping, column, "left")
        .withColumn(column, F.coalesce("name", column))
        .drop("name")
    )
