"""Connected components of a graph given as an edge list with integer node ids."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from footfall.operators.joins import lookup_join
from footfall.scratch import materialize, materialize_with_metrics

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node, component`` for the edges ``a, b``. An omitted node's component id is its own id.

    Each iteration reduces every partition's edges to stars and then contracts the graph: a node merges
    into the neighbour with the smallest hash, which removes a constant fraction of nodes even from a long
    chain (Bögeholz, Brand and Todor, 2020). Once at most ``edges_per_task`` remain, a single task finishes.
    """
    merge_maps = []
    while True:
        edges, n_edges = materialize_with_metrics(
            _to_stars(edges, edges_per_task), count("*")
        )
        if n_edges <= edges_per_task:
            break
        merge_maps.append(materialize(_find_merge_targets(edges, seed=len(merge_maps))))
        for endpoint in ("a", "b"):
            joined_df = lookup_join(
                edges,
                merge_maps[-1].withColumnRenamed("node", endpoint),
                [endpoint],
                "inner",
            )
            edges = joined_df.drop(endpoint).withColumnRenamed("target", endpoint)
        edges = edges.filter(col("a") != col("b")).select(
            greatest("a", "b"), least("a", "b")
        )
        edges = edges.toDF("a", "b").distinct()

    labels = _to_stars(edges.coalesce(1), edges_per_task).toDF("node", "component")
    for merge_map in reversed(merge_maps):
        labeled_df = lookup_join(
            merge_map, labels.withColumnRenamed("node", "target"), ["target"]
        )
        labels = labeled_df.select(
            "node", coalesce("component", "target").alias("component")
        )
    return labels


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's ``target``: the node with the smallest hash among itself and its neighbours."""
    hashes = {endpoint: xxhash64(lit(seed), endpoint) for endpoint in ("a", "b")}
    min_hash_node = when(hashes["a"] <= hashes["b"], col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_hash_node.alias("target")
    )
    return candidates.groupBy("node").agg(
        min_by("target", xxhash64(lit(seed), "target")).alias("target")
    )


def _to_stars(edges: DataFrame, edges_per_task: int) -> DataFrame:
    """Reduce the edges to stars in chunks of about ``edges_per_task``, preserving connectivity."""

    def reduce_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for batch in batches:
            if n_buffered >= edges_per_task:
                yield spanning_stars(pa.Table.from_batches(buffer))
                buffer, n_buffered = [], 0
            buffer.append(batch)
            n_buffered += len(batch)
        if buffer:
            yield spanning_stars(pa.Table.from_batches(buffer))

    return edges.select("a", "b").mapInArrow(reduce_partition, "a BIGINT, b BIGINT")


def spanning_stars(edges: pa.Table) -> pa.RecordBatch:
    """Return an edge from each non-root node to its root, the smallest node reachable through these edges."""
    nodes, endpoints = np.unique(
        np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()]),
        return_inverse=True,
    )
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_root_mask = root != np.arange(len(nodes))
    return pa.record_batch(
        [nodes[non_root_mask], nodes[root[non_root_mask]]], names=["a", "b"]
    )
