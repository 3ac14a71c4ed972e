"""Distributed connected components for graphs of any size.

Alternating large-star and small-star steps (Kiveris et al., SoCC 2014) connect every node to the
minimum id in its component. The steps use partial aggregations and joins between materialized
tables, which adaptive query execution splits on skew, so the edges of a high-degree node never end
up in a single task. After each iteration, every task also contracts its partition's edges in
bounded batches. This eliminates most iterations, and no more are needed once the remaining edges
fit in one batch.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
)

from trawline.cluster.scratch import AppendOnlyTable
from trawline.llm.batches import map_batches

EDGES_PER_TASK = 1_000_000
_COMPONENT_SCHEMA = pa.schema({"id": pa.int64(), "component": pa.int64()})

Edges = tuple[np.ndarray, np.ndarray]


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each `id` to its `component`, the minimum reachable id, omitting that root node itself.

    `edges_df` has two id columns. Self-loops, duplicate edges and edges with a null endpoint are
    ignored.
    """
    endpoints = [col(name).cast("long") for name in edges_df.columns]
    oriented_df = edges_df.select(
        greatest(*endpoints).alias("id"), least(*endpoints).alias("component")
    )
    edges = AppendOnlyTable(oriented_df.filter(col("id") != col("component")))
    while edges.newest.count() > edges_per_task:
        if _is_star_forest(edges.newest):
            return edges.newest
        min_neighbours = AppendOnlyTable(_min_neighbours(edges.newest))
        edges.replace(_large_star(edges.newest, min_neighbours.newest))
        min_neighbours.replace(_min_neighbours(edges.newest))
        edges.replace(
            _contract_partitions(
                _small_star(edges.newest, min_neighbours.newest), edges_per_task
            )
        )
        min_neighbours.discard()
    edges.replace(_contract_partitions(edges.newest.coalesce(1), edges_per_task))
    return edges.newest


def with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the `component` of each row's `id`, defaulting to the id itself for root nodes."""
    return df.join(components, "id", "left").withColumn(
        "component", coalesce("component", "id")
    )


def contract_edges(
    batches: Iterable[Edges], limit: int = EDGES_PER_TASK
) -> Iterator[Edges]:
    """Contract about `limit` edges at a time into stars, preserving connectivity."""
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        num_edges += len(batch[0])
        if num_edges > limit:
            yield _to_star_edges(buffer)
            buffer, num_edges = [], 0
    if num_edges:
        yield _to_star_edges(buffer)


def _to_star_edges(batches: list[Edges]) -> Edges:
    nodes, endpoints = np.unique(np.concatenate(batches, axis=1), return_inverse=True)
    left, right = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        is_unmerged = parent[left] != parent[right]
        left = parent[left[is_unmerged]]
        right = parent[right[is_unmerged]]
    is_leaf = parent != np.arange(len(nodes))
    return nodes[is_leaf], nodes[parent[is_leaf]]


def _contract_partitions(edges: DataFrame, limit: int) -> DataFrame:
    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[Edges]:
        return contract_edges(
            ((batch[0].to_numpy(), batch[1].to_numpy()) for batch in batches), limit
        )

    return map_batches(edges, contract, _COMPONENT_SCHEMA)


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("id").agg(F.min("component").alias("least"))


def _large_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Redirect each edge from its smaller endpoint to that endpoint's minimum neighbour."""
    lookup_df = min_neighbours.withColumnRenamed("id", "component")
    new_component = coalesce("least", "component").alias("component")
    return edges.join(lookup_df, "component", "left").select("id", new_component)


def _small_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    non_min_edges = edges.join(min_neighbours, "id").filter(
        col("component") != col("least")
    )
    return (
        min_neighbours.union(non_min_edges.select("component", "least"))
        .toDF("id", "component")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node is either a root or a leaf with a single edge to a root."""
    endpoints = edges.select(
        posexplode(array("component", "id")).alias("is_leaf", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("edges"), F.max("is_leaf").alias("leaf")
    )
    return degrees.filter((col("leaf") == 1) & (col("edges") > 1)).isEmpty()
