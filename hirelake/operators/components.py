"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from hirelake.operators.joins import Lookup, lookup
from hirelake.sources.scratch import materialize

# Approximate number of edges per local union-find batch. Bounds task memory.
_EDGES_PER_BATCH = 2**20
# Edges per partition when repartitioning between iterations, counted before contraction.
_EDGES_PER_TASK = 2**16


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each connected ``node`` and its ``component``, given edges as two bigint columns.

    A component is identified by one of its nodes. Each iteration maps every node to its leader:
    the node with the lowest hash among itself and its neighbours. This shrinks any graph by a
    constant factor, so a chain takes O(log n) iterations and a high-degree node costs one partial
    aggregation. Before each iteration, union-find runs within every partition so that locally
    connected nodes contract at once. The remaining edges go into fewer partitions as the graph
    shrinks. Otherwise adjacent edges would rarely share a partition, and even a small graph would
    need many more iterations.
    """
    edges = materialize(
        _local_union_find(_drop_self_loops(input_edges), seed=0), "edges"
    )
    leader_maps = []
    while edge_count := edges.count():
        leaders = _choose_leaders(edges, seed=len(leader_maps))
        contracted = edges
        for endpoint in ("a", "b"):
            renamed = leaders.toDF(endpoint, f"leader_{endpoint}")
            contracted = Lookup(edges, renamed, endpoint).join(contracted, renamed)
        leader_maps.append(leaders)
        remaining_edges = _drop_self_loops(contracted.select("leader_a", "leader_b"))
        remaining_edges = remaining_edges.repartition(
            math.ceil(edge_count / _EDGES_PER_TASK)
        )
        edges = materialize(
            _local_union_find(remaining_edges, seed=len(leader_maps)), "edges"
        )

    labels = (leader_maps.pop() if leader_maps else edges).toDF("node", "component")
    for leaders in reversed(leader_maps):
        joined = lookup(leaders, labels.toDF("leader", "component"), "leader", "left")
        component = coalesce("component", "leader").alias("component")
        labels = materialize(joined.select("node", component), "components")
    return labels


def _drop_self_loops(edges: DataFrame) -> DataFrame:
    """Drop self-loops and return the edges as columns ``a`` and ``b``, with ``a < b``."""
    normalized = edges.select(
        least(*edges.columns).alias("a"), greatest(*edges.columns).alias("b")
    )
    return normalized.filter(col("a") < col("b"))


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(column: str) -> Column:
        return struct(
            xxhash64(lit(seed), column).alias("hash"), col(column).alias("node")
        )

    min_endpoint = least(hash_node("a"), hash_node("b")).alias("lot")
    candidates = edges.select(explode(array("a", "b")).alias("node"), min_endpoint)
    leaders = candidates.groupBy("node").agg(
        min_by("lot.node", "lot.hash").alias("leader")
    )
    return materialize(leaders, "leaders")


def _local_union_find(edges: DataFrame, seed: int) -> DataFrame:
    """Run union-find per partition, turning each component into a star around its min-hash node."""
    batch_size = _EDGES_PER_BATCH

    def build_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        columns = np.concatenate([np.stack(batch.columns) for batch in batches], axis=1)
        nodes, first_idx, endpoints = np.unique(
            columns[:2], return_index=True, return_inverse=True
        )
        hash_order = np.argsort(columns[2:].ravel()[first_idx])
        nodes = nodes[hash_order]
        endpoints = np.argsort(hash_order)[endpoints].reshape(2, -1)
        roots = np.arange(len(nodes))
        while (roots[endpoints[0]] != roots[endpoints[1]]).any():
            np.minimum.at(
                roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0)
            )
            while (roots[roots] != roots).any():
                roots = roots[roots]
        is_leaf = nodes != nodes[roots]
        return pa.record_batch({"a": nodes[is_leaf], "b": nodes[roots[is_leaf]]})

    def compact_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, edge_count = [], 0
        for batch in batches:
            buffer.append(batch)
            edge_count += len(batch)
            if edge_count >= batch_size:
                yield build_star_edges(buffer)
                buffer, edge_count = [], 0
        if edge_count:
            yield build_star_edges(buffer)

    hashed = edges.withColumns(
        {f"hash_{endpoint}": xxhash64(lit(seed), endpoint) for endpoint in ("a", "b")}
    )
    return hashed.mapInArrow(compact_partition, "a bigint, b bigint")
