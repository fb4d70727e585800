"""Distributed connected components for graphs that may not fit on one machine.

Each task first contracts its partition of the edges into stars rooted at their minimum node. Rounds of large-star and
small-star steps (Kiveris et al., 2014) then merge stars across partitions until none overlap.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from peerlens.functions.expressions import aliased_columns
from peerlens.llm.frames import store
from peerlens.operators.salting import join_group_summary


def connected_components(
    edge_list: DataFrame, edges_per_task: int = 500_000
) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the component's minimum node. Roots are omitted."""
    edges = store(edge_list.toDF("node", "root"))
    n_tasks = max(math.ceil(edges.count() / edges_per_task), 1)

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if partition_batches := list(batches):
            yield local_connected_components(
                *pa.concat_batches(partition_batches).columns
            )

    while True:
        edges = store(
            edges.repartition(n_tasks).mapInArrow(contract_partition, edges.schema)
        )
        if n_tasks == 1 or _is_star_forest(edges):
            return edges
        edges = _small_star(store(_large_star(edges)))


def local_connected_components(left: pa.Array, right: pa.Array) -> pa.RecordBatch:
    """Compute connected components in memory, returning a (`node`, `root`) row for each non-root node."""
    nodes = pa.concat_arrays([left, right]).unique().sort()
    src, dst = (pc.index_in(endpoints, nodes).to_numpy() for endpoints in (left, right))
    roots = np.arange(len(nodes))
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    leaves = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch(
        [nodes.take(leaves), nodes.take(roots[leaves])], ["node", "root"]
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.selectExpr(
        "stack(2, node, root, root, node) AS (centre, neighbour)"
    )
    with_min = join_group_summary(
        symmetric_edges, "centre", "neighbour", lowest="least(centre, min(neighbour))"
    )
    return (
        with_min.where("neighbour > centre")
        .selectExpr("neighbour AS node", "lowest AS root")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    with_min = join_group_summary(edges, "node", "root", lowest="min(root)")
    return with_min.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every leaf has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, is_leaf)")
    return (
        endpoints.groupBy("node")
        .agg(*aliased_columns(tangled="bool_or(is_leaf) AND count(*) > 1"))
        .where("tangled")
        .isEmpty()
    )
