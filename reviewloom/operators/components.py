"""Connected components of a graph stored as an edge list.

Uses randomized contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020). Each iteration merges every node into the neighbour with the lowest hash. That
removes a constant fraction of the nodes on average, so even a long chain takes only O(log n)
iterations, each smaller than the last. A node ordering is reused for a few iterations, since a
star collapses after two with the same ordering but is only halved by each new one. The first
ordering is by node id, which suits edges that already point to a minimum node.

The final iterations would each cost several shuffles for very few edges, so once the edge count
is small enough, a single task finishes with union-find.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewloom.operators.skew import HotKeys
from reviewloom.sources.scratch import Scratch

LAST_TASK_EDGES = 200_000

_PASSES_PER_ORDER = 3


def connected_components(edge_list: DataFrame, scratch: Scratch) -> DataFrame:
    """Return every `node` or `neighbour` in the edge list as `node`, with a `component` label.

    The label is one of the component's nodes. An edge with a null endpoint only declares the other
    endpoint as a node. The result is materialized in `scratch`.
    """
    edges = scratch.materialize(
        _symmetrize_edges(edge_list).where(F.col("node").isNotNull())
    )
    return _contract_graph(edges, scratch, depth=0)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward = F.struct("node", "neighbour")
    backward = F.struct(
        F.col("neighbour").alias("node"), F.col("node").alias("neighbour")
    )
    return edges.select(F.inline(F.array(forward, backward))).distinct()


def _contract_graph(edges: DataFrame, scratch: Scratch, depth: int) -> DataFrame:
    """Assign a `component` label to every `node` of a materialized, symmetric edge table."""

    def sort_key(endpoint: Column) -> Column:
        seed = depth // _PASSES_PER_ORDER
        node_hash = F.xxhash64(F.lit(seed), endpoint) if seed else F.lit(0)
        return F.struct(node_hash.alias("draw"), endpoint.alias("id"))

    candidates = [sort_key(F.col("node")), sort_key(F.coalesce("neighbour", "node"))]
    leader = F.min(F.least(*candidates))["id"].alias("leader")
    leaders = scratch.materialize(edges.groupBy("node").agg(leader))
    hot_nodes = HotKeys.find(edges, ["node"])

    def relabel_and_reverse(df: DataFrame) -> DataFrame:
        joined = hot_nodes.join(df, leaders, "neighbour")
        return joined.selectExpr("neighbour AS node", "leader AS neighbour")

    cross_edges = relabel_and_reverse(relabel_and_reverse(edges).distinct()).where(
        "node != neighbour"
    )
    contracted = scratch.materialize(_symmetrize_edges(cross_edges))
    if contracted.count() <= LAST_TASK_EDGES:
        leader_components = _find_components_locally(contracted)
    else:
        leader_components = _contract_graph(contracted, scratch, depth + 1)
    return scratch.materialize(
        hot_nodes.renamed(["leader"])
        .join(leaders, leader_components.toDF("leader", "component"), "node", "left")
        .select("node", F.coalesce("component", "leader").alias("component"))
    )


def _find_components_locally(edges: DataFrame) -> DataFrame:
    """Label each node of a small, symmetric edge table with the minimum node of its component."""

    def union_find(edge_table: pa.Table) -> pa.Table:
        nodes, neighbours = edge_table.to_pydict().values()
        parent = dict(zip(nodes, nodes, strict=True))

        def find_root(node):
            while parent[node] != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for edge in zip(nodes, neighbours, strict=True):
            min_root, max_root = sorted(map(find_root, edge))
            parent[max_root] = min_root
        return pa.table(
            [list(parent), [*map(find_root, parent)]], schema=edge_table.schema
        )

    return edges.groupBy(F.lit(True)).applyInArrow(union_find, edges.schema)
