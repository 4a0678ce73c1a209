"""Connected components by randomised contraction.

In each iteration, every node is assigned to the lowest-hash node among itself and its neighbours,
and the edges are contracted to connect the resulting groups. The graph is expected to shrink by a
constant factor, so even a long chain converges in O(log n) iterations, and fully contracted
components drop out immediately. See Bögeholz, Brand and Todor, "In-database connected
component analysis" (ICDE 2020).
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from docloom.operators.joins import salted_join
from docloom.runtime.scratch import Scratch, materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return (`node`, `component`) for each node connected to another in a two-column edge list.

    Each component is identified by the id of one of its nodes.
    """
    src, dst = edge_list.columns
    edges = _symmetrize_edges(
        edge_list.select(col(src).alias("node"), col(dst).alias("neighbour"))
    )
    with Scratch(edge_list.sparkSession) as scratch:
        levels = []
        for seed in count():
            edges = scratch.materialize(edges)
            if levels and edges.isEmpty():
                break
            levels.append(scratch.materialize(_choose_groups(edges, seed)))
            edges = _contract_edges(edges, levels[-1])
        components = levels.pop()
        for groups in reversed(levels):
            next_level = components.toDF("component", "merged_into")
            components = salted_join(groups, next_level, ["component"], "left").select(
                "node", coalesce("merged_into", "component").alias("component")
            )
        return materialize(components)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reverse_edge = struct(
        col("neighbour").alias("node"), col("node").alias("neighbour")
    )
    no_self_loops = edges.filter(col("node") != col("neighbour"))
    return no_self_loops.select(
        inline(array(struct("node", "neighbour"), reverse_edge))
    )


def _choose_groups(edges: DataFrame, seed: int) -> DataFrame:
    def node_hash(column: str) -> Column:
        return xxhash64(lit(seed), column)

    min_neighbours = edges.groupBy("node").agg(
        min_by("neighbour", node_hash("neighbour")).alias("best")
    )
    group = when(node_hash("best") < node_hash("node"), col("best")).otherwise(
        col("node")
    )
    return min_neighbours.select("node", group.alias("component"))


def _contract_edges(edges: DataFrame, groups: DataFrame) -> DataFrame:
    """Relabel both endpoints of each edge with their group, dropping self-loops and duplicates.

    Each pass relabels one endpoint and reverses the edge. Both joins are salted because a
    high-degree node is a hot key in both columns.
    """
    relabelled = edges
    for _ in range(2):
        relabelled = salted_join(relabelled, groups, ["node"], like=edges)
        relabelled = relabelled.selectExpr(
            "neighbour AS node", "component AS neighbour"
        )
    return relabelled.filter("node <> neighbour").distinct()
