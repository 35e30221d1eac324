"""Connected components: a local union-find to prune edges within a task, and a distributed algorithm."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from tickloom.workspace import materialize


class UnionFind:
    """Disjoint sets over ``range(size)``. ``roots[i]`` is the smallest member of the set containing i."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        while (is_disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[is_disjoint]]
            right = self.roots[right[is_disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(compressed := self.roots[self.roots], self.roots):
                self.roots = compressed


def _orient_edge(src: Column | str, dst: Column | str) -> list[Column]:
    return [greatest(src, dst).alias("node"), least(src, dst).alias("neighbour")]


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges (node, neighbour), return (node, root), where root is the smallest node in the component.

    Root nodes have no output row of their own.

    A node's parent is its smallest neighbour. Each iteration redirects a node's parent edge to its grandparent and
    replaces the endpoints of its other edges with their parents, until every component is a star (Liu and Tarjan,
    "Simple Concurrent Labeling Algorithms for Connected Components", 2019). Path lengths halve with each iteration.

    Each iteration is materialized, so losing an executor reruns only that executor's tasks. High-degree nodes get
    their parent through partial aggregation, and their edges go through plain joins against materialized tables,
    where adaptive query execution splits skewed partitions.
    """
    edges = materialize(
        input_edges.select(*_orient_edge("node", "neighbour"))
        .filter("node != neighbour")
        .distinct(),
        "links",
    )
    while True:
        parents = materialize(
            edges.groupBy("node").agg(F.min("neighbour").alias("parent")), "parents"
        )
        is_parent_edge = col("neighbour") == col("parent")
        src = when(is_parent_edge, col("node")).otherwise(col("parent"))
        is_converged = is_parent_edge & col("beyond").isNull()
        updated_edges = (
            edges.join(parents, "node")
            .join(parents.toDF("neighbour", "beyond"), "neighbour", "left")
            .select(
                *_orient_edge(src, coalesce("beyond", "neighbour")),
                is_converged.alias("is_settled"),
            )
            .filter("node != neighbour")
            .groupBy("node", "neighbour")
            .agg(bool_or("is_settled").alias("is_settled"))
        )
        updated_edges = materialize(updated_edges, "links")
        edges = updated_edges.drop("is_settled")
        if not updated_edges.filter("NOT is_settled").count():
            return edges.toDF("node", "root")
