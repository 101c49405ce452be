"""Distributed connected components."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from distillframe.operators.staging import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its component's smallest node, `root`, given edges (`node`, `parent`) with `parent < node`.

    Roots have no output row. Each iteration connects a node's other parents to its smallest parent and
    applies pointer jumping to every edge, so the number of iterations is logarithmic in the longest path.
    Each iteration is materialized in the shared directory. This truncates the lineage and leaves both sides
    of the join as plain scans, so that AQE can split the skewed partition of a root with very many nodes.
    """
    is_extra_parent = col("parent") != col("best")
    while True:
        staged = materialize(
            edges.distinct().withColumn(
                "best", F.min("parent").over(Window.partitionBy("node"))
            )
        )
        grandparents = staged.where(~is_extra_parent).select(
            col("node").alias("best"), col("parent").alias("above")
        )
        if (
            staged.where(is_extra_parent).isEmpty()
            and grandparents.join(staged.select("best").distinct(), "best").isEmpty()
        ):
            return staged.select("node", col("parent").alias("root"))
        edges = staged.join(grandparents, "best", "left").select(
            when(is_extra_parent, col("parent")).otherwise(col("node")).alias("node"),
            coalesce("above", "best").alias("parent"),
        )


def spanning_links(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's local edges to one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.stack([left, right]), return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_child = nodes != nodes[roots]
    return nodes[is_child], nodes[roots[is_child]]
