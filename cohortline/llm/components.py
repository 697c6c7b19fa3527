"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortline.llm.frames import checkpoint_and_cleanup


def _orient_edge(src: Column, dst: Column) -> list[Column]:
    return [F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")]


def connected_components(links_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of a two-column edge list to ``root``, the minimum node of its component.

    In each iteration, a node takes its minimum neighbour as its parent. The edge to the parent is
    redirected to the grandparent, and its other edges to the parents of their endpoints (Liu and
    Tarjan, 2019). Path lengths at least halve until only stars remain. No step collects a node's
    adjacency list.
    """
    edges_df = checkpoint_and_cleanup(
        links_df.select(*_orient_edge(links_df[0], links_df[1]))
        .filter("node != root")
        .distinct()
    )
    while True:
        parents_df = checkpoint_and_cleanup(
            edges_df.groupBy("node").agg(F.min("root").alias("parent"))
        )
        with_parents_df = edges_df.join(parents_df, "node").join(
            parents_df.toDF("root", "above"), "root", "left"
        )
        is_parent_edge = F.col("root") == F.col("parent")
        endpoints = _orient_edge(
            F.when(is_parent_edge, F.col("node")).otherwise(F.col("parent")),
            F.coalesce("above", "root"),
        )
        rewired_df = with_parents_df.select(
            *endpoints, (~is_parent_edge | F.col("above").isNotNull()).alias("moved")
        ).filter("node != root")
        edges_df = checkpoint_and_cleanup(
            rewired_df.groupBy("node", "root").agg(F.max("moved").alias("moved"))
        )
        if not edges_df.filter("moved").count():
            return edges_df.drop("moved")
