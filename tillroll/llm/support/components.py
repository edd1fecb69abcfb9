"""Distributed connected components, without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.support.grouping import salted_left_join, with_group_summary
from tillroll.llm.support.staging import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Map `edges(node, other)` to `(node, root)`, where the root is the smallest reachable node.

    Roots have no row of their own. Each iteration rewires every edge towards the smallest
    neighbours of its endpoints, which halves tree depth and never adds an edge, until only star
    graphs remain. See Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected
    Components" (2019).
    """
    parent_edges = _materialise_canonical_edges(edges.withColumn("moved", F.lit(True)))
    while not parent_edges.filter("moved").isEmpty():
        parent_edges = _materialise_canonical_edges(
            _rewire_edges(parent_edges.drop("moved"))
        )
    return parent_edges.select("node", F.col("parent").alias("root"))


def _materialise_canonical_edges(edges: DataFrame) -> DataFrame:
    """Orient edges towards their smaller endpoint, drop self-loops, deduplicate and stage them."""
    endpoints = F.greatest("node", "other").alias("node"), F.least(
        "node", "other"
    ).alias("parent")
    return stage(
        edges.filter("node != other")
        .groupBy(*endpoints)
        .agg(F.max("moved").alias("moved"))
    )


def _rewire_edges(edges: DataFrame) -> DataFrame:
    grandparents = (
        edges.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    with_grandparent = salted_left_join(
        edges, grandparents, ["parent"], spread_by=["node"]
    )
    with_min_parent = with_group_summary(
        with_grandparent,
        ["node"],
        [F.min("parent").alias("least")],
        spread_by=["parent"],
    )
    return with_min_parent.selectExpr(
        "IF(parent = least, node, least) AS node",
        "coalesce(grandparent, parent) AS other",
        "parent != least OR grandparent IS NOT NULL AS moved",
    )
