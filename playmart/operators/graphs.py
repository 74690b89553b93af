"""Graph algorithms built from iterative joins and aggregations. Each step is materialized to shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.identity import with_identity
from playmart.operators.joins import lookup_join, repeated_lookups
from playmart.session import materialize, scratch_folder


def link_to_min_node(members: DataFrame, group_col: str) -> DataFrame:
    """Connect each group by returning edges (node, root) from its nodes to its minimum `node`."""
    roots = members.groupBy(group_col).agg(F.min("node").alias("root"))
    return (
        lookup_join(members, roots, [group_col])
        .filter("node != root")
        .select("node", "root")
        .distinct()
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (node, root) with root < node, map each node to the minimum node of its connected component.

    The minimum nodes themselves get no row. Alternating large-star and small-star steps converge in a number of passes
    roughly logarithmic in the longest path (Kiveris et al., "Connected components in MapReduce and beyond", 2014).
    """
    with scratch_folder(edges.sparkSession, "components") as scratch:
        edges = materialize(edges, scratch)
        while not _is_star_forest(edges):
            edges = materialize(
                _small_star(materialize(_large_star(edges), scratch)), scratch
            )
        return materialize(edges)


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    joined = lookup_join(
        edges,
        _min_root_per_node(edges).withColumnRenamed("node", "root"),
        ["root"],
        "left",
    )
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum among them."""
    endpoints = F.explode(F.array("node", "root")).alias("node")
    return link_to_min_node(
        edges.select(F.col("node").alias("around"), endpoints), "around"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether the larger endpoint of every edge has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("upper", "end")
    )
    return (
        endpoints.groupBy("end")
        .agg((F.max("upper") * F.count("*")).alias("links"))
        .filter("links > 1")
        .isEmpty()
    )


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Compute each `node`'s PageRank `score` over edges (source, target, weight), starting from uniform scores.

    Each iteration distributes a node's score by edge weight, or uniformly to all nodes if it has no outgoing edges.
    """
    with scratch_folder(edges.sparkSession, "page-rank") as scratch:
        edges = materialize(edges, scratch)
        endpoints = edges.select("source", "weight").union(
            edges.select("target", F.lit(0))
        )
        nodes = materialize(
            endpoints.groupBy("source").agg(F.sum("weight").alias("outgoing")), scratch
        )
        # Iterate on numeric node ids, which are cheaper to shuffle and compare than names.
        nodes = materialize(with_identity(nodes, "number"), scratch)
        names = nodes.select("number", F.col("source").alias("node"))
        out_edges = lookup_join(edges, nodes, ["source"]).selectExpr(
            "number", "target", "weight / outgoing AS share"
        )
        transitions = lookup_join(
            out_edges, names.toDF("reached", "target"), ["target"], profile=edges
        )
        # Zero-weight self-loops keep nodes without incoming edges in every iteration.
        self_loops = nodes.selectExpr(
            "number AS source", "number AS target", "0d AS share"
        )
        transitions = materialize(
            self_loops.union(transitions.select("number", "reached", "share")), scratch
        )

        uniform_score = 1 / max(nodes.count(), 1)
        scores = self_loops.select("source", F.lit(uniform_score).alias("score"))
        with repeated_lookups(transitions, ["source"]) as join_edges:
            for _ in range(iterations):
                inflow = F.sum(F.col("score") * F.col("share")) * damping
                inflows = materialize(
                    join_edges(scores).groupBy("target").agg(inflow.alias("inflow")),
                    scratch,
                )
                # Scores sum to 1, so any mass not propagated along an edge is redistributed uniformly.
                remainder = 1 - inflows.agg(F.sum("inflow")).scalar()
                scores = inflows.select(
                    "target", F.col("inflow") + remainder * uniform_score
                ).toDF("source", "score")
        return materialize(
            names.join(scores.toDF("number", "score"), "number").select("node", "score")
        )
