"""Distributed connected components for graphs too large for a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, least, when

from hemline.llm.kernels.links import contract
from hemline.operators.skew import skew_safe_join
from hemline.sources.storage import materialise

EDGE_SCHEMA = "node bigint, lower bigint"


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in ``edges`` with its ``root``, the lowest id in its component.

    Each edge points from ``node`` to a smaller id, ``lower``. A node's parent is the lowest id
    among itself and its neighbours. Each iteration moves edges from nodes to their parents,
    shortening all paths without adding edges, until every component is a star graph. Iterations
    are materialised, so losing an executor only requires recomputing part of one iteration.
    """
    while True:
        edges = materialise(edges, "links")
        endpoints = edges.select(explode(array("node", "lower")).alias("node"), "lower")
        parents = materialise(
            endpoints.groupBy("node").agg(
                F.min("lower").alias("parent"), count("*").alias("count")
            ),
            "parents",
        )
        if parents.where("parent < node AND count > 1").isEmpty():
            return parents.select("node", col("parent").alias("root"))
        # Per-batch contraction depends on row order. This is safe only because the result is
        # materialised directly, with no intervening shuffle.
        edges = (
            _contract_edges(edges, parents).distinct().mapInArrow(contract, EDGE_SCHEMA)
        )


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Redirect child-parent edges to the grandparent, and others to their endpoints' parents."""
    for endpoint in ("node", "lower"):
        lookup_df = parents.withColumnsRenamed(
            {"node": endpoint, "parent": f"{endpoint}_parent"}
        )
        edges = skew_safe_join(
            edges, lookup_df.drop("count"), endpoint, "inner", sizes=lookup_df
        )
    is_parent_edge = col("lower") == col("node_parent")
    src = when(is_parent_edge, col("node")).otherwise(col("node_parent"))
    dst = col("lower_parent")
    return edges.where(src != dst).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("lower")
    )
