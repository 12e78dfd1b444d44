"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlog.llm.corpus import materialize_table
from plantlog.operators.lookups import with_shuffle_boundary


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one (node, root) row per non-root node, where root is the minimum node of its component.

    Input edges are (node, root) pairs with root <= node. Each step computes a minimum per node, runs a
    join in which Spark can split skewed keys, and is materialized to the shared scratch folder. Even
    a long chain converges in a logarithmic number of steps.
    """
    edges = _deduplicate_and_materialize(edges)
    while not _is_star_forest(edges):
        edges = _deduplicate_and_materialize(
            _small_star(_deduplicate_and_materialize(_large_star(edges)))
        )
    return edges


def _deduplicate_and_materialize(edges: DataFrame) -> DataFrame:
    return materialize_table(edges.filter("node != root").distinct(), "edges")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return with_shuffle_boundary(
        edges.groupBy("node").agg(F.min("root").alias("least"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(
        _min_neighbours(edges).withColumnRenamed("node", "root"), "root", "left"
    )
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = edges.join(_min_neighbours(edges), "node")
    return joined.selectExpr("IF(root = least, node, root) AS node", "least AS root")


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select("node", F.lit(1).alias("up")).union(
        edges.select("root", F.lit(0))
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("up").alias("up"), F.count("*").alias("degree")
    )
    return degrees.filter("up = 1 AND degree > 1").isEmpty()
