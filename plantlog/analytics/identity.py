"""Resolve the identity of physical sensors across name and id changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlog.operators.lookups import with_shuffle_boundary
from plantlog.operators.parsing import PLACEHOLDER
from plantlog.schemas import MACHINE_KEY
from plantlog.scratch import materialize

_NODE_KEYS = [*MACHINE_KEY, "node"]


def identity_groups(readings: DataFrame) -> DataFrame:
    """Group each machine's (id, name) pairs into connected components by shared id or name.

    `group_id` is the smallest id in the component. The placeholder name creates no edges.
    """
    pairs = materialize(
        readings.select(*MACHINE_KEY, "parameter_id", "parameter_name").distinct(),
        "headers",
    )
    named_pairs = pairs.filter(F.col("parameter_name") != PLACEHOLDER)
    # Linking each id to the smallest id with the same name connects them all with one edge each.
    min_ids = named_pairs.groupBy(*MACHINE_KEY, "parameter_name").agg(
        F.min("parameter_id").alias("lower")
    )
    edges = named_pairs.withColumnRenamed("parameter_id", "node").join(
        with_shuffle_boundary(min_ids), [*MACHINE_KEY, "parameter_name"]
    )
    roots = _find_component_roots(edges).withColumnRenamed("node", "parameter_id")
    grouped = pairs.join(roots, [*MACHINE_KEY, "parameter_id"], "left").select(
        *pairs.columns, F.coalesce("lower", "parameter_id").alias("group_id")
    )
    group_sizes = grouped.groupBy(*MACHINE_KEY, "group_id").agg(
        F.count("*").alias("group_size")
    )
    return grouped.join(
        with_shuffle_boundary(group_sizes), [*MACHINE_KEY, "group_id"]
    ).select(*grouped.columns, "group_size")


def _find_component_roots(edges: DataFrame) -> DataFrame:
    """Rewrite `node` -> `lower` edges until each points to the minimum node of its connected component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which converge in a logarithmic number of iterations even for long chains.
    """
    while True:
        edges = materialize(
            edges.select(*_NODE_KEYS, "lower").filter("node > lower").distinct(),
            "links",
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return with_shuffle_boundary(
        edges.groupBy(*_NODE_KEYS).agg(F.min("lower").alias("lowest"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "lower")
    joined = edges.join(min_neighbours, [*MACHINE_KEY, "lower"], "left")
    return joined.select(*_NODE_KEYS, F.coalesce("lowest", "lower").alias("lower"))


def _small_star(edges: DataFrame) -> DataFrame:
    joined = edges.join(_min_neighbours(edges), _NODE_KEYS)
    return joined.select(
        *MACHINE_KEY,
        F.explode(F.array("node", "lower")).alias("node"),
        F.col("lowest").alias("lower")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with an edge to a lower node has degree 1."""
    endpoints = edges.select(
        *MACHINE_KEY,
        F.posexplode(F.array("lower", "node")).alias("points_down", "node")
    )
    degrees = endpoints.groupBy(*_NODE_KEYS).agg(
        F.max("points_down").alias("points_down"), F.count("*").alias("degree")
    )
    return degrees.filter("points_down = 1 AND degree > 1").isEmpty()
