"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations grows with the logarithm of a component's size, not with its diameter, and the number
of edges never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyerscore.distributed.scratch import materialize, materialize_and_observe
from buyerscore.distributed.skew import lookup_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` rows for a graph of undirected edges ``(a, b)``.

    Each component is identified by its minimum node, which has no row of its own.
    """
    current_edges = materialize(
        edges.filter("a <> b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
    small_star_changed = True
    while True:
        current_edges, large_star_changed = _materialize_step(
            _large_star(current_edges)
        )
        # Once every node has at most one smaller neighbour, large-star steps cannot add another.
        if small_star_changed:
            current_edges, small_star_changed = _materialize_step(
                _small_star(current_edges)
            )
        if not large_star_changed and not small_star_changed:
            return current_edges.selectExpr("high AS node", "low AS component")


def _materialize_step(step_result: DataFrame) -> tuple[DataFrame, bool]:
    """Materialize a step and return its edges and whether any of them changed."""
    edges, changed_count = materialize_and_observe(step_result, F.count_if("moved"))
    return edges.drop("moved"), changed_count > 0


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup_join(edges, min_neighbours, "low").selectExpr(
        "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to its minimum neighbour."""
    return (
        lookup_join(edges, _find_min_neighbours(edges), "high", "inner")
        .selectExpr(
            "IF(low = least, high, low) AS high",
            "least AS low",
            "low <> least AS moved",
        )
        .groupBy("high", "low")
        .agg(F.max("moved").alias("moved"))
    )
