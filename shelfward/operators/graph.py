"""Compute connected components from an edge list."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfward.operators.relational import attach, aggregate_by
from shelfward.session import checkpointed


def components(
    edges: DataFrame, checkpoint: Callable[[DataFrame], DataFrame] = checkpointed
) -> DataFrame:
    """Map each non-root vertex (``high``) to its root, the component's minimum vertex (``low``).

    Edges must be distinct and satisfy ``high > low``. ``checkpoint`` materializes the edges between
    iterations.

    Alternates large-star and small-star steps until every component is a star around its minimum
    vertex (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). The edge count
    never increases, and the iteration count is logarithmic in the length of the longest path.
    """
    edges = checkpoint(edges)
    while not _is_star_forest(edges):
        edges = checkpoint(_large_star(_small_star(edges)).distinct())
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that vertex's minimum neighbour, if smaller."""
    min_neighbours = aggregate_by(edges, ["high AS low"], "min(low) AS lowest")
    return attach(edges, min_neighbours, ["low"]).selectExpr(
        "high", "least(low, lowest) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex and its smaller neighbours to its minimum neighbour."""
    min_neighbours = aggregate_by(edges, ["high"], "min(low) AS lowest")
    return attach(edges, min_neighbours, ["high"]).selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every vertex with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (vertex, is_high)"
    )
    degrees = aggregate_by(
        endpoints, ["vertex"], "count(*) AS links", "bool_or(is_high) AS is_high"
    )
    return degrees.filter("is_high AND links > 1").isEmpty()
