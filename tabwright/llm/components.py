"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

The number of iterations is logarithmic in the component size, and the edge count never increases. High-degree nodes
are salted across many tasks, and each iteration is materialized, so losing an executor recomputes at most one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tabwright.llm.joins import with_group_min
from tabwright.workspace import materialize


def _orient_edges(pairs: DataFrame) -> DataFrame:
    """Return distinct edges directed from the larger endpoint (``node``) to the smaller (``root``)."""
    edges = pairs.toDF("one", "other").filter("one <> other")
    return edges.selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS root"
    ).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (node, neighbour)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = with_group_min(_symmetrize_edges(edges), "node", "neighbour", "lowest")
    return neighbours.filter("neighbour > node").selectExpr(
        "neighbour AS node", "least(node, lowest) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    neighbours = with_group_min(edges, "node", "root", "lowest")
    return _orient_edges(
        neighbours.selectExpr("if(root = lowest, node, root)", "lowest")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("neighbour").alias("lowest"))
    )
    return not degrees.filter("lowest < node AND degree > 1").count()


def find_component_roots(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the minimum node of its component.

    Roots themselves are omitted. Duplicate edges, self-loops and edges with a null endpoint are ignored.
    """
    edges = materialize(_orient_edges(pairs), "edges")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")
    return edges
