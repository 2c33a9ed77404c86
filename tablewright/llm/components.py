"""Connected components using alternating large-star and small-star steps.

See Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce and
Beyond" (2014). Adjacency lists are never collected: the minimum neighbour is computed by aggregation
and joined back, with salting for high-degree nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.joins import join_group_stats, checkpoint_with_stats
from tablewright.sources.workspace import checkpoint


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``id`` in a two-column integer edge list with the smallest id in its component.

    Only ids that differ from their ``component_id`` are returned. Self-loops, edges with a null endpoint
    and duplicate edges are ignored.
    """
    valid_edges = input_edges.toDF("a", "b").where("a != b")
    edges = checkpoint(
        valid_edges.selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS other"
        ).distinct()
    )
    while True:
        symmetric_edges = edges.selectExpr(
            "stack(2, node, other, other, node) AS (node, other)"
        )
        # Converged once every node with a smaller neighbour has degree 1: each component is a star around its minimum.
        n_unconverged = F.expr("count_if(least < node AND degree > 1)")
        node_stats = checkpoint_with_stats(
            _find_min_neighbours(symmetric_edges),
            group_size="degree",
            unsettled=n_unconverged,
        )
        if not node_stats.metrics["unsettled"]:
            return edges.toDF("id", "component_id")
        reversed_edges = edges.selectExpr("other AS node", "node AS other")
        large_star = join_group_stats(reversed_edges, node_stats, ["node"])
        edges = checkpoint(
            _small_star(large_star.selectExpr("other AS node", "least AS other"))
        )


def with_components(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each row's ``component_id`` and a ``kept`` flag that marks the smallest ``id`` in each component."""
    labelled = df.join(connected_components(edges), "id", "left")
    component_id = F.coalesce("component_id", "id")
    return labelled.withColumns(
        {"component_id": component_id, "kept": component_id.eqNullSafe(F.col("id"))}
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(
        F.expr("least(min(other), node) AS least"), F.count("*").alias("degree")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum. Edges must point from larger to smaller ids."""
    node_stats = checkpoint_with_stats(_find_min_neighbours(edges), group_size="degree")
    neighbours = (
        join_group_stats(edges, node_stats, ["node"])
        .where("other != least")
        .select("other", "least")
    )
    return (
        node_stats.rows.select("node", "least")
        .union(neighbours)
        .toDF("node", "other")
        .distinct()
    )
