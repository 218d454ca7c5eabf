"""Community detection with a parallel variant of the Louvain method (Blondel et al., 2008).

All nodes move simultaneously to the neighbouring community with the highest modularity gain. Once
modularity converges, communities are contracted into nodes and the process repeats on that graph.
"""

from collections.abc import Callable
from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.connectivity import compose_merges
from touchline.operators.graph import NODE_KEYS, Graph
from touchline.operators.skew import HeavyKeys
from touchline.sources.scratch import (
    materialize,
    materialize_and_measure,
    materialize_counted,
    release,
    scratch_scope,
)


def find_communities(graph: Graph, min_gain: float = 0.005) -> DataFrame:
    """Return each ``node`` with its community label, ``leader``. Edges must be symmetric.

    Stops when further sweeps or levels improve modularity by less than ``min_gain``.
    """
    merges, edge_count = [], graph.edge_count
    with scratch_scope() as keep:
        while True:
            leaders, gain = _move_nodes(graph, min_gain)
            merges.append(keep(leaders).select("node", "leader"))
            if gain < min_gain:
                return compose_merges(merges, edge_count)
            grouped_edges = graph.relabelled(leaders).groupBy("node", "neighbour")
            graph = Graph.of(
                *materialize_counted(grouped_edges.agg(F.sum("weight").alias("weight")))
            )


def _move_nodes(graph: Graph, min_gain: float) -> tuple[DataFrame, float]:
    """Run the local moving phase from singletons; return the communities and modularity gain."""
    degrees = graph.edges.groupBy("node").agg(
        F.sum("weight").cast("double").alias("degree")
    )
    degrees, metrics = materialize_and_measure(
        degrees.withColumn("leader", F.col("node")), total=F.sum("degree")
    )
    total_degree = metrics["total"] or 1.0
    metric_exprs = {
        "modularity": F.zeroifnull(F.sum("own_surplus")) / total_degree,
        "expected_gain": F.zeroifnull(F.sum("advantage")) * 2 / total_degree,
    }
    proposed = degrees
    best = degrees
    modularities = []
    with graph.with_edges(_build_sweep_edges(graph, degrees)).sending() as join_edges:
        # Simultaneous moves can make two nodes swap indefinitely; upward-only sweeps prevent this.
        for upward_only in cycle((True, False)):
            current = proposed
            with scratch_scope() as keep:
                moves = _select_best_community(
                    _score_candidate_communities(
                        join_edges, current, total_degree, graph.edge_count
                    ),
                    upward_only,
                )
                proposed, metrics = materialize_and_measure(moves, **metric_exprs)
                keep(proposed)
            modularities.append(metrics["modularity"])
            if modularities[-1] > max(modularities[:-1], default=-1):
                best, current = current, best
            if current is not degrees:
                release(current)
            stalled = (
                len(modularities) > 2 and modularities[-1] - modularities[-3] < min_gain
            )
            if stalled or metrics["expected_gain"] < min_gain:
                release(proposed)
                return best, max(modularities) - modularities[0]


def _build_sweep_edges(graph: Graph, degrees: DataFrame) -> DataFrame:
    """Add receiver degrees to edges, and zero-weight self-loops so nodes get their own labels."""
    incoming = graph.hubs.join(graph.edges, degrees, NODE_KEYS).selectExpr(
        "neighbour AS node", "node AS neighbour", "weight", "degree"
    )
    return incoming.union(degrees.selectExpr("node", "node", "0", "degree"))


def _score_candidate_communities(
    join_edges: Callable[[DataFrame], DataFrame],
    nodes: DataFrame,
    total_degree: float,
    max_nodes: int,
) -> DataFrame:
    """Score each node's current and adjacent communities, one row per node and community.

    ``surplus`` is the node's edge weight into the community minus its expected value under the null
    model. The score, ``worth``, is the same quantity with the node removed from the community.
    """
    volumes = materialize(nodes.groupBy("leader").agg(F.sum("degree").alias("volume")))
    skewed_leaders = HeavyKeys.find(nodes, ["leader"], max_nodes)
    return (
        join_edges(
            skewed_leaders.join(nodes.select("node", "leader"), volumes, ["leader"])
        )
        .groupBy("neighbour", "degree", "leader", "volume")
        .agg(
            F.sum("weight").alias("weight"),
            F.expr("sum(weight) FILTER (WHERE node = neighbour) AS loop"),
        )
        .selectExpr(
            "neighbour AS node",
            "degree",
            "struct(volume, leader) AS community",
            "loop IS NOT NULL AS is_own",
            f"weight - degree * volume / {total_degree}D AS surplus",
            f"IF(is_own, surplus - loop + degree * degree / {total_degree}D, surplus) AS worth",
        )
    )


def _select_best_community(candidates: DataFrame, upward_only: bool) -> DataFrame:
    """Move each node to its best candidate; ``upward_only`` allows only larger communities."""
    move_condition = "best.community > own.community" if upward_only else "true"
    return (
        candidates.groupBy("node", "degree")
        .agg(
            F.expr("max(struct(worth, is_own, community)) AS best"),
            F.expr(
                "max(struct(worth, surplus, community)) FILTER (WHERE is_own) AS own"
            ),
        )
        .selectExpr(
            "node",
            "degree",
            f"IF({move_condition}, best.community, own.community).leader AS leader",
            "own.surplus AS own_surplus",
            "best.worth - own.worth AS advantage",
        )
    )
