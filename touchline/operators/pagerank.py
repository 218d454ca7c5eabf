"""PageRank with one join and one aggregation per iteration."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.graph import NODE_KEYS, Graph
from touchline.sources.scratch import (
    materialize,
    materialize_and_measure,
    materialize_counted,
    release,
)

_MATERIALIZE_INTERVAL = 5


def pagerank(graph: Graph, iterations: int, damping: float = 0.85) -> DataFrame:
    """Compute ``pagerank`` per ``node`` with a fixed number of iterations from uniform ranks.

    Each node distributes the ``damping`` fraction of its rank to its neighbours in proportion to
    edge ``weight``. The remainder, and the full rank of dangling nodes, is redistributed uniformly.
    A virtual teleport node holds that mass, which avoids a global aggregation in each iteration.
    """
    endpoints = graph.edges.selectExpr(
        "stack(2, node, double(weight), neighbour, 0D) AS (node, sent)"
    )
    teleport_prob = F.when(F.sum("sent") > 0, 1 - damping).otherwise(1.0)
    nodes, metrics = materialize_and_measure(
        endpoints.groupBy("node").agg(
            F.sum("sent").alias("outflow"), teleport_prob.alias("pooled")
        ),
        count=F.count("*"),
        lowest=F.min("node"),
        pooled=F.avg("pooled"),
    )
    if not metrics["count"]:
        return nodes.selectExpr("node", "0D AS pagerank")

    teleport_node = F.lit(metrics["lowest"] - 1)
    uniform_prob = F.lit(1 / metrics["count"])
    ranks = nodes.select("node", uniform_prob.alias("pagerank")).union(
        nodes.sparkSession.range(1).select(teleport_node, F.lit(metrics["pooled"]))
    )
    transitions = graph.hubs.join(graph.edges, nodes, NODE_KEYS).select(
        "node",
        "neighbour",
        (damping * F.col("weight") / F.col("outflow")).alias("weight"),
    )
    transitions = transitions.union(nodes.select(teleport_node, "node", uniform_prob))
    graph = _with_teleport_edges(graph.with_edges(transitions), nodes, teleport_node)
    last_checkpoint = ranks
    with graph.sending() as send:
        for remaining in reversed(range(iterations)):
            ranks = (
                send(ranks)
                .groupBy(F.col("neighbour").alias("node"))
                .agg(F.expr("sum(weight * pagerank) AS pagerank"))
            )
            if remaining % _MATERIALIZE_INTERVAL == 0:
                ranks = materialize(ranks)
                release(last_checkpoint)
                last_checkpoint = ranks
    release(nodes, graph.edges)
    return ranks.filter(F.col("node") != teleport_node)


def _with_teleport_edges(
    graph: Graph, nodes: DataFrame, teleport_node: Column
) -> Graph:
    """Add edges to the teleport node for the share of rank that each destination won't propagate."""
    destinations = nodes.selectExpr("node AS neighbour", "pooled")
    teleport_weight = F.col("weight") * F.col("pooled")
    stacked_targets = F.stack(
        F.lit(2), "neighbour", "weight", teleport_node.cast("bigint"), teleport_weight
    )
    edges = (
        graph.hubs.join(graph.edges, destinations, ["neighbour"])
        .select("node", stacked_targets.alias("neighbour", "part"))
        .groupBy("node", "neighbour")
        .agg(F.sum("part").alias("weight"))
    )
    return Graph.of(*materialize_counted(edges))
