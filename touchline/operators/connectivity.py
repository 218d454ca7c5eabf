"""Connected components, shortest paths and root lookup in a forest."""

import math
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.graph import NODE_KEYS, Graph
from touchline.operators.skew import HeavyKeys
from touchline.sources.scratch import (
    materialize,
    materialize_and_measure,
    materialize_counted,
    release,
)

_TABLES_PER_MERGE = 8


def connected_components(graph: Graph) -> DataFrame:
    """Return each ``node`` with its component label, ``leader``. Edges must be symmetric.

    Each iteration merges every node into the highest-degree node among itself and its neighbours,
    breaking ties with a reseeded hash. A hub's neighbours merge in one iteration and a long path
    shrinks by a constant factor, so the iteration count is logarithmic in the longest path.
    """
    graph = graph.with_edges(graph.edges.select("node", "neighbour"))
    merges, edge_count = [], graph.edge_count
    for seed in count():
        merges.append(materialize(_select_leaders(graph, seed)))
        remaining_edges = (
            graph.relabelled(merges[-1]).filter("node != neighbour").distinct()
        )
        previous_graph = graph
        graph = Graph.of(*materialize_counted(remaining_edges))
        release(previous_graph.edges)
        if not graph.edge_count:
            release(graph.edges)
            return compose_merges(merges, edge_count)


def compose_merges(merges: list[DataFrame], max_nodes: float = math.inf) -> DataFrame:
    """Compose ``node``-to-``leader`` mappings, each of which remaps the previous one's leaders.

    The fold starts from the smallest mapping, so the largest is joined only once.
    """
    return reduce(
        lambda later, earlier: _compose_leader_mappings(earlier, later, max_nodes),
        reversed(merges),
    )


def find_roots(links: DataFrame) -> DataFrame:
    """Replace the ``leader`` of each ``node`` in a forest with its root, using pointer jumping."""
    links, node_count = materialize_counted(links)
    while not links.join(
        links.selectExpr("node AS leader"), "leader", "left_semi"
    ).isEmpty():
        previous_links = links
        links = materialize(_compose_leader_mappings(links, links, node_count))
        release(previous_links)
    return links


def compute_shortest_distances(sources: DataFrame, graph: Graph) -> DataFrame:
    """Return each reachable ``node`` with its ``distance`` in hops, using breadth-first search.

    ``sources`` has a ``node`` and its ``search`` id; searches must be few and share no nodes.
    Each hop writes only newly visited nodes, and checks them only against the visited nodes of
    active searches.
    """
    frontier = sources.select("search", "node")
    visited_dfs = []
    with graph.sending() as join_edges:
        for distance in count():
            frontier, metrics = materialize_and_measure(
                frontier.withColumn("distance", F.lit(distance)),
                going=F.collect_set("search"),
            )
            visited_dfs.append(frontier)
            if not metrics["going"]:
                return reduce(DataFrame.unionByName, visited_dfs).drop("search")
            _merge_earlier_hops(visited_dfs, distance)
            visited = reduce(DataFrame.unionByName, visited_dfs)
            visited = visited.filter(F.col("search").isin(metrics["going"]))
            frontier = (
                join_edges(frontier)
                .selectExpr("search", "neighbour AS node")
                .unionByName(visited, allowMissingColumns=True)
                .groupBy("search", "node")
                .agg(F.min("distance").alias("distance"))
                .filter(F.isnull("distance"))
            )


def _merge_earlier_hops(visited_dfs: list[DataFrame], hops: int) -> None:
    """Apply tiered compaction to earlier hops' tables, in place, to keep the query plan small."""
    while hops and hops % _TABLES_PER_MERGE == 0:
        tables = visited_dfs[-1 - _TABLES_PER_MERGE : -1]
        visited_dfs[-1 - _TABLES_PER_MERGE : -1] = [
            materialize(reduce(DataFrame.unionByName, tables))
        ]
        release(*tables)
        hops //= _TABLES_PER_MERGE


def _select_leaders(graph: Graph, seed: int) -> DataFrame:
    tiebreaker = F.xxhash64(F.lit(seed), "node") / float(2**64)
    nodes = graph.edges.groupBy("node").agg(
        (F.count("*") + tiebreaker).alias("standing")
    )
    candidates = graph.hubs.join(graph.edges, nodes, NODE_KEYS).select(
        "neighbour", "node", "standing"
    )
    return (
        nodes.selectExpr("node", "node AS candidate", "standing")
        .union(candidates)
        .groupBy("node")
        .agg(F.max_by("candidate", "standing").alias("leader"))
    )


def _compose_leader_mappings(
    earlier: DataFrame, later: DataFrame, max_nodes: float
) -> DataFrame:
    skewed_leaders = HeavyKeys.find(earlier, ["leader"], max_nodes)
    joined = skewed_leaders.join(
        earlier, later.toDF("leader", "next_leader"), ["leader"], "left"
    )
    return joined.selectExpr("node", "coalesce(next_leader, leader) AS leader")
