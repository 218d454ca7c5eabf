"""Ratings and groupings on the match graph, where nodes are teams and edges are matches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.communities import find_communities
from touchline.operators.connectivity import (
    connected_components,
    compute_shortest_distances,
)
from touchline.operators.graph import Graph, build_node_id_mapper
from touchline.operators.linear import solve
from touchline.operators.ordered import first_row_per_group
from touchline.operators.pagerank import pagerank
from touchline.operators.pairs import explode_pair_sides, build_pair_records
from touchline.operators.skew import HeavyKeys
from touchline.sources.scratch import materialize, materialize_counted

# Each team starts with a prior of this many even matches, which shrinks its rating toward 0.5.
PRIOR_MATCHES = 2


def build_team_graph(
    matches: DataFrame, per: Sequence[str] = ()
) -> tuple[DataFrame, Graph]:
    """Return the teams (with ``node``, ``matches``, ``wins`` and ``losses``) and their graph.

    Opponents are linked by an edge in each direction, holding their match count as ``weight`` and
    the source node's ``wins`` and ``losses``. With ``per=["season"]`` the nodes are team-seasons,
    so a single run of an algorithm covers all seasons.
    """
    keys = [*per, "team_id"]
    pair_records, pair_count = materialize_counted(
        build_pair_records(matches, per).select(
            *per, "side_a", "side_b", "matches", "a_wins", "b_wins"
        )
    )
    sides = explode_pair_sides(pair_records)
    agg_exprs = [F.sum(name).alias(name) for name in ("matches", "wins", "losses")]
    teams = materialize(sides.groupBy(*keys).agg(*agg_exprs))
    to_node_id = build_node_id_mapper(teams, keys)
    edges = sides.select(
        to_node_id(*keys).alias("node"),
        to_node_id(*per, "opponent_id").alias("neighbour"),
        F.col("matches").alias("weight"),
        "wins",
        "losses",
    )
    return teams.withColumn("node", to_node_id(*keys)), Graph.of(edges, 2 * pair_count)


def compute_colley_ratings(matches: DataFrame, tolerance: float = 0.0005) -> DataFrame:
    """Rate each team-season by wins and losses, adjusted for strength of schedule (Colley, 2002).

    Every rating is within ``tolerance`` of the exact solution of its season's linear system.
    """
    teams, graph = build_team_graph(matches, per=["season"])
    equations = teams.selectExpr(
        "node",
        f"{PRIOR_MATCHES} AS margin",
        f"{PRIOR_MATCHES} + matches AS diagonal",
        "(wins - losses) / 2 AS target",
    )
    rating_offsets = solve(
        equations, graph.with_edges(graph.edges.drop("wins", "losses")), tolerance
    )
    return teams.join(rating_offsets, "node").selectExpr(
        "team_id", "season", "matches", "wins", "losses", "0.5D + solution AS rating"
    )


def compute_team_pagerank(matches: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute PageRank across all seasons on loser-to-winner edges weighted by loss count."""
    teams, graph = build_team_graph(matches)
    loss_edges = graph.edges.filter("losses > 0").selectExpr(
        "node", "neighbour", "losses AS weight"
    )
    ranks = pagerank(graph.with_edges(loss_edges), iterations)
    return teams.join(ranks, "node").select("team_id", "pagerank")


def find_connected_team_groups(matches: DataFrame) -> DataFrame:
    """Find each season's connected components, labelled by their smallest team id."""
    teams, graph = build_team_graph(matches, per=["season"])
    members = teams.join(connected_components(graph), "node").select(
        "season", "team_id", "leader"
    )
    return _describe_groups(members)


def find_shortest_win_chains(matches: DataFrame) -> DataFrame:
    """Compute shortest path lengths over win edges from each season's team with the most wins."""
    teams, graph = build_team_graph(matches, per=["season"])
    top_teams = first_row_per_group(
        teams.filter("wins > 0"), ["season"], [F.desc("wins"), "team_id"]
    )
    sources = materialize(
        top_teams.selectExpr("season", "team_id AS source_id", "node")
    )
    win_graph = graph.with_edges(
        graph.edges.filter("wins > 0").select("node", "neighbour")
    )
    start_nodes = sources.selectExpr("season AS search", "node")
    source_lookup = F.broadcast(sources.drop("node"))
    return (
        teams.join(compute_shortest_distances(start_nodes, win_graph), "node")
        .join(source_lookup, "season")
        .select("season", "team_id", "source_id", "distance")
    )


def find_team_communities(matches: DataFrame) -> DataFrame:
    """Detect communities of teams that mostly play each other, labelled by smallest team id."""
    teams, graph = build_team_graph(matches)
    members = teams.join(find_communities(graph), "node").select("team_id", "leader")
    return _describe_groups(members).selectExpr("team_id", "group_id AS community_id")


def _describe_groups(members: DataFrame) -> DataFrame:
    """Replace ``leader`` with the group's smallest team id and size.

    Uses a skew-aware join because one group often contains most teams.
    """
    members, member_count = materialize_counted(members)
    groups = members.groupBy("leader").agg(
        F.min("team_id").alias("group_id"), F.count("*").alias("group_size")
    )
    skewed_groups = HeavyKeys.find(members, ["leader"], member_count)
    return skewed_groups.join(members, groups, ["leader"]).drop("leader")
