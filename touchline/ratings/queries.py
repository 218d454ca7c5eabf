"""Rating queries over a warehouse directory. Matches are deduplicated to their latest report."""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators.leagues import filter_league_matches, with_league
from touchline.operators.matches import (
    find_skewed_teams,
    get_played_matches,
    build_repeated_match_filter,
)
from touchline.ratings import match_elo, match_graph, season_elo
from touchline.sources.scratch import release
from touchline.sources.warehouse import read_feed, read_teams


def league_elo_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute end-of-season Elo ratings within each league, updated after every match."""
    feed = read_feed(spark, data_dir)
    matches = filter_league_matches(
        get_played_matches(feed), read_teams(spark, data_dir), find_skewed_teams(feed)
    )
    return match_elo.compute_ratings_by_match(matches)


def global_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Elo ratings on a common scale across leagues, updated once per season."""
    return season_elo.compute_ratings_by_season(_read_played_matches(spark, data_dir))


def schedule_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-season Colley ratings, which adjust wins and losses for strength of schedule."""
    feed = read_feed(spark, data_dir)
    duplicate_filter = build_repeated_match_filter(feed)
    ratings = match_graph.compute_colley_ratings(
        get_played_matches(feed, duplicate_filter)
    )
    release(duplicate_filter.bitmaps)
    return ratings


def team_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-time team PageRank, with edges directed from losers to winners."""
    return match_graph.compute_team_pagerank(_read_played_matches(spark, data_dir))


def competition_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each season's connected components of teams, within which ratings are comparable."""
    return match_graph.find_connected_team_groups(_read_played_matches(spark, data_dir))


def win_chain_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest win-chain distances from each season's team with the most wins."""
    return match_graph.find_shortest_win_chains(_read_played_matches(spark, data_dir))


def schedule_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities from the schedule alone and join each team's registered league."""
    communities = match_graph.find_team_communities(
        _read_played_matches(spark, data_dir)
    )
    communities_with_league = with_league(
        communities, read_teams(spark, data_dir), how="left"
    )
    return communities_with_league.select("team_id", "league", "community_id")


def _read_played_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_played_matches(read_feed(spark, data_dir))
