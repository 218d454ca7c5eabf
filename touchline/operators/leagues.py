"""League totals and rankings from team totals: stage two of the league report."""

from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.scoring import (
    goals_per_match,
    checked_int_count,
    appearances_to_matches,
)
from touchline.functions.text import to_compact_json
from touchline.operators.ordered import with_row_number
from touchline.operators.skew import NO_HEAVY_KEYS, HeavyKeys
from touchline.operators.team_seasons import sum_totals

RankedUnit = Literal["team_season", "team"]


def with_league(
    df: DataFrame,
    teams: DataFrame,
    team_col: str = "team_id",
    league_col: str = "league",
    how: str = "inner",
    busy: HeavyKeys = NO_HEAVY_KEYS,
) -> DataFrame:
    """Add the league for ``team_col``; an inner join drops unknown teams and those with no league.

    The teams table grows with the data, so there is no broadcast hint. Spark broadcasts it while it
    is small enough; beyond that, AQE splits skewed partitions. AQE measures compressed bytes and
    can miss skew in very narrow rows, so the known skewed teams in ``busy`` are salted.
    """
    members = (
        teams.filter(F.isnotnull("league"))
        .select("team_id", "league")
        .toDF(team_col, league_col)
    )
    return busy.join(df, members, [team_col], how)


def with_both_leagues(
    matches: DataFrame,
    teams: DataFrame,
    how: str = "inner",
    busy: HeavyKeys = NO_HEAVY_KEYS,
) -> DataFrame:
    """Add ``home_league`` and ``away_league``."""
    with_home = with_league(matches, teams, "home_team_id", "home_league", how, busy)
    return with_league(with_home, teams, "away_team_id", "away_league", how, busy)


def large_leagues(teams: DataFrame) -> HeavyKeys:
    """Find the leagues with too many teams for a single task."""
    return HeavyKeys.find(teams, ["league"])


def filter_league_matches(
    matches: DataFrame, teams: DataFrame, busy: HeavyKeys = NO_HEAVY_KEYS
) -> DataFrame:
    """Return the matches whose teams belong to the same ``league``."""
    return (
        with_both_leagues(matches, teams, busy=busy)
        .filter(F.col("home_league") == F.col("away_league"))
        .withColumnRenamed("home_league", "league")
        .drop("away_league")
    )


def compute_league_totals(members: DataFrame) -> DataFrame:
    """Aggregate team totals by ``league`` into match counts and goals per match.

    Each appearance counts as half a match, so a match between two leagues adds a half to each.
    """
    return members.groupBy("league").agg(*_league_measures())


def compute_league_rankings(members: DataFrame) -> DataFrame:
    """Build each league's nested ``teams_ranking``, with one entry per row of ``members``."""
    return members.groupBy("league").agg(_nested_ranking())


def summarise_leagues(
    totals: DataFrame,
    teams: DataFrame,
    rank: RankedUnit = "team_season",
    wide_counts: bool = False,
) -> DataFrame:
    """Combine :func:`compute_league_totals` and :func:`compute_league_rankings` in one shuffle.

    The ranking has an entry per row of ``totals``, or one per team with ``rank="team"``. The
    published format puts a league's whole ranking in one row; :func:`rank_in_leagues` returns the
    same ranks as separate rows, for leagues too large for that. ``total_matches`` is a 32-bit
    integer, or 64-bit with ``wide_counts``.
    """
    members = with_league(totals, teams)
    if rank == "team":
        members = sum_totals(members, keys=["league", "team_id"])
    return members.groupBy("league").agg(
        *_league_measures(wide_counts), _nested_ranking()
    )


def rank_in_leagues(
    members: DataFrame, skewed_leagues: HeavyKeys | None = None
) -> DataFrame:
    """Add ``rank_in_league``: most matches first, ties broken by team id, then season if any."""
    tiebreakers = [name for name in ("team_id", "season") if name in members.columns]
    order_by = [F.desc_nulls_last("matches_played"), *tiebreakers]
    return with_row_number(
        members, ["league"], order_by, "rank_in_league", skewed_leagues
    )


def explode_rankings(summary: DataFrame) -> DataFrame:
    """Explode the nested rankings into one row per entry, keeping the league totals."""
    return summary.select("*", F.inline("teams_ranking")).select(
        "league", "rank_in_league", "team_id", "total_matches", "avg_goals_per_match"
    )


def preview_summary(summary: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return the first ``num_rows`` leagues in output file order, with rankings as JSON."""
    return (
        summary.orderBy("league")
        .limit(num_rows)
        .select(
            F.row_number().over(Window.orderBy("league")).alias("line_no"),
            "league",
            "total_matches",
            "avg_goals_per_match",
            to_compact_json("teams_ranking").alias("ranking_json"),
        )
    )


def _league_measures(wide_counts: bool = False) -> list[Column]:
    appearances = F.sum("matches_played")
    matches = appearances_to_matches(appearances)
    return [
        (matches if wide_counts else checked_int_count(matches)).alias("total_matches"),
        goals_per_match(F.sum("total_goals"), appearances).alias("avg_goals_per_match"),
    ]


def _nested_ranking() -> Column:
    matches = F.col("matches_played").cast("bigint")
    sort_key = F.struct(
        F.isnull(matches).alias("unknown"), (-matches).alias("fewer"), "team_id"
    )
    return F.transform(
        F.sort_array(F.collect_list(sort_key)),
        lambda entry, index: F.struct(
            entry["team_id"].alias("team_id"), (index + 1).alias("rank_in_league")
        ),
    ).alias("teams_ranking")
