"""Views of the match feed.

The feed contains every report ever received. The league report counts each of them
(:func:`filter_scored_reports`); standings and ratings deduplicate to the latest report per match
(:func:`get_played_matches`).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.calendar import SeasonNaming, season_of
from touchline.operators.ordered import first_row_per_group
from touchline.operators.skew import HeavyKeys
from touchline.sources.sieve import Sieve

TEAM_ID_COLUMNS = ["home_team_id", "away_team_id"]
SCORE_COLUMNS = ["home_score", "away_score"]
PLAYING_ORDER = ["match_date", "match_id"]


def filter_scored_reports(feed: DataFrame, named_by: SeasonNaming = "end") -> DataFrame:
    """Keep reports with both scores and a kick-off, adding ``season``. Null team ids become ''."""
    return _filter_with_result(feed, named_by).fillna("", TEAM_ID_COLUMNS)


def get_first_reports(feed: DataFrame) -> DataFrame:
    """Return the earliest report for each match."""
    return first_row_per_group(feed, ["match_id"], [F.asc("received_at")])


def build_repeated_match_filter(feed: DataFrame) -> Sieve:
    """Build a filter for matches that have multiple reports."""
    return Sieve.of_repeated(feed, ["match_id"])


def get_latest_reports(
    feed: DataFrame, repeated_filter: Sieve | None = None
) -> DataFrame:
    """Return the latest report for each match.

    Pass the filter from :func:`build_repeated_match_filter` to avoid shuffling matches that have
    a single report.
    """
    if repeated_filter:
        repeated_reports, unique_reports = repeated_filter.split(feed)
        return unique_reports.unionByName(get_latest_reports(repeated_reports))
    return first_row_per_group(feed, ["match_id"], [F.desc("received_at")])


def filter_valid_matches(reports: DataFrame) -> DataFrame:
    """Keep reports with both scores, a kick-off and two different teams, adding ``season``."""
    return _filter_with_result(reports, "end").filter(
        F.col("home_team_id") != F.col("away_team_id")
    )


def get_played_matches(
    feed: DataFrame, repeated_filter: Sieve | None = None
) -> DataFrame:
    """Return each match's latest report, unless it is void or lacks a team, score or kick-off."""
    return filter_valid_matches(get_latest_reports(feed, repeated_filter))


def explode_appearances(matches: DataFrame) -> DataFrame:
    """Explode each match into a home row and an away row in a single pass.

    ``at_home``, ``team_id``, ``opponent_id``, ``goals`` and ``goals_against`` replace the team ids
    and scores; all other columns are copied.
    """
    appearances = matches.withColumn("at_home", F.explode(F.lit([True, False])))
    source_cols = {
        "team_id": TEAM_ID_COLUMNS,
        "opponent_id": TEAM_ID_COLUMNS[::-1],
        "goals": SCORE_COLUMNS,
        "goals_against": SCORE_COLUMNS[::-1],
    }
    return appearances.selectExpr(
        "*",
        *(
            f"IF(at_home, {home}, {away}) AS {name}"
            for name, (home, away) in source_cols.items()
        ),
    ).drop(*TEAM_ID_COLUMNS, *SCORE_COLUMNS)


def find_skewed_teams(reports: DataFrame) -> HeavyKeys:
    """Find teams with too many reports for a single task, scanning only the two id columns."""
    return HeavyKeys.find(
        reports.select(F.explode(F.array(*TEAM_ID_COLUMNS)).alias("team")), ["team"]
    )


def get_decided_matches(matches: DataFrame) -> DataFrame:
    """Filter out draws and add the id and score of each match's winner and loser."""
    home_won = F.col("home_score") > F.col("away_score")
    home = F.col("home_team_id")
    away = F.col("away_team_id")
    return matches.filter(F.col("home_score") != F.col("away_score")).withColumns(
        {
            "winner_id": F.when(home_won, home).otherwise(away),
            "loser_id": F.when(home_won, away).otherwise(home),
            "winner_score": F.greatest(*SCORE_COLUMNS),
            "loser_score": F.least(*SCORE_COLUMNS),
        }
    )


def _filter_with_result(reports: DataFrame, named_by: SeasonNaming) -> DataFrame:
    has_result = (
        F.isnotnull("home_score")
        & F.isnotnull("away_score")
        & F.isnotnull("match_date")
    )
    return reports.filter(has_result).withColumn(
        "season", season_of("match_date", named_by)
    )
