"""Impact analysis for the league report: excluded data and changes that would affect its totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.scoring import goals_per_match, appearances_to_matches
from touchline.functions.text import normalize_id
from touchline.operators.leagues import with_both_leagues, with_league
from touchline.operators.matches import (
    SCORE_COLUMNS,
    TEAM_ID_COLUMNS,
    explode_appearances,
    get_latest_reports,
    filter_scored_reports,
)
from touchline.operators.pairs import explode_pair_sides, build_pair_records
from touchline.operators.team_seasons import compute_team_totals


def find_dropped_teams(feed: DataFrame, teams: DataFrame) -> DataFrame:
    """Find teams dropped by the report's join: unregistered, without matches or without a league.

    For an unknown id, suggest the registered id that differs only in case or surrounding spaces.
    """
    appearance_counts = (
        explode_appearances(feed)
        .filter(F.isnotnull("team_id"))
        .groupBy("team_id")
        .agg(F.count("*").alias("mentions"))
    )
    register = teams.select("team_id", "league", F.lit(True).alias("registered"))
    id_lookup = teams.groupBy(normalize_id("team_id").alias("folded")).agg(
        F.min("team_id").alias("spelling")
    )
    is_unknown = F.isnull("registered")
    drop_reason = (
        F.when(is_unknown, "unknown_team")
        .when(F.isnull("mentions"), "no_matches")
        .when(F.isnull("league"), "no_league")
    )
    return (
        appearance_counts.join(register, "team_id", "full")
        .withColumns({"problem": drop_reason, "folded": normalize_id("team_id")})
        .filter(F.isnotnull("problem"))
        .join(id_lookup, "folded", "left")
        .select(
            "team_id",
            "problem",
            F.zeroifnull("mentions").alias("mentions"),
            F.when(is_unknown, F.col("spelling")).alias("suggested_team_id"),
        )
    )


def reconcile_totals(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Reconcile each league's reported total with its intra- and cross-league match counts."""
    pair_totals = matches.groupBy(*TEAM_ID_COLUMNS).agg(
        F.count("*").alias("met"), *(F.sum(name).alias(name) for name in SCORE_COLUMNS)
    )
    league = F.when(F.col("at_home"), F.col("home_league")).otherwise(
        F.col("away_league")
    )
    is_intra_league = F.col("home_league").eqNullSafe(F.col("away_league")).cast("int")
    appearances = F.sum("met")
    intra_league_appearances = F.sum(is_intra_league * F.col("met"))
    return (
        explode_appearances(with_both_leagues(pair_totals, teams, "left"))
        .withColumn("league", league)
        .filter(F.isnotnull("league"))
        .groupBy("league")
        .agg(
            appearances.alias("appearances"),
            appearances_to_matches(appearances).alias("reported_matches"),
            goals_per_match(F.sum("goals"), appearances).alias("reported_avg_goals"),
            appearances_to_matches(intra_league_appearances).alias("inside_matches"),
            (appearances - intra_league_appearances).alias("outside_matches"),
            goals_per_match(
                F.sum(is_intra_league * F.col("goals")), intra_league_appearances
            ).alias("inside_avg_goals"),
        )
    )


def compute_realignment_impact(
    matches: DataFrame, updated_register: DataFrame
) -> DataFrame:
    """Compute league totals before and after teams move from ``previous_league`` to ``league``.

    The register keeps no history, so a move reassigns all of a team's past matches.
    """
    league_changed = ~F.col("previous_league").eqNullSafe(F.col("league"))
    is_after = F.col("after")
    matches_played = F.col("matches_played")
    return (
        updated_register.join(
            compute_team_totals(matches, keys=["team_id"]), "team_id", "left"
        )
        .select(
            league_changed.alias("moved"),
            F.zeroifnull(matches_played).alias("matches_played"),
            F.expr("stack(2, false, previous_league, true, league) AS (after, league)"),
        )
        .filter(F.isnotnull("league"))
        .groupBy("league")
        .agg(
            F.count_if(F.col("moved") & is_after).alias("teams_joined"),
            F.count_if(F.col("moved") & ~is_after).alias("teams_left"),
            appearances_to_matches(
                F.sum(F.when(~is_after, matches_played).otherwise(0))
            ).alias("matches_before"),
            appearances_to_matches(
                F.sum(F.when(is_after, matches_played).otherwise(0))
            ).alias("matches_after"),
        )
    )


def compute_overcount(feed: DataFrame, teams: DataFrame) -> DataFrame:
    """Compare league figures before and after deduplicating to the latest report per match.

    The league report does not deduplicate, so it counts copies, resends and superseded versions.
    """
    reported_totals = compute_team_totals(filter_scored_reports(feed), keys=["team_id"])
    deduped_totals = compute_team_totals(
        filter_scored_reports(get_latest_reports(feed)), keys=["team_id"]
    )
    joined_totals = reported_totals.join(
        deduped_totals.toDF("team_id", "played", "scored"), "team_id", "left"
    )
    reported_appearances = F.sum("matches_played")
    deduped_appearances = F.zeroifnull(F.sum("played"))
    return (
        with_league(joined_totals, teams)
        .groupBy("league")
        .agg(
            appearances_to_matches(reported_appearances).alias("reported_matches"),
            appearances_to_matches(deduped_appearances).alias("current_matches"),
            goals_per_match(F.sum("total_goals"), reported_appearances).alias(
                "reported_avg_goals"
            ),
            goals_per_match(F.sum("scored"), deduped_appearances).alias(
                "current_avg_goals"
            ),
        )
    )


def infer_leagues(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Suggest the most frequent opponent league for each unknown or unassigned team.

    ``share`` is the suggested league's fraction of the team's matches against opponents with a
    known league. Ties are broken by league name in ascending order.
    """
    head_to_head = explode_pair_sides(build_pair_records(matches))
    unassigned_records = with_league(head_to_head, teams, how="left_anti")
    league_counts = (
        with_league(unassigned_records, teams, "opponent_id", "suggested_league")
        .groupBy("team_id", "suggested_league")
        .agg(F.sum("matches").alias("met"))
    )
    top_league = F.min(F.struct(-F.col("met"), "suggested_league"))
    return league_counts.groupBy("team_id").agg(
        top_league["suggested_league"].alias("suggested_league"),
        F.max("met").alias("matches"),
        (F.max("met") / F.sum("met")).alias("share"),
    )
