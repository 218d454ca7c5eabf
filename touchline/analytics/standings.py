"""League standings and derived metrics. Only matches between teams in the same league count."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.calendar import SEASON_START_MONTH, month_start
from touchline.functions.scoring import DRAW_POINTS, WIN_POINTS
from touchline.operators.leagues import large_leagues, with_league
from touchline.operators.medians import value_counts
from touchline.operators.ordered import top_n_per_group, with_row_number
from touchline.operators.pairs import explode_pair_sides, build_pair_records
from touchline.sources.scratch import materialize

LEAGUE_SEASON = ["league", "season"]


def standings_order() -> list[Column]:
    """Return the standings sort order: points, goal difference, goals scored, then team id."""
    goal_difference = F.col("goals_for") - F.col("goals_against")
    return [
        F.desc("points"),
        goal_difference.desc(),
        F.desc("goals_for"),
        F.asc("team_id"),
    ]


def compute_team_records(
    matches: DataFrame, teams: DataFrame, *extra_keys: str
) -> DataFrame:
    """Aggregate results, goals and points by league, season, team and any ``extra_keys``.

    Matches are pre-aggregated by team pair before joining to the team register. This limits skew,
    as a team contributes one row per opponent instead of one per match.
    """
    pairs = with_league(
        build_pair_records(matches, ["season", *extra_keys]), teams, "side_a"
    )
    intra_league_pairs = with_league(pairs, teams, "side_b", "other_league").filter(
        "league = other_league"
    )
    return (
        explode_pair_sides(intra_league_pairs)
        .groupBy(*LEAGUE_SEASON, "team_id", *extra_keys)
        .agg(
            F.sum("matches").alias("played"),
            *(F.sum(name).alias(name) for name in ("wins", "draws", "losses")),
            F.sum("goals").alias("goals_for"),
            F.sum("goals_against").alias("goals_against"),
            (WIN_POINTS * F.sum("wins") + DRAW_POINTS * F.sum("draws")).alias("points"),
        )
    )


def compute_final_standings(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Compute the final standings for each league and season."""
    records = compute_team_records(matches, teams)
    return with_row_number(
        records, LEAGUE_SEASON, standings_order(), "position", large_leagues(teams)
    )


def compute_monthly_standings(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Compute month-end standings for each month in which a league had matches.

    Running totals are forward-filled until a team's next active month, so inactive teams stay in
    the standings without a cross join of teams and months.
    """
    measures = ["played", "points", "goals_for", "goals_against"]
    matches_with_month = matches.withColumn("month_start", month_start("match_date"))
    monthly_records = materialize(
        compute_team_records(matches_with_month, teams, "month_start").select(
            *LEAGUE_SEASON, "team_id", "month_start", *measures
        )
    )
    team_season_window = Window.partitionBy("team_id", "season").orderBy("month_start")
    next_season_start = F.make_date("season", F.lit(SEASON_START_MONTH), F.lit(1))
    fill_until = F.add_months(
        F.coalesce(F.lead("month_start").over(team_season_window), next_season_start),
        -1,
    )
    fill_months = F.sequence("month_start", "held_until", F.expr("INTERVAL 1 MONTH"))
    league_months = monthly_records.select(*LEAGUE_SEASON, "month_start").distinct()
    running_totals = (
        monthly_records.withColumns(
            {name: F.sum(name).over(team_season_window) for name in measures}
        )
        .withColumn("held_until", fill_until)
        .withColumn("month_start", F.explode(fill_months))
        .join(league_months, ["league", "month_start"], "left_semi")
    )
    partition_keys = ["league", "month_start"]
    return with_row_number(
        running_totals,
        partition_keys,
        standings_order(),
        "position",
        large_leagues(teams),
    ).select(
        *LEAGUE_SEASON,
        "month_start",
        "team_id",
        "played",
        "points",
        (F.col("goals_for") - F.col("goals_against")).alias("goal_difference"),
        "position",
    )


def find_champions(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Return the champion, runner-up, margin and running title count per league and season."""
    top_two = top_n_per_group(
        compute_team_records(matches, teams), LEAGUE_SEASON, standings_order(), 2
    )
    champion_window = Window.partitionBy("champion_id").orderBy("season")
    return (
        top_two.groupBy(*LEAGUE_SEASON)
        .agg(
            F.min_by("team_id", "position").alias("champion_id"),
            F.max_by("team_id", "position").alias("runner_up_id"),
            F.max("points").alias("points"),
            (F.max("points") - F.min("points")).alias("margin"),
        )
        .withColumn("title_number", F.row_number().over(champion_window))
    )


def compute_competitive_balance(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Compute the Gini coefficient of points and the top team's share per league and season.

    In the sum of pairwise differences, a team's points are added once per team below it and
    subtracted once per team above it, so only one row per distinct points total is needed.
    """
    points_histogram = value_counts(
        compute_team_records(matches, teams), LEAGUE_SEASON, "points"
    )
    points_window = Window.partitionBy(*LEAGUE_SEASON).orderBy("points")
    teams = F.col("occurrences")
    points = F.col("points")
    cumulative_teams = F.sum(teams).over(points_window)
    total_teams = F.sum(teams).over(Window.partitionBy(*LEAGUE_SEASON))
    below_minus_above = (
        (cumulative_teams - teams) - (total_teams - cumulative_teams)
    ).cast("double")
    total_points = F.sum(teams * points)
    return (
        points_histogram.withColumn("differences", below_minus_above * teams * points)
        .groupBy(*LEAGUE_SEASON)
        .agg(
            F.sum(teams).alias("team_count"),
            total_points.alias("total_points"),
            (F.sum("differences") / F.sum(teams) / total_points).alias("gini"),
            (F.max(points) / total_points).alias("top_share"),
        )
    )
