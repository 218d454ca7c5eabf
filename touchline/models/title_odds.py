"""Monte Carlo forecasts of league seasons as of 1 January."""

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from touchline.functions.scoring import DRAW_POINTS, WIN_POINTS, outcome_counts
from touchline.models import title_trials
from touchline.operators.leagues import filter_league_matches
from touchline.operators.matches import TEAM_ID_COLUMNS, explode_appearances
from touchline.operators.skew import NO_HEAVY_KEYS, HeavyKeys
from touchline.sources.scratch import materialize, materialize_counted

# Pickle the simulation module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(title_trials)

_LEAGUE_SEASON_KEYS = ["league", "season"]
_TEAM_KEYS = [*_LEAGUE_SEASON_KEYS, "team_id"]


def simulate_title_odds(
    matches: DataFrame, teams: DataFrame, skewed_teams: HeavyKeys = NO_HEAVY_KEYS
) -> DataFrame:
    """Return each team's points before 1 January, expected final points and title probability.

    Later matches are treated as unplayed and independent. Outcome probabilities come from both
    teams' results to date, with add-one smoothing. Expected points are exact. Title probabilities
    are the fraction of seeded trials won, with ties split evenly, so they sum to one and are
    reproducible.
    """
    is_remaining = (F.year("match_date") == F.col("season")).alias("is_open")
    outcomes = outcome_counts(
        "home_score", "away_score", ("home_score", "draws", "away_score")
    )
    pairings = matches.groupBy("season", *TEAM_ID_COLUMNS, is_remaining).agg(
        F.count("*").alias("matches"), *outcomes
    )
    # In these pairings, home_score and away_score hold win counts rather than goals.
    pairings = materialize(filter_league_matches(pairings, teams, skewed_teams))
    standings = materialize(
        explode_appearances(pairings)
        .groupBy(*_TEAM_KEYS)
        .agg(
            F.expr("sum(IF(is_open, 0, goals)) AS wins"),
            F.expr("sum(IF(is_open, 0, draws)) AS draws"),
            F.expr("sum(IF(is_open, 0, goals_against)) AS losses"),
        )
    )
    current_points = standings.selectExpr(
        *_TEAM_KEYS, f"{WIN_POINTS} * wins + {DRAW_POINTS} * draws AS points"
    )
    sides, side_count = materialize_counted(
        _get_remaining_fixture_sides(pairings, standings, skewed_teams).unionByName(
            current_points, allowMissingColumns=True
        )
    )
    p_win = "IF(at_home, p_home, 1 - p_home - p_draw)"
    expected_remaining_points = F.expr(
        f"sum(matches * ({WIN_POINTS} * {p_win} + {DRAW_POINTS} * p_draw))"
    )
    return (
        sides.groupBy(*_TEAM_KEYS)
        .agg(
            F.sum("points").alias("points"),
            F.zeroifnull(F.sum("matches")).alias("open_matches"),
            (F.sum("points") + F.zeroifnull(expected_remaining_points)).alias(
                "expected_points"
            ),
        )
        .join(_compute_title_probabilities(sides, side_count), _TEAM_KEYS, "left")
        .fillna(0.0, "title_chance")
    )


def _get_remaining_fixture_sides(
    pairings: DataFrame, standings: DataFrame, skewed_teams: HeavyKeys
) -> DataFrame:
    """Return a home and an away row per remaining pairing, with outcome probabilities and a seed."""
    fixtures = pairings.where("is_open").select(
        *_LEAGUE_SEASON_KEYS, *TEAM_ID_COLUMNS, "matches"
    )
    results_by_season = F.map_from_entries(
        F.expr("collect_list(struct(season, struct(wins, draws, losses)))")
    )
    team_results = materialize(
        standings.groupBy("team_id").agg(results_by_season.alias("form"))
    )
    for join_key, side in zip(TEAM_ID_COLUMNS, ("host", "guest")):
        fixtures = skewed_teams.join(
            fixtures, team_results.toDF(join_key, side), [join_key]
        )
        fixtures = fixtures.withColumn(side, F.col(side)[F.col("season")])
    played = (
        "host.wins + host.draws + host.losses + guest.wins + guest.draws + guest.losses"
    )
    return fixtures.selectExpr(
        *_LEAGUE_SEASON_KEYS,
        "stack(2, true, home_team_id, false, away_team_id) AS (at_home, team_id)",
        "matches",
        f"(1 + host.wins + guest.losses) / (3 + {played}) AS p_home",
        f"(1 + host.draws + guest.draws) / (3 + {played}) AS p_draw",
        "shiftrightunsigned(xxhash64(season, home_team_id, away_team_id), 1) AS seed",
    )


def _compute_title_probabilities(sides: DataFrame, side_count: int) -> DataFrame:
    """Estimate title probabilities by simulation.

    Skewed league-seasons are hash-bucketed by team, and bucket leaders are compared per trial.
    """
    skewed_keys = HeavyKeys.find(sides, _LEAGUE_SEASON_KEYS, side_count)
    bucket = F.when(
        skewed_keys.include(_LEAGUE_SEASON_KEYS),
        F.pmod(F.hash("team_id"), F.lit(skewed_keys.tasks)),
    )
    run_trials = partial(title_trials.leaders, (WIN_POINTS, DRAW_POINTS))
    trial_window = Window.partitionBy(*_LEAGUE_SEASON_KEYS, "trial")
    trial_weight = F.when(F.col("trial") == title_trials.ALL_TRIALS, 1).otherwise(
        1 / title_trials.NUM_TRIALS
    )
    return (
        sides.withColumn("slice", bucket)
        .repartition(*_LEAGUE_SEASON_KEYS, "slice")
        .sortWithinPartitions(*_LEAGUE_SEASON_KEYS, "slice", "team_id")
        .mapInArrow(run_trials, from_arrow_schema(title_trials.OUTPUT_SCHEMA))
        .withColumn("place", F.rank().over(trial_window.orderBy(F.desc("total"))))
        .where("place = 1")
        .withColumn(
            "share", trial_weight * F.col("weight") / F.sum("weight").over(trial_window)
        )
        .groupBy(*_TEAM_KEYS)
        .agg(F.sum("share").alias("title_chance"))
    )
