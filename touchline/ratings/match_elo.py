"""Match-by-match Elo ratings within leagues.

Each league is split into one or more consecutive time slices (the ``part`` column), which are
replayed in parallel. Each slice's opening ratings are then compared with the closing ratings of the
preceding slices, and only slices whose opening ratings changed are replayed (multiple shooting).
The first slice's opening ratings never change, so a single-slice league is replayed exactly once.
"""

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from touchline.functions.scoring import by_outcome
from touchline.operators.matches import PLAYING_ORDER, SCORE_COLUMNS
from touchline.operators.ordered import (
    SLICE_COLUMN,
    cut_into_slices,
    first_row_per_group,
)
from touchline.operators.skew import HeavyKeys
from touchline.ratings import elo_replay
from touchline.sources.scratch import (
    materialize,
    materialize_and_measure,
    materialize_counted,
    release,
    scratch_scope,
)

# Pickle the replay module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(elo_replay)

# Convergence takes up to this many passes, so splitting a league only helps with more slices.
_EXPECTED_PASSES = 30
_UNSLICED_ID = -1


def compute_ratings_by_match(matches: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Compute each team's end-of-season ``rating`` from matches within a ``league``.

    An opening rating has converged when its absolute correction is at most ``tolerance``.
    """
    with scratch_scope() as retain:
        parts = _split_into_slices(matches)
        is_sliced = F.col("part") != _UNSLICED_ID
        first_pass, metrics = materialize_and_measure(
            _replay_matches(parts), moved=F.bool_or(is_sliced)
        )
        sliced_ratings = retain(first_pass).where(is_sliced)
        while metrics["moved"]:
            openings, metrics = materialize_and_measure(
                _correct_opening_ratings(sliced_ratings),
                moved=F.collect_set(
                    F.when(F.abs("correction") > tolerance, F.col("part"))
                ),
            )
            if moved := metrics["moved"]:
                previous_ratings = sliced_ratings
                sliced_ratings = retain(
                    materialize(_replay_moved(parts, sliced_ratings, openings, moved))
                )
                release(previous_ratings, openings)
    season_end_ratings = first_row_per_group(
        sliced_ratings, ["team_id", "season"], [F.desc("part")]
    )
    ratings = first_pass.where(~is_sliced).union(season_end_ratings)
    return ratings.select("league", "team_id", "season", "rating")


def _split_into_slices(matches: DataFrame) -> DataFrame:
    result = by_outcome(1.0, 0.5, 0.0, *SCORE_COLUMNS).alias("result")
    results, match_count = materialize_counted(
        matches.select(
            "league", "season", "home_team_id", "away_team_id", result, *PLAYING_ORDER
        )
    )
    skewed_leagues = HeavyKeys.find(
        results, ["league"], match_count, patience=_EXPECTED_PASSES
    )
    is_skewed = skewed_leagues.include(["league"])
    parts = results.where(~is_skewed).withColumn(SLICE_COLUMN, F.lit(_UNSLICED_ID))
    if skewed_leagues:
        sort_columns = ["league", *PLAYING_ORDER]
        parts = parts.union(
            cut_into_slices(
                results.where(is_skewed), sort_columns, skewed_leagues.tasks
            )
        )
    return parts


def _replay_matches(rows: DataFrame) -> DataFrame:
    return (
        rows.repartition("league", SLICE_COLUMN)
        .sortWithinPartitions("league", SLICE_COLUMN, *PLAYING_ORDER)
        .select(
            "league", SLICE_COLUMN, "season", "home_team_id", "away_team_id", "result"
        )
        .mapInArrow(elo_replay.replay, from_arrow_schema(elo_replay.OUTPUT_SCHEMA))
    )


def _replay_moved(
    parts: DataFrame, ratings: DataFrame, openings: DataFrame, moved: list[int]
) -> DataFrame:
    """Recompute ratings for the ``moved`` slices, skipping the match files of all other slices."""
    seeds = openings.select("league", "part", F.lit(0), "team_id", "opening").toDF(
        "league", SLICE_COLUMN, "season", "home_team_id", "result"
    )
    rows = parts.unionByName(seeds, allowMissingColumns=True).where(
        F.col(SLICE_COLUMN).isin(moved)
    )
    return ratings.where(~F.col("part").isin(moved)).union(_replay_matches(rows))


def _correct_opening_ratings(ratings: DataFrame) -> DataFrame:
    """Set each opening rating to the team's corrected closing rating from its previous slice.

    The list collected for each team has at most one entry per slice.
    """
    closing_ratings = ratings.groupBy("league", "team_id", "part").agg(
        F.expr("max_by(struct(part, opening, rating, sensitivity), season) AS close")
    )
    openings_expr = f"""aggregate(
        closes,
        array({elo_replay.INITIAL_RATING}D),
        (openings, c) -> array_append(
            openings, c.rating + c.sensitivity * (element_at(openings, -1) - c.opening)))"""
    return (
        closing_ratings.groupBy("league", "team_id")
        .agg(F.sort_array(F.collect_list("close")).alias("closes"))
        .selectExpr(
            "*", f"inline(arrays_zip(closes, {openings_expr})) AS (close, opening)"
        )
        .where(F.isnotnull("close"))
        .selectExpr("*", "close.part", "opening - close.opening AS correction")
        .drop("closes", "close")
    )
