"""Elo ratings across all leagues, with the season as the rating period."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.pairs import explode_pair_sides, build_pair_records
from touchline.operators.skew import HeavyKeys
from touchline.ratings.elo_replay import K_FACTOR, RATING_SCALE, INITIAL_RATING
from touchline.sources.parquet import overwrite_partitioned_table
from touchline.sources.scratch import materialize, scratch_folder

# Above this many matches in a season, a team's K-factor is scaled down proportionally.
FULL_WEIGHT_MATCHES = 20


def compute_ratings_by_season(matches: DataFrame) -> DataFrame:
    """Compute each team's rating before and after every season that it played in.

    All matches use the start-of-season ratings, so each update is a join and an aggregation. Pair
    records are first written partitioned by season, so each iteration reads a single partition.
    """
    pair_records = build_pair_records(matches, per=["season"]).selectExpr(
        "season", "side_a", "side_b", "matches", "a_wins + draws / 2 AS a_result"
    )
    staging_dir = scratch_folder(matches.sparkSession, "meetings")
    pairs = overwrite_partitioned_table(pair_records, staging_dir, "season")
    # Safe to collect: there is only one row per season.
    pairs_per_season = dict(pairs.groupBy("season").count().collect())
    skewed_teams = HeavyKeys.find(
        explode_pair_sides(pairs), ["team_id"], sum(pairs_per_season.values())
    )

    empty_ratings = pairs.limit(0).selectExpr(
        "side_a AS team_id",
        "season",
        "matches",
        "0D AS rating_before",
        "0D AS rating_after",
    )
    season_ratings = [empty_ratings]
    for season in sorted(pairs_per_season):
        ratings = _rate_season(
            pairs.filter(F.col("season") == season), season_ratings[-1], skewed_teams
        )
        season_ratings.append(materialize(ratings).withColumn("season", F.lit(season)))
    return reduce(DataFrame.unionByName, season_ratings).filter(F.col("matches") > 0)


def _rate_season(
    pairs: DataFrame, previous_ratings: DataFrame, skewed_teams: HeavyKeys
) -> DataFrame:
    """Apply one season's Elo update, carrying inactive teams forward with 0 matches."""
    ratings = previous_ratings.selectExpr("team_id", "rating_after AS rating")
    with_rating_a = skewed_teams.join(
        pairs, ratings.toDF("side_a", "rating_a"), ["side_a"], "left"
    )
    with_ratings = skewed_teams.join(
        with_rating_a, ratings.toDF("side_b", "rating_b"), ["side_b"], "left"
    )
    expected_expr = f"1 / (1 + pow(10, (rating_b - rating_a) / {RATING_SCALE}D))"
    k_factor_expr = (
        f"{K_FACTOR}D * least(1, {FULL_WEIGHT_MATCHES} / greatest(matches, 1))"
    )
    return (
        with_ratings.fillna(INITIAL_RATING, ["rating_a", "rating_b"])
        .selectExpr("*", f"a_result - matches * {expected_expr} AS surplus")
        .selectExpr(
            """stack(2, side_a, rating_a, surplus, side_b, rating_b, -surplus)
                AS (team_id, rating, surplus)""",
            "matches",
        )
        .unionByName(ratings.selectExpr("*", "0D AS surplus", "0 AS matches"))
        .groupBy("team_id", F.col("rating").alias("rating_before"))
        .agg(F.sum("matches").alias("matches"), F.sum("surplus").alias("surplus"))
        .selectExpr(
            "* EXCEPT (surplus)",
            f"rating_before + {k_factor_expr} * surplus AS rating_after",
        )
    )
