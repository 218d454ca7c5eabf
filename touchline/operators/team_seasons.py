"""Match and goal aggregates per team and season: stage one of the league report.

*Totals* (``matches_played``, ``total_goals``) are exact and additive. *Stats* are their published
form, which replaces the goal total with a 32-bit average.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.scoring import (
    float_to_double_via_string,
    float_average,
    checked_int_count,
)
from touchline.operators.matches import explode_appearances

TEAM_SEASON_KEYS = ("team_id", "season")


def compute_team_totals(
    matches: DataFrame, keys: Sequence[str] = TEAM_SEASON_KEYS
) -> DataFrame:
    """Aggregate matches played and goals by ``keys`` (team and season by default).

    Both measures are partially aggregated before the shuffle, so even a skewed team shuffles only
    one row per task and season.
    """
    return (
        explode_appearances(matches)
        .groupBy(*keys)
        .agg(F.count("*").alias("matches_played"), F.sum("goals").alias("total_goals"))
    )


def sum_totals(*totals: DataFrame, keys: Sequence[str] = TEAM_SEASON_KEYS) -> DataFrame:
    """Sum totals across batches, or roll them up to fewer ``keys``."""
    measures = [F.sum(name).alias(name) for name in ("matches_played", "total_goals")]
    return reduce(DataFrame.unionByName, totals).groupBy(*keys).agg(*measures)


def mean_goals() -> Column:
    """Return an expression for the full-precision ``avg_goals_per_match`` of a totals row."""
    return F.try_divide("total_goals", "matches_played").alias("avg_goals_per_match")


def to_published_stats(totals: DataFrame) -> DataFrame:
    """Convert totals to the team-season file schema."""
    matches_played = F.col("matches_played")
    return totals.select(
        *TEAM_SEASON_KEYS,
        checked_int_count(matches_played).alias("matches_played"),
        float_average(F.col("total_goals"), matches_played).alias(
            "avg_goals_per_match"
        ),
    )


def restore_totals(stats: DataFrame) -> DataFrame:
    """Add ``total_goals`` to stats: matches played times the average as serialized to text.

    The result is not rounded: four goals in three matches are restored as 4.0000002, whether or
    not the stats were round-tripped through a file.
    """
    average = F.col("avg_goals_per_match")
    if dict(stats.dtypes)["avg_goals_per_match"] == "float":
        average = float_to_double_via_string(average)
    return stats.withColumn("total_goals", F.col("matches_played") * average)
