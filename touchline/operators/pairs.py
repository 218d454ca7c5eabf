"""Head-to-head records, regardless of which side played at home.

A record has ``side_a < side_b``, ``matches``, ``a_wins``, ``draws``, ``b_wins``, ``a_goals``,
``b_goals`` and ``last_meeting``. Spark prunes any measures that the caller does not use.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MIRRORED_COLUMN_PAIRS = (
    ("side_a", "side_b"),
    ("a_wins", "b_wins"),
    ("a_goals", "b_goals"),
)
_SUM_COLUMNS = ("matches", "a_wins", "draws", "b_wins", "a_goals", "b_goals")


def build_pair_records(matches: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Aggregate matches by team pair and any extra grouping columns in ``per``, such as season."""
    match_records = matches.selectExpr(
        *per,
        "home_team_id AS side_a",
        "away_team_id AS side_b",
        "1 AS matches",
        "int(home_score > away_score) AS a_wins",
        "int(home_score = away_score) AS draws",
        "int(home_score < away_score) AS b_wins",
        "home_score AS a_goals",
        "away_score AS b_goals",
        "match_date AS last_meeting",
    )
    return merge_pair_records(match_records, per)


def merge_pair_records(records: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Normalize records so that the smaller key is ``side_a``, then aggregate by pair."""
    return (
        _swap_sides(records, "side_a > side_b")
        .groupBy(*per, "side_a", "side_b")
        .agg(
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
            F.max("last_meeting").alias("last_meeting"),
        )
    )


def explode_pair_sides(records: DataFrame) -> DataFrame:
    """Return one row per side, with ``team_id``, ``opponent_id``, ``wins`` and ``losses``."""
    exploded = records.withColumn("mirrored", F.explode(F.lit([False, True])))
    column_mapping = {
        "side_a": "team_id",
        "side_b": "opponent_id",
        "a_wins": "wins",
        "b_wins": "losses",
        "a_goals": "goals",
        "b_goals": "goals_against",
    }
    return (
        _swap_sides(exploded, "mirrored")
        .drop("mirrored")
        .withColumnsRenamed(column_mapping)
    )


def _swap_sides(records: DataFrame, condition: str) -> DataFrame:
    column_pairs = [
        pair for pair in _MIRRORED_COLUMN_PAIRS if pair[0] in records.columns
    ]
    swaps = column_pairs + [pair[::-1] for pair in column_pairs]
    return records.withColumns(
        {
            target: F.expr(f"IF({condition}, {source}, {target})")
            for target, source in swaps
        }
    )
