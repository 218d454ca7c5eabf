"""Order-dependent team metrics: recent form, streaks and rest days between matches.

A single team can account for a large share of all matches, so these functions avoid processing all
of a team's matches in one task. Passing ``heavy_keys`` saves the scan that detects skewed teams.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from touchline.functions.scoring import DRAW_POINTS, WIN_POINTS, by_outcome, points_won
from touchline.operators.matches import PLAYING_ORDER, explode_appearances
from touchline.operators.ordered import with_lookback, with_running_totals
from touchline.operators.skew import HeavyKeys

_TEAM_KEY = ["team_id"]


def compute_recent_form(
    matches: DataFrame, heavy_keys: HeavyKeys | None = None, length: int = 5
) -> DataFrame:
    """Compute rolling results, points and average goals over each team's last ``length`` matches."""
    increments = {"match_number": F.lit(1), "goals_so_far": F.col("goals")}
    outcomes = _select_outcomes(matches, "goals")
    compute_form = partial(_compute_form, length=length)
    return with_running_totals(
        outcomes, _TEAM_KEY, PLAYING_ORDER, increments, compute_form, heavy_keys
    )


def find_longest_streaks(
    matches: DataFrame, heavy_keys: HeavyKeys | None = None
) -> DataFrame:
    """Find each team's longest winning, unbeaten and losing streaks, and the winning streak's start.

    The running count of streak-breaking outcomes is constant within a streak, so it serves as a
    group key and the streak length is a simple aggregation (gaps and islands).
    """
    outcome_codes = {"wins": "W", "draws": "D", "losses": "L"}
    increments = {
        name: (F.col("outcome") == code).cast("int")
        for name, code in outcome_codes.items()
    }
    outcomes = _select_outcomes(matches)
    return with_running_totals(
        outcomes, _TEAM_KEY, PLAYING_ORDER, increments, _aggregate_streaks, heavy_keys
    )


def summarize_results_by_rest(matches: DataFrame) -> DataFrame:
    """Aggregate goals and points by calendar days since the team's previous match of the season.

    Every match after a team's first of the day has 0 rest days. Matches are therefore
    pre-aggregated by day, which limits each window partition to one year of daily rows.
    """
    match_result = F.struct(*PLAYING_ORDER, "goals", "points")
    daily_totals = (
        explode_appearances(matches)
        .withColumn("points", points_won())
        .groupBy("team_id", "season", F.to_date("match_date").alias("day"))
        .agg(
            F.count("*").alias("played"),
            F.sum("goals").alias("goals"),
            F.sum("points").alias("points"),
            F.min(match_result).alias("opener"),
        )
    )
    previous_match_day = F.lag("day").over(
        Window.partitionBy("team_id", "season").orderBy("day")
    )
    return (
        daily_totals.withColumn("rest", F.datediff("day", previous_match_day))
        .selectExpr("""stack(2,
                rest, 1L, bigint(opener.goals), bigint(opener.points),
                0, played - 1, goals - opener.goals, points - opener.points
            ) AS (rest_days, played, goals, points)""")
        .filter(F.isnotnull("rest_days") & (F.col("played") > 0))
        .groupBy("rest_days")
        .agg(
            F.sum("played").alias("appearances"),
            (F.sum("goals") / F.sum("played")).alias("avg_goals"),
            (F.sum("points") / F.sum("played")).alias("points_per_match"),
        )
    )


def _select_outcomes(matches: DataFrame, *columns: str) -> DataFrame:
    outcome = by_outcome("W", "D", "L").alias("outcome")
    return explode_appearances(matches).select(
        "team_id", *PLAYING_ORDER, outcome, *columns
    )


def _compute_form(numbered: DataFrame, length: int) -> DataFrame:
    def build_form_columns(window: WindowSpec) -> dict[str, Column]:
        recent_outcomes = [
            F.lag("outcome", offset).over(window) for offset in reversed(range(length))
        ]
        goals_before = F.lag("goals_so_far", length, 0).over(window)
        return {
            "form": F.concat_ws("", *recent_outcomes),
            "goals": F.col("goals_so_far") - goals_before,
        }

    wins, draws = (
        F.length(F.translate("form", other_codes, "")) for other_codes in ("DL", "WL")
    )
    return with_lookback(
        numbered, _TEAM_KEY, "match_number", length, build_form_columns
    ).select(
        "team_id",
        "match_id",
        "match_number",
        "form",
        (WIN_POINTS * wins + DRAW_POINTS * draws).alias("form_points"),
        (F.col("goals") / F.length("form")).alias("form_avg_goals"),
    )


def _aggregate_streaks(counted: DataFrame) -> DataFrame:
    streaks = (
        counted.selectExpr(
            "team_id",
            "match_date",
            """stack(3,
                'winning', outcome = 'W', draws + losses,
                'unbeaten', outcome != 'L', losses,
                'losing', outcome = 'L', wins + draws) AS (kind, in_run, run)""",
        )
        .filter("in_run")
        .groupBy("team_id", "kind", "run")
        .agg(F.count("*").alias("length"), F.min("match_date").alias("start"))
    )
    kind, length = F.col("kind"), F.col("length")
    max_lengths = [
        F.max(F.when(kind == name, length).otherwise(0)).alias(f"longest_{name}")
        for name in ("winning", "unbeaten", "losing")
    ]
    longest_win_streak = F.min(F.when(kind == "winning", F.struct(-length, "start")))
    return streaks.groupBy("team_id").agg(
        *max_lengths, longest_win_streak["start"].alias("winning_from")
    )
