"""Column expressions for points, averages and other league report metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WIN_POINTS = 3
DRAW_POINTS = 1


def by_outcome(
    win, draw, loss, for_col: str = "goals", against_col: str = "goals_against"
) -> Column:
    """Return ``win``, ``draw`` or ``loss`` by comparing a team's score with its opponent's."""
    goals_for = F.col(for_col)
    goals_against = F.col(against_col)
    return (
        F.when(goals_for > goals_against, win)
        .when(goals_for == goals_against, draw)
        .otherwise(loss)
    )


def points_won() -> Column:
    """Return the league points earned in an appearance."""
    return by_outcome(WIN_POINTS, DRAW_POINTS, 0)


def outcome_counts(
    for_col: str, against_col: str, aliases: tuple[str, str, str]
) -> list[Column]:
    """Build aggregate expressions that count wins, draws and losses under the given aliases."""
    goals_for = F.col(for_col)
    goals_against = F.col(against_col)
    outcomes = (
        goals_for > goals_against,
        goals_for == goals_against,
        goals_for < goals_against,
    )
    return [
        F.count_if(outcome).alias(alias) for outcome, alias in zip(outcomes, aliases)
    ]


def match_goals() -> Column:
    """Return the total goals in a match as a bigint."""
    return F.col("home_score").cast("bigint") + F.col("away_score")


def checked_int_count(count: Column) -> Column:
    """Cast a count to int for published schemas, raising on overflow regardless of ANSI mode."""
    error_message = F.concat(F.lit("a count does not fit in 32 bits: "), count)
    return F.when(
        count.isNotNull(),
        F.coalesce(count.try_cast("int"), F.raise_error(error_message)),
    )


def float_average(total: Column, count: Column) -> Column:
    """Divide ``total`` by ``count`` as 32-bit floats to match the team-season file format."""
    return (total.cast("float") / count.cast("float")).cast("float")


def float_to_double_via_string(value: Column) -> Column:
    """Cast a float to double via its decimal string, giving 1.3333334, not 1.3333333730697632."""
    return value.cast("string").cast("double")


def appearances_to_matches(appearances: Column) -> Column:
    """Convert appearances (two per match) to a match count, truncating toward zero."""
    return F.call_function("div", appearances, F.lit(2))


def goals_per_match(goals: Column, appearances: Column) -> Column:
    """Return ``goals / (appearances / 2)`` without truncation, or null for zero appearances."""
    return F.try_divide(goals, appearances / 2)
