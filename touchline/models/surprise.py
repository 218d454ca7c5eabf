"""Anomaly detection on match scores and attendance, used to find data entry errors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.models.attendance import CrowdModel
from touchline.models.goals import GoalModel
from touchline.operators.matches import TEAM_ID_COLUMNS, find_skewed_teams
from touchline.operators.team_values import TeamNumbers
from touchline.schemas import REPORT_VALUE_COLUMNS
from touchline.sources.scratch import materialize

# Anomaly score, in standard deviations, for impossible values (negative goals or attendance).
INVALID_VALUE_SCORE = 100.0

# Converts median absolute deviation to standard deviation, assuming a normal distribution.
_MAD_TO_STDDEV = 1.4826
_MIN_ATTENDANCE_STDDEV = 0.05


def score_anomalies(
    matches: DataFrame, teams: DataFrame, threshold: float = 5.0
) -> DataFrame:
    """Return each match with its predictions, anomaly scores and ``suspect`` field, if any.

    The attendance standard deviation is estimated from the median error to be robust to outliers.
    """
    team_encoder = TeamNumbers.of(matches, teams)
    matches = materialize(
        team_encoder.replace(matches.select("match_id", *REPORT_VALUE_COLUMNS))
    )
    teams = team_encoder.replace(teams, ["team_id"])
    skewed_teams = find_skewed_teams(matches)
    goal_model = GoalModel.fit(matches, weight=F.lit(1.0), sweeps=2, busy=skewed_teams)
    crowd_model = CrowdModel.fit(matches, teams, weight=F.lit(1.0), busy=skewed_teams)

    attendance_error = F.abs(F.log1p("attendance") - F.log1p("predicted_attendance"))
    median_error = (
        crowd_model.predict(matches)
        .agg(F.percentile_approx(attendance_error, 0.5))
        .first()[0]
    )
    stddev = max(_MAD_TO_STDDEV * (median_error or 0), _MIN_ATTENDANCE_STDDEV)

    goals_z = F.col("score_surprise")
    attendance_z = F.col("crowd_surprise")
    anomaly_score = F.greatest(goals_z, attendance_z)
    suspect = F.when(
        anomaly_score > threshold,
        F.when(attendance_z > goals_z, "attendance").otherwise("score"),
    )
    id_aliases = {side: f"original_{side}" for side in TEAM_ID_COLUMNS}
    id_lookups = [
        team_encoder.originals(side, name) for side, name in id_aliases.items()
    ]
    return (
        crowd_model.predict(matches, also=[*goal_model.team_values(), *id_lookups])
        .withColumns({side: F.col(name) for side, name in id_aliases.items()})
        .select(*matches.columns, *goal_model.rates(), "predicted_attendance")
        .withColumns(
            {
                "score_surprise": F.greatest(
                    _abs_deviance_residual("home"), _abs_deviance_residual("away")
                ),
                "crowd_surprise": _flag_negative_value(
                    "attendance", attendance_error / stddev
                ),
            }
        )
        .withColumns({"surprise": anomaly_score, "suspect": suspect})
    )


def _abs_deviance_residual(side: str) -> Column:
    """Return the magnitude of the Poisson deviance residual, which is roughly standard normal."""
    goals = F.col(f"{side}_score")
    expected = F.col(f"expected_{side}_goals")
    deviance = 2 * (F.zeroifnull(goals * F.log(goals / expected)) - (goals - expected))
    return _flag_negative_value(f"{side}_score", F.sqrt(F.abs(deviance)))


def _flag_negative_value(column: str, anomaly_score: Column) -> Column:
    return F.when(F.col(column) < 0, INVALID_VALUE_SCORE).otherwise(anomaly_score)
