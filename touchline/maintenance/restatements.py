"""Restatements of league-season totals caused by late, corrected and voided results."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.calendar import month_start
from touchline.functions.scoring import goals_per_match
from touchline.maintenance.totals import compute_net_changes
from touchline.operators.leagues import with_league
from touchline.operators.ordered import first_row_per_group


def compute_monthly_restatements(feed: DataFrame, teams: DataFrame) -> DataFrame:
    """Return league-season totals as of the end of each month in which they changed.

    Totals are running sums of deltas, which avoids rebuilding each monthly snapshot. A match's
    latest report in a month is added in that month and retracted in the next month with a report
    for that match. Both windows process one row per key and month.
    """
    reports = feed.withColumn("month", month_start("received_at"))
    versions = first_row_per_group(
        reports, ["match_id", "month"], [F.desc("received_at")]
    )
    next_report_month = F.lead("month").over(
        Window.partitionBy("match_id").orderBy("month")
    )
    changelog = (
        versions.withColumn("replaced", next_report_month)
        .selectExpr("*", "stack(2, 1, month, -1, replaced) AS (sign, month_start)")
        .filter(F.isnotnull("month_start"))
    )
    running_window = Window.partitionBy("league", "season").orderBy("month_start")
    appearances, goals = (
        F.sum(name).over(running_window)
        for name in ("appearances_change", "goals_change")
    )
    return (
        with_league(compute_net_changes(changelog, per=["month_start"]), teams)
        .groupBy("league", "season", "month_start")
        .agg(
            F.sum("matches_change").alias("appearances_change"),
            F.sum("goals_change").alias("goals_change"),
        )
        .filter("appearances_change != 0 OR goals_change != 0")
        .select(
            "league",
            "season",
            "month_start",
            appearances.alias("appearances"),
            goals.alias("goals"),
            goals_per_match(goals, appearances).alias("avg_goals_per_match"),
            "appearances_change",
            "goals_change",
        )
    )
