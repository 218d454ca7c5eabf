"""Update the team register from a CSV export."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline import schemas
from touchline.operators.ordered import first_row_per_group
from touchline.sources.team_csv import parse_team_lines


def parse_team_export(team_lines: DataFrame) -> DataFrame:
    """Parse an export and keep the last row per team, skipping headers and rows without an ID."""
    lines = parse_team_lines(team_lines).filter(F.col("team_id") != "team_id")
    latest_first = [F.desc("file_name"), F.desc("line_no")]
    return first_row_per_group(lines, ["team_id"], latest_first).select(
        "team_id", *schemas.TEAM_VALUE_COLUMNS
    )


def upsert_teams(register: DataFrame, export: DataFrame) -> DataFrame:
    """Upsert an export into the register, adding each team's ``previous_league`` and ``action``.

    Exported teams are inserted or fully overwritten. Teams missing from the export are retained.
    """
    values = F.struct(*schemas.TEAM_VALUE_COLUMNS)
    existing = register.select("team_id", values.alias("old"))
    incoming = export.select("team_id", values.alias("new"))
    action = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("new"), "kept")
        .when(F.col("old") == F.col("new"), "unchanged")
        .otherwise("updated")
    )
    return (
        existing.join(incoming, "team_id", "full")
        .withColumn("current", F.coalesce("new", "old"))
        .select(
            "team_id",
            "current.*",
            F.col("old.league").alias("previous_league"),
            action.alias("action"),
        )
    )
