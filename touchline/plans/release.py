"""Release job that builds the league report from raw files and writes a single named file.

Unlike the two-stage report, a release deduplicates matches and teams to their latest records, ranks
each team once, and uses exact goal counts and 64-bit totals.
"""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from touchline import schemas
from touchline.operators.leagues import summarise_leagues
from touchline.operators.matches import SCORE_COLUMNS, TEAM_ID_COLUMNS
from touchline.operators.ordered import first_row_per_group
from touchline.operators.team_seasons import compute_team_totals
from touchline.plans.league_report import filter_and_count_rejects, log_rejects
from touchline.sources import match_csv
from touchline.sources.folders import FolderError, validate_folders, is_folder
from touchline.sources.league_json import publish_league_summary
from touchline.sources.scratch import materialize, scratch_scope
from touchline.sources.team_csv import parse_team_fields
from touchline.sources.text_lines import skip_header_lines, read_lines

_LINE_POSITION_COLUMNS = ["file_name", "split_start", "split_row"]


def run_release(spark: SparkSession, input_dir: str, output_file: str) -> DataFrame:
    """Publish the report for ``input_dir`` as a single JSON Lines file and return its rows.

    Records are deduplicated by id, keeping the last by file name and line position. Malformed match
    lines are logged and skipped. The existing file is replaced only once the new one is complete,
    so a failed run leaves it intact.
    """
    match_dir = f"{input_dir}/{schemas.MATCH_FOLDER}"
    team_dir = f"{input_dir}/{schemas.TEAM_FOLDER}"
    validate_folders(spark, inputs=[match_dir, team_dir], outputs=[output_file])
    if is_folder(spark, output_file):
        raise FolderError(f"the output file is a folder: {output_file}")

    reject_metrics = Observation()
    totals = compute_team_totals(
        _read_latest_matches(spark, match_dir), ["team_id", "reason"]
    )
    with scratch_scope():
        totals = materialize(filter_and_count_rejects(totals, reject_metrics))
        log_rejects(reject_metrics, match_dir)
        summary = summarise_leagues(
            totals, _read_latest_teams(spark, team_dir), wide_counts=True
        )
        publish_league_summary(summary, output_file)
    return spark.read.schema(summary.schema).json(output_file)


def _read_latest_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Keep each match's latest line; malformed or id-less lines get unique keys to avoid skew."""
    validated_lines = match_csv.validate_match_lines(
        skip_header_lines(read_lines(spark, folder))
    )
    skip_dedup = F.isnotnull("reason") | (F.col("match_id") == "")
    matches = match_csv.parse_matches(
        validated_lines, keep=_LINE_POSITION_COLUMNS
    ).withColumn(
        "alone", F.when(skip_dedup, F.struct(F.spark_partition_id(), "split_row"))
    )
    matches = matches.select(
        "match_id",
        "alone",
        *_LINE_POSITION_COLUMNS,
        *TEAM_ID_COLUMNS,
        *SCORE_COLUMNS,
        "reason",
    )
    return first_row_per_group(
        matches,
        ["match_id", "alone"],
        [F.desc(name) for name in _LINE_POSITION_COLUMNS],
    )


def _read_latest_teams(spark: SparkSession, folder: str) -> DataFrame:
    teams = parse_team_fields(skip_header_lines(read_lines(spark, folder))).filter(
        "team_id != 'team_id'"
    )
    return first_row_per_group(
        teams, ["team_id"], [F.desc(name) for name in _LINE_POSITION_COLUMNS]
    )
