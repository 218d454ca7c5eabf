"""Explicit schemas for the tables and file formats. Schema inference is never used."""

MATCH_VERSION_SCHEMA = (
    "match_id string, home_team_id string, away_team_id string, home_score int, away_score int, "
    "match_date timestamp_ntz, attendance int"
)
MATCH_RESULTS_SCHEMA = f"{MATCH_VERSION_SCHEMA}, received_at timestamp_ntz"
TEAMS_SCHEMA = "team_id string, name string, city string, league string, coach string"
FILE_LINES_SCHEMA = "file_name string, line_no bigint, line string"
TEAM_SEASON_TEXT_SCHEMA = (
    "team_id string, season string, matches_played string, avg_goals_per_match string"
)
LEAGUE_SUMMARY_SCHEMA = (
    "league string, total_matches int, avg_goals_per_match double, "
    "teams_ranking array<struct<team_id: string, rank_in_league: int>>"
)

# Value columns of a match report; reports of a match with equal values are the same version.
REPORT_VALUE_COLUMNS = (
    "home_team_id",
    "away_team_id",
    "home_score",
    "away_score",
    "match_date",
    "attendance",
)
TEAM_VALUE_COLUMNS = ("name", "city", "league", "coach")

# Raw input layout: the CSV headers and the subdirectories that contain the files.
MATCH_HEADER = (
    "match_id,home_team_id,away_team_id,home_score,away_score,date,attendance"
)
TEAM_HEADER = "team_id,name,city,league,coach"
MATCH_FOLDER = "datasource1"
TEAM_FOLDER = "datasource4"
