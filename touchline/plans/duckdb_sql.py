"""DuckDB reference queries for testing the league report, its intermediate steps and the loads."""

from touchline.operators.duckdb_sql import (
    CHECKED_MATCH_LINES,
    LEAGUE_MEMBERS,
    SCORED_SIDES,
    SEASON_ARCHIVE,
    TEAM_EXPORT,
    VALID_MATCH_LINES,
    appearances_sql,
    strict_int,
)


def league_summary(totals_sql: str, count_type: str = "INT") -> str:
    """Build SQL that summarises team totals by league, with one ranking entry per input row."""
    return f"""
        SELECT league, (sum(matches_played) // 2)::{count_type} AS total_matches,
               sum(total_goals) / nullif(sum(matches_played) / 2, 0) AS avg_goals_per_match,
               list({{'team_id': team_id, 'rank_in_league': place::INT}} ORDER BY place)
                   AS teams_ranking
        FROM (
            SELECT *, row_number() OVER (
                PARTITION BY league ORDER BY matches_played DESC NULLS LAST, team_id) AS place
            FROM ({totals_sql}) WHERE league IS NOT NULL
        )
        GROUP BY league
    """


def exact_totals_sql(appearances: str, keys: str) -> str:
    """Build SQL that counts ``appearances`` and sums their goals by league and ``keys``."""
    return f"""
        SELECT league, {keys}, count(*) AS matches_played, sum(goals) AS total_goals
        FROM {appearances} GROUP BY ALL
    """


MATCH_FIELDS = f"""
    SELECT f[1] AS match_id, f[2] AS home_team_id, f[3] AS away_team_id, f[4] AS home_score,
           f[5] AS away_score, f[6] AS "date", f[7] AS attendance
    FROM {CHECKED_MATCH_LINES} WHERE line_no <> 1
"""

PARSED_MATCH_LINES = f"""
    SELECT file_name, line_no, home_score, away_score, season, reason
    FROM {CHECKED_MATCH_LINES} WHERE line_no <> 1
"""

COUNTED_MATCHES = f"""
    SELECT home_team_id, away_team_id, home_score, away_score, season FROM {VALID_MATCH_LINES}
"""

TYPED_MATCHES = rf"""
    SELECT f[1] AS match_id, home_team_id, away_team_id, home_score, away_score,
           CASE WHEN regexp_full_match(f[6], '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d')
                     AND date_year > 0
                THEN try_strptime(f[6], '%Y-%m-%dT%H:%M') END AS match_date,
           {strict_int("f[7]")} AS attendance, season
    FROM {VALID_MATCH_LINES}
"""

REJECTED_LINES = f"""
    SELECT file_name, line, reason FROM {CHECKED_MATCH_LINES}
    WHERE line_no <> 1 AND trim(line, ' ') <> '' AND reason IS NOT NULL
"""

TYPED_TEAMS = f"SELECT team_id, name, city, league, coach FROM {TEAM_EXPORT}"

TYPED_ARCHIVE = f"SELECT * FROM {SEASON_ARCHIVE}"

TEAM_SEASONS = f"""
    SELECT team_id, season, count(*)::INT AS matches_played,
           sum(goals)::BIGINT::FLOAT / count(*)::FLOAT AS avg_goals_per_match
    FROM {appearances_sql(VALID_MATCH_LINES)} GROUP BY ALL
"""

RESTORED_TEAM_SEASONS = f"""
    SELECT *, matches_played * avg_goals_per_match::VARCHAR::DOUBLE AS total_goals
    FROM ({TEAM_SEASONS})
"""

REREAD_TEAM_SEASONS = rf"""
    SELECT nullif(nullif(team_id, ''), '\N') AS team_id, season::VARCHAR AS season, matches_played,
           avg_goals_per_match::VARCHAR::DOUBLE AS avg_goals_per_match
    FROM ({TEAM_SEASONS})
"""

LEAGUE_TEAM_SEASONS = f"""
    SELECT league, team_id, season, matches_played, total_goals
    FROM ({RESTORED_TEAM_SEASONS}) JOIN {TEAM_EXPORT} USING (team_id) WHERE league IS NOT NULL
"""

RANKED_TEAM_SEASONS = f"""
    SELECT league, team_id, season, matches_played, row_number() OVER (
        PARTITION BY league ORDER BY matches_played DESC, team_id, season NULLS FIRST
    )::INT AS rank_in_league
    FROM ({LEAGUE_TEAM_SEASONS})
"""

LEAGUE_REPORT = league_summary(LEAGUE_TEAM_SEASONS)

LEAGUE_TOTALS = (
    f"SELECT league, total_matches, avg_goals_per_match FROM ({LEAGUE_REPORT})"
)

LEAGUE_RANKINGS = f"SELECT league, teams_ranking FROM ({LEAGUE_REPORT})"

EXACT_REPORT_BY_TEAM = league_summary(
    exact_totals_sql(
        f"{appearances_sql(VALID_MATCH_LINES)} JOIN {TEAM_EXPORT} USING (team_id)",
        "team_id",
    )
)

_ORDER_BY_LAST_LINE = "ORDER BY file_name DESC, line_no DESC"
_LAST_MATCH_LINES = f"""(
    FROM {VALID_MATCH_LINES}
    QUALIFY f[1] = '' OR row_number() OVER (PARTITION BY f[1] {_ORDER_BY_LAST_LINE}) = 1
)"""
_LAST_TEAM_LINES = f"""(
    FROM {TEAM_EXPORT} WHERE team_id <> 'team_id'
    QUALIFY row_number() OVER (PARTITION BY team_id {_ORDER_BY_LAST_LINE}) = 1
)"""
_RELEASED_SIDES = (
    f"{appearances_sql(_LAST_MATCH_LINES)} JOIN {_LAST_TEAM_LINES} USING (team_id)"
)

RELEASED_REPORT = league_summary(exact_totals_sql(_RELEASED_SIDES, "team_id"), "BIGINT")

ARCHIVE_SUMMARY = league_summary(
    f"FROM {SEASON_ARCHIVE} JOIN {TEAM_EXPORT} USING (team_id)"
)

ARCHIVE_SUMMARY_PREVIEW = f"""
    SELECT row_number() OVER (ORDER BY league)::INT AS line_no, league, total_matches,
           avg_goals_per_match, to_json(teams_ranking)::VARCHAR AS ranking_json
    FROM ({ARCHIVE_SUMMARY}) ORDER BY league LIMIT 10
"""

ARCHIVE_RANKING_ENTRIES = f"""
    SELECT league, entry.rank_in_league, entry.team_id, total_matches, avg_goals_per_match
    FROM (SELECT *, unnest(teams_ranking) AS entry FROM ({ARCHIVE_SUMMARY}))
"""

ARCHIVE_COVERAGE = f"""
    SELECT league, count(DISTINCT (file_name, line_no)) AS team_lines,
           count(a.team_id) AS team_season_lines, count(a.team_id)::INT AS published_entries
    FROM {TEAM_EXPORT} t LEFT JOIN {SEASON_ARCHIVE} a ON a.team_id = t.team_id
    WHERE league IS NOT NULL GROUP BY league
"""

FEED_SUMMARY = league_summary(
    exact_totals_sql(f"{SCORED_SIDES} JOIN teams USING (team_id)", "team_id, season")
)

APPEARANCES = f"""
    SELECT match_id, side, team_id, opponent_id, match_date, season, goals, goals_against
    FROM {SCORED_SIDES}
"""

TEAM_SEASONS_BY_START_YEAR = f"""
    SELECT team_id, season - 1 AS season, count(*) AS matches_played,
           avg(goals) AS avg_goals_per_match
    FROM {SCORED_SIDES} GROUP BY ALL
"""

TEAM_RANKING = f"""
    SELECT league, team_id, count(*) AS matches_played,
           row_number() OVER (PARTITION BY league ORDER BY count(*) DESC, team_id)::INT
               AS rank_in_league
    FROM {SCORED_SIDES} JOIN {LEAGUE_MEMBERS} USING (team_id) GROUP BY league, team_id
"""
