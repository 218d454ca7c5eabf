"""Shared warehouse views in DuckDB SQL.

Each package's ``duckdb_sql`` module builds on these to define reference queries that favour
simplicity over scalability. The tests compare the Spark jobs against those queries.
"""


def strict_int(expr: str) -> str:
    """Return SQL that parses an optional sign and ASCII digits as a 32-bit integer, else null."""
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS INT) END"


def appearances_sql(matches: str) -> str:
    """Return SQL that expands each row of ``matches`` into a home and an away appearance."""
    return f"""(
        SELECT *, CASE WHEN goals > goals_against THEN 3
                       WHEN goals = goals_against THEN 1 ELSE 0 END AS points
        FROM (
            SELECT *, 'home' AS side, home_team_id AS team_id, away_team_id AS opponent_id,
                   home_score AS goals, away_score AS goals_against
            FROM {matches}
            UNION ALL
            SELECT *, 'away', away_team_id, home_team_id, away_score, home_score FROM {matches}
        )
    )"""


def scored_reports_sql(reports: str) -> str:
    """Return SQL that selects the ``reports`` with both scores and a kick-off time."""
    return f"""(
        SELECT * REPLACE (coalesce(home_team_id, '') AS home_team_id,
                          coalesce(away_team_id, '') AS away_team_id),
               {SEASON} AS season
        FROM {reports} WHERE {HAS_RESULT}
    )"""


SEASON = "(year(match_date) + (month(match_date) >= 8)::INT)::INT"
HAS_RESULT = (
    "home_score IS NOT NULL AND away_score IS NOT NULL AND match_date IS NOT NULL"
)

FIRST_REPORTS = """(
    FROM match_results QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY received_at) = 1
)"""

LATEST_REPORTS = """(
    FROM match_results
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY received_at DESC) = 1
)"""

SCORED_REPORTS = scored_reports_sql("match_results")
SCORED_SIDES = appearances_sql(SCORED_REPORTS)

PLAYED_MATCHES = f"""(
    SELECT *, {SEASON} AS season FROM {LATEST_REPORTS}
    WHERE {HAS_RESULT} AND home_team_id <> away_team_id
)"""
PLAYED_SIDES = appearances_sql(PLAYED_MATCHES)

LEAGUE_MEMBERS = "(SELECT team_id, league FROM teams WHERE league IS NOT NULL)"

LEAGUE_MATCHES = f"""(
    SELECT m.*, home.league FROM {PLAYED_MATCHES} m
    JOIN teams home ON home.team_id = m.home_team_id
    JOIN teams away ON away.team_id = m.away_team_id AND away.league = home.league
)"""
LEAGUE_SIDES = appearances_sql(LEAGUE_MATCHES)

CHECKED_MATCH_LINES = f"""(
    SELECT *, CASE WHEN date_year = 2147483647 AND date_month >= 8 THEN -2147483648
                   ELSE date_year::BIGINT + (date_month >= 8)::INT END::INT AS season,
           CASE WHEN len(f) < 6 THEN 'short_line'
                WHEN home_score IS NULL THEN 'bad_home_score'
                WHEN away_score IS NULL THEN 'bad_away_score'
                WHEN date_year IS NULL OR date_month IS NULL THEN 'bad_date' END AS reason
    FROM (
        SELECT *, f[2] AS home_team_id, f[3] AS away_team_id,
               {strict_int("f[4]")} AS home_score, {strict_int("f[5]")} AS away_score,
               {strict_int("string_split(f[6], '-')[1]")} AS date_year,
               {strict_int("string_split(f[6], '-')[2]")} AS date_month
        FROM (SELECT *, string_split(line, ',') AS f FROM match_lines)
    )
)"""
VALID_MATCH_LINES = (
    f"(FROM {CHECKED_MATCH_LINES} WHERE line_no <> 1 AND reason IS NULL)"
)

TEAM_EXPORT = r"""(
    SELECT file_name, line_no,
           f[1] AS team_id, f[2] AS name, f[3] AS city, f[4] AS league, f[5] AS coach
    FROM (
        SELECT *, list_transform(
            regexp_extract_all(line || ',', '("(?:[^"\\]|\\.|"")*"|[^,]*),', 1),
            lambda field: nullif(
                CASE WHEN starts_with(field, '"')
                     THEN regexp_replace(field[2:-2], '[\\"](.)', '\1', 'g') ELSE field END, '')
        ) AS f
        FROM team_lines WHERE line_no <> 1 AND trim(line, ' ') <> ''
    )
)"""

SEASON_ARCHIVE = rf"""(
    SELECT nullif(nullif(f[1], ''), '\N') AS team_id, nullif(nullif(f[2], ''), '\N') AS season,
           {strict_int("f[3]")} AS matches_played,
           CASE WHEN regexp_full_match(f[4], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     AND isfinite(TRY_CAST(f[4] AS DOUBLE))
                THEN TRY_CAST(f[4] AS DOUBLE) END AS avg_goals_per_match,
           matches_played * avg_goals_per_match AS total_goals
    FROM (
        SELECT string_split(line, chr(9)) AS f FROM season_archive_lines
        WHERE trim(line, ' ' || chr(9)) <> ''
    )
)"""
