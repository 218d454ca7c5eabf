"""Batch DuckDB SQL queries that compute the streaming jobs' expected final results for tests."""

from touchline.analytics.duckdb_sql import FINAL_STANDINGS
from touchline.operators.duckdb_sql import LEAGUE_MEMBERS, SCORED_REPORTS, SCORED_SIDES
from touchline.plans.duckdb_sql import TEAM_SEASONS, exact_totals_sql, league_summary

CURRENT_TEAM_SEASONS = TEAM_SEASONS

SUMMARY_BY_TEAM = league_summary(
    exact_totals_sql(f"{SCORED_SIDES} JOIN teams USING (team_id)", "team_id")
)

WEEKLY_GOALS = f"""
    SELECT league, week_start, count(*) FILTER (NOT late) AS matches,
           coalesce(sum(home_score::BIGINT + away_score) FILTER (NOT late), 0)::BIGINT AS goals,
           count(*) FILTER (late) AS late_rows
    FROM (
        SELECT *, date_trunc('week', match_date)::DATE AS week_start,
               received_at >= week_start + INTERVAL 14 DAY AS late
        FROM {SCORED_REPORTS} JOIN {LEAGUE_MEMBERS} ON team_id = home_team_id
    )
    GROUP BY ALL
"""

LIVE_STANDINGS = f"""
    SELECT league, season, team_id, played, points, goals_for - goals_against AS goal_difference,
           position
    FROM ({FINAL_STANDINGS})
"""

DISTINCT_REPORTS = "SELECT DISTINCT * EXCLUDE (received_at) FROM match_results"

ATTENDANCE_RECORDS = """
    SELECT *, max(attendance) OVER (
        PARTITION BY team_id ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS previous_record
    FROM (
        SELECT home_team_id AS team_id, received_at, max(attendance) AS attendance
        FROM match_results WHERE home_team_id IS NOT NULL AND attendance >= 0 GROUP BY ALL
    )
    QUALIFY attendance > previous_record
"""

BUSY_SPELLS = """
    WITH team_fixtures AS (
        SELECT DISTINCT unnest([home_team_id, away_team_id]) AS team_id, match_id, match_date
        FROM match_results WHERE match_date IS NOT NULL
    ), marked AS (
        SELECT *, match_date > lag(match_date) OVER (
            PARTITION BY team_id ORDER BY match_date, match_id) + INTERVAL 96 HOUR AS after_break
        FROM team_fixtures WHERE team_id IS NOT NULL
    )
    SELECT team_id, min(match_date) AS spell_start, max(match_date) AS spell_end,
           count(*) AS fixtures
    FROM (
        SELECT *, count(*) FILTER (after_break) OVER (
            PARTITION BY team_id ORDER BY match_date, match_id) AS spell
        FROM marked
    )
    GROUP BY team_id, spell HAVING count(*) >= 3
"""

RETURN_LEGS = """
    WITH fixtures AS (
        SELECT DISTINCT match_id, home_team_id, away_team_id, match_date FROM match_results
        WHERE home_team_id <> away_team_id
    )
    SELECT f.*, r.match_id AS return_match_id, r.match_date AS return_date
    FROM fixtures f
    JOIN fixtures r ON r.home_team_id = f.away_team_id AND r.away_team_id = f.home_team_id
    WHERE r.match_id <> f.match_id AND r.match_date > f.match_date
      AND r.match_date <= f.match_date + INTERVAL 504 HOUR
"""
