"""DuckDB reference queries that fully recompute the maintenance jobs' results for the tests."""

from touchline.operators.duckdb_sql import (
    FIRST_REPORTS,
    LATEST_REPORTS,
    SCORED_SIDES,
    TEAM_EXPORT,
    appearances_sql,
    scored_reports_sql,
)

MERGED_TOTALS = f"""
    SELECT team_id, season, sum(s.goals)::BIGINT AS goals, count(*) AS matches,
           avg(s.goals) AS avg_goals_per_match,
           CASE WHEN min(received_at) >= TIMESTAMP '2024-01-01' THEN 'inserted'
                WHEN max(received_at) >= TIMESTAMP '2024-01-01' THEN 'updated'
                ELSE 'kept' END AS action
    FROM {SCORED_SIDES} s GROUP BY team_id, season
"""

BACKFILLED_SEASONS = f"""
    SELECT team_id, season, count(*) AS matches_played, avg(goals) AS avg_goals_per_match,
           max(max(received_at)) OVER (PARTITION BY season) >= TIMESTAMP '2024-09-01' AS rebuilt
    FROM {SCORED_SIDES} GROUP BY team_id, season
"""

UPSERTED_MATCHES = f"""
    SELECT latest.*,
           CASE WHEN earliest.received_at >= TIMESTAMP '2024-01-01' THEN 'inserted'
                WHEN earliest.received_at < latest.received_at THEN 'updated'
                ELSE 'kept' END AS action
    FROM {LATEST_REPORTS} latest JOIN {FIRST_REPORTS} earliest USING (match_id)
"""

CORRECTED_TOTALS = f"""
    SELECT team_id, season, count(*) FILTER (direction = 1) AS matches,
           coalesce(sum(own) FILTER (direction = 1), 0)::BIGINT AS goals,
           sum(direction)::BIGINT AS matches_change, sum(direction * own)::BIGINT AS goals_change
    FROM (
        SELECT team_id, season, goals::BIGINT AS own, -1 AS direction
        FROM {appearances_sql(scored_reports_sql(FIRST_REPORTS))}
        UNION ALL
        SELECT team_id, season, goals, 1 FROM {appearances_sql(scored_reports_sql(LATEST_REPORTS))}
    )
    GROUP BY team_id, season HAVING matches_change <> 0 OR goals_change <> 0
"""

UPSERTED_TEAMS = f"""
    WITH exported AS (
        FROM {TEAM_EXPORT} WHERE team_id <> 'team_id'
        QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY file_name DESC, line_no DESC) = 1
    )
    SELECT e.team_id, e.name, e.city, e.league, e.coach, t.league AS previous_league,
           CASE WHEN t.team_id IS NULL THEN 'inserted'
                WHEN [e.name, e.city, e.league, e.coach]
                     IS NOT DISTINCT FROM [t.name, t.city, t.league, t.coach] THEN 'unchanged'
                ELSE 'updated' END AS action
    FROM exported e LEFT JOIN teams t ON t.team_id = e.team_id
    UNION ALL
    SELECT *, league, 'kept' FROM teams WHERE team_id NOT IN (SELECT team_id FROM exported)
"""

VERSION_HISTORY = """
    SELECT match_id, row_number() OVER versions::INT AS version, home_team_id, away_team_id,
           home_score, away_score, match_date, attendance,
           received_at AS valid_from, lead(received_at) OVER versions AS valid_to
    FROM (
        SELECT *, (home_team_id, away_team_id, home_score, away_score, match_date, attendance) AS v
        FROM (SELECT DISTINCT * FROM match_results)
        QUALIFY v IS DISTINCT FROM lag(v) OVER (PARTITION BY match_id ORDER BY received_at)
    )
    WINDOW versions AS (PARTITION BY match_id ORDER BY received_at)
"""

_MONTHS = "(SELECT DISTINCT date_trunc('month', received_at)::DATE AS edition FROM match_results)"
_MONTHLY_SNAPSHOTS = f"""(
    FROM {_MONTHS} JOIN match_results ON received_at < edition + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY edition, match_id ORDER BY received_at DESC) = 1
)"""

MONTHLY_RESTATEMENTS = f"""
    WITH figures AS (
        SELECT league, season, edition, count(*) AS sides, sum(goals)::BIGINT AS scored
        FROM {appearances_sql(scored_reports_sql(_MONTHLY_SNAPSHOTS))} JOIN teams USING (team_id)
        WHERE league IS NOT NULL GROUP BY ALL
    ), filled AS (
        SELECT league, season, edition AS month_start, coalesce(sides, 0) AS appearances,
               coalesce(scored, 0) AS goals
        FROM (FROM (SELECT DISTINCT league, season FROM figures), {_MONTHS})
        LEFT JOIN figures USING (league, season, edition)
    )
    SELECT *, goals / nullif(appearances / 2, 0) AS avg_goals_per_match,
           appearances - lag(appearances, 1, 0) OVER editions AS appearances_change,
           goals - lag(goals, 1, 0) OVER editions AS goals_change
    FROM filled WINDOW editions AS (PARTITION BY league, season ORDER BY month_start)
    QUALIFY appearances_change <> 0 OR goals_change <> 0
"""
