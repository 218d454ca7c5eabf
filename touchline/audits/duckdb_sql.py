"""DuckDB reference queries used to test the audits."""

from string import ascii_lowercase, ascii_uppercase

from touchline.maintenance.duckdb_sql import UPSERTED_TEAMS
from touchline.operators.duckdb_sql import (
    CHECKED_MATCH_LINES,
    LATEST_REPORTS,
    LEAGUE_MEMBERS,
    PLAYED_SIDES,
    SCORED_REPORTS,
    SCORED_SIDES,
    appearances_sql,
    scored_reports_sql,
)
from touchline.schemas import MATCH_HEADER

LINE_RECONCILIATION = f"""
    SELECT file_name, count(*) AS line_count,
           count(*) FILTER (line_no <> 1 AND trim(line, ' ') = '') AS blank_lines,
           count(*) FILTER (line_no <> 1 AND reason IS NULL) AS valid_lines,
           count(*) FILTER (line_no <> 1) - blank_lines - valid_lines AS rejected_lines,
           bool_or(line_no = 1 AND line IN ('{MATCH_HEADER}', chr(65279) || '{MATCH_HEADER}'))
               AS header_ok,
           bool_or(line_no = 1 AND reason IS NULL) AS first_match_lost
    FROM {CHECKED_MATCH_LINES} GROUP BY file_name
"""

DUPLICATE_MATCHES = """
    SELECT match_id, count(*) AS row_count, count(DISTINCT received_at) AS deliveries,
           count(DISTINCT (home_team_id, away_team_id, home_score, away_score, match_date,
                           attendance)) AS variants,
           CASE WHEN variants > 1 THEN 'changed' WHEN deliveries > 1 THEN 'resent'
                ELSE 'copied' END AS kind,
           min(received_at) AS first_received, max(received_at) AS last_received
    FROM match_results GROUP BY match_id HAVING row_count > 1
"""

ARRIVAL_DELAYS = f"""
    SELECT date_trunc('month', match_date)::DATE AS month_start, count(*) AS matches,
           count(*) FILTER (delay > 168) AS late_matches, median(delay) AS median_delay_hours,
           max(delay) AS max_delay_hours
    FROM (
        SELECT *, (epoch_us(received_at) - epoch_us(match_date)) / 3.6e9 AS delay
        FROM {SCORED_REPORTS}
        QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY received_at) = 1
    )
    GROUP BY ALL
"""

_FAILURE_CONDITIONS = {
    "missing_team": "nullif(home_team_id, '') IS NULL OR nullif(away_team_id, '') IS NULL",
    "unknown_team": """
        home_team_id <> '' AND home_team_id NOT IN (SELECT team_id FROM teams)
        OR away_team_id <> '' AND away_team_id NOT IN (SELECT team_id FROM teams)""",
    "self_match": "nullif(home_team_id, '') = away_team_id",
    "missing_score": "home_score IS NULL OR away_score IS NULL",
    "negative_score": "least(home_score, away_score) < 0",
    "missing_date": "match_date IS NULL",
    "received_early": "received_at < match_date",
    "missing_attendance": "attendance IS NULL",
    "negative_attendance": "attendance < 0",
}

RULE_FAILURES = " UNION ALL ".join(f"""
    SELECT '{rule}' AS rule, count(*) FILTER ({condition}) AS failed_rows,
           failed_rows / nullif(count(*), 0) AS failed_share
    FROM match_results
    """ for rule, condition in _FAILURE_CONDITIONS.items())

DOUBLE_BOOKINGS = f"""
    SELECT team_id, match_day, count(*) AS matches, min(match_date) AS first_kickoff,
           min(gap) // 60000000 AS min_gap_minutes
    FROM (
        SELECT *, match_date::DATE AS match_day, epoch_us(match_date) - lag(epoch_us(match_date))
            OVER (PARTITION BY team_id, match_date::DATE ORDER BY match_date) AS gap
        FROM {PLAYED_SIDES}
    )
    GROUP BY ALL HAVING count(*) > 1
"""

_NORMALIZED_ID = (
    f"translate(trim(team_id, ' '), '{ascii_uppercase}', '{ascii_lowercase}')"
)

DROPPED_TEAMS = f"""
    WITH mentioned AS (
        SELECT team_id, count(*) AS mentions, {_NORMALIZED_ID} AS folded
        FROM (SELECT unnest([home_team_id, away_team_id]) AS team_id FROM match_results)
        WHERE team_id IS NOT NULL GROUP BY team_id
    )
    SELECT team_id, 'unknown_team' AS problem, mentions,
           (SELECT min(team_id) FROM teams WHERE {_NORMALIZED_ID} = folded) AS suggested_team_id
    FROM mentioned ANTI JOIN teams USING (team_id)
    UNION ALL
    SELECT team_id, 'no_matches', 0, NULL FROM teams ANTI JOIN mentioned USING (team_id)
    UNION ALL
    SELECT team_id, 'no_league', mentions, NULL FROM teams JOIN mentioned USING (team_id)
    WHERE league IS NULL
"""

RECONCILED_TOTALS = f"""
    SELECT own.league, count(*) AS appearances, count(*) // 2 AS reported_matches,
           sum(goals) / (count(*) / 2) AS reported_avg_goals,
           count(*) FILTER (side = 'home' AND other.league = own.league) AS inside_matches,
           count(*) FILTER (other.league IS DISTINCT FROM own.league) AS outside_matches,
           avg(goals::BIGINT + goals_against) FILTER (other.league = own.league) AS inside_avg_goals
    FROM {SCORED_SIDES} s JOIN {LEAGUE_MEMBERS} own ON own.team_id = s.team_id
    LEFT JOIN teams other ON other.team_id = s.opponent_id
    GROUP BY own.league
"""

REALIGNMENT = f"""
    WITH moves AS (
        SELECT previous_league AS was, league AS now, count(s.team_id) AS played
        FROM ({UPSERTED_TEAMS}) r LEFT JOIN {SCORED_SIDES} s ON s.team_id = r.team_id
        GROUP BY r.team_id, was, now
    )
    SELECT league, count(*) FILTER (was IS DISTINCT FROM league) AS teams_joined,
           count(*) FILTER (now IS DISTINCT FROM league) AS teams_left,
           coalesce(sum(played) FILTER (was = league), 0)::BIGINT // 2 AS matches_before,
           coalesce(sum(played) FILTER (now = league), 0)::BIGINT // 2 AS matches_after
    FROM (SELECT *, unnest(list_distinct([was, now])) AS league FROM moves) GROUP BY league
"""

# DuckDB computes edit distance on bytes, so map each pair's characters to single bytes first.
SIMILAR_TEAMS = """
    WITH cleaned AS (
        SELECT team_id, lower(trim(name, ' ')) AS name, lower(trim(city, ' ')) AS city FROM teams
    )
    SELECT team_a, team_b, city, edits
    FROM (
        SELECT a.team_id AS team_a, b.team_id AS team_b, city,
               array_to_string(list_distinct(string_split(a.name || b.name, '')), '') AS letters,
               array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS narrow,
               levenshtein(translate(a.name, letters, narrow),
                           translate(b.name, letters, narrow))::INT AS edits
        FROM cleaned a JOIN cleaned b USING (city)
        WHERE a.team_id < b.team_id AND city <> '' AND a.name <> '' AND b.name <> ''
    )
    WHERE edits <= 2
"""

OVERCOUNT = f"""
    SELECT league, count(*) FILTER (NOT latest) // 2 AS reported_matches,
           count(*) FILTER (latest) // 2 AS current_matches,
           2 * avg(goals) FILTER (NOT latest) AS reported_avg_goals,
           2 * avg(goals) FILTER (latest) AS current_avg_goals
    FROM (
        SELECT team_id, goals, false AS latest FROM {SCORED_SIDES}
        UNION ALL
        SELECT team_id, goals, true FROM {appearances_sql(scored_reports_sql(LATEST_REPORTS))}
    )
    JOIN {LEAGUE_MEMBERS} USING (team_id) GROUP BY league
"""

INFERRED_LEAGUES = f"""
    SELECT s.team_id, league AS suggested_league, count(*) AS matches,
           count(*) / sum(count(*)) OVER (PARTITION BY s.team_id) AS share
    FROM {PLAYED_SIDES} s JOIN {LEAGUE_MEMBERS} opponent ON opponent.team_id = s.opponent_id
    WHERE s.team_id NOT IN (SELECT team_id FROM {LEAGUE_MEMBERS})
    GROUP BY s.team_id, league
    QUALIFY row_number() OVER (PARTITION BY s.team_id ORDER BY count(*) DESC, league) = 1
"""
