"""DuckDB reference queries used to test the exact statistics."""

from touchline.operators.duckdb_sql import (
    LEAGUE_SIDES,
    LEAGUE_MEMBERS,
    PLAYED_MATCHES,
    PLAYED_SIDES,
    SCORED_SIDES,
    SEASON_ARCHIVE,
)

FINAL_STANDINGS = f"""
    SELECT *, row_number() OVER (
        PARTITION BY league, season
        ORDER BY points DESC, goals_for - goals_against DESC, goals_for DESC, team_id
    )::INT AS position
    FROM (
        SELECT league, season, team_id, count(*) AS played,
               count(*) FILTER (s.points = 3) AS wins, count(*) FILTER (s.points = 1) AS draws,
               count(*) FILTER (s.points = 0) AS losses, sum(goals)::BIGINT AS goals_for,
               sum(s.goals_against)::BIGINT AS goals_against, sum(s.points)::BIGINT AS points
        FROM {LEAGUE_SIDES} s GROUP BY ALL
    )
"""

MONTHLY_STANDINGS = f"""
    WITH sides AS (
        SELECT *, date_trunc('month', match_date)::DATE AS month_start FROM {LEAGUE_SIDES}
    )
    SELECT league, season, m.month_start, team_id, count(*) AS played,
           sum(s.points)::BIGINT AS points,
           (sum(goals) - sum(goals_against))::BIGINT AS goal_difference,
           row_number() OVER (
               PARTITION BY league, m.month_start
               ORDER BY sum(s.points) DESC, goal_difference DESC, sum(goals) DESC, team_id
           )::INT AS position
    FROM (SELECT DISTINCT league, season, month_start FROM sides) m
    JOIN sides s USING (league, season) WHERE s.month_start <= m.month_start
    GROUP BY league, season, m.month_start, team_id
"""

CHAMPIONS = f"""
    WITH standings AS ({FINAL_STANDINGS})
    SELECT league, season, a.team_id AS champion_id, b.team_id AS runner_up_id, a.points,
           a.points - b.points AS margin,
           row_number() OVER (PARTITION BY a.team_id ORDER BY season)::INT AS title_number
    FROM standings a JOIN standings b USING (league, season)
    WHERE a.position = 1 AND b.position = 2
"""

COMPETITIVE_BALANCE = f"""
    WITH standings AS ({FINAL_STANDINGS}), gaps AS (
        SELECT league, season, sum(abs(a.points - b.points)) AS gap
        FROM standings a JOIN standings b USING (league, season)
        WHERE a.team_id < b.team_id GROUP BY ALL
    )
    SELECT league, season, count(*) AS team_count, sum(points)::BIGINT AS total_points,
           gap / (team_count * total_points) AS gini, max(points) / total_points AS top_share
    FROM standings JOIN gaps USING (league, season) GROUP BY league, season, gap
"""

SEASON_ROLLUP = f"""
    SELECT CASE WHEN league IS NULL AND season IS NULL THEN 'all'
                WHEN league IS NULL THEN 'season'
                WHEN season IS NULL THEN 'league' ELSE 'league_season' END AS level,
           league, season, count(DISTINCT team_id) AS team_count, sum(s.goals)::BIGINT AS goals,
           count(*) // 2 AS total_matches, sum(s.goals) / (count(*) / 2) AS avg_goals_per_match
    FROM {SCORED_SIDES} s JOIN {LEAGUE_MEMBERS} USING (team_id)
    GROUP BY CUBE (league, season) HAVING count(*) > 0
"""

HOME_RECORDS = f"""
    SELECT league, season, count(*) AS matches,
           count(*) FILTER (home_score > away_score) AS home_wins,
           count(*) FILTER (home_score = away_score) AS draws,
           count(*) FILTER (home_score < away_score) AS away_wins,
           home_wins / matches AS home_win_share,
           avg(home_score) AS avg_home_goals, avg(away_score) AS avg_away_goals
    FROM {PLAYED_MATCHES} JOIN {LEAGUE_MEMBERS} ON team_id = home_team_id GROUP BY league, season
"""

_HEAD_TO_HEAD_AGGREGATES = """
    count(*) AS matches, count(*) FILTER (points = 3) AS a_wins,
    count(*) FILTER (points = 1) AS draws, count(*) FILTER (points = 0) AS b_wins,
    sum(goals)::BIGINT AS a_goals, sum(goals_against)::BIGINT AS b_goals
"""

LEAGUE_HEAD_TO_HEAD = f"""
    SELECT a.league AS league_a, b.league AS league_b, {_HEAD_TO_HEAD_AGGREGATES}
    FROM {PLAYED_SIDES} s
    JOIN teams a ON a.team_id = s.team_id JOIN teams b ON b.team_id = s.opponent_id
    WHERE a.league < b.league GROUP BY ALL
"""

TEAM_HEAD_TO_HEAD = f"""
    SELECT team_id AS team_a, opponent_id AS team_b, {_HEAD_TO_HEAD_AGGREGATES},
           max(match_date) AS last_meeting
    FROM {PLAYED_SIDES} WHERE team_id < opponent_id GROUP BY ALL
"""

BEST_ATTACKS = f"""
    SELECT league, season, row_number() OVER (
               PARTITION BY league, season
               ORDER BY sum(goals) / count(*) DESC, count(*) DESC, team_id
           )::INT AS position,
           team_id, count(*) AS matches_played, avg(goals) AS avg_goals_per_match
    FROM {SCORED_SIDES} JOIN {LEAGUE_MEMBERS} USING (team_id)
    GROUP BY league, season, team_id HAVING count(*) >= 5 QUALIFY position <= 3
"""

BIGGEST_WINS = f"""
    SELECT league, row_number() OVER (
               PARTITION BY league
               ORDER BY goals::BIGINT - goals_against DESC, goals DESC, match_date, match_id
           )::INT AS position,
           match_id, match_date, team_id AS winner_id, opponent_id AS loser_id,
           goals AS winner_score, goals_against AS loser_score,
           goals::BIGINT - goals_against AS margin
    FROM {PLAYED_SIDES} JOIN {LEAGUE_MEMBERS} USING (team_id) WHERE points = 3 QUALIFY position <= 5
"""

SCORELINES = f"""
    SELECT season, home_score, away_score, count(*) AS matches,
           count(*) / sum(count(*)) OVER (PARTITION BY season) AS share
    FROM {PLAYED_MATCHES} GROUP BY season, home_score, away_score
"""

CAREER_TOTALS = f"""
    SELECT team_id, sum(archived)::BIGINT AS archive_matches, sum(recent)::BIGINT AS recent_matches,
           sum(total_goals) AS goals,
           goals / nullif(archive_matches + recent_matches, 0) AS avg_goals_per_match
    FROM (
        SELECT team_id, matches_played AS archived, 0 AS recent, total_goals FROM {SEASON_ARCHIVE}
        WHERE team_id IS NOT NULL AND total_goals IS NOT NULL
        UNION ALL
        SELECT team_id, 0, 1, goals FROM {SCORED_SIDES}
    )
    GROUP BY team_id
"""

SEASON_CHANGES = f"""
    WITH totals AS (
        SELECT team_id, season, count(*) AS n, sum(goals) AS total FROM {SCORED_SIDES} GROUP BY ALL
    )
    SELECT team_id, t.season, t.n AS matches_played, t.total / t.n AS avg_goals_per_match,
           max(p.total / p.n) FILTER (p.season = t.season - 1) AS previous_avg,
           avg_goals_per_match - previous_avg AS avg_change,
           sum(p.total) / sum(p.n) AS three_season_avg
    FROM totals t JOIN totals p USING (team_id) WHERE p.season BETWEEN t.season - 2 AND t.season
    GROUP BY team_id, t.season, t.n, t.total
"""

SCHEDULE_STRENGTH = f"""
    WITH sides AS (
        SELECT *, (sum(points) OVER whole - sum(points) OVER mutual)
                  / nullif(count(*) OVER whole - count(*) OVER mutual, 0) AS against_others
        FROM {PLAYED_SIDES}
        WINDOW whole AS (PARTITION BY team_id, season),
               mutual AS (PARTITION BY team_id, season, opponent_id)
    )
    SELECT own.team_id, own.season, count(*) AS matches, avg(own.points) AS points_per_match,
           avg(opponent.against_others) AS opponent_strength
    FROM sides own JOIN sides opponent USING (match_id) WHERE own.side <> opponent.side GROUP BY ALL
"""

RECENT_FORM = f"""
    SELECT team_id, match_id, row_number() OVER played AS match_number,
           array_to_string(list(['L', 'D', '', 'W'][points + 1]) OVER last_five, '') AS form,
           sum(points) OVER last_five::INT AS form_points,
           avg(goals) OVER last_five AS form_avg_goals
    FROM {PLAYED_SIDES}
    WINDOW played AS (PARTITION BY team_id ORDER BY match_date, match_id),
           last_five AS (PARTITION BY team_id ORDER BY match_date, match_id ROWS 4 PRECEDING)
"""

LONGEST_STREAKS = f"""
    WITH numbered AS (
        SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY match_date, match_id) AS n
        FROM {PLAYED_SIDES}
    ), ahead AS (
        SELECT team_id, n, match_date, max(n) OVER later + 1 AS past_end,
               coalesce(min(n) FILTER (points <> 3) OVER later, past_end) - n AS winning,
               coalesce(min(n) FILTER (points = 0) OVER later, past_end) - n AS unbeaten,
               coalesce(min(n) FILTER (points <> 0) OVER later, past_end) - n AS losing
        FROM numbered WINDOW later AS (PARTITION BY team_id ORDER BY n DESC)
    )
    SELECT team_id, max(winning) AS longest_winning, max(unbeaten) AS longest_unbeaten,
           max(losing) AS longest_losing,
           first(match_date ORDER BY winning DESC, n) FILTER (winning > 0) AS winning_from
    FROM ahead GROUP BY team_id
"""

RESULTS_BY_REST = f"""
    SELECT rest_days, count(*) AS appearances, avg(goals) AS avg_goals,
           avg(points) AS points_per_match
    FROM (
        SELECT *, (match_date::DATE - lag(match_date::DATE) OVER (
            PARTITION BY team_id, season ORDER BY match_date, match_id))::INT AS rest_days
        FROM {PLAYED_SIDES}
    )
    WHERE rest_days IS NOT NULL GROUP BY ALL
"""

DERBIES = f"""
    WITH cities AS (SELECT team_id, lower(trim(city, ' ')) AS city FROM teams)
    SELECT a.city, count(DISTINCT match_id) AS derbies, count(DISTINCT s.team_id) AS team_count,
           avg(goals::BIGINT + goals_against) AS avg_goals,
           avg(attendance) FILTER (attendance >= 0) AS avg_attendance
    FROM {PLAYED_SIDES} s
    JOIN cities a ON a.team_id = s.team_id JOIN cities b ON b.team_id = s.opponent_id
    WHERE a.city = b.city AND a.city <> '' GROUP BY ALL
"""

HOME_ATTENDANCE = f"""
    SELECT home_team_id AS team_id, season, count(*) AS home_matches,
           count(crowd) AS counted_matches, sum(crowd)::BIGINT AS total_attendance,
           median(crowd::DOUBLE) AS median_attendance, max(crowd) AS max_attendance
    FROM (SELECT *, CASE WHEN attendance >= 0 THEN attendance END AS crowd FROM {PLAYED_MATCHES})
    GROUP BY ALL
"""

ATTENDANCE_OUTLIERS = f"""
    SELECT *, median(abs(attendance - median_attendance)) OVER hosted AS median_deviation
    FROM (
        SELECT match_id, home_team_id AS team_id, season, attendance,
               median(attendance::DOUBLE) OVER (PARTITION BY home_team_id, season)
                   AS median_attendance
        FROM {PLAYED_MATCHES} WHERE attendance >= 0
    )
    WINDOW hosted AS (PARTITION BY team_id, season)
    QUALIFY count(*) OVER hosted >= 5 AND median_deviation > 0
        AND abs(attendance - median_attendance) > 5 * median_deviation
"""

KICKOFF_SLOT_SUMMARY = f"""
    SELECT isodow(match_date)::INT AS weekday, hour(match_date)::INT AS kickoff_hour,
           count(*) AS matches, avg(crowd) AS avg_attendance, avg(crowd / usual) AS crowd_index
    FROM (
        SELECT *, CASE WHEN attendance > 0 THEN attendance END AS crowd,
               avg(crowd) OVER (PARTITION BY home_team_id) AS usual
        FROM {PLAYED_MATCHES}
    )
    GROUP BY ALL
"""
