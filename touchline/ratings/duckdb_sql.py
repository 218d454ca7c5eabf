"""DuckDB reference queries for testing the ratings that can be expressed as recursive CTEs."""

from touchline.operators.duckdb_sql import PLAYED_SIDES

ELO_BY_SEASON = f"""
    WITH RECURSIVE sides AS (
        SELECT team_id, opponent_id, season, [0, 0.5, NULL, 1][points + 1]::DOUBLE AS result
        FROM {PLAYED_SIDES}
    ), rated (team_id, season, matches, rating_before, rating_after) AS (
        SELECT DISTINCT team_id, min(season) OVER () - 1, 0::BIGINT, 1500::DOUBLE, 1500::DOUBLE
        FROM sides
        UNION ALL
        SELECT own.team_id, own.season + 1, count(result), own.rating_after,
               own.rating_after + coalesce(least(20, 400 / count(result)) * sum(
                   result - 1 / (1 + pow(10, (other.rating_after - own.rating_after) / 400))), 0)
        FROM rated own
        LEFT JOIN sides s ON s.team_id = own.team_id AND s.season = own.season + 1
        LEFT JOIN rated other ON other.team_id = s.opponent_id
        WHERE own.season < (SELECT max(season) FROM sides)
        GROUP BY own.team_id, own.season, own.rating_after
    )
    SELECT * FROM rated WHERE matches > 0
"""

PAGERANK = f"""
    WITH RECURSIVE decided AS (
        SELECT team_id, opponent_id, points = 0 AS lost,
               count(*) FILTER (points = 0) OVER (PARTITION BY team_id) AS losses,
               count(*) OVER (PARTITION BY team_id) AS played,
               count(DISTINCT team_id) OVER () AS teams
        FROM {PLAYED_SIDES} WHERE points <> 1
    ), ranks (iteration, team_id, pagerank) AS (
        SELECT DISTINCT 0, team_id, 1 / teams FROM decided
        UNION ALL
        SELECT iteration + 1, opponent_id, 0.15 / teams + 0.85 * (
            sum(CASE WHEN lost THEN pagerank / losses ELSE 0 END)
            + sum(sum(CASE WHEN losses = 0 THEN pagerank / played ELSE 0 END)) OVER () / teams)
        FROM ranks JOIN decided USING (team_id) WHERE iteration < 20
        GROUP BY iteration, opponent_id, teams
    )
    SELECT team_id, pagerank FROM ranks WHERE iteration = 20
"""

CONNECTED_TEAM_GROUPS = f"""
    WITH RECURSIVE links AS (SELECT DISTINCT season, team_id, opponent_id FROM {PLAYED_SIDES}),
    reached (season, team_id, origin) AS (
        SELECT season, team_id, team_id FROM links GROUP BY ALL HAVING team_id < min(opponent_id)
        UNION
        SELECT season, opponent_id, origin FROM reached JOIN links USING (season, team_id)
        WHERE origin < opponent_id
    )
    SELECT *, count(*) OVER (PARTITION BY season, group_id) AS group_size
    FROM (SELECT season, team_id, min(origin) AS group_id FROM reached GROUP BY ALL)
"""

WIN_CHAINS = f"""
    WITH RECURSIVE wins AS (FROM {PLAYED_SIDES} WHERE points = 3),
    reached (season, team_id, source_id, distance) USING KEY (season, team_id) AS (
        SELECT season, team_id, team_id, 0 FROM wins GROUP BY season, team_id
        QUALIFY row_number() OVER (PARTITION BY season ORDER BY count(*) DESC, team_id) = 1
        UNION ALL
        SELECT DISTINCT w.season, w.opponent_id, r.source_id, r.distance + 1
        FROM reached r JOIN wins w ON w.season = r.season AND w.team_id = r.team_id
        ANTI JOIN recurring.reached seen ON seen.season = w.season AND seen.team_id = w.opponent_id
    )
    SELECT * FROM reached
"""
