"""DuckDB SQL reference implementations of the closed-form models, used in tests."""

from touchline.operators.duckdb_sql import SCORED_SIDES

# Use integer sums to keep the slope exact; regr_slope loses precision on extreme scores.
SCORING_TRENDS = f"""
    SELECT team_id, seasons, CASE WHEN abs(gradient) > 1e-9 THEN gradient ELSE 0 END AS slope,
           next_season, CASE WHEN abs(ahead) > 1e-9 THEN ahead ELSE 0 END AS projected_avg_goals
    FROM (
        SELECT team_id, count(DISTINCT season)::INT AS seasons, max(season) + 1 AS next_season,
               (count(*) * sum(goals::BIGINT * season) - sum(goals) * sum(season))
                   / (count(*) * sum(season * season) - sum(season) * sum(season)) AS gradient,
               avg(goals) + gradient * (next_season - avg(season)) AS ahead
        FROM {SCORED_SIDES} GROUP BY team_id HAVING seasons >= 3
    )
"""
