"""Reference SQL for the matchup jobs, in DuckDB's dialect."""

from __future__ import annotations

from formcast.plans.features_sql import FEATURE_CTES

POSITION_POINTS_ALLOWED_SQL = FEATURE_CTES + """
, played AS (
  SELECT r.*, CASE WHEN split_part(game_id, '_', 3) = posteam THEN split_part(game_id, '_', 4)
                   ELSE split_part(game_id, '_', 3) END AS opponent
  FROM (SELECT DISTINCT * FROM ws WHERE week <= 18) r
),
allowed AS (
  SELECT g.season, g.week, g.game_id, g.opponent, p.position,
    coalesce((SELECT sum(total_fantasy_points) FROM played x
              WHERE x.season = g.season AND x.week = g.week AND x.game_id = g.game_id
                AND x.opponent = g.opponent AND x.position = p.position), 0) AS points_allowed
  FROM (SELECT DISTINCT season, week, game_id, opponent FROM played) g
  CROSS JOIN (VALUES ('QB'), ('RB'), ('TE'), ('WR')) p(position)
),
averaged AS (
  SELECT *, avg(points_allowed) OVER (
    PARTITION BY season, opponent, position ORDER BY week RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
  ) AS seasonavg_points_allowed FROM allowed
)
SELECT *, CASE WHEN seasonavg_points_allowed IS NOT NULL THEN dense_rank() OVER (
    PARTITION BY season, week, position ORDER BY round(seasonavg_points_allowed, 8) NULLS LAST
  ) END AS position_defense_rank
FROM averaged
"""
