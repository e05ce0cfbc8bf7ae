"""Reference SQL for the player role and season total jobs, in DuckDB's dialect."""

from __future__ import annotations

from formcast.plans.features_sql import FEATURE_CTES

PLAYER_USAGE_SHARES_SQL = FEATURE_CTES + """
, played AS (SELECT DISTINCT * FROM ws WHERE week <= 18),
club AS (
  SELECT season, week, game_id, posteam,
    coalesce(sum(rec_attempt), 0) AS ct, coalesce(sum(rush_attempt), 0) AS cr
  FROM played GROUP BY ALL
),
own AS (
  SELECT season, week, game_id, posteam, player_id,
    coalesce(sum(rec_attempt), 0) AS t, coalesce(sum(rush_attempt), 0) AS r
  FROM played WHERE player_id IS NOT NULL AND player_id <> '00-0000000' GROUP BY ALL
),
games AS (SELECT * FROM own JOIN club USING (season, week, game_id, posteam))
SELECT g.season, g.week, g.game_id, g.posteam, g.player_id,
  t / nullif(ct, 0) AS target_share, r / nullif(cr, 0) AS rush_share,
  (SELECT sum(t) / nullif(sum(ct), 0) FROM games p
   WHERE p.season = g.season AND p.player_id = g.player_id AND p.week < g.week) AS prior_target_share,
  (SELECT sum(r) / nullif(sum(cr), 0) FROM games p
   WHERE p.season = g.season AND p.player_id = g.player_id AND p.week < g.week) AS prior_rush_share
FROM games g
"""

SEASON_POINTS_OVER_EXPECTED_SQL = FEATURE_CTES + """
, played AS (
  SELECT DISTINCT * FROM ws WHERE week <= 18 AND player_id IS NOT NULL AND player_id <> '00-0000000'
),
positions AS (
  SELECT season, player_id, position,
    row_number() OVER (PARTITION BY season, player_id ORDER BY count(*) DESC, position) AS place
  FROM played WHERE position IS NOT NULL GROUP BY season, player_id, position
),
totals AS (
  SELECT season, player_id, count(DISTINCT game_id) AS games,
    coalesce(sum(total_fantasy_points), 0) AS total_points,
    sum(total_fantasy_points - total_fantasy_points_exp) AS points_over_expected
  FROM played GROUP BY season, player_id
)
SELECT season, player_id, position, games, total_points, points_over_expected,
  CASE WHEN position IS NOT NULL THEN
    dense_rank() OVER (PARTITION BY season, position ORDER BY round(total_points, 6) DESC) END AS position_rank
FROM totals LEFT JOIN (SELECT * FROM positions WHERE place = 1) USING (season, player_id)
"""

POINTS_WHEN_STARTER_OUT_SQL = FEATURE_CTES + """
, played AS (
  SELECT DISTINCT * FROM ws
  WHERE week <= 18 AND position IN ('QB', 'WR', 'RB', 'TE') AND player_id <> '00-0000000' AND total_fantasy_points IS NOT NULL
),
formed AS (
  SELECT g.*, (SELECT avg(total_fantasy_points) FROM played p
    WHERE p.season = g.season AND p.player_id = g.player_id AND p.week < g.week) AS form
  FROM played g
),
slots AS (
  SELECT season, week, gsis_id, try_cast(depth_team AS INTEGER) AS slot FROM depth_charts WHERE formation = 'Offense'
),
marked AS (
  SELECT f.position, f.total_fantasy_points AS points, f.form,
    (SELECT min(slot) FROM slots s WHERE s.season = f.season AND s.week = f.week AND s.gsis_id = f.player_id) AS depth_team,
    EXISTS (SELECT 1 FROM injuries i JOIN slots s USING (season, week, gsis_id)
      WHERE i.season = f.season AND i.week = f.week AND i.team = f.posteam AND i.position = f.position
        AND i.report_status = 'Out' AND s.slot = 1 AND i.gsis_id <> f.player_id) AS starter_out
  FROM formed f WHERE form IS NOT NULL
)
SELECT position, depth_team, starter_out, count(*) AS n, avg(points) AS mean_points, avg(points - form) AS mean_difference
FROM marked GROUP BY position, depth_team, starter_out
"""
