"""Reference SQL, in DuckDB's dialect, for the model-input jobs that need no fitted model.

Each constant builds on the feature-table expressions of ``features_sql``
(the ``f`` common table expression) and states what the job of the same
name returns. Jobs that depend on a fitted model have no reference SQL.
"""

from __future__ import annotations

from formcast.plans.features_sql import FEATURE_CTES

_ELIGIBLE = "(SELECT * FROM f WHERE week >= 5 AND position IN ('QB', 'WR', 'RB', 'TE'))"

PREPARE_MODEL_INPUT_SQL = FEATURE_CTES + f"""
SELECT player_id, season, week, coalesce(home, 0) AS home, position, coalesce(offense_rank, 0) AS offense_rank,
  coalesce(defense_rank, 0) AS defense_rank, coalesce(depth_team, 0) AS depth_team,
  coalesce(seasonavg_total_fantasy_points, 0) AS seasonavg_total_fantasy_points,
  coalesce(last4avg_total_fantasy_points, 0) AS last4avg_total_fantasy_points,
  coalesce(lastweek_total_fantasy_points, 0) AS lastweek_total_fantasy_points,
  coalesce(n_players_out, 0) AS n_players_out, coalesce(n_starters_out, 0) AS n_starters_out,
  coalesce(n_second_string_out, 0) AS n_second_string_out, coalesce(offensive_line_out, 0) AS offensive_line_out,
  coalesce(qb_out, 0) AS qb_out, coalesce(total_fantasy_points, 0) AS total_fantasy_points
FROM {_ELIGIBLE}
"""

ELIGIBLE_SEGMENTS_SQL = FEATURE_CTES + f"""
SELECT season, position, count(*) AS n_rows, count(DISTINCT player_id) AS n_players FROM {_ELIGIBLE} GROUP BY season, position
"""

ELIGIBLE_POSITION_SHARES_SQL = FEATURE_CTES + f"""
SELECT position, count(*) AS n, round_even(100.0 * count(*) / sum(count(*)) OVER (), 2) AS pct
FROM {_ELIGIBLE} GROUP BY position
"""

SEGMENT_BASELINE_RMSE_SQL = FEATURE_CTES + f"""
SELECT season, position, count(*) AS n,
  sqrt(avg((total_fantasy_points - total_fantasy_points_exp) * (total_fantasy_points - total_fantasy_points_exp))) AS baseline_rmse
FROM {_ELIGIBLE}
WHERE total_fantasy_points IS NOT NULL AND total_fantasy_points_exp IS NOT NULL
GROUP BY season, position
"""

BASELINE_RMSE_SQL = FEATURE_CTES + f"""
SELECT CASE grouping(season, position) WHEN 0 THEN 'segment' WHEN 2 THEN 'position' ELSE 'overall' END AS level,
  season, position, count(*) AS n,
  sqrt(avg((total_fantasy_points - total_fantasy_points_exp) * (total_fantasy_points - total_fantasy_points_exp))) AS baseline_rmse
FROM {_ELIGIBLE}
WHERE total_fantasy_points IS NOT NULL AND total_fantasy_points_exp IS NOT NULL
GROUP BY GROUPING SETS ((season, position), (position), ())
"""
