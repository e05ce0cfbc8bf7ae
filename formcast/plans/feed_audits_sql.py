"""Reference SQL for the feed audits, in DuckDB's dialect.

Over the feeds registered as views under their names, each ``*_SQL``
constant states what the job of the same name returns.
"""

from __future__ import annotations

from formcast.plans.features_sql import FEATURE_CTES

TEAM_GAME_STATS_CONFLICTS_SQL = FEATURE_CTES + """
SELECT * FROM (
  SELECT *, COUNT(*) OVER (PARTITION BY season, posteam, week, game_id) AS n_versions FROM tg
) WHERE n_versions > 1
"""

_INJURY_REST = (
    "game_type, position, full_name, first_name, last_name, report_primary_injury, "
    "report_secondary_injury, report_status, practice_primary_injury, practice_secondary_injury, "
    "practice_status"
)

LATEST_INJURY_REPORTS_SQL = FEATURE_CTES + f"""
, ranked AS (
  SELECT *,
    ROW_NUMBER() OVER (
      PARTITION BY season, week, team, gsis_id
      ORDER BY date_modified DESC NULLS LAST,
        {", ".join(f"{c} DESC NULLS LAST" for c in _INJURY_REST.split(", "))}
    ) AS rn,
    COUNT(*) OVER (PARTITION BY season, week, team, gsis_id) AS n_reports
  FROM inj WHERE gsis_id IS NOT NULL
)
SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
UNION ALL
SELECT *, COUNT(*) AS n_reports FROM inj WHERE gsis_id IS NULL GROUP BY ALL
"""

MULTI_SLOT_DEPTH_LISTINGS_SQL = FEATURE_CTES + """
SELECT season, week, gsis_id, COUNT(*) AS n_slots, list_sort(list(depth_team)) AS slots
FROM odc WHERE gsis_id IS NOT NULL
GROUP BY season, week, gsis_id
HAVING COUNT(*) > 1
"""
