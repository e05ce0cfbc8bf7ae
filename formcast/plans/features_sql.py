"""Reference SQL for the feature job and its audits, in DuckDB's dialect.

Each ``*_SQL`` constant states, over the four feeds registered as views
named ``weekly_stats``, ``depth_charts``, ``injuries`` and ``players``,
what the job of the same name returns. The tests run them in DuckDB over
small tables and compare with the Spark jobs. They are written in plain
SQL with window frames, joins and ``NOT EXISTS`` subqueries, independently
of the DataFrame code.
"""

from __future__ import annotations

from formcast.sources.schemas import (
    FEATURE_TABLE_COLUMNS,
    LOOKBACK_COLUMNS,
    ROLLED_MEASURES,
    TEAM_TOTAL_COLUMNS,
    WEEKLY_STATS_SCHEMA,
)

_WEEKLY_TEXT = "season, posteam, week, game_id, player_id, full_name, position"
_WEEKLY_DOUBLES = [f.name for f in WEEKLY_STATS_SCHEMA.fields if f.dataType.simpleString() == "double"]
_NAN_TO_NULL = ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in _WEEKLY_DOUBLES)


def _prior(measure: str, prefix: str, part: str, order: str) -> str:
    over = f"PARTITION BY {part} ORDER BY {order}"
    if prefix == "seasonavg":
        frame = f"({over} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        return (
            f"CASE WHEN count({measure}) OVER {frame} = count(*) OVER {frame} "
            f"THEN avg({measure}) OVER {frame} END AS {prefix}_{measure}"
        )
    if prefix == "last4avg":
        frame = f"({over} ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)"
        return f"CASE WHEN count({measure}) OVER {frame} = 4 THEN avg({measure}) OVER {frame} END AS {prefix}_{measure}"
    return f"lag({measure}) OVER ({over}) AS {prefix}_{measure}"


def _frames(measures, part: str, order: str) -> str:
    return ",\n  ".join(_prior(m, p, part, order) for p in ("seasonavg", "last4avg", "lastweek") for m in measures)


# Window orders: week, then tie-breakers, with NULLs first as in Spark's ascending order.
_CLUB_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in ("week", "game_id", "total_yards", "total_tds"))
_PLAYER_ORDER = ", ".join(
    f"{c} ASC NULLS FIRST"
    for c in ("week", "game_id", "posteam", "full_name", "position", "pass_attempt") + ROLLED_MEASURES + ("fumble_lost",)
)

# The chain of common table expressions every feature query starts from.
FEATURE_CTES = f"""
WITH ws AS (
  SELECT {_WEEKLY_TEXT}, {_NAN_TO_NULL}
  FROM weekly_stats WHERE season IN (2021, 2022, 2023)
),
tg0 AS (
  SELECT DISTINCT season, posteam, week, game_id, {", ".join(TEAM_TOTAL_COLUMNS)}
  FROM ws WHERE week <= 18
),
tg AS (
  SELECT season, posteam,
    CASE WHEN split_part(game_id, '_', 3) = posteam THEN split_part(game_id, '_', 4)
         ELSE split_part(game_id, '_', 3) END AS opponent,
    week, game_id, {", ".join(TEAM_TOTAL_COLUMNS)},
    pass_yards_gained_team + rush_yards_gained_team AS total_yards,
    pass_touchdown_team + rush_touchdown_team AS total_tds
  FROM tg0
),
off_form AS (
  SELECT season, posteam, week, game_id,
  {_frames(("total_yards", "total_tds"), "posteam, season", _CLUB_ORDER)}
  FROM tg
),
def_form AS (
  SELECT season, opponent, week,
  {_frames(("total_yards", "total_tds"), "opponent, season", _CLUB_ORDER)}
  FROM tg
),
off_rank AS (
  SELECT season, week, posteam, game_id, seasonavg_total_yards,
    CASE WHEN seasonavg_total_yards IS NOT NULL THEN
      dense_rank() OVER (PARTITION BY season, week ORDER BY seasonavg_total_yards DESC NULLS LAST) END
      ::INTEGER AS offense_rank
  FROM off_form
),
def_rank AS (
  SELECT season, week, opponent, seasonavg_total_yards,
    CASE WHEN seasonavg_total_yards IS NOT NULL THEN
      dense_rank() OVER (PARTITION BY season, week ORDER BY seasonavg_total_yards ASC NULLS LAST) END
      ::INTEGER AS defense_rank
  FROM def_form
),
pr AS (
  SELECT season, posteam, week, game_id, player_id, full_name, position, pass_attempt,
    {", ".join(ROLLED_MEASURES)}, rec_fumble_lost + rush_fumble_lost AS fumble_lost
  FROM ws
  WHERE week <= 18 AND player_id IS NOT NULL AND player_id <> '00-0000000'
),
prn AS (
  SELECT *, row_number() OVER (PARTITION BY player_id, season ORDER BY {_PLAYER_ORDER}) AS rn FROM pr
),
pl AS (
  SELECT * EXCLUDE (rn),
  {_frames(ROLLED_MEASURES, "player_id, season", "rn")}
  FROM prn
),
ctx AS (
  SELECT g.season, g.week, g.posteam, g.game_id, g.opponent,
    CASE WHEN split_part(g.game_id, '_', 3) = g.posteam THEN 0 ELSE 1 END AS home,
    o.offense_rank, d.defense_rank
  FROM (SELECT DISTINCT season, week, posteam, game_id, opponent FROM tg) g
  LEFT JOIN (SELECT season, week, posteam, min(offense_rank) AS offense_rank FROM off_rank GROUP BY ALL) o
    ON o.season = g.season AND o.week = g.week AND o.posteam = g.posteam
  LEFT JOIN (SELECT season, week, opponent, min(defense_rank) AS defense_rank FROM def_rank GROUP BY ALL) d
    ON d.season = g.season AND d.week = g.week AND d.opponent = g.opponent
),
dc AS (
  SELECT season, club_code, week, game_type,
    CASE WHEN regexp_full_match(trim(depth_team), '[+-]?[0-9]+') THEN TRY_CAST(trim(depth_team) AS INTEGER) END
      AS depth_team,
    formation, gsis_id, jersey_number, position, depth_position, full_name
  FROM depth_charts WHERE season IN (2021, 2022, 2023)
),
odc AS (
  SELECT DISTINCT season, week, gsis_id, depth_team FROM dc WHERE formation = 'Offense'
),
inj AS (
  SELECT * FROM injuries WHERE season IN (2021, 2022, 2023)
),
rep AS (
  SELECT season, week, team, gsis_id,
    coalesce(practice_primary_injury, report_primary_injury) AS injury,
    report_status, practice_status, position
  FROM inj WHERE week <= 18 AND position IN ('QB', 'RB', 'WR', 'TE', 'T', 'C', 'G')
),
outp AS (
  SELECT r.season, r.week, r.team, r.gsis_id, r.position, d.depth_team, r.report_status, r.injury
  FROM rep r JOIN odc d
    ON d.season = r.season AND d.week = r.week AND d.gsis_id IS NOT DISTINCT FROM r.gsis_id
  WHERE r.report_status = 'Out'
),
cnt AS (
  SELECT season, week, team,
    count(DISTINCT gsis_id) + max(CASE WHEN gsis_id IS NULL THEN 1 ELSE 0 END) AS n_players_out,
    count(DISTINCT CASE WHEN depth_team = 1 THEN gsis_id END) AS n_starters_out,
    count(DISTINCT CASE WHEN depth_team = 2 THEN gsis_id END) AS n_second_string_out,
    count(DISTINCT CASE WHEN position IN ('T', 'G', 'C') THEN gsis_id END) AS offensive_line_out,
    count(DISTINCT CASE WHEN position = 'QB' AND depth_team = 1 THEN gsis_id END) AS qb_out
  FROM outp GROUP BY season, week, team
),
pfr AS (
  SELECT pl.*, c.opponent, c.home, c.offense_rank, c.defense_rank
  FROM pl LEFT JOIN ctx c
    ON c.season = pl.season AND c.week = pl.week AND c.posteam = pl.posteam AND c.game_id = pl.game_id
),
f0 AS (
  SELECT pfr.* EXCLUDE (full_name), coalesce(pfr.full_name, p.display_name) AS full_name, d.depth_team,
    n.n_players_out::BIGINT AS n_players_out, n.n_starters_out::BIGINT AS n_starters_out,
    n.n_second_string_out::BIGINT AS n_second_string_out, n.offensive_line_out::BIGINT AS offensive_line_out,
    n.qb_out::BIGINT AS qb_out
  FROM pfr
  LEFT JOIN (SELECT * FROM odc WHERE gsis_id IS NOT NULL) d
    ON d.season = pfr.season AND d.week = pfr.week AND d.gsis_id = pfr.player_id
  LEFT JOIN cnt n ON n.season = pfr.season AND n.week = pfr.week AND n.team = pfr.posteam
  LEFT JOIN (SELECT gsis_id, min(display_name) AS display_name FROM players WHERE gsis_id IS NOT NULL GROUP BY gsis_id) p
    ON p.gsis_id = pfr.player_id
),
f AS (
  SELECT {", ".join(FEATURE_TABLE_COLUMNS)} FROM f0
)
"""

_ROW_ID = "season, week, game_id, posteam, opponent, player_id, full_name, position, depth_team"

SCAN_WEEKLY_STATS_SQL = FEATURE_CTES + "SELECT * FROM ws"

SCAN_DEPTH_CHARTS_SQL = FEATURE_CTES + "SELECT * FROM dc"

SCAN_INJURIES_SQL = FEATURE_CTES + "SELECT * FROM inj"

SCAN_PLAYERS_SQL = "SELECT * FROM players"

TEAM_GAME_STATS_SQL = FEATURE_CTES + "SELECT * FROM tg"

GAME_SIDES_SQL = """
SELECT game_id, posteam,
  CASE WHEN split_part(game_id, '_', 3) = posteam THEN split_part(game_id, '_', 4)
       ELSE split_part(game_id, '_', 3) END AS opponent,
  CASE WHEN split_part(game_id, '_', 3) = posteam THEN 0 ELSE 1 END AS home
FROM (SELECT DISTINCT game_id, posteam FROM weekly_stats WHERE season IN (2021, 2022, 2023))
"""

TEAM_OFFENSE_FORM_SQL = FEATURE_CTES + """
SELECT season, posteam, week, seasonavg_total_yards, seasonavg_total_tds, last4avg_total_yards, last4avg_total_tds
FROM off_form
"""

TEAM_DEFENSE_FORM_SQL = FEATURE_CTES + """
SELECT season, opponent, week, seasonavg_total_yards, seasonavg_total_tds, last4avg_total_yards, last4avg_total_tds
FROM def_form
"""

OFFENSE_RANK_SQL = FEATURE_CTES + "SELECT season, week, posteam, seasonavg_total_yards, offense_rank FROM off_rank"

DEFENSE_RANK_SQL = FEATURE_CTES + "SELECT * FROM def_rank"

INJURY_REPORTS_WITH_PRIMARY_INJURY_SQL = FEATURE_CTES + "SELECT * FROM rep"

OFFENSIVE_DEPTH_CHART_SQL = FEATURE_CTES + "SELECT * FROM odc"

OUT_PLAYERS_SQL = FEATURE_CTES + "SELECT * FROM outp"

TEAM_INJURY_COUNTS_SQL = FEATURE_CTES + """
SELECT season, week, team, n_players_out::BIGINT AS n_players_out, n_starters_out::BIGINT AS n_starters_out,
  n_second_string_out::BIGINT AS n_second_string_out, offensive_line_out::BIGINT AS offensive_line_out,
  qb_out::BIGINT AS qb_out
FROM cnt
"""

PLAYER_GAME_ROWS_SQL = FEATURE_CTES + "SELECT * FROM pr"

PLAYER_LOOKBACK_FEATURES_SQL = FEATURE_CTES + f"SELECT player_id, season, week, game_id, {', '.join(LOOKBACK_COLUMNS)} FROM pl"

PLAYER_WEEK_FEATURES_SQL = FEATURE_CTES + f"""
SELECT player_id, season, week, game_id, posteam, full_name, position, depth_team, {', '.join(LOOKBACK_COLUMNS)} FROM f
"""

PLAYER_TEAM_RANKS_SQL = FEATURE_CTES + """
SELECT season, week, player_id, posteam, opponent, offense_rank, defense_rank FROM pfr
"""

PLAYER_FORM_WITH_RANKS_SQL = FEATURE_CTES + """
SELECT season, posteam, week, game_id, opponent, home, player_id, full_name, position, offense_rank, defense_rank,
  total_fantasy_points, total_fantasy_points_exp, fumble_lost, seasonavg_total_fantasy_points,
  last4avg_total_fantasy_points, lastweek_total_fantasy_points
FROM pfr
"""

PLAYER_DEPTH_ROWS_SQL = FEATURE_CTES + """
SELECT pr.season, pr.week, pr.player_id, pr.game_id, d.depth_team
FROM pr LEFT JOIN (SELECT * FROM odc WHERE gsis_id IS NOT NULL) d
  ON d.season = pr.season AND d.week = pr.week AND d.gsis_id = pr.player_id
"""

PLAYER_INJURY_CONTEXT_SQL = FEATURE_CTES + """
SELECT pr.season, pr.week, pr.player_id, pr.posteam, n.n_players_out::BIGINT AS n_players_out,
  n.n_starters_out::BIGINT AS n_starters_out, n.n_second_string_out::BIGINT AS n_second_string_out,
  n.offensive_line_out::BIGINT AS offensive_line_out, n.qb_out::BIGINT AS qb_out
FROM pr LEFT JOIN cnt n ON n.season = pr.season AND n.week = pr.week AND n.team = pr.posteam
"""

IMPUTE_MISSING_NAMES_SQL = FEATURE_CTES + """
SELECT pr.player_id, pr.season, pr.week, coalesce(pr.full_name, p.display_name) AS full_name,
  (pr.full_name IS NULL AND p.display_name IS NOT NULL) AS name_imputed
FROM pr LEFT JOIN (SELECT gsis_id, min(display_name) AS display_name FROM players WHERE gsis_id IS NOT NULL GROUP BY gsis_id) p
  ON p.gsis_id = pr.player_id
"""

NAMELESS_PLAYERS_IN_DIRECTORY_SQL = FEATURE_CTES + """
SELECT gsis_id, display_name FROM players p
WHERE EXISTS (SELECT 1 FROM pfr WHERE pfr.full_name IS NULL AND pfr.player_id = p.gsis_id)
"""

BUILD_FEATURE_TABLE_SQL = FEATURE_CTES + """
SELECT season, posteam, offense_rank, opponent, defense_rank, week, game_id, home, player_id, full_name, position,
  total_fantasy_points, seasonavg_total_fantasy_points, depth_team, n_players_out, n_starters_out,
  n_second_string_out, offensive_line_out, qb_out
FROM f
"""

EXPORT_FEATURE_TABLE_CSV_SQL = FEATURE_CTES + """
SELECT season, week, game_id, posteam, opponent, player_id, full_name, position, depth_team, offense_rank,
  n_players_out, total_fantasy_points, seasonavg_total_fantasy_points
FROM f
"""

MISSING_INJURY_ROWS_SQL = FEATURE_CTES + f"SELECT {_ROW_ID} FROM f WHERE n_players_out IS NULL"

MISSING_OFFENSE_RANK_ROWS_SQL = FEATURE_CTES + f"SELECT {_ROW_ID}, defense_rank FROM f WHERE offense_rank IS NULL"

UNEXPLAINED_MISSING_DEFENSE_RANK_SQL = FEATURE_CTES + f"""
SELECT {_ROW_ID}, offense_rank FROM f
WHERE defense_rank IS NULL
  AND NOT EXISTS (SELECT 1 FROM f g WHERE g.offense_rank IS NULL AND g.game_id = f.game_id)
"""

LATE_WEEK_MISSING_RUSH_AVERAGE_SQL = FEATURE_CTES + f"""
SELECT {_ROW_ID}, lastweek_rush_attempt FROM f WHERE week >= 5 AND seasonavg_rush_attempt IS NULL
"""

OPPONENT_VALUES_SQL = FEATURE_CTES + "SELECT DISTINCT opponent FROM f"

MISSING_DEPTH_POSITION_COUNTS_SQL = FEATURE_CTES + """
SELECT position, count(*) AS count FROM f WHERE depth_team IS NULL
GROUP BY position ORDER BY count DESC, position ASC NULLS LAST
"""

DUPLICATE_FEATURE_ROWS_SQL = FEATURE_CTES + f"""
SELECT {_ROW_ID} FROM (
  SELECT *, row_number() OVER (PARTITION BY {", ".join(FEATURE_TABLE_COLUMNS)}) AS copy FROM f
) WHERE copy > 1
"""

PLAYER_FEATURE_HISTORY_SQL = FEATURE_CTES + f"""
SELECT {_ROW_ID}, home, offense_rank, defense_rank, total_fantasy_points, total_fantasy_points_exp,
  seasonavg_total_fantasy_points, last4avg_total_fantasy_points, lastweek_total_fantasy_points, n_players_out
FROM f WHERE player_id = '00-0000008'
"""

NAMELESS_PLAYER_IDS_HEAD_SQL = FEATURE_CTES + """
SELECT player_id, season, week FROM f WHERE full_name IS NULL ORDER BY player_id, season, week LIMIT 5
"""

PLAYERS_WITHOUT_SEASON_AVERAGE_BY_SEASON_SQL = FEATURE_CTES + """
SELECT season, count(DISTINCT player_id) AS total FROM f WHERE seasonavg_rec_attempt IS NULL GROUP BY season
"""

PLAYER_SEASONS_WITHOUT_SEASON_AVERAGE_SQL = FEATURE_CTES + """
SELECT coalesce(sum(total), 0)::BIGINT AS total FROM (
  SELECT season, count(DISTINCT player_id) AS total FROM f WHERE seasonavg_rec_attempt IS NULL GROUP BY season
)
"""

DISTINCT_PLAYERS_PER_SEASON_SQL = FEATURE_CTES + """
SELECT season, count(DISTINCT player_id) AS n_players FROM f GROUP BY season
"""

PLAYER_SEASONS_TOTAL_SQL = FEATURE_CTES + """
SELECT coalesce(sum(n), 0)::BIGINT AS total FROM (SELECT season, count(DISTINCT player_id) AS n FROM f GROUP BY season)
"""

FEATURE_TABLE_AUDIT_SQL = FEATURE_CTES + """
SELECT 'duplicate_rows' AS audit, (SELECT count(*) FROM f) - (SELECT count(*) FROM (SELECT DISTINCT * FROM f)) AS n_rows
UNION ALL SELECT 'missing_name', count(*) FILTER (WHERE full_name IS NULL) FROM f
UNION ALL SELECT 'missing_injuries', count(*) FILTER (WHERE n_players_out IS NULL) FROM f
UNION ALL SELECT 'missing_offense_rank', count(*) FILTER (WHERE offense_rank IS NULL) FROM f
UNION ALL SELECT 'missing_defense_rank_unexplained', count(*) FROM f
  WHERE defense_rank IS NULL AND NOT EXISTS (SELECT 1 FROM f g WHERE g.offense_rank IS NULL AND g.game_id = f.game_id)
UNION ALL SELECT 'missing_seasonavg', count(*) FILTER (WHERE seasonavg_rec_attempt IS NULL) FROM f
UNION ALL SELECT 'missing_depth', count(*) FILTER (WHERE depth_team IS NULL) FROM f
UNION ALL SELECT 'missing_rush_avg_from_week5', count(*) FILTER (WHERE week >= 5 AND seasonavg_rush_attempt IS NULL) FROM f
UNION ALL SELECT 'rows', count(*) FROM f
"""


def _describe_sql() -> str:
    from formcast.sources.schemas import FEATURE_TABLE_TYPES

    numeric = [c for c in FEATURE_TABLE_COLUMNS if FEATURE_TABLE_TYPES[c] in ("int", "bigint", "double")]
    parts = [
        f"""SELECT '{c}' AS "column", count({c}) AS count, avg({c}::DOUBLE) AS mean, stddev_samp({c}::DOUBLE) AS std,
  min({c})::DOUBLE AS min, quantile_cont({c}::DOUBLE, 0.25) AS q25, quantile_cont({c}::DOUBLE, 0.5) AS median,
  quantile_cont({c}::DOUBLE, 0.75) AS q75, max({c})::DOUBLE AS max FROM f"""
        for c in numeric
    ]
    return FEATURE_CTES + "\nUNION ALL\n".join(parts)


DESCRIBE_NUMERIC_FEATURES_SQL = _describe_sql()
