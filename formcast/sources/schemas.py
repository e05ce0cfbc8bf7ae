"""Declared schemas of the four feeds and the column groups the jobs use.

Every feed is read under a declared ``StructType`` so that a file whose
columns cannot be read as these types fails the job instead of yielding
silently re-typed rows.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Seasons covered by the feature job.
SEASONS = (2021, 2022, 2023)

# Last regular-season week; later weeks are postseason and are left out.
LAST_REGULAR_WEEK = 18

# First week a model sees: earlier weeks only feed the look-back windows.
FIRST_MODEL_WEEK = 5

# The feed's id for play it could not attribute to a player.
PLACEHOLDER_PLAYER_ID = "00-0000000"

# Positions that are modelled.
MODEL_POSITIONS = ("QB", "WR", "RB", "TE")

# Positions whose injuries are counted: skill positions and offensive linemen.
INJURY_POSITIONS = ("QB", "RB", "WR", "TE", "T", "C", "G")

# Offensive-line positions among the injury positions.
LINEMAN_POSITIONS = ("T", "G", "C")

# The 16 per-game measures that get look-back features, in feature order.
ROLLED_MEASURES = (
    "rec_attempt",
    "rush_attempt",
    "pass_completions",
    "receptions",
    "pass_yards_gained",
    "rec_yards_gained",
    "rush_yards_gained",
    "pass_touchdown",
    "rec_touchdown",
    "rush_touchdown",
    "pass_two_point_conv",
    "rec_two_point_conv",
    "rush_two_point_conv",
    "pass_interception",
    "total_fantasy_points",
    "total_fantasy_points_exp",
)

# All same-game outcomes kept on a player row: the rolled measures framed by
# pass attempts (not rolled) and combined fumbles (not rolled).
SAME_GAME_MEASURES = ("pass_attempt",) + ROLLED_MEASURES + ("fumble_lost",)

# Look-back frame prefixes, in feature order.
LOOKBACK_PREFIXES = ("seasonavg", "last4avg", "lastweek")

LOOKBACK_COLUMNS = tuple(f"{p}_{m}" for p in LOOKBACK_PREFIXES for m in ROLLED_MEASURES)

# Club totals repeated on every row of a club-game.
TEAM_TOTAL_COLUMNS = (
    "pass_yards_gained_team",
    "rush_yards_gained_team",
    "pass_touchdown_team",
    "rush_touchdown_team",
    "pass_interception_team",
    "rec_fumble_lost_team",
    "rush_fumble_lost_team",
    "pass_attempt_team",
)

INJURY_COUNT_COLUMNS = (
    "n_players_out",
    "n_starters_out",
    "n_second_string_out",
    "offensive_line_out",
    "qb_out",
)

# Identifying and context columns of a feature row, in feature order.
CONTEXT_COLUMNS = (
    "season",
    "posteam",
    "offense_rank",
    "opponent",
    "defense_rank",
    "week",
    "game_id",
    "home",
    "player_id",
    "full_name",
    "position",
)

# The 83 columns of the feature table, in written order.
FEATURE_TABLE_COLUMNS = (
    CONTEXT_COLUMNS + SAME_GAME_MEASURES + LOOKBACK_COLUMNS + ("depth_team",) + INJURY_COUNT_COLUMNS
)

# Categorical inputs of the per-segment models.
SEGMENT_CATEGORICALS = ("offense_rank", "defense_rank", "position", "depth_team")

# Categorical inputs of the pooled model.
POOLED_CATEGORICALS = ("offense_rank", "defense_rank", "opponent", "posteam", "position", "depth_team")

LABEL = "total_fantasy_points"
BASELINE = "total_fantasy_points_exp"


_TYPES = {
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "timestamp": T.TimestampType(),
}


def _fields(spec: str) -> T.StructType:
    """Build a nullable StructType from ``"name type, name type, ..."``."""
    pairs = [item.split() for item in spec.split(",")]
    return T.StructType([T.StructField(name, _TYPES[kind], True) for name, kind in pairs])


_WEEKLY_DOUBLES = (
    "pass_attempt rec_attempt rush_attempt pass_completions receptions "
    "pass_yards_gained rec_yards_gained rush_yards_gained "
    "pass_touchdown rec_touchdown rush_touchdown "
    "pass_two_point_conv rec_two_point_conv rush_two_point_conv "
    "pass_interception rec_fumble_lost rush_fumble_lost "
    "total_fantasy_points total_fantasy_points_exp "
    "pass_yards_gained_exp rec_yards_gained_exp rush_yards_gained_exp "
    "pass_touchdown_exp rec_touchdown_exp rush_touchdown_exp "
    "pass_attempt_team pass_yards_gained_team rush_yards_gained_team "
    "pass_touchdown_team rush_touchdown_team pass_interception_team "
    "rec_fumble_lost_team rush_fumble_lost_team"
).split()

WEEKLY_STATS_SCHEMA = _fields(
    "season int, posteam string, week int, game_id string, player_id string, "
    "full_name string, position string, " + ", ".join(f"{c} double" for c in _WEEKLY_DOUBLES)
)

# depth_team is stored as text; scans turn it into an integer.
DEPTH_CHARTS_RAW_SCHEMA = _fields(
    "season int, club_code string, week int, game_type string, depth_team string, "
    "formation string, gsis_id string, jersey_number int, position string, "
    "depth_position string, full_name string"
)

INJURIES_SCHEMA = _fields(
    "season int, game_type string, team string, week int, gsis_id string, position string, "
    "full_name string, first_name string, last_name string, report_primary_injury string, "
    "report_secondary_injury string, report_status string, practice_primary_injury string, "
    "practice_secondary_injury string, practice_status string, date_modified timestamp"
)

PLAYERS_SCHEMA = _fields(
    "gsis_id string, display_name string, first_name string, last_name string, "
    "position string, latest_team string, status string, entry_year int, jersey_number int"
)

# Spark type name of every feature-table column.
FEATURE_TABLE_TYPES = {
    **{c: "string" for c in ("posteam", "opponent", "game_id", "player_id", "full_name", "position")},
    **{c: "int" for c in ("season", "week", "offense_rank", "defense_rank", "home", "depth_team")},
    **{c: "double" for c in SAME_GAME_MEASURES + LOOKBACK_COLUMNS},
    **{c: "bigint" for c in INJURY_COUNT_COLUMNS},
}
