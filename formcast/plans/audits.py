"""Data-quality audits and profiles of the feature table.

Each function takes the feature table ``F`` (``FeatureJob.feature_table``)
and returns the rows of one audit slice or summary. Slices keep repeated
rows; summaries are single aggregates over ``F``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.operators.profile import describe_numeric, duplicate_rows, null_profile, value_counts
from formcast.sources.schemas import FIRST_MODEL_WEEK

# Columns that identify a feature row in audit output.
ROW_ID_COLUMNS = (
    "season",
    "week",
    "game_id",
    "posteam",
    "opponent",
    "player_id",
    "full_name",
    "position",
    "depth_team",
)


def missing_injury_rows(features: DataFrame) -> DataFrame:
    """Rows whose club had no counted out player that week."""
    return features.where(F.col("n_players_out").isNull()).select(*ROW_ID_COLUMNS)


def missing_offense_rank_rows(features: DataFrame) -> DataFrame:
    """Rows with no offensive rank (every club's first game of a season, at least)."""
    return features.where(F.col("offense_rank").isNull()).select(*ROW_ID_COLUMNS, "defense_rank")


def unexplained_missing_defense_rank(features: DataFrame) -> DataFrame:
    """Rows lacking a defensive rank from games where no row lacks an offensive rank.

    The games with a missing offensive rank are a distinct id list, removed
    with an anti join (``NOT EXISTS`` semantics).
    """
    games = features.where(F.col("offense_rank").isNull()).select("game_id").distinct()
    missing = features.where(F.col("defense_rank").isNull())
    return missing.join(games, "game_id", "left_anti").select(*ROW_ID_COLUMNS, "offense_rank")


def late_week_missing_rush_average(features: DataFrame) -> DataFrame:
    """Rows from week 5 on that still lack a season-average rush count."""
    return features.where(
        (F.col("week") >= FIRST_MODEL_WEEK) & F.col("seasonavg_rush_attempt").isNull()
    ).select(*ROW_ID_COLUMNS, "lastweek_rush_attempt")


def opponent_values(features: DataFrame) -> DataFrame:
    """Distinct opponent codes, to spot damaged codes."""
    return features.select("opponent").distinct()


def missing_depth_position_counts(features: DataFrame) -> DataFrame:
    """Rows without a depth slot per position, most frequent first."""
    return value_counts(features.where(F.col("depth_team").isNull()), "position")


def duplicate_feature_rows(features: DataFrame) -> DataFrame:
    """Second and later copies of rows identical in every column."""
    return duplicate_rows(features).select(*ROW_ID_COLUMNS)


def player_feature_history(features: DataFrame, player_id: str) -> DataFrame:
    """All rows of one player id (exact, case-sensitive match)."""
    return features.where(F.col("player_id") == F.lit(player_id)).select(
        "season",
        "week",
        "game_id",
        "posteam",
        "opponent",
        "player_id",
        "full_name",
        "position",
        "depth_team",
        "home",
        "offense_rank",
        "defense_rank",
        "total_fantasy_points",
        "total_fantasy_points_exp",
        "seasonavg_total_fantasy_points",
        "last4avg_total_fantasy_points",
        "lastweek_total_fantasy_points",
        "n_players_out",
    )


def nameless_player_ids_head(features: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` (player_id, season, week) of nameless rows, in id order."""
    return (
        features.where(F.col("full_name").isNull())
        .select("player_id", "season", "week")
        .orderBy("player_id", "season", "week")
        .limit(n)
    )


def players_without_season_average_by_season(features: DataFrame) -> DataFrame:
    """Per season, distinct players with a row lacking a season-average target count."""
    return (
        features.where(F.col("seasonavg_rec_attempt").isNull())
        .groupBy("season")
        .agg(F.count_distinct("player_id").alias("total"))
    )


def distinct_players_per_season(features: DataFrame) -> DataFrame:
    """Distinct non-NULL player ids per season."""
    return features.groupBy("season").agg(F.count_distinct("player_id").alias("n_players"))


def sum_column(df: DataFrame, column: str, name: str = "total") -> DataFrame:
    """One row: the sum of ``column`` (0 when ``df`` is empty)."""
    return df.agg(F.coalesce(F.sum(column), F.lit(0)).cast("bigint").alias(name))


def feature_null_profile(features: DataFrame) -> DataFrame:
    """Position, name, type and missing-cell count of every column."""
    return null_profile(features)


def describe_numeric_features(features: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of each numeric column."""
    return describe_numeric(features)


def feature_table_profile(features: DataFrame) -> DataFrame:
    """Per column: type, missing count and, for numeric columns, summary statistics."""
    nulls = null_profile(features)
    stats = describe_numeric(features)
    return (
        nulls.join(F.broadcast(stats), "column", "left")
        .orderBy("position")
        .select(
            "column", "data_type", "n_missing", "count", "mean", "std", "min", "q25", "median", "q75", "max"
        )
    )


def feature_table_audit(features: DataFrame) -> DataFrame:
    """Row counts of each data-quality slice, one row per audit.

    The simple slices are conditional counts of one aggregate; copies and
    unexplained missing defensive ranks add one aggregate each. The three
    one-row results are stacked with a union, never paired by a join.
    """
    slices = features.agg(
        F.count_if(F.col("full_name").isNull()).alias("missing_name"),
        F.count_if(F.col("n_players_out").isNull()).alias("missing_injuries"),
        F.count_if(F.col("offense_rank").isNull()).alias("missing_offense_rank"),
        F.count_if(F.col("seasonavg_rec_attempt").isNull()).alias("missing_seasonavg"),
        F.count_if(F.col("depth_team").isNull()).alias("missing_depth"),
        F.count_if((F.col("week") >= FIRST_MODEL_WEEK) & F.col("seasonavg_rush_attempt").isNull()).alias(
            "missing_rush_avg_from_week5"
        ),
        F.count(F.lit(1)).alias("rows"),
    )
    names = ["missing_name", "missing_injuries", "missing_offense_rank", "missing_seasonavg",
             "missing_depth", "missing_rush_avg_from_week5", "rows"]
    stacked = F.array(*[F.struct(F.lit(a).alias("audit"), F.col(a).cast("bigint").alias("n_rows")) for a in names])
    simple = slices.select(F.inline(stacked))

    def counted(df: DataFrame, audit: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(audit).alias("audit"), "n_rows")

    return counted(duplicate_feature_rows(features), "duplicate_rows").unionByName(simple).unionByName(
        counted(unexplained_missing_defense_rank(features), "missing_defense_rank_unexplained")
    )
