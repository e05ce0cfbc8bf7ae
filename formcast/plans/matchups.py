"""Matchups: how many points clubs allow to each position.

Yardage ranks treat a defence as one unit. A club may yet stop runners and
give up points to receivers, which matters for whom to field against it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from formcast.functions.columns import opponent_of
from formcast.operators.lookback import weekly_dense_rank
from formcast.sources.schemas import LABEL, LAST_REGULAR_WEEK, MODEL_POSITIONS


def position_points_allowed(weekly: DataFrame) -> DataFrame:
    """Per game, defending club and position: points allowed, the average before that week and its weekly rank.

    Wholly identical rows count once; unattributed play counts. A position
    without a row in the game was allowed 0 points. Rank 1 has allowed the
    fewest; a club without an earlier game that season has no average and no rank.
    """
    rows = weekly.where(F.col("week") <= LAST_REGULAR_WEEK).distinct()
    rows = rows.withColumn("opponent", opponent_of("game_id", "posteam"))

    def allowed(position: str):
        points = F.sum(F.when(F.col("position") == position, F.col(LABEL)))
        return F.struct(F.lit(position).alias("position"), F.coalesce(points, F.lit(0.0)).alias("points_allowed"))

    games = rows.groupBy("season", "week", "game_id", "opponent").agg(F.array(*map(allowed, sorted(MODEL_POSITIONS))).alias("_p"))
    games = games.select("season", "week", "game_id", "opponent", F.inline("_p"))
    earlier = Window.partitionBy("season", "opponent", "position").orderBy("week").rangeBetween(Window.unboundedPreceding, -1)
    average = F.avg("points_allowed").over(earlier)
    games = games.withColumn("seasonavg_points_allowed", average).withColumn("_rounded", F.round(average, 8))
    ranked = weekly_dense_rank(games, ("season", "week", "position"), "_rounded", "position_defense_rank", False, width=0.1)
    return ranked.drop("_rounded")
