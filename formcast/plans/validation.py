"""Checks of the four feeds before the feature build, with failing rows set aside.

Each feed is grouped into its distinct rows with their number of copies. All rules but one say the same
of every copy, so they are decided once per distinct row; the second and later copies break the rule
``repeated_row`` besides. Facts about other rows (a player's games in a week, a club's totals) are grouped
aggregates joined back by key, and the placeholder id takes no part in them.

The rows are then split without loss: those that break a rule go to a quarantine with the names of all rules they
break, the others make up a clean feed of the same columns.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.functions.columns import game_token
from formcast.session import output_dir
from formcast.sources.schemas import PLACEHOLDER_PLAYER_ID, TEAM_TOTAL_COLUMNS

FEED_RULES = {
    "weekly_stats": ("repeated_row", "wrong_game_id", "several_games", "unknown_player", "missing_total", "conflicting_totals"),
    "depth_charts": ("repeated_row", "no_game"),
    "injuries": ("repeated_row", "no_game"),
    "players": ("repeated_row", "repeated_id"),
}


def _with_fact(rows: DataFrame, facts: DataFrame, keys: list[str], name: str) -> DataFrame:
    """``rows`` with the boolean ``name``: whether ``facts`` holds their keys (NULL keys never do).

    Facts name what breaks a rule, which is mostly little. They are written first, so that Spark knows their
    size and, unless they are many, joins them without moving the wide rows.
    """
    path = output_dir(rows.sparkSession, f"validation{name}")
    facts = facts.select(*keys).distinct()
    facts.write.parquet(path)
    marked = rows.sparkSession.read.schema(facts.schema).parquet(path).withColumn(name, F.lit(True))
    return rows.join(marked, keys, "left").withColumn(name, F.coalesce(name, F.lit(False)))


def _proper_game_id() -> Column:
    away, home = game_token("game_id", 3), game_token("game_id", 4)
    expected = F.concat_ws("_", F.col("season").cast("string"), F.lpad(F.col("week").cast("string"), 2, "0"), away, home)
    return (F.col("game_id") == expected) & F.col("posteam").isin(away, home) & (F.length(away) > 0) & (F.length(home) > 0)


def _weekly_rules(rows: DataFrame, players: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    attributed = rows.where(F.col("player_id") != PLACEHOLDER_PLAYER_ID)
    week = ["season", "week", "player_id"]
    several = attributed.groupBy(*week).agg((F.min("game_id") != F.max("game_id")).alias("_s")).where("_s")
    unknown = attributed.join(players.select(F.col("gsis_id").alias("player_id")), "player_id", "left_anti")
    club_game = ["season", "week", "game_id", "posteam"]
    differ = [F.coalesce(F.min(c) != F.max(c), F.lit(False)) for c in TEAM_TOTAL_COLUMNS]
    conflicts = rows.groupBy(*club_game).agg(F.array_contains(F.array(*differ), True).alias("_c")).where("_c")
    rows = _with_fact(rows, several, week, "_several")
    rows = _with_fact(rows, unknown, ["player_id"], "_unknown")
    rows = _with_fact(rows, conflicts, club_game, "_conflict")
    missing = [F.col(c).isNull() | F.isnan(c) for c in TEAM_TOTAL_COLUMNS]
    return rows, {
        "wrong_game_id": ~F.coalesce(_proper_game_id(), F.lit(False)),
        "several_games": F.col("_several"),
        "unknown_player": F.col("_unknown"),
        "missing_total": F.array_contains(F.array(*missing), True),
        "conflicting_totals": F.col("_conflict"),
    }


def _rules(name: str, rows: DataFrame, feeds: dict[str, DataFrame]) -> tuple[DataFrame, dict[str, Column]]:
    """``rows`` with helper columns, and the condition under which a row breaks each rule."""
    if name == "weekly_stats":
        return _weekly_rules(rows, feeds["players"])
    if name == "players":
        ids = rows.where(F.col("gsis_id").isNotNull()).groupBy("gsis_id").agg(F.sum("_copies").alias("_n")).where("_n > 1")
        return _with_fact(rows, ids, ["gsis_id"], "_repeated"), {"repeated_id": F.col("_repeated")}
    club = "club_code" if name == "depth_charts" else "team"
    keys = ["season", "week", club]
    played = feeds["weekly_stats"].select("season", "week", F.col("posteam").alias(club)).distinct()
    idle = rows.select(*keys).distinct().join(played, keys, "left_anti")
    unnamed = F.col("season").isNull() | F.col("week").isNull() | F.col(club).isNull()
    return _with_fact(rows, idle, keys, "_idle"), {"no_game": F.col("_idle") | unnamed}


def marked_rows(name: str, distinct: DataFrame, feeds: dict[str, DataFrame]) -> DataFrame:
    """Every row of feed ``name`` with ``broken``, the names of the rules it breaks; ``distinct`` holds its rows with ``_copies``."""
    columns = feeds[name].columns
    rows, conditions = _rules(name, distinct, feeds)
    conditions = {"repeated_row": F.col("_copy") > 1} | conditions
    copies = rows.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_copies"))))
    return copies.select(*columns, F.array_compact(F.array(*[F.when(c, F.lit(rule)) for rule, c in conditions.items()])).alias("broken"))


def validate(spark: SparkSession, feeds: dict[str, DataFrame], target: str | None = None) -> tuple[DataFrame, str]:
    """Split the feeds under ``target`` (a new folder by default) and report ``(feed, rule, n_rows, n_failed)``.

    ``<target>/clean`` holds the four feeds as the feature job reads them, ``<target>/quarantine`` the failing rows.
    """
    target = target or output_dir(spark, "validated")
    report = []
    for name, rules in FEED_RULES.items():
        # Written once: the rules read the distinct rows several times.
        distinct = os.path.join(target, "distinct", name)
        clean, quarantine = (os.path.join(target, part, f"{name}.parquet") for part in ("clean", "quarantine"))
        feeds[name].groupBy(*feeds[name].columns).agg(F.count(F.lit(1)).alias("_copies")).write.parquet(distinct)
        marked = marked_rows(name, spark.read.parquet(distinct), feeds)
        marked.where(F.size("broken") > 0).write.parquet(quarantine)
        marked.where(F.size("broken") == 0).drop("broken").write.parquet(clean)
        failed = [F.count_if(F.array_contains("broken", rule)) for rule in rules]
        n_failing, *counts = spark.read.parquet(quarantine).agg(F.count(F.lit(1)), *failed).first()
        n_rows = n_failing + spark.read.parquet(clean).count()
        report += [(name, rule, n_rows, n) for rule, n in zip(rules, counts)]
    return spark.createDataFrame(report, "feed string, rule string, n_rows bigint, n_failed bigint"), target
