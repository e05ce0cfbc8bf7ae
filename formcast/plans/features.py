"""The feature job: weekly player form, club ranks, depth slots and injury counts.

``FeatureJob`` composes one lazy plan from the four feeds. Every step is a
property returning a DataFrame, so later steps reuse earlier ones and Spark
sees a single plan per action.

Shuffle layout of the wide table (``feature_table``):

1. Club-level work (club-game totals, club form, weekly ranks, club injury
   counts) happens at club-game grain, which is ~40 times smaller than the
   player rows, and is folded into one ``club_context`` table.
2. Player rows are joined to ``club_context`` on narrow, pre-window rows.
   The context has one row per club-game; Spark broadcasts it when its
   measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and
   uses a sort-merge join otherwise.
3. Depth slots and directory names are aggregated to one row per player id
   (a player's slots are a short array of (season, week, slot)), so joining
   them does not multiply rows before the windows. Both joins are on the
   player id, and the look-back window is partitioned by player id and
   season, so the player rows are shuffled once and the window reuses that
   partitioning.
4. Only after the windows are the week's slots exploded, one row per slot.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from formcast.functions.columns import home_flag, opponent_of, primary_injury, team_totals, total_fumbles
from formcast.functions.lookback import prior_expanding_mean, prior_trailing_mean, prior_value
from formcast.operators.lookback import lookback_columns, weekly_dense_rank
from formcast.sources.feeds import Feeds
from formcast.sources.schemas import (
    FEATURE_TABLE_COLUMNS,
    INJURY_POSITIONS,
    LAST_REGULAR_WEEK,
    LINEMAN_POSITIONS,
    PLACEHOLDER_PLAYER_ID,
    ROLLED_MEASURES,
    TEAM_TOTAL_COLUMNS,
)

# Order of a player's rows within a season: week first, the rest only breaks ties.
PLAYER_ROW_ORDER = ("week", "game_id", "posteam", "full_name", "position", "pass_attempt") + ROLLED_MEASURES + (
    "fumble_lost",
)

# Order of a club's games within a season: week first, the rest only breaks ties.
CLUB_GAME_ORDER = ("week", "game_id", "total_yards", "total_tds")

PLAYER_ID_COLUMNS = ("season", "posteam", "week", "game_id", "player_id", "full_name", "position")
CLUB_GAME_KEYS = ("season", "week", "posteam", "game_id")


def team_game_stats(weekly: DataFrame, compat: bool = False) -> DataFrame:
    """One row per club-game: the club totals, opponent, total yards and touchdowns.

    Taken from every row of weeks up to 18, including unattributed play and
    rows without a player id, as the distinct combinations of the club-game
    keys and the eight club totals. The distinct is a hash aggregate with a
    map-side partial step, so each task ships at most one row per club-game.
    """
    games = (
        weekly.where(F.col("week") <= LAST_REGULAR_WEEK)
        .select("season", "posteam", "week", "game_id", *TEAM_TOTAL_COLUMNS)
        .distinct()
    )
    totals = team_totals(compat)
    return games.select(
        "season",
        "posteam",
        opponent_of("game_id", "posteam").alias("opponent"),
        "week",
        "game_id",
        *TEAM_TOTAL_COLUMNS,
        totals["total_yards"].alias("total_yards"),
        totals["total_tds"].alias("total_tds"),
    )


def game_sides(weekly: DataFrame) -> DataFrame:
    """Opponent and home flag of each club named in each game id."""
    return (
        weekly.select("game_id", "posteam")
        .distinct()
        .select(
            "game_id",
            "posteam",
            opponent_of("game_id", "posteam").alias("opponent"),
            home_flag("game_id", "posteam").alias("home"),
        )
    )


def club_form(team_games: DataFrame, side: str) -> DataFrame:
    """Prior-game average total yards and touchdowns per club and season.

    ``side="posteam"`` gives what a club gained; ``side="opponent"`` groups
    the same rows by the opponent, giving what a club allowed. Each row
    keeps its club-game keys, so ranks can be attached per club-game.
    """
    w = Window.partitionBy(side, "season").orderBy(*CLUB_GAME_ORDER)
    return team_games.select(
        "season",
        "posteam",
        "opponent",
        "week",
        "game_id",
        prior_expanding_mean("total_yards", w).alias("seasonavg_total_yards"),
        prior_expanding_mean("total_tds", w).alias("seasonavg_total_tds"),
        prior_trailing_mean("total_yards", w).alias("last4avg_total_yards"),
        prior_trailing_mean("total_tds", w).alias("last4avg_total_tds"),
        prior_value("total_yards", w).alias("lastweek_total_yards"),
        prior_value("total_tds", w).alias("lastweek_total_tds"),
    )


def offense_rank(offense_form: DataFrame) -> DataFrame:
    """Weekly dense rank by prior average yards gained; 1 gains the most."""
    ranked = weekly_dense_rank(offense_form, ("season", "week"), "seasonavg_total_yards", "offense_rank", True)
    return ranked.select("season", "week", "posteam", "seasonavg_total_yards", "offense_rank")


def defense_rank(defense_form: DataFrame) -> DataFrame:
    """Weekly dense rank by prior average yards allowed; 1 allows the fewest."""
    ranked = weekly_dense_rank(defense_form, ("season", "week"), "seasonavg_total_yards", "defense_rank", False)
    return ranked.select("season", "week", "opponent", "seasonavg_total_yards", "defense_rank")


def injury_reports(injuries: DataFrame) -> DataFrame:
    """Regular-season reports of tracked positions, with one primary injury each."""
    return injuries.where(
        (F.col("week") <= LAST_REGULAR_WEEK) & F.col("position").isin(list(INJURY_POSITIONS))
    ).select(
        "season",
        "week",
        "team",
        "gsis_id",
        primary_injury().alias("injury"),
        "report_status",
        "practice_status",
        "position",
    )


def offensive_depth_chart(depth: DataFrame) -> DataFrame:
    """Distinct offensive (season, week, gsis_id, depth_team) listings."""
    return (
        depth.where(F.col("formation") == "Offense")
        .select("season", "week", "gsis_id", "depth_team")
        .distinct()
    )


def out_players(reports: DataFrame, offense_depth: DataFrame) -> DataFrame:
    """Reports marked Out, paired with the player's offensive slots that week.

    The id comparison is NULL-safe: a report without an id pairs with
    listings without an id. At most six slots exist per key, so the pairing
    cannot blow up.
    """
    out = reports.where(F.col("report_status") == "Out").alias("r")
    d = offense_depth.alias("d")
    cond = (
        (F.col("r.season") == F.col("d.season"))
        & (F.col("r.week") == F.col("d.week"))
        & F.col("r.gsis_id").eqNullSafe(F.col("d.gsis_id"))
    )
    return out.join(d, cond, "inner").select(
        "r.season", "r.week", "r.team", "r.gsis_id", "r.position", "d.depth_team", "r.report_status", "r.injury"
    )


def team_injury_counts(out: DataFrame, compat: bool = False) -> DataFrame:
    """Distinct out players per club-week: all, starters, second string, linemen, starting QBs.

    Computed in two aggregations instead of five distinct counts: first one
    row per (club-week, player) with flags, then plain counts of the flags.
    Both steps aggregate map-side before shuffling, and repeated reports
    collapse in the first. ``n_players_out`` counts a missing id as one
    player; the other counts ignore missing ids. ``compat=True`` counts
    starters again as second string, as an older version of the job did.
    """
    second_slot = 1 if compat else 2
    per_player = out.groupBy("season", "week", "team", "gsis_id").agg(
        F.max((F.col("depth_team") == 1).cast("int")).alias("starter"),
        F.max((F.col("depth_team") == second_slot).cast("int")).alias("second"),
        F.max(F.col("position").isin(list(LINEMAN_POSITIONS)).cast("int")).alias("lineman"),
        F.max(((F.col("position") == "QB") & (F.col("depth_team") == 1)).cast("int")).alias("qb1"),
    )
    has_id = F.col("gsis_id").isNotNull()

    def count_flag(flag: str) -> Column:
        return F.count_if(has_id & (F.col(flag) == 1))

    return per_player.groupBy("season", "week", "team").agg(
        F.count(F.lit(1)).alias("n_players_out"),
        count_flag("starter").alias("n_starters_out"),
        count_flag("second").alias("n_second_string_out"),
        count_flag("lineman").alias("offensive_line_out"),
        count_flag("qb1").alias("qb_out"),
    )


def player_game_rows(weekly: DataFrame) -> DataFrame:
    """Attributed player-game rows of weeks up to 18 with combined fumbles.

    Rows without a player id and the feed's placeholder for unattributed
    play are left out; repeated rows stay.
    """
    rows = weekly.where(
        (F.col("week") <= LAST_REGULAR_WEEK)
        & F.col("player_id").isNotNull()
        & (F.col("player_id") != PLACEHOLDER_PLAYER_ID)
    )
    return rows.select(*PLAYER_ID_COLUMNS, "pass_attempt", *ROLLED_MEASURES, total_fumbles().alias("fumble_lost"))


def name_lookup(players: DataFrame) -> DataFrame:
    """One display name per directory id; rows without an id never match."""
    return (
        players.where(F.col("gsis_id").isNotNull())
        .groupBy("gsis_id")
        .agg(F.min("display_name").alias("display_name"))
    )


def depth_lookup(depth: DataFrame) -> DataFrame:
    """Each player's distinct offensive (season, week, slot) listings as one array."""
    return (
        depth.where((F.col("formation") == "Offense") & F.col("gsis_id").isNotNull())
        .groupBy("gsis_id")
        .agg(F.collect_set(F.struct("season", "week", "depth_team")).alias("depth_slots"))
    )


def player_lookback_columns() -> list[Column]:
    """The 48 look-back columns of a player row, grouped by player and season.

    Rows are ordered by week. Rows of one player and week are normally exact
    repeats, whose order cannot change the result; when they differ, the
    game, club and measures order them, so the result never depends on how
    Spark breaks a tie.
    """
    return lookback_columns(("player_id", "season"), PLAYER_ROW_ORDER, ROLLED_MEASURES)


def _week_slots() -> Column:
    """The depth slots of the row's own season and week, in slot order."""
    own_week = F.filter("depth_slots", lambda s: (s["season"] == F.col("season")) & (s["week"] == F.col("week")))
    return F.array_sort(F.transform(own_week, lambda s: s["depth_team"]))


class FeatureJob:
    """Lazy plan of the feature job over four scanned feeds."""

    def __init__(self, feeds: Feeds, compat: bool = False):
        self.feeds = feeds
        self.compat = compat

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str, compat: bool = False) -> FeatureJob:
        return cls(Feeds.from_dir(spark, data_dir), compat)

    # Club level -----------------------------------------------------------

    @cached_property
    def team_games(self) -> DataFrame:
        return team_game_stats(self.feeds.weekly, self.compat)

    @cached_property
    def offense_form(self) -> DataFrame:
        return club_form(self.team_games, "posteam")

    @cached_property
    def defense_form(self) -> DataFrame:
        return club_form(self.team_games, "opponent")

    @cached_property
    def offense_rank(self) -> DataFrame:
        return offense_rank(self.offense_form)

    @cached_property
    def defense_rank(self) -> DataFrame:
        return defense_rank(self.defense_form)

    @cached_property
    def injury_reports(self) -> DataFrame:
        return injury_reports(self.feeds.injuries)

    @cached_property
    def offensive_depth_chart(self) -> DataFrame:
        return offensive_depth_chart(self.feeds.depth)

    @cached_property
    def out_players(self) -> DataFrame:
        return out_players(self.injury_reports, self.offensive_depth_chart)

    @cached_property
    def team_injury_counts(self) -> DataFrame:
        return team_injury_counts(self.out_players, self.compat)

    def club_context(self, with_injuries: bool) -> DataFrame:
        """Per club-game: opponent, home flag, both ranks and optionally the injury counts.

        Built from the ranked offense rows, which hold every club-game, so
        the club totals are aggregated once for both ranks and the context.
        Exactly one row per club-game, so joining it never multiplies player
        rows: a club-week with several ranked rows, from repeated totals or
        several game ids, takes the better (smaller) rank.
        """
        keys = ["season", "week"]
        club_week = Window.partitionBy(*keys, "posteam")
        offense = (
            weekly_dense_rank(self.offense_form, keys, "seasonavg_total_yards", "offense_rank", True)
            .withColumn("offense_rank", F.min("offense_rank").over(club_week))
            .groupBy(*CLUB_GAME_KEYS, "opponent")
            .agg(F.min("offense_rank").alias("offense_rank"))
        )
        defense = self.defense_rank.groupBy(*keys, "opponent").agg(F.min("defense_rank").alias("defense_rank"))
        ctx = offense.join(defense, [*keys, "opponent"], "left").withColumn("home", home_flag("game_id", "posteam"))
        if with_injuries:
            counts = self.team_injury_counts.withColumnRenamed("team", "posteam")
            ctx = ctx.join(counts, [*keys, "posteam"], "left")
        return ctx

    # Player level ---------------------------------------------------------

    @cached_property
    def player_rows(self) -> DataFrame:
        return player_game_rows(self.feeds.weekly)

    def with_lookback(self, rows: DataFrame) -> DataFrame:
        """Player rows with the 48 look-back columns appended."""
        return rows.select("*", *player_lookback_columns())

    @cached_property
    def player_lookback(self) -> DataFrame:
        """Player rows with all 48 look-back columns."""
        return self.player_rows.select("*", *player_lookback_columns())

    @cached_property
    def player_form_with_ranks(self) -> DataFrame:
        """Every player-game with look-back features, opponent, home flag and both ranks."""
        ctx = self.club_context(with_injuries=False)
        rows = self.player_rows.join(ctx, list(CLUB_GAME_KEYS), "left")
        return rows.select("*", *player_lookback_columns())

    @cached_property
    def player_team_ranks(self) -> DataFrame:
        """Player rows with opponent, home flag and both clubs' ranks; no windows."""
        return self.player_rows.join(self.club_context(with_injuries=False), list(CLUB_GAME_KEYS), "left")

    @cached_property
    def player_injury_context(self) -> DataFrame:
        """Player rows with the club's weekly injury counts (NULL where none)."""
        counts = self.team_injury_counts.withColumnRenamed("team", "posteam")
        return self.player_rows.join(counts, ["season", "week", "posteam"], "left")

    @cached_property
    def nameless_players_in_directory(self) -> DataFrame:
        """Directory rows whose id occurs on a player row without a name.

        A semi join: each directory row appears at most once, and rows
        without an id never match.
        """
        nameless = self.player_rows.where(F.col("full_name").isNull()).select(F.col("player_id").alias("gsis_id"))
        return self.feeds.players.join(nameless, "gsis_id", "left_semi").select("gsis_id", "display_name")

    @cached_property
    def player_depth_rows(self) -> DataFrame:
        """Player rows with one row per offensive slot of that week (NULL slot if none)."""
        rows = self.player_rows.join(
            depth_lookup(self.feeds.depth).withColumnRenamed("gsis_id", "player_id"), "player_id", "left"
        )
        return rows.select("*", F.explode_outer(_week_slots()).alias("depth_team")).drop("depth_slots")

    @cached_property
    def imputed_names(self) -> DataFrame:
        """Player rows with missing names filled from the directory."""
        names = name_lookup(self.feeds.players).withColumnRenamed("gsis_id", "player_id")
        rows = self.player_rows.join(names, "player_id", "left")
        return rows.select(
            "*",
            (F.col("full_name").isNull() & F.col("display_name").isNotNull()).alias("name_imputed"),
        ).withColumn("full_name", F.coalesce("full_name", "display_name"))

    @cached_property
    def feature_table(self) -> DataFrame:
        """The 83-column feature table.

        Club context joins narrow player rows; names and depth slots join on
        the player id, which is also the window's partition key, so one
        shuffle of player rows serves both joins and all 48 windows.
        """
        ctx = self.club_context(with_injuries=True)
        rows = self.player_rows.join(ctx, list(CLUB_GAME_KEYS), "left")
        return self.with_player_features(rows, *self.player_lookups).select(*FEATURE_TABLE_COLUMNS)

    @property
    def player_lookups(self) -> tuple[DataFrame, DataFrame]:
        """Directory names and depth slots, one row per player id each."""
        names = name_lookup(self.feeds.players).withColumnRenamed("gsis_id", "player_id")
        return names, depth_lookup(self.feeds.depth).withColumnRenamed("gsis_id", "player_id")

    def with_player_features(self, rows: DataFrame, names: DataFrame, slots: DataFrame) -> DataFrame:
        """Player rows with all that depends on the player alone: form, name, and one row per depth slot of the week."""
        known = rows.join(names, "player_id", "left").join(slots, "player_id", "left")
        # Each row keeps the slots of its own week only, so that the sort for the windows moves short rows.
        known = known.withColumn("week_slots", _week_slots()).drop("depth_slots")
        exploded = self.with_lookback(known).select("*", F.explode_outer("week_slots").alias("depth_team")).drop("week_slots")
        return exploded.withColumn("full_name", F.coalesce("full_name", "display_name"))

