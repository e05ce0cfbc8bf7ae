"""Keeping a stored feature table up to date, one week at a time.

A weekly run reads that week's feed rows and the state after the week before: a few numbers per player and
club (see ``formcast.operators.running``). It writes the week's feature rows and the next state, and
leaves all stored weeks as they are.

The table is a folder of runs, named ``<number>-<season>-<week>``. The first run holds every week up to
its own, each later one a single week. A run replaces its week and everything after it, because later averages
build on it; files of replaced weeks stay and are no longer read. A run appears with one atomic
rename, so a reader never sees half a week.
"""

from __future__ import annotations

import functools
import os
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.operators.running import history_columns, next_state, state_schema, with_history
from formcast.plans.features import CLUB_GAME_ORDER, PLAYER_ROW_ORDER, FeatureJob
from formcast.session import folders, output_dir, publish
from formcast.sources.feeds import Feeds
from formcast.sources.schemas import LAST_REGULAR_WEEK, ROLLED_MEASURES

Week = tuple[int, int]

# The kept states with their key, the order of rows within a week and the measures.
STATES = {
    "players": ("player_id", PLAYER_ROW_ORDER, ROLLED_MEASURES),
    "offense": ("posteam", CLUB_GAME_ORDER, ("total_yards",)),
    "defense": ("opponent", CLUB_GAME_ORDER, ("total_yards",)),
}


def before(week: Week) -> Column:
    """Whether a row's season and week lie before ``week``."""
    return (F.col("season") < week[0]) | ((F.col("season") == week[0]) & (F.col("week") < week[1]))


def limited(feeds: Feeds, condition: Column) -> Feeds:
    """The weekly feeds' rows that fulfil a condition on season and week; the player directory whole."""
    parts = {name: getattr(feeds, name).where(condition) for name in ("weekly", "depth", "injuries")}
    return replace(feeds, **parts)


class WeekJob(FeatureJob):
    """The feature job over one week's feed rows, with all averages taken from the states before that week."""

    def __init__(self, feeds: Feeds, states: dict[str, DataFrame]):
        super().__init__(feeds)
        self.states = states

    def known(self, name: str, rows: DataFrame) -> DataFrame:
        """``rows`` with what the state ``name`` holds of their earlier games."""
        key, order, measures = STATES[name]
        return with_history(rows, self.states[name], key, order, measures)

    @property
    def offense_form(self) -> DataFrame:
        return self._form("offense")

    @property
    def defense_form(self) -> DataFrame:
        return self._form("defense")

    def _form(self, name: str) -> DataFrame:
        average = history_columns(STATES[name][2])[0]
        return self.known(name, self.team_games).select("season", "posteam", "opponent", "week", "game_id", average)

    def with_lookback(self, rows: DataFrame) -> DataFrame:
        return self.known("players", rows).select(*rows.columns, *history_columns(ROLLED_MEASURES))

    def next_states(self) -> dict[str, DataFrame]:
        """The states after this week."""
        rows = {"players": self.player_rows, "offense": self.team_games, "defense": self.team_games}
        return {name: next_state(self.known(name, rows[name]), self.states[name], STATES[name][0]) for name in STATES}


@dataclass(frozen=True)
class Run:
    """One published run and its last week."""

    path: str
    week: Week


class StoredFeatures:
    """The feature table kept under ``root``, fed from the feeds given at each call."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def runs(self) -> list[Run]:
        """All published runs, oldest first."""
        found = []
        for name in sorted(folders(self.spark, self.root)):
            _, season, week = name.split("-")
            found.append(Run(os.path.join(self.root, name), (int(season), int(week))))
        return found

    def parts(self) -> list[tuple[Run, Week | None]]:
        """The runs that still count, newest first, each with the week from which newer runs took over (None: all counts)."""
        runs, kept, taken = self.runs(), [], None
        for run in reversed(runs):
            if taken is None or run.week < taken or run is runs[0]:
                kept.append((run, taken))
                taken = min(taken or run.week, run.week)
        return kept

    def table(self) -> DataFrame:
        """The whole stored table: every week up to the newest run's."""
        tables = []
        for run, taken in self.parts():
            rows = self.spark.read.parquet(os.path.join(run.path, "features"))
            tables.append(rows if taken is None else rows.where(before(taken)))
        return functools.reduce(DataFrame.unionByName, tables)

    def refresh(self, feeds: Feeds, week: Week) -> DataFrame:
        """Bring the table up to ``week`` and return that week's feature rows.

        With nothing stored, all earlier weeks are built at once. Weeks that lie between the newest run and
        ``week`` are added in turn.
        """
        runs = self.runs()
        missing = _weeks(feeds, runs[-1].week if runs else (0, 0), week)
        if missing and not runs:
            season, last = missing.pop()
            self._publish((season, last), FeatureJob(limited(feeds, before(week))).feature_table, self._gathered(feeds, (season, last + 1)))
            missing = []
        for each in [*missing, week]:
            states = self._states_before(feeds, each)
            job = WeekJob(limited(feeds, (F.col("season") == each[0]) & (F.col("week") == each[1])), states)
            run = self._publish(each, job.feature_table, job.next_states())
        return self.spark.read.parquet(os.path.join(run.path, "features"))

    def _publish(self, week: Week, features: DataFrame, states: dict[str, DataFrame]) -> Run:
        path = output_dir(self.spark, "feature-week")
        features.write.parquet(os.path.join(path, "features"))
        for name, state in states.items():
            state.write.parquet(os.path.join(path, name))
        target = os.path.join(self.root, f"{len(self.runs()) + 1:06d}-{week[0]}-{week[1]:02d}")
        return Run(publish(self.spark, path, target), week)

    def _states_before(self, feeds: Feeds, week: Week) -> dict[str, DataFrame]:
        """What the averages of ``week`` build on: nothing at the start of a season, else the states of the week before.

        A week inside the first run has no stored state before it; that season's earlier feed rows then give it.
        """
        earlier = max((run for run, _ in self.parts() if run.week < week), key=lambda run: run.week, default=None)
        if earlier is None:
            return self._gathered(feeds, week)
        if earlier.week[0] < week[0]:
            return self._empty_states()
        return {name: self.spark.read.parquet(os.path.join(earlier.path, name)) for name in STATES}

    def _gathered(self, feeds: Feeds, week: Week) -> dict[str, DataFrame]:
        earlier = limited(feeds, (F.col("season") == week[0]) & (F.col("week") < week[1]))
        return WeekJob(earlier, self._empty_states()).next_states()

    def _empty_states(self) -> dict[str, DataFrame]:
        return {name: self.spark.createDataFrame([], state_schema(key)) for name, (key, _, _) in STATES.items()}


def _weeks(feeds: Feeds, after: Week, until: Week) -> list[Week]:
    """Regular weeks that have rows, between the two given ones."""
    between = before(until) & ~before((after[0], after[1] + 1)) & (F.col("week") <= LAST_REGULAR_WEEK)
    return sorted(tuple(row) for row in feeds.weekly.where(between).select("season", "week").distinct().collect())
