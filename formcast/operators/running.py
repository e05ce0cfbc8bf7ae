"""Look-back averages carried forward: a new period costs its own rows, not the history behind them.

After each period, one state row per entity keeps what later averages need: the number of earlier rows, the sum of
each measure (NULL once a value was missing) and the measures of the last four rows. ``with_history`` gives new
rows the state before them, ``next_state`` the state after them. Sums are added in row order, so averages are
equal to those of windows over the whole history, to the last bit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

RECENT_ROWS = 4


def state_schema(key: str) -> str:
    """Schema of a state table for entities named by ``key``."""
    return f"{key} string, games bigint, sums array<double>, recent array<array<double>>"


def _added(rows: Column, start: Column) -> Column:
    """Elementwise sum of arrays, in order; an element with a missing value stays missing."""
    return F.aggregate(rows, start, lambda total, row: F.zip_with(total, row, lambda a, b: a + b))


def _zeros(k: int) -> Column:
    return F.array_repeat(F.lit(0.0), k)


def with_history(rows: DataFrame, state: DataFrame, key: str, order: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """``rows`` of one period with ``games``, ``sums`` and ``recent`` of all earlier rows of their entity.

    Several rows of one entity in the period count towards each other in ``order``. An
    entity has few rows in a period, so the arrays stay short.
    """
    w = Window.partitionBy(key).orderBy(*order)
    held = rows.withColumn("_own", F.array(*[F.col(m).cast("double") for m in measures])).join(state, key, "left")
    ahead = held.withColumn("_ahead", F.collect_list("_own").over(w.rowsBetween(Window.unboundedPreceding, -1)))
    ahead = ahead.withColumn("_last", F.lead("_own").over(w).isNull())
    recent = F.concat(F.coalesce("recent", F.array().cast("array<array<double>>")), "_ahead")
    return ahead.select(
        *rows.columns,
        (F.coalesce("games", F.lit(0)) + F.size("_ahead")).cast("bigint").alias("games"),
        _added(F.col("_ahead"), F.coalesce("sums", _zeros(len(measures)))).alias("sums"),
        _latest(recent).alias("recent"),
        "_own",
        "_last",
    )


def _latest(rows: Column) -> Column:
    return F.slice(rows, F.greatest(F.size(rows) - (RECENT_ROWS - 1), F.lit(1)), RECENT_ROWS)


def next_state(known: DataFrame, state: DataFrame, key: str) -> DataFrame:
    """The state after the rows ``known`` (from ``with_history``); entities without new rows keep theirs."""
    own = F.array(F.col("_own"))
    moved = known.where(F.col("_last") & F.col(key).isNotNull()).select(
        key, (F.col("games") + 1).alias("games"), _added(own, F.col("sums")).alias("sums"),
        _latest(F.concat("recent", own)).alias("recent"),
    )
    return moved.unionByName(state.join(moved.select(key), key, "left_anti"))


def history_columns(measures: Sequence[str]) -> list[Column]:
    """``seasonavg_*``, ``last4avg_*`` and ``lastweek_*`` of each measure, from ``games``, ``sums`` and ``recent``."""
    last = F.when(F.size("recent") == RECENT_ROWS, _added(F.slice("recent", 2, RECENT_ROWS), F.try_element_at("recent", F.lit(1))))
    mean = F.when(F.col("games") > 0, F.col("sums"))
    previous = F.try_element_at("recent", F.lit(-1))
    return [
        *[(mean[i] / F.col("games")).alias(f"seasonavg_{m}") for i, m in enumerate(measures)],
        *[(last[i] / RECENT_ROWS).alias(f"last4avg_{m}") for i, m in enumerate(measures)],
        *[previous[i].alias(f"lastweek_{m}") for i, m in enumerate(measures)],
    ]
