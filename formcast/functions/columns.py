"""Scalar column expressions.

All are built-in Spark expressions, so they run inside whole-stage codegen
and need no Python at execution time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: ColumnOrName) -> Column:
    """A double column with every NaN turned into NULL."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def whole_number(c: ColumnOrName) -> Column:
    """The integer value of a text column, or NULL when it is not a whole number.

    White space around the digits is ignored; ``"1.0"``, ``"x"`` and values
    outside the int range give NULL.
    """
    text = _col(c)
    return F.when(
        text.rlike(r"^\s*[+-]?[0-9]+\s*$"),
        F.regexp_replace(text, r"\s", "").try_cast("int"),
    )


def game_token(game_id: ColumnOrName, position: int) -> Column:
    """Token ``position`` (1-based) of an underscore-separated game id, or NULL."""
    return F.try_element_at(F.split(_col(game_id), "_"), F.lit(position))


def home_flag(game_id: ColumnOrName, team: ColumnOrName) -> Column:
    """0 when ``team`` is the away club of ``SEASON_WEEK_AWAY_HOME``, else 1.

    NULL when either input or the away token is missing.
    """
    return (game_token(game_id, 3) != _col(team)).cast("int")


def opponent_of(game_id: ColumnOrName, team: ColumnOrName) -> Column:
    """The club in the game id that is not ``team``, compared as whole tokens.

    A code that extends another (``ABCD`` and ``ABCDC``) is never damaged,
    because tokens are compared whole rather than deleted as substrings.
    The result agrees with ``home_flag``: the home club when ``team`` is
    away, otherwise the away club.
    """
    away = game_token(game_id, 3)
    home = game_token(game_id, 4)
    return F.when(away == _col(team), home).otherwise(away)


def team_totals(compat: bool = False) -> dict[str, Column]:
    """Total yards and total touchdowns of a club-game.

    ``total_tds`` adds passing and rushing touchdowns. ``compat=True`` adds
    rushing fumbles lost instead of rushing touchdowns, as an older version
    of the job did. Any NULL input gives NULL.
    """
    second = "rush_fumble_lost_team" if compat else "rush_touchdown_team"
    return {
        "total_yards": F.col("pass_yards_gained_team") + F.col("rush_yards_gained_team"),
        "total_tds": F.col("pass_touchdown_team") + F.col(second),
    }


def total_fumbles() -> Column:
    """Receiving plus rushing fumbles lost; NULL if either is NULL."""
    return F.col("rec_fumble_lost") + F.col("rush_fumble_lost")


def primary_injury() -> Column:
    """The practice-report injury, falling back to the game-report injury."""
    return F.coalesce(F.col("practice_primary_injury"), F.col("report_primary_injury"))
