"""Column selection by position and ordering helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def select_by_position(df: DataFrame, ranges: Sequence[tuple[int, int]], exclude: Sequence[str] = ()) -> DataFrame:
    """Project 1-based inclusive column ranges, counting positions after removing ``exclude``.

    ``exclude`` names columns (such as group keys) that positions skip; they
    are kept in front of the selected columns. A range outside the columns
    raises ``IndexError``.
    """
    counted = [c for c in df.columns if c not in set(exclude)]
    chosen: list[str] = []
    for first, last in ranges:
        if first < 1 or last > len(counted) or first > last:
            raise IndexError(f"column range {first}:{last} outside 1:{len(counted)}")
        chosen += counted[first - 1 : last]
    keep = [c for c in exclude if c in df.columns]
    return df.select(*keep, *[c for c in dict.fromkeys(chosen) if c not in keep])


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """``df`` without ``names``; an unknown name raises ``KeyError`` (Spark's ``drop`` would ignore it)."""
    unknown = [n for n in names if n not in df.columns]
    if unknown:
        raise KeyError(f"unknown columns: {unknown}")
    return df.drop(*names)


def relocate_column(df: DataFrame, name: str, before: str | None = None, after: str | None = None) -> DataFrame:
    """Move column ``name`` directly before ``before`` or after ``after``."""
    if (before is None) == (after is None):
        raise ValueError("give exactly one of before and after")
    rest = [c for c in df.columns if c != name]
    anchor = before if before is not None else after
    at = rest.index(anchor) + (0 if before is not None else 1)
    return df.select(*rest[:at], name, *rest[at:])
