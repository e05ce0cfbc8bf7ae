"""Scans of the four feeds under declared schemas.

Each scan reads Parquet with an explicit schema, keeps the requested
seasons (the filter reaches the Parquet reader, and prunes partitions when
a feed is laid out by ``season``) and normalises values once, on ingest:
NaN becomes NULL in every double column and the depth slot becomes an
integer. Nothing else is filtered, trimmed or deduplicated here.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formcast.functions.columns import nan_to_null, whole_number
from formcast.sources.schemas import (
    DEPTH_CHARTS_RAW_SCHEMA,
    INJURIES_SCHEMA,
    PLAYERS_SCHEMA,
    SEASONS,
    WEEKLY_STATS_SCHEMA,
)


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path`` under its declared schema; a file without a declared column is an error."""
    missing = sorted(set(schema.names) - set(spark.read.parquet(path).columns))
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    return spark.read.schema(schema).parquet(path)


def _in_seasons(df: DataFrame, seasons: Iterable[int] | None) -> DataFrame:
    if seasons is None:
        return df
    return df.where(F.col("season").isin(list(seasons)))


def scan_weekly_stats(spark: SparkSession, path: str, seasons: Iterable[int] | None = SEASONS) -> DataFrame:
    """Weekly player-game statistics, all weeks, NaN read as NULL."""
    df = _in_seasons(_read(spark, path, WEEKLY_STATS_SCHEMA), seasons)
    return df.select(
        *[
            nan_to_null(f.name).alias(f.name) if isinstance(f.dataType, T.DoubleType) else F.col(f.name)
            for f in WEEKLY_STATS_SCHEMA.fields
        ]
    )


def scan_depth_charts(spark: SparkSession, path: str, seasons: Iterable[int] | None = SEASONS) -> DataFrame:
    """Weekly depth charts with ``depth_team`` parsed to an integer (NULL if not a whole number)."""
    df = _in_seasons(_read(spark, path, DEPTH_CHARTS_RAW_SCHEMA), seasons)
    return df.select(
        *[
            whole_number(f.name).alias(f.name) if f.name == "depth_team" else F.col(f.name)
            for f in DEPTH_CHARTS_RAW_SCHEMA.fields
        ]
    )


def scan_injuries(spark: SparkSession, path: str, seasons: Iterable[int] | None = SEASONS) -> DataFrame:
    """Weekly injury reports; restatements and repeats stay separate rows."""
    return _in_seasons(_read(spark, path, INJURIES_SCHEMA), seasons)


def scan_players(spark: SparkSession, path: str) -> DataFrame:
    """The player directory, unfiltered."""
    return _read(spark, path, PLAYERS_SCHEMA)


@dataclass(frozen=True)
class Feeds:
    """The four scanned feeds of one data folder."""

    weekly: DataFrame
    depth: DataFrame
    injuries: DataFrame
    players: DataFrame

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str, seasons: Iterable[int] | None = SEASONS) -> Feeds:
        """Scan ``weekly_stats``, ``depth_charts``, ``injuries`` and ``players`` under ``data_dir``."""
        seasons = tuple(seasons) if seasons is not None else None
        return cls(
            weekly=scan_weekly_stats(spark, table_path(data_dir, "weekly_stats"), seasons),
            depth=scan_depth_charts(spark, table_path(data_dir, "depth_charts"), seasons),
            injuries=scan_injuries(spark, table_path(data_dir, "injuries"), seasons),
            players=scan_players(spark, table_path(data_dir, "players")),
        )


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of Parquet tables (``name.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")
