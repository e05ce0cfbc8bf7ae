"""Weekly refreshes of the kept feature table against full builds."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from formcast.plans.features import FeatureJob
from formcast.plans.refresh import StoredFeatures, before, limited
from formcast.session import output_dir
from formcast.sources.feeds import Feeds
from tests.compare import _key


def rows(df):
    """All rows with exact values, in a fixed order."""
    return sorted((tuple(r) for r in df.select(*sorted(df.columns)).collect()), key=_key)


@pytest.fixture(scope="module")
def feeds(spark, data_root):
    """Two seasons' first weeks, written small, from tables with repeated and missing cells."""
    found = Feeds.from_dir(spark, os.path.join(data_root, "odd"), seasons=None)
    few = limited(found, ((F.col("season") == 2021) & (F.col("week") > 15)) | ((F.col("season") == 2022) & (F.col("week") < 7)))
    path = output_dir(spark, "few-weeks")
    for name in ("weekly", "depth", "injuries", "players"):
        getattr(few, name).coalesce(1).write.parquet(os.path.join(path, name))
    return Feeds(*(spark.read.parquet(os.path.join(path, name)) for name in ("weekly", "depth", "injuries", "players")))


def test_weeks_added_in_turn_equal_a_full_build(spark, feeds):
    full = FeatureJob(feeds).feature_table
    kept = StoredFeatures(spark, output_dir(spark, "kept"))
    for week in [(2021, 16), (2021, 17), (2021, 18), (2022, 1), (2022, 2), (2022, 3)]:
        kept.refresh(feeds, week)
    assert len(kept.runs()) == 6
    added = kept.refresh(feeds, (2022, 6))  # weeks 4 and 5 are caught up with
    expected = rows(full)
    assert rows(kept.table()) == expected
    assert rows(added) == rows(full.where("season = 2022 and week = 6"))


def test_a_week_run_again_replaces_its_rows(spark, feeds):
    kept = StoredFeatures(spark, output_dir(spark, "kept"))
    kept.refresh(feeds, (2022, 5))
    assert len(kept.runs()) == 2  # all earlier weeks at once, then the week
    expected = rows(FeatureJob(limited(feeds, before((2022, 6)))).feature_table)
    assert rows(kept.table()) == expected
    kept.refresh(feeds, (2022, 5))
    assert rows(kept.table()) == expected

    now = (F.col("season") == 2022) & (F.col("week") == 5)
    points = F.when(now, F.col("total_fantasy_points") + 1).otherwise(F.col("total_fantasy_points"))
    corrected = Feeds(feeds.weekly.withColumn("total_fantasy_points", points), feeds.depth, feeds.injuries, feeds.players)
    kept.refresh(corrected, (2022, 5))
    assert rows(kept.table()) == rows(FeatureJob(limited(corrected, before((2022, 6)))).feature_table)
    kept.refresh(corrected, (2022, 3))  # inside the first run; later weeks wait for their own run
    assert rows(kept.table()) == rows(FeatureJob(limited(corrected, before((2022, 4)))).feature_table)
    kept.refresh(corrected, (2022, 6))
    assert rows(kept.table()) == rows(FeatureJob(corrected).feature_table)
