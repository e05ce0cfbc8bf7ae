"""Tables kept in buckets by one key, so that joins and windows on that key need no shuffle.

Rows are shuffled once, when a table is written. Spark reads each bucket as one partition, and tables with
the same number of buckets meet bucket by bucket. The files lie in a folder of the caller's choice; the
session's catalog only learns their layout, so any later session can use them again.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from formcast.session import output_dir, path_exists, publish


def _register(spark: SparkSession, path: str, df: DataFrame, key: str, buckets: int) -> str:
    """Name of the catalog table for the bucketed files in ``path``."""
    name = f"bucketed_{hashlib.sha1(path.encode()).hexdigest()[:16]}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
        f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {buckets} BUCKETS LOCATION '{path}'"
    )
    return name


def bucketed_table(df: DataFrame, path: str, key: str, buckets: int) -> DataFrame:
    """``df`` as kept in ``path`` in ``buckets`` buckets by ``key``; written there on first use."""
    spark = df.sparkSession
    if not path_exists(spark, path):
        draft = output_dir(spark, "buckets")
        name = f"draft_{os.path.basename(draft).replace('-', '_')}"
        rows = df.repartition(buckets, key)  # one file per bucket
        rows.write.bucketBy(buckets, key).sortBy(key).option("path", draft).format("parquet").saveAsTable(name)
        publish(spark, draft, path)
        spark.sql(f"DROP TABLE {name}")  # the catalog entry made above; its files have moved
    return spark.table(_register(spark, path, df, key, buckets))
