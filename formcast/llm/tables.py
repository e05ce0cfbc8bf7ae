"""Reading corpus tables and cutting lineage between steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.session import output_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps read the written rows, so they neither repeat the work nor
    depend on the executors that did it.
    """
    spark = df.sparkSession
    path = output_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_row_key(df: DataFrame) -> DataFrame:
    """``df``, stored, with a column ``row`` that differs on every row; equal rows are told apart by it."""
    return stored(df.withColumn("row", F.monotonically_increasing_id()), "keyed-rows")


def sized(table: DataFrame, most_rows: int = 500_000) -> DataFrame:
    """A stored, narrow table, marked for broadcast only if it has few rows; else joins shuffle it."""
    return F.broadcast(table) if table.count() <= most_rows else table
