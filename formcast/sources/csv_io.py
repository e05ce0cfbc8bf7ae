"""Headed CSV export and import of wide tables.

Missing cells are written as ``NA``; text is quoted with double quotes
when it holds a separator, quote or line break, and quotes inside text are
doubled. Leading and trailing white space is kept on both sides, so names
with trailing spaces survive a round trip. Files are read record by record, not
line by line, so texts with line breaks survive too. A file can then not be split among
tasks; the writer therefore ends a file after ``MOST_ROWS`` rows. The output is a folder of
part files written in parallel. A text that reads ``NA`` comes back as missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MOST_ROWS = 500_000

_OPTIONS = {
    "header": "true",
    "nullValue": "NA",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "multiLine": "true",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` with a header line to the folder ``path``."""
    df.write.mode(mode).options(**_OPTIONS).option("maxRecordsPerFile", MOST_ROWS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a headed CSV folder; ``NA`` is missing.

    With ``schema`` the columns are read as those types (the header must
    name them in that order); without it types are inferred from the data.
    """
    reader = spark.read.options(**_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)
