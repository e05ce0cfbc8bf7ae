"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame. Its result is written to
the shared checkpoint folder and read again as the next stage's documents, so a lost
executor costs at most the stage at work. All stages but the last keep the columns of
``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.llm import decontamination, language_id, line_dedup, packing, simhash
from formcast.llm.tables import read_table, sized, stored, with_row_key

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language can be told, which fills a missing ``lang``; those without any letter go.

    When no document names its language, none can be learned, and all with a letter stay.
    """
    model = language_id.fit(docs)
    if not model.languages:
        return docs.filter(language_id.has_letter()).select(*COLUMNS)
    found = docs.withColumn("_found", language_id.predicted_language(docs, model)["lang"])
    known = found.filter(F.col("_found") != language_id.UNDETERMINED)
    return known.withColumn("lang", F.coalesce("lang", "_found")).select(*COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that an earlier document, or an earlier line, already says."""
    kept = line_dedup.without_repeated_lines(docs, carry=("lang", "source"))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies; of rows that share it, the one read first."""
    docs = with_row_key(docs)
    groups = simhash.near_duplicates(docs, doc_id="row").select(F.col("doc_id").alias("row"), "component_id")
    groups = stored(groups.join(docs.select("row", "doc_id"), "row"), "near-copy-groups")
    first = groups.groupBy("component_id").agg(F.min(F.struct("doc_id", "row")).alias("first")).select("first.row")
    copies = groups.select("row").join(first, "row", "left_anti")
    return docs.join(sized(stored(copies, "near-copies")), "row", "left_anti").select(*COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    found = decontamination.benchmark_hits(read_table(spark, data_dir, "benchmark"))
    return docs.filter(F.size(found["hits"]) == 0).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    return packing.pack(packing.cut_pieces(docs, os.environ["TOKENIZER_DIR"]))


STAGES = [
    ("language identification", identify_languages),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; returns the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
