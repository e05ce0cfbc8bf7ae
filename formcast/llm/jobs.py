"""Corpus jobs: each takes ``(spark, data_dir)``, applies one operator to whole tables and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.llm import (
    ann,
    decontamination,
    language_id,
    language_model,
    license_scan,
    line_dedup,
    packing,
    personal_data,
    quality,
    simhash,
    warc,
    whitening,
)
from formcast.llm.tables import read_table


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    )
    model = language_id.fit(docs.filter(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", language_id.predicted_language(docs, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words lie in benchmark passages, and which items they belong to."""
    hits = decontamination.benchmark_hits(read_table(spark, data_dir, "benchmark"))
    found = read_table(spark, data_dir, "documents").select("doc_id", hits.alias("found"))
    n_hit = F.aggregate("found.hits", F.lit(0).cast("long"), lambda n, h: n + h["last"] - h["first"] + 1)
    return found.select(
        "doc_id",
        F.col("found.n_words").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("found.items"), ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("found.hits") > 0).alias("contaminated"),
        F.col("found.hits").alias("passages"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut into pieces of at most 1024 tokens, each with its place in a training sequence."""
    docs = read_table(spark, data_dir, "documents")
    return packing.pack(packing.cut_pieces(docs, os.environ["TOKENIZER_DIR"]))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near copies it belongs to."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as its archive record tells it, after writing all pages to WARC files and reading those."""
    records = warc.archived(read_table(spark, data_dir, "pages"))

    def page(name: str) -> Column:
        return F.regexp_extract(name, "([0-9-]+)>$", 1).cast("long")

    return records.filter("problem is null").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth one."""
    return ann.nearest(read_table(spark, data_dir, "embeddings"), "vec_id % 20 = 0", k=20, stretch=1.1)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many items of personal data the patterns find and where all found items lie."""
    docs = read_table(spark, data_dir, "documents")
    field = personal_data.fit(docs)
    found = docs.select("doc_id", personal_data.found_spans(docs, field).alias("found"))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("found.base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *(number(kind) for kind in personal_data.KINDS),
        F.sha2(listed("found.base").cast("binary"), 256).alias("base_sha256"),
        listed("found.spans").alias("spans"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, learned from weak labels only, and whether it is worth keeping.

    Toxic words are learned from two thirds of the labelled documents.
    """
    docs = read_table(spark, data_dir, "documents")
    scorer, _ = quality.fit(docs)
    labels = read_table(spark, data_dir, "labels").filter(F.crc32(F.col("doc_id").cast("string")) % 3 != 1)
    toxicity = quality.fit_toxicity(docs, labels)
    found = docs.select("doc_id", quality.quality_score(docs, scorer, toxicity=toxicity).alias("found"))
    return found.select("doc_id", "found.*").withColumn("keep", (F.col("score") >= 0.5) & ~F.col("abusive"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat, exactly or nearly, an earlier line of the corpus."""
    return line_dedup.without_repeated_lines(read_table(spark, data_dir, "documents"))


def document_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability under a language model of nine tenths of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    found = language_model.score_texts(docs, ~held_out).withColumn("held_out", held_out)
    return found.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the licences whose names or notices it holds, and where the names stand.

    ``score`` is the greatest share of a notice's words found in one place, or 0.
    """
    found = license_scan.license_matches(read_table(spark, data_dir, "documents"))
    places = F.flatten(F.transform("matches", lambda m: m["places"]))

    def labels(matches: str | Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(places).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        labels(F.filter("matches", lambda m: m["phrase"])).alias("base_labels"),
        labels("matches").alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["containment"])), F.lit(0.0)).alias("score"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the four leading axes of all distinct ones, scaled to variance one."""
    return whitening.whiten(read_table(spark, data_dir, "embeddings"), components=4)
