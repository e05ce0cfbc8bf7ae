"""Licence notices in texts, found by an exact set-similarity join.

Texts are cut into overlapping blocks of words, and each block is joined with the notice
templates of which it holds a given share of the words. Three filters keep the join small without losing
a match. All words of the templates are put in one order, from the one in the fewest
documents to the one in the most:

- prefix: a block that holds ``need`` of a template's ``size`` words holds one of its
  ``size - need + 1`` rarest, so only those words are joined on;
- length: a block with fewer than ``need`` template words cannot match;
- position: from the place of the first shared word in both orders follows how many more
  words the two can share at most.

Blocks of twice the longest template start every ``step`` words, so each stretch of text as long as a
template lies whole in one of them. Phrases are templates that need all their words; their exact
places are then read from the matching blocks.

Everything is built from Spark functions. The templates and their words are settings, not data:
a few hundred at most, which travel with the plan.

Defined results: a NULL or empty text has no words and no matches; repeated rows are searched each by
itself; columns other than the id and the text play no part.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """A notice with the share of its distinct words that a block must hold; a phrase must stand word by word."""

    label: str
    text: str
    containment: float = 0.8
    phrase: bool = False


PHRASES = (
    Template("mit", "mit license", 1.0, True),
    Template("apache", "apache license", 1.0, True),
    Template("gpl", "general public license", 1.0, True),
)

# Opening sentences of common licences, and short forms that must be there in full.
NOTICES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    Template("isc", "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    Template("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at apache org"),
    Template("mpl", "this source code form is subject to the terms of the mozilla public license"),
    Template("unlicense", "this is free and unencumbered software released into the public domain"),
    Template("lgpl", "gnu lesser general public license", 1.0),
    Template("cc-by", "licensed under cc by 4 0", 1.0),
    Template("cc-by", "creative commons attribution license", 1.0),
    Template("cc-by-sa", "licensed under cc by sa", 1.0),
    Template("cc-by-nc", "licensed under cc by nc", 1.0),
    Template("cc-by-nc", "creative commons attribution noncommercial license", 1.0),
)


def folded_words(text: str) -> Column:
    """The words of ``text`` with A-Z in lower case."""
    # The Kelvin sign is the one other character whose lower case is a plain letter.
    kept = F.replace(F.coalesce(F.col(text), F.lit("")), F.lit("\u212a"), F.lit("\u0138"))
    return F.array_remove(F.split(F.lower(kept), BETWEEN_WORDS), "")


def _strings(values: Sequence[str]) -> Column:
    return F.array(*map(F.lit, values)) if values else F.array().cast("array<string>")


def word_order(docs: DataFrame, templates: Sequence[Template], text: str = "text") -> list[str]:
    """All words of the templates, from the one in the fewest documents to the one in the most."""
    known = sorted({word for template in templates for word in template.text.split()})
    present = docs.select(F.explode(F.array_intersect(_strings(known), folded_words(text))).alias("word"))
    counts = {row["word"]: row["count"] for row in present.groupBy("word").count().collect()}
    return sorted(known, key=lambda word: (counts.get(word, 0), word))


def license_matches(docs: DataFrame, templates: Sequence[Template] = PHRASES + NOTICES, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_words, matches)`` for every row of ``docs``.

    A match has ``label``, ``phrase``, ``block`` (first word of the block), ``containment`` (share
    of the template's distinct words in the block) and ``places`` (first words of a phrase; empty for other templates).
    """
    order = word_order(docs, templates, text)
    step = max(len(template.text.split()) for template in templates)
    rows = []
    for number, template in enumerate(templates):
        words = sorted(set(template.text.split()), key=order.index)
        need = math.ceil(template.containment * len(words) - 1e-9)
        for place, word in enumerate(words[: len(words) - need + 1]):
            rows.append((word, number, place, need, template.label, template.phrase, words, template.text.split()))
    columns = "word string, template int, place int, need int, label string, phrase boolean, words array<string>, sequence array<string>"
    index = docs.sparkSession.createDataFrame(rows, columns)
    prefix = _strings(sorted({row[0] for row in rows}))

    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), folded_words(text).alias("said"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("said") - 1, F.lit(0)), F.lit(step))
    blocks = F.transform(starts, lambda s: F.struct(s.alias("start"), F.slice("said", s + 1, 2 * step).alias("said")))
    blocks = F.when(F.arrays_overlap("said", prefix), F.filter(blocks, lambda b: F.arrays_overlap(b["said"], prefix)))
    cut = texts.select("row", "doc_id", F.size("said").cast("long").alias("n_words"), F.explode_outer(blocks).alias("block"))

    # The words that a block shares with any template, in the common order.
    held = cut.withColumn("held", F.array_intersect(_strings(order), F.col("block.said")))
    tokens = F.transform("held", lambda word, at: F.struct(word.alias("word"), at.alias("at")))
    tokens = F.filter(tokens, lambda token: F.array_contains(prefix, token["word"]))
    pairs = held.select("row", "doc_id", "n_words", "block", "held", F.explode_outer(tokens).alias("token"))
    long_enough = F.size("held") >= F.col("need")
    still_possible = F.least(F.size("words") - F.col("place"), F.size("held") - F.col("token.at")) >= F.col("need")
    joined = pairs.join(F.broadcast(index), (F.col("token.word") == F.col("word")) & long_enough & still_possible, "left")

    shared = F.array_intersect("words", "held")
    # A block and a template may share several prefix words: the rarest one speaks for the pair.
    matches = (F.size(shared) >= F.col("need")) & (F.element_at(shared, 1) == F.col("word"))
    said, length = F.col("block.said"), F.size("sequence")
    places = F.filter(
        F.sequence(F.lit(0), F.least(F.lit(step), F.size(said)) - 1), lambda at: F.slice(said, at + 1, length) == F.col("sequence")
    )
    places = F.when(F.col("phrase"), F.transform(places, lambda at: (at + F.col("block.start")).cast("long"))).otherwise(F.array().cast("array<long>"))
    match = F.struct(
        "label", "phrase", F.col("block.start").cast("long").alias("block"),
        (F.size(shared) / F.size("words")).alias("containment"), places.alias("places"),
    )
    found = joined.select("row", "doc_id", "n_words", F.when(matches, match).alias("match"))
    sound = ~F.col("match.phrase") | (F.size("match.places") > 0)
    grouped = found.groupBy("row", "doc_id", "n_words").agg(F.collect_list(F.when(sound, F.col("match"))).alias("matches"))
    return grouped.drop("row")
