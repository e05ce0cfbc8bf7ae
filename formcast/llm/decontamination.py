"""Benchmark decontamination: find test questions and answers inside documents.

All word windows of the benchmark items go into one Aho-Corasick automaton.
A document is normalised once, scanned once, and each match is mapped back to
its words and to character offsets in the original text.

Words are runs of ASCII letters and digits and of any non-ASCII characters,
with A-Z lower-cased. An item's windows are its runs of ``WINDOW`` consecutive
words; a shorter item is one window.

Defined results: a NULL or wordless document has no words and no hits; items
that are NULL or wordless match nothing; repeated items with one id count once.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 10
MAX_AUTOMATON_BYTES = 16 << 20  # benchmark text per automaton; more text takes more passes

# ASCII letters become lower case, other ASCII characters but digits a space; bytes of non-ASCII characters stay.
FOLD = bytes(
    c | 0x20 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)
WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
HITS = "n_words long, hits array<struct<first:long,last:long,start:long,stop:long>>, items array<string>"


def folded_words(text: str) -> list[bytes]:
    """The normalised words of a text, as UTF-8."""
    return text.encode("utf-8", "surrogatepass").translate(FOLD).split()


@lru_cache(maxsize=2)
def automaton(items: tuple[tuple[str, str], ...], window: int) -> ahocorasick.Automaton:
    """The automaton of all windows of ``items`` (id, text); each match yields its length and item ids."""
    owners: dict[str, set[str]] = {}
    for item, text in items:
        words = folded_words(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            key = (b" " + b" ".join(words[i : i + window]) + b" ").decode("latin-1")
            owners.setdefault(key, set()).add(item)
    found = ahocorasick.Automaton()
    for key, ids in owners.items():
        found.add_word(key, (len(key), tuple(ids)))
    if owners:
        found.make_automaton()
    return found


def scan(text: str | None, patterns: ahocorasick.Automaton) -> tuple[int, list[tuple[int, int, int, int]], list[str]]:
    """Word count, merged hit passages (first and last word, start and end in the text) and the items found."""
    words = folded_words(text) if text else []
    if not words or not len(patterns):
        return len(words), [], []
    line = b" " + b" ".join(words) + b" "
    matches = list(patterns.iter(line.decode("latin-1")))
    if not matches:
        return len(words), [], []
    gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    stops = np.searchsorted(gaps, [end for end, _ in matches]) - 1
    starts = np.searchsorted(gaps, [end - size + 1 for end, (size, _) in matches])
    spans = [m.span() for m in WORD.finditer(text)]
    merged = merge_ranges(zip(starts.tolist(), stops.tolist()))
    items = sorted({item for _, (_, ids) in matches for item in ids})
    return len(words), [(a, b, spans[a][0], spans[b][1]) for a, b in merged], items


def merge_ranges(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Inclusive word ranges joined where they overlap."""
    merged: list[tuple[int, int]] = []
    for first, last in sorted(ranges):
        if merged and first <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(last, merged[-1][1]))
        else:
            merged.append((first, last))
    return merged


def benchmark_hits(
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    max_automaton_bytes: int = MAX_AUTOMATON_BYTES,
) -> Column:
    """A struct column for the texts ``text``: ``n_words``, hit passages ``hits`` and item ids ``items``.

    Documents are read once and their rows are not shuffled. An automaton holds at
    most about ``max_automaton_bytes`` of benchmark text; a larger benchmark
    is split over several, which scan each document in turn.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("text")).dropna().distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + int(size) // max_automaton_bytes
    columns = []
    for k in range(passes):
        part = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == k)
        shared = benchmark.sparkSession.sparkContext.broadcast(tuple(sorted((r["item"], r["text"]) for r in part.collect())))
        columns.append(_scanner(shared, window)(F.col(text)))
    return F.pandas_udf(join_passes, HITS)(F.array(*columns)) if passes > 1 else columns[0]


def _scanner(shared, window: int):
    @F.pandas_udf(HITS)
    def scan_texts(texts: pd.Series) -> pd.DataFrame:
        patterns = automaton(shared.value, window)
        rows = [scan(t, patterns) for t in texts]
        return pd.DataFrame(
            {
                "n_words": [r[0] for r in rows],
                "hits": [[dict(zip(("first", "last", "start", "stop"), h)) for h in r[1]] for r in rows],
                "items": [r[2] for r in rows],
            }
        )

    return scan_texts


def join_passes(found: pd.Series) -> pd.DataFrame:
    """One result from those of several automata over the same document."""
    rows = []
    for parts in found:
        hits = [h for p in parts for h in p["hits"]]
        start, stop = {h["first"]: h["start"] for h in hits}, {h["last"]: h["stop"] for h in hits}
        merged = merge_ranges((h["first"], h["last"]) for h in hits)
        rows.append(
            {
                "n_words": parts[0]["n_words"],
                "hits": [{"first": a, "last": b, "start": start[a], "stop": stop[b]} for a, b in merged],
                "items": sorted({i for p in parts for i in p["items"]}),
            }
        )
    return pd.DataFrame(rows, columns=["n_words", "hits", "items"])
