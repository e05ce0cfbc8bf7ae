"""Fuzzy line deduplication: of all lines that say nearly the same, one stays in the corpus.

Lines are compared in lower case with white space collapsed. Equal lines are counted
together. The rest meet through MinHash: signatures of character shingles are cut into
bands, lines that share a band are candidates, and the exact Jaccard similarity of their
shingles decides. Each line of a band is first compared with one representative, which
connects tight groups in linear work; only bands that still hold several groups compare
lines across those groups. Union-find joins the links, and each component keeps its first line.

Shingles of eight bytes are strict on short lines: one changed letter inside a line of fewer
than 79 bytes already puts it below the threshold, and both lines stay.

Every row is its own document, also when rows share a document id.

Defined results: blank lines always stay and count as no line. The first line is the one with the
smallest document id, then the row read first, then the smallest line number. A NULL text stays NULL; a text whose
every line goes becomes empty. A line shorter than a shingle is one shingle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.llm.components import connected_components
from formcast.llm.tables import sized, stored, with_row_key

SHINGLE = 8  # characters, as UTF-8: a shingle is one 64-bit number
SIMILARITY = 0.8
BANDS, BAND_ROWS = 12, 4  # finds 99.8 % of pairs at similarity 0.8
CHUNK = 100_000  # characters signed at once, so that their shingles stay in the cache


def normal(line: str) -> str:
    """The form in which lines are compared; empty for a blank one."""
    return " ".join(line.replace("\0", " ").lower().split())


def line_key(line: str) -> int:
    """A signed 64-bit name of a normal line."""
    return xxhash.xxh64_intdigest(line.encode("utf-8", "surrogatepass")) - (1 << 63)


def windows(data: bytes) -> np.ndarray:
    """The shingle that starts at each position of ``data`` but its last seven."""
    return np.ndarray(len(data) - SHINGLE + 1, "<u8", data, strides=(1,))


@lru_cache(maxsize=64)  # pairs come sorted by one of their lines
def shingles(line: str) -> np.ndarray:
    """The distinct shingles of a normal line."""
    return np.unique(windows(line.encode("utf-8", "surrogatepass").ljust(SHINGLE, b"\0")))


def similarity(a: str, b: str) -> float:
    """Jaccard similarity of two normal lines' shingles."""
    both = np.concatenate([shingles(a), shingles(b)])
    both.sort()
    common = np.count_nonzero(both[1:] == both[:-1])
    return common / (len(both) - common)


def band_hashes(lines: list[str]) -> np.ndarray:
    """A row of ``BANDS`` hashes for each normal line."""
    padded = [line.encode("utf-8", "surrogatepass") + bytes(SHINGLE) for line in lines]
    data = b"".join(padded)
    starts = np.cumsum([0] + [len(p) for p in padded[:-1]])
    filled = np.frombuffer(data, np.uint8) != 0
    whole = filled[: len(data) - SHINGLE + 1] & filled[SHINGLE - 1 :]
    whole[starts] = True
    mixed = windows(data)[whole]
    mixed ^= mixed >> np.uint64(29)
    mixed = ((mixed * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(32)).astype(np.uint32)
    starts = (np.cumsum(whole) - 1)[starts]
    random = np.random.default_rng(7)
    factors = random.integers(0, 1 << 31, (BANDS, BAND_ROWS), np.uint32) * np.uint32(2) + np.uint32(1)
    offsets = random.integers(0, 1 << 32, (BANDS, BAND_ROWS), np.uint32)
    found, hashed = np.empty((len(lines), BANDS), np.uint64), np.empty_like(mixed)
    for band in range(BANDS):
        total = np.full(len(lines), band + 1, np.uint64)
        for factor, offset in zip(factors[band], offsets[band]):
            np.multiply(mixed, factor, out=hashed)
            hashed += offset
            least = np.minimum.reduceat(hashed, starts)
            total = (total ^ least) * np.uint64(0x9E3779B97F4A7C15)
            total ^= total >> np.uint64(32)
        found[:, band] = total
    return found.view(np.int64)


def signed_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``doc_id, row, line_no, key`` of every line that is not blank; ``bands`` with the first of equal ones in a batch."""
    for batch in batches:
        rows, first, size = [], {}, 0
        for doc, row, text in zip(batch["doc_id"], batch["row"], batch["text"]):
            for number, line in enumerate((text or "").split("\n")):
                if line := normal(line):
                    key = line_key(line)
                    rows.append((doc, row, number, key, key not in first))
                    if key not in first:
                        first[key] = line
                        size += len(line)
            if size > CHUNK:
                yield with_bands(rows, list(first.values()))
                rows, first, size = [], {}, 0
        if rows:
            yield with_bands(rows, list(first.values()))


def with_bands(rows: list[tuple], lines: list[str]) -> pd.DataFrame:
    bands = iter(band_hashes(lines))
    found = [next(bands) if new else None for *_, new in rows]
    return pd.DataFrame([r[:4] for r in rows], columns=["doc_id", "row", "line_no", "key"]).assign(bands=found)


def collisions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``band, key, head`` for the bands of a partition that several lines share; ``head`` is a line of the band."""
    held = [b for b in batches if len(b)]
    if held:
        rows = pd.concat(held, ignore_index=True).drop_duplicates()
        rows = rows[rows.duplicated("band", keep=False)]
        # Another line is the head in each band, so borderline lines get several chances to be linked early.
        order = np.argsort((rows["key"].to_numpy() ^ rows["band"].to_numpy()), kind="stable")
        rows = rows.iloc[order]
        yield rows.assign(head=rows.groupby("band")["key"].transform("first"))


def similar_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``(a, b)`` of ``pairs`` whose lines are similar enough."""

    @F.pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([similarity(x, y) >= SIMILARITY for x, y in zip(a, b)])

    joined = pairs.join(texts.toDF("a", "_a"), "a").join(texts.toDF("b", "_b"), "b")
    return joined.filter(similar("_a", "_b")).select("a", "b")


def candidate_texts(docs: DataFrame, places: DataFrame) -> DataFrame:
    """``(key, text)``: the normal lines at ``places(row, line_no)``."""

    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lines = [normal(text.split("\n")[i]) for text, numbers in zip(batch["text"], batch["numbers"]) for i in numbers]
            yield pd.DataFrame({"key": [line_key(line) for line in lines], "text": lines})

    wanted = stored(places.groupBy("row").agg(F.collect_set("line_no").alias("numbers")), "wanted-lines")
    return docs.join(sized(wanted), "row").select("text", "numbers").mapInPandas(pick, "key long, text string")


def line_components(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """``(node, component)`` for the keys of lines that have a similar, unequal line."""
    bands = lines.filter("bands is not null").select(F.explode("bands").alias("band"), "key")
    shared = stored(bands.repartition("band").mapInPandas(collisions, "band long, key long, head long"), "line-bands")
    places = lines.join(shared.select("key").distinct(), "key").groupBy("key").agg(F.min(F.struct("doc_id", "row", "line_no")).alias("p"))
    texts = stored(candidate_texts(docs, places.select("p.*")).distinct(), "line-texts")

    first = stored(shared.filter("key != head").selectExpr("key a", "head b").distinct(), "line-pairs")
    links = stored(similar_pairs(first, texts), "line-links")
    groups = shared.join(connected_components(links), F.col("key") == F.col("node"), "left")
    groups = groups.select("band", "key", F.coalesce("component", "key").alias("group"), "head")
    main = groups.filter("key = head").select("band", F.col("group").alias("main"))
    apart = stored(groups.join(main, "band"), "line-groups")
    # Lines outside the head's group meet the band's lines of other groups; the head itself has met all.
    left = apart.filter("group != main").select("band", F.col("key").alias("a"), F.col("group").alias("_own"))
    right = apart.filter("key != head").select("band", F.col("key").alias("b"), F.col("group").alias("_other"), "main")
    rest = left.join(right, "band").filter("_own != _other and (_other = main or a < b)").select("a", "b").distinct()
    rest = rest.join(first, ["a", "b"], "left_anti").join(first.toDF("b", "a"), ["a", "b"], "left_anti")
    return connected_components(links.union(similar_pairs(rest, texts)))


def without_repeated_lines(
    rows: DataFrame, doc_id: str = "doc_id", text: str = "text", carry: tuple[str, ...] = ()
) -> DataFrame:
    """``(doc_id, text, n_lines, n_dropped)``: every document with only the lines that stay.

    The columns ``carry`` of the input follow unchanged.
    """
    carried = with_row_key(rows.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.struct(F.lit(0), *carry).alias("carried")))
    docs = carried.select("doc_id", "row", "text")
    lines = stored(docs.mapInPandas(signed_lines, "doc_id long, row long, line_no int, key long, bands array<long>"), "lines")
    place = F.struct("doc_id", "row", "line_no")
    keys = lines.groupBy("key").agg(F.min(place).alias("first"), F.count("*").alias("n"))
    keys = keys.join(line_components(docs, lines), F.col("key") == F.col("node"), "left")
    keys = stored(keys.filter("n > 1 or component is not null").select("key", "first", "component"), "repeated-lines")
    keepers = keys.filter("component is not null").groupBy("component").agg(F.min("first").alias("keeper"))
    keys = keys.join(keepers, "component", "left").select("key", F.coalesce("keeper", "first").alias("keeper"))
    dropped = lines.join(keys, "key").filter(place != F.col("keeper"))
    dropped = stored(dropped.groupBy("row").agg(F.collect_set("line_no").alias("dropped")), "dropped-lines")

    @F.pandas_udf("text string, n_lines long")
    def kept(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
        rows = []
        for value, numbers in zip(texts, dropped):
            parts = value.split("\n") if value is not None else []
            gone = set(numbers) if numbers is not None else ()
            stay = "\n".join(p for i, p in enumerate(parts) if i not in gone) if gone else value
            rows.append((stay, sum(1 for p in parts if normal(p))))
        return pd.DataFrame(rows, columns=["text", "n_lines"])

    found = carried.join(sized(dropped), "row", "left")
    found = found.select("doc_id", kept("text", "dropped").alias("kept"), "dropped", "carried")
    n_dropped = F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped")
    return found.select("doc_id", "kept.*", n_dropped, *(f"carried.{name}" for name in carry))
