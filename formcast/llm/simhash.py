"""Near-duplicate documents by SimHash and a binary-trie self-join.

A document's fingerprint takes, per bit, the majority over its word shingles'
hashes. Documents with equal fingerprints form one class. Two fingerprints that
differ in at most three of 64 bits agree on at least one of four 16-bit blocks, so each
task takes the classes that share a block value and joins their binary trie with
itself: pairs of nodes are followed down together, their differing bits add up,
and a pair is dropped once they exceed the budget or once all leaves below both
nodes are already connected. Tasks emit a spanning forest, never all pairs.

Defined results: a text without words (or NULL) has fingerprint zero and is
linked like any other; a text of fewer words than a shingle is one shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formcast.llm.components import connected_components
from formcast.llm.tables import stored

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
NODE_PAIRS = 200_000  # followed at once


def text_fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a whole text; words are lower-cased in A-Z and split at ASCII white space."""
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return 0
    grams = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(b" ".join(g), SEED) for g in grams), np.uint64)
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        octets = hashes[part : part + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: str, shingle: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a signed long."""

    @F.pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        found = np.fromiter((text_fingerprint(t, shingle) for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    return of_texts(F.col(text))


def trie_links(values: np.ndarray, shared_bits: int, max_bits: int) -> np.ndarray:
    """For sorted, distinct 64-bit ``values``, the position of a linked representative of each.

    Links join values that agree on their first ``shared_bits`` bits and differ
    in at most ``max_bits`` others. A node is a range of positions at a depth.
    """
    label = np.arange(len(values))
    top = values >> np.uint64(64 - shared_bits)
    first = np.flatnonzero(np.concatenate([[True], top[1:] != top[:-1]])) if len(values) else np.array([], np.int64)
    last = np.append(first[1:], len(values))[: len(first)]
    roots = np.stack([first, last, first, last, np.zeros_like(first), np.full_like(first, shared_bits)], axis=1)
    stack = [part for part in np.array_split(roots, 1 + len(roots) // NODE_PAIRS) if len(part)]
    while stack:
        pairs = stack.pop()
        runs = np.cumsum(np.concatenate([[0], label[1:] != label[:-1]]))
        a0, a1, b0, b1, errors, depth = pairs.T
        joined = (runs[a0] == runs[a1 - 1]) & (runs[b0] == runs[b1 - 1]) & (label[a0] == label[b0])
        pairs = pairs[~joined]
        a0, a1, b0, b1, errors, depth = pairs.T
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        x, y = a0[single], b0[single]
        near = np.bitwise_count(values[x] ^ values[y]) <= max_bits
        unite(label, x[near], y[near])
        a0, a1, b0, b1, errors, depth = pairs[~single].T
        if not len(a0):
            continue
        bit = np.uint64(1) << (63 - depth).astype(np.uint64)

        def middle(low, high):
            prefix = (values[low] & ~(bit | (bit - np.uint64(1)))) | bit
            return np.clip(np.searchsorted(values, prefix), low, high)

        am, bm, itself = middle(a0, a1), middle(b0, b1), a0 == b0
        children = [
            np.stack([a0, am, b0, bm, errors, depth + 1], axis=1),
            np.stack([am, a1, bm, b1, errors, depth + 1], axis=1),
            np.stack([a0, am, bm, b1, errors + 1, depth + 1], axis=1),
            np.stack([am, a1, b0, bm, errors + 1, depth + 1], axis=1)[~itself],
        ]
        children = np.concatenate(children[::-1])
        size_a, size_b = children[:, 1] - children[:, 0], children[:, 3] - children[:, 2]
        same = (children[:, 0] == children[:, 2]) & (size_a == 1)
        children = children[(size_a > 0) & (size_b > 0) & ~same & (children[:, 4] <= max_bits)]
        stack += [part for part in np.array_split(children, 1 + len(children) // NODE_PAIRS) if len(part)]
    return label


def unite(label: np.ndarray, x: np.ndarray, y: np.ndarray) -> None:
    """Merge the labels of each pair of positions in place; a label is the smallest position of its group."""
    while len(x):
        low, high = np.minimum(label[x], label[y]), np.maximum(label[x], label[y])
        differ = low != high
        x, y, low, high = x[differ], y[differ], low[differ], high[differ]
        if not len(x):
            return
        parent = np.arange(len(label))
        np.minimum.at(parent, high, low)
        while (parent[parent] != parent).any():
            parent = parent[parent]
        label[:] = parent[label]


def linked_fingerprints(classes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges ``(a, b)`` between the ids of ``classes(fingerprint, id)`` that connect all near fingerprints."""
    blocks = max_bits + 1
    width = 64 // blocks
    turned = [
        F.struct(
            F.lit(k).alias("block"),
            F.shiftleft("fingerprint", k * width).bitwiseOR(F.shiftrightunsigned("fingerprint", 64 - k * width) if k else F.lit(0)).alias("turned"),
        )
        for k in range(blocks)
    ]
    rows = classes.select("id", F.explode(F.array(*turned)).alias("t")).select("id", "t.block", "t.turned")
    rows = rows.repartition("block", F.shiftrightunsigned("turned", 64 - width))

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [b for b in batches if len(b)]
        if not held:
            return
        for _, part in pd.concat(held, ignore_index=True).groupby("block", sort=False):
            values, ids = part["turned"].to_numpy(np.int64).view(np.uint64), part["id"].to_numpy()
            order = np.argsort(values, kind="stable")
            label = trie_links(values[order], width, max_bits)
            moved = np.flatnonzero(label != np.arange(len(label)))
            yield pd.DataFrame({"a": ids[order[moved]], "b": ids[order[label[moved]]]})

    return rows.mapInPandas(join, "a long, b long")


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``: the smallest doc_id that each document is connected to."""
    prints = stored(docs.select(F.col(doc_id).alias("doc_id"), fingerprint(text, shingle).alias("fingerprint")), "fingerprints")
    classes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "fingerprint-classes")
    groups = connected_components(linked_fingerprints(classes, max_bits))
    named = classes.join(groups, classes["id"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
