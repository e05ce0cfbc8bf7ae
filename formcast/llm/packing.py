"""Best-fit packing of tokenised documents into training sequences.

Pieces are placed longest first, each into the open sequence with the least room that
still holds it; a new sequence is opened only when none has room. Pieces of one length
are alike, so all sequences with the same room are filled in one step, with the result of
placing piece by piece. The rule needs only how many pieces there are of each length: the
driver plans over that histogram (at most ``capacity`` counts), in steps that do not grow
with the corpus, and tasks look up each piece's place. Pieces of one length take their places in
an order that depends on their documents' ids alone, so it is the same in a corpus of any size.

Defined results: a NULL text counts as empty and holds only the end token.
Every token of every document lands in exactly one sequence.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formcast.llm.tables import stored
from formcast.llm.tokens import encoder

CAPACITY = 1024
END_ID = 2
SHARDS = 256  # groups in which pieces of one length are ranked, whatever their number


def piece_bounds(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: whole sequences, after a shorter first piece for what is left over."""
    first = length % capacity or min(length, capacity)
    return [(0, first)] + [(start, capacity) for start in range(first, length, capacity)]


def cut_pieces(
    docs: DataFrame, tokenizer_dir: str, capacity: int = CAPACITY, doc_id: str = "doc_id", text: str = "text", keep_ids: bool = False
) -> DataFrame:
    """Tokenised pieces: ``doc_id, piece, start, length, ids_crc32`` and, if asked for, their token ids."""
    end = END_ID.to_bytes(4, "little")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer_dir).encode
        for batch in batches:
            rows = []
            for key, value in zip(batch["doc_id"], batch["text"]):
                ids = (encode(value) if value else b"") + end
                for piece, (start, length) in enumerate(piece_bounds(len(ids) // 4, capacity)):
                    part = ids[4 * start : 4 * (start + length)]
                    row = (key, piece, start, length, zlib.crc32(part))
                    rows.append((*row, np.frombuffer(part, np.int32)) if keep_ids else row)
            yield pd.DataFrame(rows, columns=names)
        encoder.cache_clear()  # Spark keeps the worker for other work, which needs the memory

    schema = f"doc_id {docs.schema[doc_id].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
    schema += ", ids array<int>" if keep_ids else ""
    names = [field.split()[0] for field in schema.split(", ")]
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInPandas(cut, schema)


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Places for ``counts[length]`` pieces of each length.

    Rows ``(length, rank, sequence, offset)``: pieces of that length from that
    rank on, up to the next row's, take consecutive sequences at that offset.
    """
    open_runs: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left -> (first sequence, number)
    rows, n_sequences = [], 0
    for length in sorted(counts, reverse=True):
        rank = 0
        while rank < counts[length]:
            left = counts[length] - rank
            room = min((room for room, runs in open_runs.items() if runs and room >= length), default=capacity)
            each = min(room // length, left)  # pieces that one sequence takes
            if open_runs[room]:
                first, size = open_runs[room].pop()
                n = min(size, left // each)
                if n < size:
                    open_runs[room].append((first + n, size - n))
            else:
                first, n = n_sequences, left // each
                n_sequences += n
            for place in range(each):
                rows.append((length, rank, first, capacity - room + place * length))
                rank += n
            if room > each * length:
                open_runs[room - each * length].append((first, n))
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: their places in as few sequences as the rule finds."""
    pieces = stored(pieces, "pieces")
    shard = F.pmod(F.xxhash64("doc_id"), F.lit(SHARDS))
    per_shard = pieces.groupBy("length", shard.alias("_shard")).agg(F.count("*").alias("_n"))
    per_shard = stored(per_shard, "piece-lengths")
    totals = per_shard.groupBy("length").agg(F.sum("_n").alias("n")).collect()
    plan = plan_sequences({r["length"]: r["n"] for r in totals}, capacity)
    shared = pieces.sparkSession.sparkContext.broadcast(plan)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        runs, wide = shared.value, 1 << 50
        row = np.searchsorted(runs[:, 0] * wide + runs[:, 1], length.to_numpy() * wide + rank.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": runs[row, 2] + rank.to_numpy() - runs[row, 1], "offset": runs[row, 3]})

    earlier = Window.partitionBy("length").orderBy("_shard").rowsBetween(Window.unboundedPreceding, -1)
    before = per_shard.select("length", "_shard", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_shard").orderBy("doc_id", "piece")
    ranked = pieces.withColumn("_shard", shard).withColumn("_rank", F.row_number().over(within) - 1)
    placed = ranked.join(before, ["length", "_shard"]).withColumn("_place", place("length", F.col("_rank") + F.col("_before")))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")
