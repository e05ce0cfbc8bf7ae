"""Katz backoff language model, trained and evaluated as Spark jobs over packed word sequences.

Counts of word sequences that occur up to ``LARGE`` times are discounted by Good-Turing. What a
context loses is shared among the words never seen after it, in proportion to their
probability after the context without its first word, down to the add-``SMOOTHING`` probability
of the word alone. The backoff weight divides by exactly the mass of those words, so each
context's probabilities sum to one.

Tokens are words at ASCII white space with A-Z lower-cased, then one end token per text.
Words and contexts are named by 64-bit hashes.

Texts are stored once as numbers, in chunks with their own word lists. Tokens then travel as packed
arrays, and all that share their last two words meet in one part. There sequences of every length are counted
exactly. A context's tokens lie in many parts, so each part sends one sum per context and gets the total
back; no task holds all that follows a frequent word. Large corpora are worked through in up to ``SLICES``
slices by the word before the token, and each slice's files are removed after it, so the disk needed at a time
is a fraction of what all sequences would take. Neither slices nor parts change a result.

Defined results: every row is scored for itself, also when rows share a document id. A NULL or
empty text is its end token alone. With no training text, every
token has the probability of an unknown word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formcast.llm.tables import stored
from formcast.session import scratch_dir

SMOOTHING = 0.1
ORDER = 3  # words in the longest sequence
LARGE = 5  # more frequent sequences keep their counts
START, END = 1, 2  # names of the text's edges
CHUNK = 200_000  # tokens, after which a chunk takes no further text
SLICES = 12
TURNS = 4  # in which the chunks meet their words' counts
SLICE_TOKENS, PART_TOKENS = 2_000_000, 1_000_000  # smaller corpora need fewer slices and parts

CHUNKS = "chunk long, doc_ids array<string>, training binary, sizes binary, words binary, codes binary, n long, n_training long"
TOKENS = "part int, chunk long, names binary, known binary, training binary, place binary"
TOTALS = "part int, level int, contexts binary, totals binary"


def follow(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The name of ``context`` with one more word."""
    return (context ^ (context >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + word


def share(names: np.ndarray, n: int) -> np.ndarray:
    """A number below ``n`` for each name."""
    mixed = (names ^ (names >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return ((mixed >> np.uint64(32)) % np.uint64(n)).astype(np.min_scalar_type(n))


def distinct(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The position of one entry of each distinct name, by rising name, and each entry's place among those."""
    order = np.argsort(names)
    ordered = names[order]
    new = np.append(True, ordered[1:] != ordered[:-1])[: len(names)]
    place = np.empty(len(names), np.int64)
    place[order] = np.cumsum(new) - 1
    return order[new], place


def packed(part: np.ndarray, **columns: np.ndarray) -> pd.DataFrame:
    """One row per part, with the entries of each column as bytes, in their order."""
    order = np.argsort(part, kind="stable")
    parts, starts = np.unique(part[order], return_index=True)
    pieces = {name: np.split(values[order], starts[1:]) for name, values in columns.items()}
    return pd.DataFrame({"part": parts.astype(np.int32)} | {k: [p.tobytes() for p in v][: len(parts)] for k, v in pieces.items()})


def unpacked(column: Iterable[bytes], dtype: type) -> np.ndarray:
    """All entries of a column of ``packed`` rows."""
    return np.frombuffer(b"".join(column), dtype)


def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``CHUNKS`` rows: each token as its place in the chunk's list of distinct words."""

    def chunk(rows: list[tuple], texts: list[np.ndarray]) -> pd.DataFrame:
        numbers, doc_ids, training = map(list, zip(*rows))
        names, sizes, training = np.concatenate(texts), np.array([len(text) for text in texts]), np.array(training, bool)
        first, codes = distinct(names)
        codes = codes.astype(np.min_scalar_type(len(first)))
        parts = [training.tobytes(), sizes.tobytes(), names[first].tobytes(), codes.tobytes()]
        row = [numbers[0], doc_ids, *parts, len(names), int(sizes[training].sum())]
        return pd.DataFrame([row], columns=[field.split()[0] for field in CHUNKS.split(", ")])

    for batch in batches:
        rows, texts, size = [], [], 0
        for row, doc_id, training, text in zip(batch["row"], batch["doc_id"], batch["training"], batch["text"]):
            words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
            rows.append((row, doc_id, training))
            texts.append(np.fromiter((*map(xxhash.xxh64_intdigest, words), END), np.uint64, len(words) + 1))
            size += len(words) + 1
            if size >= CHUNK:
                yield chunk(rows, texts)
                rows, texts, size = [], [], 0
        if rows:
            yield chunk(rows, texts)


def chunk_arrays(row) -> tuple[np.ndarray, ...]:
    """``training`` and ``sizes`` of a chunk's texts, its ``words`` and its tokens' ``codes``."""
    codes = np.frombuffer(row.codes, f"u{len(row.codes) // row.n}")
    return np.frombuffer(row.training, bool), np.frombuffer(row.sizes, np.int64), np.frombuffer(row.words, np.uint64), codes


def word_counts(chunks: DataFrame, n_parts: int) -> DataFrame:
    """``(chunk, part, counts, types)``: how often the training texts have each word of a chunk, by the words' part."""

    def sent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                training, sizes, words, codes = chunk_arrays(row)
                n = np.bincount(codes[np.repeat(training, sizes)], minlength=len(words))
                yield packed(share(words, n_parts), words=words, n=n).assign(chunk=row.chunk)

    def summed(group: pd.DataFrame) -> pd.DataFrame:
        _, place = distinct(unpacked(group["words"], np.uint64))
        c = np.bincount(place, unpacked(group["n"], np.int64)).astype(np.int64)
        ends = np.cumsum(group["n"].map(len) // 8)[:-1]
        types = [np.count_nonzero(c)] + [0] * (len(group) - 1)
        counts = [piece.tobytes() for piece in np.split(c[place], ends)]
        return pd.DataFrame({"chunk": group["chunk"], "part": group["part"], "counts": counts, "types": types})

    lists = chunks.mapInPandas(sent, "part int, words binary, n binary, chunk long")
    return lists.groupBy("part").applyInPandas(summed, "chunk long, part int, counts binary, types long")


def known_words(row, words: np.ndarray, n_parts: int) -> np.ndarray:
    """The training count of each of a chunk's words, from its rows of ``word_counts``."""
    known = np.empty(len(words), np.int64)
    parts = sorted(row.counts, key=lambda piece: piece["part"])
    known[np.argsort(share(words, n_parts), kind="stable")] = unpacked((piece["counts"] for piece in parts), np.int64)
    return known


def discounts(seen: dict[int, int]) -> list[float]:
    """The factor on a sequence's count of 1 to ``LARGE``, from how many sequences occur how often."""
    n = [0.0] + [float(seen.get(r, 0)) for r in range(1, LARGE + 2)]
    tail = (LARGE + 1) * n[LARGE + 1] / n[1] if n[1] else 1.0
    factors = []
    for r in range(1, LARGE + 1):
        factor = ((r + 1) * n[r + 1] / (r * n[r]) - tail) / (1 - tail) if n[r] and tail < 1 else 0.0
        # Too few sequences for the estimate: take half a count off instead.
        factors.append(factor if 0 < factor < 1 else (r - 0.5) / r)
    return factors


def slice_tokens(chunks: DataFrame, order: int, n_word_parts: int, n_parts: int, part_of: tuple[int, int]) -> DataFrame:
    """``TOKENS`` rows for the tokens whose word before is in slice ``part_of[0]`` of ``part_of[1]``.

    ``names`` holds the words before each token, nearest first, then its own.
    """
    number, n_slices = part_of

    def sent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                training, sizes, words, codes = chunk_arrays(row)
                # One more word, the start, stands before each text's first token.
                words, start = np.append(words, np.uint64(START)), len(words)
                before = np.append(start, codes[:-1])
                firsts = np.cumsum(sizes) - sizes
                before[firsts] = start
                chosen = np.flatnonzero((share(words, n_slices) == number)[before])
                if not len(chosen):
                    continue
                text = np.repeat(np.arange(len(sizes), dtype=np.uint32), sizes)[chosen]
                names = np.empty((len(chosen), order), np.uint64)
                names[:, -1] = words[codes[chosen]]
                names[:, 0] = words[before[chosen]]
                for back in range(2, order):
                    place = chosen - back
                    names[:, back - 1] = np.where(place >= firsts[text], words[codes[np.maximum(place, 0)]], np.uint64(START))
                known = known_words(row, words[:-1], n_word_parts)[codes[chosen]]
                part = share(follow(names[:, 0], names[:, -1]), n_parts)
                yield packed(part, names=names, known=known, training=training[text], place=text).assign(chunk=row.chunk)

    return chunks.mapInPandas(sent, TOKENS)


class Part:
    """The tokens of one part, and what is known of their contexts."""

    def __init__(self, group: pd.DataFrame, order: int):
        self.packs = group[group["names"].notna()] if "level" in group else group
        self.totals = group[group["names"].isna()] if "level" in group else None
        self.names = unpacked(self.packs["names"], np.uint64).reshape(-1, order)
        self.training = unpacked(self.packs["training"], bool)

    def sequences(self) -> Iterator[tuple[np.ndarray, ...]]:
        """For each length: the tokens' contexts, a token of each distinct sequence, each token's sequence, their counts."""
        context = None
        for before in self.names.T[:-1]:
            context = before if context is None else follow(context, before)
            first, place = distinct(follow(context, self.names[:, -1]))
            yield context, first, place, np.bincount(place, self.training)

    def probabilities(self, alone: Callable, factors: list[list[float]], level: int) -> tuple[np.ndarray, tuple | None]:
        """Each token's probability after up to ``level`` words, and the sequences one word longer with their kept counts."""
        p = alone(unpacked(self.packs["known"], np.int64))
        for n, (context, first, place, c) in enumerate(self.sequences()):
            kept = c * np.append([1.0, *factors[n]], 1.0)[np.minimum(c, LARGE + 1).astype(int)]
            if n == level:
                return p, (context[first], c, kept, p[first])
            totals = self.totals[self.totals["level"] == n]
            # The totals are those of exactly this part's contexts, each once.
            found = unpacked(totals["totals"], np.float64).reshape(-1, 2)[np.argsort(unpacked(totals["contexts"], np.uint64))]
            size, weight = found[distinct(context)[1]].T
            p = np.where(c[place] > 0, kept[place] / size, weight * p)
        return p, None


def context_totals(tokens: DataFrame, order: int, level: int, n_parts: int, alone: Callable, factors: list[list[float]]) -> DataFrame:
    """``TOTALS`` rows: the size and the backoff weight of all contexts of ``level + 1`` words, for each part that has them."""

    def sums(group: pd.DataFrame) -> pd.DataFrame:
        _, (context, c, kept, p) = Part(group, order).probabilities(alone, factors, level)
        first, place = distinct(context)
        contexts = context[first]
        found = np.stack([np.bincount(place, values) for values in (c, kept, np.where(c > 0, p, 0))], axis=1)
        return packed(share(contexts, n_parts), contexts=contexts, sums=found).assign(source=group["part"].iat[0])

    def totals(group: pd.DataFrame) -> pd.DataFrame:
        _, place = distinct(unpacked(group["contexts"], np.uint64))
        c, kept, mass = (np.bincount(place, values) for values in unpacked(group["sums"], np.float64).reshape(-1, 3).T)
        # A context with large counts only gives nothing up by itself; one more count leaves room for new words.
        size = c + (kept >= c)
        found = np.stack([size, np.where(c > 0, (1 - kept / size) / (1 - mass), 1)], axis=1)[place]
        pieces = np.split(found, np.cumsum(group["contexts"].map(len) // 8)[:-1])
        rows = {"part": group["source"], "level": level, "contexts": group["contexts"], "totals": [p.tobytes() for p in pieces]}
        return pd.DataFrame(rows)

    partial = tokens.groupBy("part").applyInPandas(sums, "part int, contexts binary, sums binary, source int")
    return partial.groupBy("part").applyInPandas(totals, TOTALS)


def text_scores(tokens: DataFrame, order: int, alone: Callable, factors: list[list[float]]) -> DataFrame:
    """``(chunk, place, score)``: the sum of the tokens' log10 probabilities for each text."""

    def scored(group: pd.DataFrame) -> pd.DataFrame:
        part = Part(group, order)
        log_p = np.log10(part.probabilities(alone, factors, order - 1)[0])
        rows, end = [], 0
        for chunk, place in zip(part.packs["chunk"], part.packs["place"]):
            place = np.frombuffer(place, np.uint32)
            texts, at = np.unique(place, return_inverse=True)
            rows.append((chunk, texts.tobytes(), np.bincount(at, log_p[end : end + len(place)]).tobytes()))
            end += len(place)
        return pd.DataFrame(rows, columns=["chunk", "place", "score"])

    def summed(group: pd.DataFrame) -> pd.DataFrame:
        texts, at = np.unique(unpacked(group["place"], np.uint32), return_inverse=True)
        score = np.bincount(at, unpacked(group["score"], np.float64))
        return pd.DataFrame({"chunk": group["chunk"].iat[0], "place": texts.astype(np.int32), "score": score})

    sums = tokens.groupBy("part").applyInPandas(scored, "chunk long, place binary, score binary")
    return sums.groupBy("chunk").applyInPandas(summed, "chunk long, place int, score double")


def text_facts(chunks: DataFrame, n_word_parts: int, alone: Callable) -> DataFrame:
    """What a text's words tell without their order: ``(chunk, place, doc_id, n_tokens, n_known, base_score)``."""

    def facts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                _, sizes, words, codes = chunk_arrays(row)
                known, firsts = known_words(row, words, n_word_parts), np.cumsum(sizes) - sizes
                n_known = np.add.reduceat((known > 0).astype(np.int64)[codes], firsts)
                base = np.add.reduceat(np.log10(alone(known))[codes], firsts)
                columns = {"doc_id": row.doc_ids, "n_tokens": sizes, "n_known": n_known, "base_score": base}
                yield pd.DataFrame({"chunk": row.chunk, "place": np.arange(len(sizes), dtype=np.int32)} | columns)

    schema = "chunk long, place int, doc_id string, n_tokens long, n_known long, base_score double"
    return chunks.mapInPandas(facts, schema).withColumn("doc_id", F.col("doc_id").cast("long"))


def score_texts(docs: DataFrame, training: Column, order: int = ORDER, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_tokens, n_known, train_tokens, base_score, score)`` with log10 probabilities of whole texts.

    The model learns sequences of up to ``order`` words (two at least) from the rows where ``training`` holds.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(doc_id).cast("string").alias("doc_id"),
        F.coalesce(training, F.lit(False)).alias("training"),
        F.col(text).alias("text"),
    )

    def written(df: DataFrame, path: str) -> DataFrame:
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    with scratch_dir(spark, "numbered-texts") as folder:
        with scratch_dir(spark, "word-counts") as path:
            chunks = written(rows.mapInPandas(encoded, CHUNKS), f"{path}/chunks")
            n_tokens, total = chunks.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("n_training"), F.lit(0))).first()
            n_slices = min(SLICES, 1 + n_tokens // SLICE_TOKENS)
            n_parts = 1 + n_tokens // n_slices // PART_TOKENS
            n_parts = max(n_parts, min(2 * spark.sparkContext.defaultParallelism, 1 + n_tokens // n_slices // 20_000))
            counts = written(word_counts(chunks, n_parts), f"{path}/counts")
            types = counts.agg(F.coalesce(F.sum("types"), F.lit(0))).first()[0]
            lists = counts.groupBy("chunk").agg(F.collect_list(F.struct("part", "counts")).alias("counts"))
            # A few chunks at a time, so that only their copies are on disk while they are joined.
            joined = chunks.join(lists, "chunk")
            for turn in range(TURNS):
                joined.filter(F.pmod(F.xxhash64("chunk"), F.lit(TURNS)) == turn).write.mode("append").parquet(f"{folder}/chunks")
            chunks = spark.read.schema(joined.schema).parquet(f"{folder}/chunks")

        def alone(known: np.ndarray) -> np.ndarray:
            return (known + SMOOTHING) / (total + SMOOTHING * (types + 1))

        def frequencies(group: pd.DataFrame) -> pd.DataFrame:
            found = [np.bincount(np.minimum(c, LARGE + 2).astype(int), minlength=LARGE + 3) for *_, c in Part(group, order).sequences()]
            return pd.DataFrame([(level, r, n[r]) for level, n in enumerate(found) for r in range(1, LARGE + 2)], columns=["level", "c", "n"])

        facts = stored(text_facts(chunks, n_parts, alone), "text-facts")
        # Counting alone moves less than scoring, so a third of the slices will do.
        n_wide = -(-n_slices // 3)
        seen: list[dict[int, int]] = [defaultdict(int) for _ in range(order - 1)]
        for number in range(n_wide):
            tokens = slice_tokens(chunks, order, n_parts, 3 * n_parts, (number, n_wide)).select("part", "names", "training")
            found = tokens.groupBy("part").applyInPandas(frequencies, "level int, c int, n long")
            for level, c, n in found.groupBy("level", "c").agg(F.sum("n")).collect():
                seen[level][c] += n
        factors = [discounts(n) for n in seen]

        scores = None
        for number in range(n_slices):
            with scratch_dir(spark, "contexts") as path:
                tokens = written(slice_tokens(chunks, order, n_parts, n_parts, (number, n_slices)), f"{path}/tokens")
                for level in range(order - 1):
                    totals = written(context_totals(tokens, order, level, n_parts, alone, factors), f"{path}/{level}")
                    tokens = tokens.unionByName(totals, allowMissingColumns=True)
                found = stored(text_scores(tokens, order, alone, factors), "text-scores")
            scores = found if scores is None else scores.union(found)

    scores = scores.groupBy("chunk", "place").agg(F.sum("score").alias("score"))
    return facts.join(scores, ["chunk", "place"]).select(
        "doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score"
    )
