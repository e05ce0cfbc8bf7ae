"""Text quality without hand labels: heuristic labellers, their accuracies, and a hashed linear scorer.

Overlapping heuristics vote good, bad or nothing on every text. Expectation-maximisation
over the counts of all vote patterns estimates how often each labeller is right, which
gives every pattern a posterior probability of good text. A logistic scorer over hashed
byte trigrams learns these posteriors from a bounded sample and then scores every text.

Toxic texts can be well written, so they are told apart by their words. Each word, hashed,
counts as a labeller that may mark a text as toxic. Expectation-maximisation over labelled
texts finds how likely each does: it shares every toxic text out among its words, and each
word learns from its posterior shares. Words of any language are learned this way; a short
list of English insults also works where nothing is labelled.

Defined results: a text that is NULL or has no words scores 0 and is not toxic. When all labellers abstain
everywhere, or there is nothing to learn from, every other text scores the prior.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ABSTAIN, BAD, GOOD = 0, 1, 2
FEATURE_BITS = 16
TRAINING_TEXTS = 8000
TRAINERS = 8
WORD_BITS = 20
TOXICITY_TEXTS = 12_000
# Insults that mark abusive text.
INSULTS = frozenset(
    b"clown disgusting dumb fool idiot idiots imbecile jerk loser losers moron morons pathetic scum stupid trash worthless".split()
)
PLAIN = bytes(range(48, 58)) + bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256)) + b" \t\r\n.,;:'\"()-?!"
UPPER, LETTERS = bytes(range(65, 91)), bytes(range(65, 91)) + bytes(range(97, 123))
EDGES = b".,;:!?\"'()[]*#%&$|-"


def vote(value: float, bad: float, good: float) -> int:
    """Bad at or beyond ``bad``, good at or beyond ``good`` on its other side, else nothing."""
    if bad > good:
        return BAD if value >= bad else GOOD if value <= good else ABSTAIN
    return BAD if value <= bad else GOOD if value >= good else ABSTAIN


def votes(text: str | None) -> tuple[int, ...]:
    """What each labeller says of a whole text."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    if not words:
        return (ABSTAIN,) * N_LABELLERS
    n, letters = len(words), len(data) - len(data.translate(None, LETTERS))
    distinct = set(words)
    stops = data.count(b". ") + data.count(b".\n") + data.count(b", ") + (data[-1:] == b".")
    symbols = len(data.translate(None, PLAIN))
    return (
        vote(symbols / len(data), 0.05, 0.005),
        vote((len(data) - len(data.translate(None, UPPER))) / max(1, letters), 0.4, 0.15),
        vote(len(distinct) / min(n, 200), 0.15, 0.4) if n >= 20 else ABSTAIN,
        vote(stops / n, 0.005, 0.03) if n >= 20 else ABSTAIN,
        vote(len(data) / n, 14.0, 9.0),
        BAD if data.count(b"!!") + data.count(b"| ") > n / 10 else ABSTAIN,
        BAD if is_abusive(text) else ABSTAIN,
    )


N_LABELLERS = 7


def label_posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability of good text for each vote pattern, from the counts of all patterns.

    Labellers are taken to err independently given the class. The start is a majority vote,
    which also fixes which class means good.
    """
    said = np.stack([patterns == v for v in (ABSTAIN, BAD, GOOD)], axis=2).astype(float)
    good = (1.0 + (patterns == GOOD).sum(axis=1)) / (2.0 + (patterns != ABSTAIN).sum(axis=1))
    for _ in range(rounds):
        weight = np.stack([counts * (1 - good), counts * good], axis=1)
        prior = (weight.sum(axis=0) + 1) / (weight.sum() + 2)
        rates = np.einsum("pc,plv->clv", weight, said) + 0.1
        rates /= rates.sum(axis=2, keepdims=True)
        odds = np.log(prior) + np.einsum("plv,clv->pc", said, np.log(rates))
        updated = 1 / (1 + np.exp(np.clip(odds[:, 0] - odds[:, 1], -50, 50)))
        if np.abs(updated - good).max() < 1e-9:
            break
        good = updated
    return good


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed byte trigrams of a whole text and their shares, scaled to length one."""
    data = np.frombuffer(b"  " + text.encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    key = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
    count = np.bincount((key * np.uint32(0x9E3779B1)) >> np.uint32(32 - FEATURE_BITS), minlength=1)
    used = np.flatnonzero(count)
    share = np.sqrt(count[used])
    return used, share / np.linalg.norm(share)


@dataclass
class Scorer:
    """A logistic scorer over hashed trigrams."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        if not text or text.isspace():
            return 0.0
        used, share = features(text)
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[used] @ share, -50, 50))))


def train(texts: list[str], targets: np.ndarray, epochs: int = 5, rate: float = 2.0) -> Scorer:
    """Stochastic gradient descent on the cross-entropy with the posterior labels."""
    scorer, inputs = Scorer(np.zeros(1 << FEATURE_BITS), 0.0), [features(t) for t in texts]
    for epoch in range(epochs):
        for k in np.random.default_rng(epoch).permutation(len(inputs)):
            used, share = inputs[k]
            wrong = targets[k] - 1 / (1 + np.exp(-np.clip(scorer.bias + scorer.weights[used] @ share, -50, 50)))
            scorer.weights[used] += rate / (1 + epoch) * wrong * share
            scorer.bias += 0.1 * rate / (1 + epoch) * wrong
    return scorer


def vote_column(text: Column) -> Column:
    """All labellers' votes on a text as one string of digits."""

    @F.pandas_udf("string")
    def cast(texts: pd.Series) -> pd.Series:
        return pd.Series(["".join(map(str, votes(t))) for t in texts])

    return cast(text)


def fit(docs: DataFrame, text: str = "text", most: int = TRAINING_TEXTS) -> tuple[Scorer, dict[str, float]]:
    """The scorer, and the posterior of every vote pattern that occurs.

    Labeller accuracies use all texts. The scorer learns from about ``most`` of them,
    drawn by a hash of the text and trained in separate tasks whose weights are averaged.
    """
    rows = docs.select(F.col(text).alias("text")).filter("text is not null and text rlike '[^ \\t\\r\\n]'")
    patterns = rows.groupBy(vote_column(F.col("text")).alias("votes")).agg(F.count("*").alias("n")).toPandas()
    if not len(patterns):
        return Scorer(np.zeros(1 << FEATURE_BITS), 0.0), {}
    patterns = patterns.sort_values("votes")
    table = np.array([[int(v) for v in p] for p in patterns["votes"]])
    posterior = dict(zip(patterns["votes"], label_posteriors(table, patterns["n"].to_numpy(float)).tolist()))

    def trained(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts = [t for batch in batches for t in batch["text"]]
        if texts:
            found = train(texts, np.array([posterior["".join(map(str, votes(t)))] for t in texts]))
            yield pd.DataFrame({"weights": [found.weights.astype("<f4").tobytes()], "bias": [found.bias], "n": [len(texts)]})

    share = min(1.0, most / patterns["n"].sum())
    place = F.pmod(F.xxhash64("text", F.lit("training")), F.lit(1_000_000))
    # Each text once: copies share their hash and would all reach one trainer.
    drawn = rows.filter(place < round(1_000_000 * share)).distinct().repartition(TRAINERS, F.xxhash64("text"))
    parts = drawn.mapInPandas(trained, "weights binary, bias double, n long").collect()
    if not parts:
        return Scorer(np.zeros(1 << FEATURE_BITS), 0.0), posterior
    n = np.array([p["n"] for p in parts], float)
    weights = np.stack([np.frombuffer(p["weights"], "<f4") for p in parts])
    return Scorer(n @ weights / n.sum(), float(n @ [p["bias"] for p in parts] / n.sum())), posterior


def distinct_words(text: str | None) -> set[bytes]:
    """The words of a text in lower case, without punctuation around them."""
    return {w.strip(EDGES) for w in set((text or "").lower().encode("utf-8", "surrogatepass").split())}


def is_abusive(text: str | None) -> bool:
    """Whether a text holds a listed insult; well-written texts can."""
    return not INSULTS.isdisjoint(distinct_words(text))


def word_buckets(words: set[bytes]) -> np.ndarray:
    """The distinct hash buckets of words."""
    return np.unique(np.fromiter((zlib.crc32(w) for w in words), np.uint32, len(words)) >> np.uint32(32 - WORD_BITS))


@dataclass
class ToxicityScorer:
    """Per word bucket, the logarithm of the chance that the word does not make a text toxic."""

    log_clean: np.ndarray

    def is_toxic(self, text: str | None) -> bool:
        """Whether a text holds a listed insult or its words make it more likely toxic than not."""
        words = distinct_words(text)
        return not INSULTS.isdisjoint(words) or bool(self.log_clean[word_buckets(words)].sum() < np.log(0.5))


def word_toxicity(texts: list[np.ndarray], toxic: np.ndarray, rounds: int = 50) -> ToxicityScorer:
    """Learn from the word buckets of each text and whether it is toxic (0 or 1).

    A text is toxic when at least one of its words makes it so. A word that clean texts
    hold too, or that only comes along with a better explanation, ends near zero.
    """
    if not len(texts):
        return ToxicityScorer(np.zeros(1 << WORD_BITS))
    bucket, row = np.concatenate(texts), np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    used, bucket = np.unique(bucket, return_inverse=True)
    # One unseen clean text more for each word keeps rare words from being sure.
    n = np.bincount(bucket, minlength=len(used)) + 1
    chance = np.bincount(bucket, toxic[row], len(used)) / n
    for _ in range(rounds):
        explained = 1 - np.exp(np.bincount(row, np.log1p(-chance)[bucket], len(texts)))
        share = toxic / np.maximum(explained, 1e-9)
        chance = np.minimum(chance * np.bincount(bucket, share[row], len(used)) / n, 0.999)
    log_clean = np.zeros(1 << WORD_BITS)
    log_clean[used] = np.log1p(-chance)
    return ToxicityScorer(log_clean)


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = TOXICITY_TEXTS) -> ToxicityScorer:
    """Learn toxic words from ``docs(doc_id, text)`` and ``labels(doc_id, toxic)``, from about ``most`` labelled texts."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["name", "toxic"]].assign(words=[word_buckets(distinct_words(t)).tobytes() for t in batch["text"]])

    rows = labels.select("doc_id", F.col("toxic").cast("double").alias("toxic")).dropna()
    place = F.pmod(F.xxhash64("doc_id", F.lit("toxicity")), F.lit(1_000_000))
    drawn = rows.filter(place < round(1_000_000 * min(1.0, most / max(1, rows.count()))))
    texts = docs.select("doc_id", "text").dropna().join(F.broadcast(drawn), "doc_id").select(F.xxhash64("text").alias("name"), "toxic", "text")
    found = texts.mapInPandas(hashed, "name long, toxic double, words binary").toPandas()
    # Copies of a text count once, as toxic if one of them is.
    found = found.sort_values(["name", "toxic"]).drop_duplicates("name", keep="last")
    return word_toxicity([np.frombuffer(w, np.uint32) for w in found["words"]], found["toxic"].to_numpy(float))


def quality_score(df: DataFrame, scorer: Scorer, text: str = "text", toxicity: ToxicityScorer | None = None) -> Column:
    """A struct column ``(score double, abusive boolean)``: the probability of good text, and whether it is toxic.

    Without ``toxicity`` only the listed insults count.
    """
    shared = df.sparkSession.sparkContext.broadcast((scorer, toxicity.is_toxic if toxicity else is_abusive))

    @F.pandas_udf("score double, abusive boolean")
    def score(texts: pd.Series) -> pd.DataFrame:
        scorer, is_toxic = shared.value
        return pd.DataFrame({"score": [scorer.score(t) for t in texts], "abusive": [is_toxic(t) for t in texts]})

    return score(F.col(text))
