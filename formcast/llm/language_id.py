"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training adds up n-gram counts per language over every labelled text; the
smoothed log-probability matrix (languages x buckets) is broadcast. A batch of
texts is then one sparse matrix of n-gram ids, and its product with the
broadcast matrix gives every text's log-likelihood per language.

Defined results: a text that is NULL or has no letter is ``und`` with score 0;
so is every text when there is nothing to learn from. Equal likelihoods go to
the language that sorts first. Rows of the input are kept one for one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
ORDERS = (1, 2, 3)
BUCKET_BITS = 16
CHUNK_CELLS = 1_000_000  # n-gram ids x languages held at once


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point below the private planes, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x34000)), bool, 0x34000)


def letter_codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased code points with 0 for every non-letter, and where each text starts.

    Two zeros follow each text, so no n-gram of up to three characters holds
    letters of two texts.
    """
    lowered = [t.lower() + "\0\0" for t in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = _letters()
    codes = np.where(letters[np.minimum(codes, len(letters) - 1)], codes, np.uint32(0))
    starts = np.concatenate([[0], np.cumsum([len(t) for t in lowered])[:-1]]).astype(np.int64)
    return codes, starts


def ngram_buckets(codes: np.ndarray) -> Iterator[np.ndarray]:
    """Per order, the hash bucket of the n-gram that starts at each position; 0 where it starts with a non-letter pair."""
    wide = np.concatenate([codes, np.zeros(max(ORDERS), np.uint32)]).astype(np.uint64)
    n = len(codes)
    key = np.zeros(n, np.uint64)
    for order in range(1, max(ORDERS) + 1):
        key = key * np.uint64(0x110000) + wide[order - 1 : order - 1 + n]
        if order in ORDERS:
            mixed = (key + np.uint64(order)) * np.uint64(0x9E3779B97F4A7C15)
            bucket = (mixed >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
            bucket[key == 0] = 0
            yield bucket


def _chunks(texts: list[str], most: int) -> Iterator[list[int]]:
    """Positions of the texts in runs of about ``most`` characters."""
    run, size = [], 0
    for i, text in enumerate(texts):
        if run and size + len(text) > most:
            yield run
            run, size = [], 0
        run.append(i)
        size += len(text)
    if run:
        yield run


@dataclass
class LanguageModel:
    """Sorted language codes with their log priors and log-probability matrix (buckets x languages)."""

    languages: list[str]
    log_prior: np.ndarray
    log_prob: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The most probable language of each text and its posterior probability."""
        names = [UNDETERMINED] * len(texts)
        scores = np.zeros(len(texts))
        if not self.languages:
            return names, scores
        filled = [t or "" for t in texts]
        for run in _chunks(filled, max(1, CHUNK_CELLS // len(self.languages))):
            codes, starts = letter_codes([filled[i] for i in run])
            has_letter = np.add.reduceat(codes != 0, starts) > 0
            total = np.tile(self.log_prior, (len(run), 1))
            for bucket in ngram_buckets(codes):
                total += np.add.reduceat(self.log_prob[bucket], starts, axis=0, dtype=np.float64)
            best = total.argmax(axis=1)
            share = 1.0 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
            for j, i in enumerate(run):
                if has_letter[j]:
                    names[i] = self.languages[best[j]]
                    scores[i] = share[j]
        return names, scores


def count_ngrams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per language of the task's rows, its n-gram count in each bucket and, in bucket -1, its number of texts."""
    counts: dict[str, np.ndarray] = {}
    texts_of: dict[str, int] = {}
    for batch in batches:
        for lang, rows in batch.groupby("lang", sort=False):
            texts = rows["text"].tolist()
            total = counts.setdefault(lang, np.zeros(1 << BUCKET_BITS, np.int64))
            texts_of[lang] = texts_of.get(lang, 0) + len(texts)
            for run in _chunks(texts, CHUNK_CELLS):
                codes, _ = letter_codes([texts[i] for i in run])
                for bucket in ngram_buckets(codes):
                    total += np.bincount(bucket, minlength=len(total))
    for lang, total in counts.items():
        total[0] = 0  # separators
        used = np.flatnonzero(total)
        yield pd.DataFrame(
            {"lang": lang, "bucket": np.append(used, -1), "n": np.append(total[used], texts_of[lang])}
        )


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", smoothing: float = 0.5) -> LanguageModel:
    """Learn from every row of ``labelled`` whose text and language are not NULL.

    The driver receives one count per language and used bucket (at most 65,536
    buckets), whatever the number of texts.
    """
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    counts = (
        rows.mapInPandas(count_ngrams, "lang string, bucket int, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(counts["lang"].unique())
    column = counts["lang"].map({name: i for i, name in enumerate(languages)}).to_numpy(np.int64)
    bucket, n = counts["bucket"].to_numpy(np.int64), counts["n"].to_numpy(np.float64)
    grams = bucket >= 0
    table = np.full((1 << BUCKET_BITS, len(languages)), smoothing)
    table[bucket[grams], column[grams]] += n[grams]
    log_prob = np.log(table) - np.log(table.sum(axis=0))
    log_prob[0] = 0.0
    texts = np.bincount(column[~grams], weights=n[~grams], minlength=len(languages))
    return LanguageModel(languages, np.log(texts / texts.sum()) if len(languages) else texts, log_prob.astype(np.float32))


def has_letter(text: str = "text") -> Column:
    """Whether a text holds a letter; false for NULL."""

    @F.pandas_udf("boolean")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([bool(letter_codes([t or ""])[0].any()) for t in texts])

    return found(F.col(text))


def predicted_language(df: DataFrame, model: LanguageModel, text: str = "text") -> Column:
    """A struct column ``(lang string, score double)`` for the texts of ``df``."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, scores = shared.value.predict(texts.tolist())
        return pd.DataFrame({"lang": names, "score": scores})

    # A filter on the result would otherwise classify every text twice.
    return predict.asNondeterministic()(F.col(text))
