"""Licence scan, hard negatives and whitening against plain Python, on small made-up rows with odd ones."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pytest

from formcast.llm import hard_negatives, license_scan, whitening
from formcast.llm.license_scan import NOTICES, PHRASES

VECTORS = "vec_id long, embedding array<float>, label int, row string, x string"  # the last two clash with inner names


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, label, "r", "x") for i, v, label in rows], VECTORS)


def folded(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_license_places_and_containment_match_a_plain_search(spark):
    filler = "the of to this software is a free public license general any use work".split()
    rng = random.Random(3)
    texts = [
        None, "", "?!", "Released under the MIT License.", "mit-license MIT\nLICENSE mit license", "MİT License MK mit licenses",
        "GNU General Public License, general public license", "Licensed under CC BY-NC 4.0.", "é" * 50 + " Apache License",
        " ".join(rng.choices(filler, k=20_000)) + " Apache License, Version 2.0", "Apache License",
        "Apache License",
    ]
    for template in NOTICES:  # whole notices, and notices with words lost or replaced
        words = template.text.split()
        texts += [" ".join(rng.choices(filler, k=rng.randrange(90)) + [w for w in words if rng.random() > lost] + ["end"]) for lost in (0, 0.15, 0.3)]
    docs = spark.createDataFrame([(i % 40, t, 7, "label") for i, t in enumerate(texts)], "doc_id long, text string, row int, label string")
    found = license_scan.license_matches(docs).collect()
    step = max(len(t.text.split()) for t in PHRASES + NOTICES)
    expected = []
    for i, text in enumerate(texts):
        words, matches = folded(text), set()
        for start in range(0, len(words), step):
            block = words[start : start + 2 * step]
            for template in PHRASES + NOTICES:
                sequence = template.text.split()
                share = len(set(sequence) & set(block)) / len(set(sequence))
                places = [start + k for k in range(min(step, len(block))) if block[k : k + len(sequence)] == sequence] if template.phrase else []
                if share >= template.containment - 1e-9 and (places or not template.phrase):
                    matches.add((template.label, template.phrase, start, round(share, 9), tuple(places)))
        expected.append((i % 40, len(words), tuple(sorted(matches))))
    got = [
        (r.doc_id, r.n_words, tuple(sorted({(m.label, m.phrase, m.block, round(m.containment, 9), tuple(m.places)) for m in r.matches})))
        for r in found
    ]
    assert sorted(got) == sorted(expected)
    assert license_scan.license_matches(docs.filter("false")).count() == 0


@pytest.mark.parametrize("shard_size, size", [(1_300_000, 12), (600, 12), (600, 3)])
def test_hard_negatives_match_all_pairs(spark, monkeypatch, shard_size, size):
    monkeypatch.setattr(hard_negatives, "SHARD_SIZE", shard_size)
    monkeypatch.setattr(hard_negatives, "BLOCK_SIZE", shard_size // 10)
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((4, size)) / 2
    rows = [(i, [float(v) for v in np.float32(centres[i % 4] + rng.standard_normal(size) / 4)], int(rng.integers(3))) for i in range(240)]
    rows += [(300 + i, rows[10][1], i % 2) for i in range(8)]  # copies of one vector
    odd = [(400, None, 1), (410, [], 1), (420, [math.nan] * size, 1), (430, [None] + [1.0] * (size - 1), 1), (440, rows[0][1], None), (450, [0.5] * (size + 1), 1)]
    found = hard_negatives.hard_negatives(vectors(spark, rows + odd), "vec_id % 10 = 0").collect()
    x = {i: [math.floor(v * 256) for v in vector] for i, vector, _ in rows}
    label, expected = {i: own for i, _, own in rows}, []
    for anchor in (i for i in x if i % 10 == 0):
        score = {i: sum(a * b for a, b in zip(x[anchor], x[i])) for i in x if i != anchor}
        ranked = sorted(score, key=lambda i: (-score[i], i))
        for positive in [i for i in ranked if label[i] == label[anchor]][:5]:
            top = score[positive]
            fit = [i for i in ranked if label[i] != label[anchor] and 80 * top <= 100 * score[i] <= 100 * top][:5]
            expected += [(anchor, positive, rank + 1, i, top, score[i]) for rank, i in enumerate(fit)]
    assert len(expected) > 100
    assert sorted(tuple(r) for r in found) == sorted(expected)


def test_no_anchor_or_no_row_gives_no_negative(spark):
    rows = vectors(spark, [(1, [1.0, 0.0], 0), (2, [1.0, 0.0], 1)])
    assert hard_negatives.hard_negatives(rows, "vec_id = 7").count() == 0
    assert hard_negatives.hard_negatives(rows, "vec_id = 1").count() == 0
    assert hard_negatives.hard_negatives(rows.filter("false"), "vec_id = 1").count() == 0


@pytest.mark.parametrize("size", [1, 2, 3, 40])
def test_leading_eigenpairs_match_a_full_decomposition(size):
    rng = np.random.default_rng(size)
    basis, _ = np.linalg.qr(rng.standard_normal((size, size)))
    for spectrum in (rng.random(size) * 9, np.round(rng.random(size) * 2), 2.0 ** -np.arange(size), np.ones(size), np.zeros(size)):
        matrix = (basis * spectrum) @ basis.T
        matrix = (matrix + matrix.T) / 2
        values, vectors = whitening.leading_eigenpairs(matrix, 4)
        wanted = np.sort(spectrum)[::-1][:4]
        wanted = wanted[wanted > 1e-12]
        assert np.allclose(values, wanted, atol=1e-12)
        assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-11)
        assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-12)


def test_whitened_vectors_match_numpy(spark):
    rng = np.random.default_rng(1)
    data = np.float32(rng.standard_normal((150, 6)) * [3, 2, 1.5, 1, 0.5, 0.1])
    rows = [(i, [float(v) for v in vector], 0) for i, vector in enumerate(data)]
    rows += [(500 + i, rows[3][1], 0) for i in range(60)]  # copies count once
    odd = [(900, None, 1), (901, [], 1), (902, [math.inf] * 6, 1), (903, [None] * 6, 1), (904, [1.0, 2.0], 1)]
    found = whitening.whiten(vectors(spark, rows + odd)).collect()
    whole = {i: np.floor(np.float64(vector) * 256).astype(np.int64) for i, vector, _ in rows}
    fit = np.unique(np.array(list(whole.values())), axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert sorted((r.vec_id, r.component) for r in found) == sorted((i, c) for i in whole for c in range(1, 5))
    projected = {c: (whole[0] - sums / n) @ axes[:, -c] / np.sqrt(values[-c]) for c in range(1, 5)}
    sign = {r.component: np.sign(r.whitened * projected[r.component]) for r in found if r.vec_id == 0}
    for r in found:
        x, c = whole[r.vec_id], r.component
        assert r.n == n and r.deviation == int(((n * x - sums) ** 2).sum())
        assert math.isclose(r.whitened, sign[c] * ((x - sums / n) @ axes[:, -c]) / np.sqrt(values[-c]), abs_tol=1e-9)
        assert math.isclose(r.explained, values[-c] / values.sum(), rel_tol=1e-9) and r.identity_error < 1e-9
    assert whitening.whiten(vectors(spark, odd[:4])).count() == 0
