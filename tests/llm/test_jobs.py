"""Every corpus job on a small folder with odd rows, against plain Python.

The folder holds NULL, empty, blank and very long texts, a repeated row, near copies, and
extra columns whose names the jobs use themselves.
"""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from formcast.llm import jobs

VOCABULARY = "alpha beta gamma delta omega river stone cloud light paper music train apple bread green".split()
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def sentence(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n))


PASSAGE = sentence(900, 24)
# Names, numbers and addresses are made up for the test.
PERSONAL = "Écrire à ann@example.org, +49 (30) 123-45678; hosts 10.0.0.255 and 10.0.0.256, card 4111 1111 1111 1111."
TEXTS = {
    0: f"{sentence(1, 60)}\n{PASSAGE.title()}, {sentence(2, 8)}",
    1: f"{sentence(1, 60)}\n{sentence(3, 40)}",
    2: None,
    3: "",
    4: " \n\t ",
    5: PERSONAL,
    6: "\n".join(sentence(i, 50) for i in range(100, 700)),
    7: "The MIT License; apache-license, General Public\nLicense and mit  license.",
    8: "ÉTÉ été 中文 mit licensé 12",
    9: f"{sentence(1, 60)} green\n{sentence(3, 40)}",
    10: "12 34 !",
    **{i: sentence(i, 30) for i in range(11, 20)},
    **{i: "été où ça élève forêt naïve"[i % 5 :] + f" garçon {i}" for i in range(20, 32)},
}
DOCUMENTS = [(i, t, None if i % 7 == 3 else "fr" if i > 19 or i == 8 else "en") for i, t in TEXTS.items()] + [(5, PERSONAL, "en")]
ITEMS = [("b2", PASSAGE), ("b10", "Bread, green river"), ("b3", None), ("b4", "?!"), ("b5", sentence(901, 12))]
PAGES = [(4, "u4", "<p>same</p>"), (2, "u2", "<p>same</p>"), (3, None, None), (7, "", ""), (5, "u5", "é" * 100_000), (9, "u9", "<p>same</p>")]
DOCUMENT_FIELDS = "doc_id long, text string, lang string, source string, row long, key string, found string, n_words string"
LABEL_FIELDS, ITEM_FIELDS = "doc_id long, toxic int, quality int", "item_id string, text string"
PAGE_FIELDS, VECTOR_FIELDS = "page_id long, url string, html string", "vec_id long, embedding array<float>, label int, score string"


def vectors() -> list[tuple]:
    draw = np.random.default_rng(5)
    rows = [(i, draw.normal(size=6).astype(np.float32).tolist()) for i in range(120)]
    rows += [(120, None), (121, [0.0] * 6), (122, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (123, [math.nan] + [1.0] * 5)]
    rows += [(140, rows[3][1]), (141, rows[3][1])]
    return [(i, v, i % 3, "x") for i, v in rows]


def write(spark, folder: str, filled: bool) -> str:
    documents = [(i, t, lang, "web", 1, "x", "x", "x") for i, t, lang in DOCUMENTS]
    tables = {
        "documents": (documents, DOCUMENT_FIELDS),
        "labels": ([(i, int(i == 12), int(i != 12)) for i in range(11, 20)], LABEL_FIELDS),
        "benchmark": (ITEMS, ITEM_FIELDS),
        "pages": (PAGES, PAGE_FIELDS),
        "embeddings": (vectors(), VECTOR_FIELDS),
    }
    for name, (rows, fields) in tables.items():
        spark.createDataFrame(rows if filled else [], fields).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    return write(spark, str(tmp_path_factory.mktemp("corpus")), filled=True)


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory) -> str:
    return write(spark, str(tmp_path_factory.mktemp("empty")), filled=False)


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(LOWER))


def tokens(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


def remainder(doc_id: int, n: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n


def test_contaminated_documents(spark, folder):
    def expected(doc_id, text):
        found, hit, items = words(text), set(), set()
        for item, item_text in ITEMS:
            passage = words(item_text)
            for i in range(max(1, len(passage) - 9) if passage else 0):
                window = passage[i : i + 10]
                for at in range(len(found) - len(window) + 1):
                    if found[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        items.add(item)
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        return doc_id, len(found), len(hit), len(items), digest, bool(hit)

    rows = jobs.contaminated_documents(spark, folder).drop("passages").collect()
    assert Counter(map(tuple, rows)) == Counter(expected(i, t) for i, t, _ in DOCUMENTS)
    assert next(r.n_hit for r in rows if r.doc_id == 0) >= 24


def test_packed_sequences(spark, folder):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = jobs.packed_sequences(spark, folder).collect()
    pieces = Counter()
    for doc_id, text, _ in DOCUMENTS:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        cuts = [0, *range(len(ids) % 1024 or min(1024, len(ids)), len(ids) + 1, 1024)]
        for piece, (start, stop) in enumerate(zip(cuts, cuts[1:])):
            pieces[doc_id, piece, start, stop - start, zlib.crc32(np.array(ids[start:stop], "<u4").tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == pieces
    filled = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 1024 and len(filled) <= 1 + math.ceil(sum(filled.values()) / 1024)


def test_nearest_vectors(spark, folder):
    sound = {i: np.array(v, float) for i, v, *_ in vectors() if v and None not in v and np.isfinite(v).all() and any(v)}
    expected = []
    for query in sound:
        if query % 20 == 0:
            best = sorted((-float((sound[query] * v).sum()), i) for i, v in sound.items() if i != query)[:20]
            expected += [(query, rank, i, pytest.approx(-score)) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, jobs.nearest_vectors(spark, folder).collect())) == expected


def test_archived_pages(spark, folder):
    def expected(page_id, html):
        payload = (html or "").encode()
        first = min(i for i, _, other in PAGES if (other or "").encode() == payload)
        kind = ("response", None) if first == page_id else ("revisit", first)
        return page_id, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), *kind

    found = jobs.archived_pages(spark, folder).collect()
    assert Counter(map(tuple, found)) == Counter(expected(i, html) for i, _, html in PAGES)


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def test_personal_data_spans(spark, folder):
    def digits(match):
        return re.sub("[^0-9]", "", match)

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }

    def expected(doc_id, text):
        spans = {k: [m.span() for m in re.finditer(p, text or "") if holds(m[0])] for k, (p, holds) in kinds.items()}
        listed = ",".join(f"{k}:{a}:{b}" for k, found in spans.items() for a, b in found)
        return doc_id, *map(len, spans.values()), hashlib.sha256(listed.encode()).hexdigest()

    rows = jobs.personal_data_spans(spark, folder).collect()
    assert Counter(tuple(r)[:6] for r in rows) == Counter(expected(i, t) for i, t, _ in DOCUMENTS)
    assert [tuple(r)[1:5] for r in rows if r.doc_id == 5] == [(1, 1, 1, 1)] * 2


def test_near_duplicate_documents(spark, folder):
    def fingerprint(text):
        found = tokens(text)
        shingles = [" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))] if found else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t in TEXTS.items()}
    component = {i: i for i in TEXTS}
    for _ in TEXTS:
        component = {i: min(component[j] for j in TEXTS if (prints[i] ^ prints[j]).bit_count() <= 3) for i in TEXTS}
    expected = Counter((i, f"{prints[i]:016x}", component[i]) for i, *_ in DOCUMENTS)
    found = jobs.near_duplicate_documents(spark, folder).select("doc_id", "fingerprint", "component_id").collect()
    assert Counter(map(tuple, found)) == expected


def test_document_probabilities(spark, folder):
    counts = Counter(t for i, text, _ in DOCUMENTS if remainder(i, 10) for t in [*tokens(text), "\n"])
    total = sum(counts.values())

    def expected(doc_id, text):
        found = [*tokens(text), "\n"]
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in found)
        return doc_id, remainder(doc_id, 10) == 0, len(found), sum(t in counts for t in found), total, pytest.approx(base)

    found = jobs.document_probabilities(spark, folder).collect()
    assert sorted(tuple(r)[:6] for r in found) == [expected(i, t) for i, t, _ in sorted(DOCUMENTS, key=lambda d: d[0])]
    assert all(r.score < 0 for r in found)


def test_document_languages(spark, folder):
    rows = jobs.document_languages(spark, folder).collect()
    assert Counter(r.doc_id for r in rows) == Counter(i for i, *_ in DOCUMENTS)
    for r in rows:
        letters = any(c.isalpha() for c in TEXTS[r.doc_id] or "")
        assert r.held_out == (remainder(r.doc_id, 3) == 1) and 0 <= r.score <= 1
        assert r.lang_pred == ("und" if not letters else "fr" if r.doc_id > 19 else r.lang_pred)
        assert r.lang_pred in ("en", "fr") or not letters


def test_licensed_documents(spark, folder):
    phrases = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

    def expected(doc_id, text):
        found = words(text)
        places = [
            (i, label)
            for phrase, label in phrases.items()
            for i in range(len(found))
            if found[i : i + len(phrase.split())] == phrase.split()
        ]
        starts = [i for i, _ in places]
        return doc_id, len(found), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({p for _, p in places}))

    rows = jobs.licensed_documents(spark, folder).collect()
    assert Counter(tuple(r)[:6] for r in rows) == Counter(expected(i, t) for i, t, _ in DOCUMENTS)


def test_documents_without_repeated_lines(spark, folder):
    def shingles(line):
        data = line.encode()
        return {data[i : i + 8] for i in range(max(1, len(data) - 7))}

    lines = [
        (doc_id, row, number, " ".join(line.lower().split()))
        for row, (doc_id, text, _) in enumerate(DOCUMENTS)
        for number, line in enumerate((text or "").split("\n"))
    ]
    lines = sorted(line for line in lines if line[3])
    sets = [shingles(line[3]) for line in lines]
    first = list(range(len(lines)))

    def root(i):
        while first[i] != i:
            i = first[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if 5 * min(len(a), len(sets[j])) >= 4 * max(len(a), len(sets[j])) and 5 * len(a & sets[j]) >= 4 * len(a | sets[j]):
                low, high = sorted((root(i), root(j)))
                first[high] = low
    dropped = Counter(lines[i][:2] for i in range(len(lines)) if root(i) != i)
    expected = Counter((i, sum(line[:2] == (i, row) for line in lines), dropped[i, row]) for row, (i, *_) in enumerate(DOCUMENTS))
    found = jobs.documents_without_repeated_lines(spark, folder).collect()
    assert Counter((r.doc_id, r.n_lines, r.n_dropped) for r in found) == expected
    assert sum(dropped.values()) >= 3


def test_document_quality(spark, folder):
    rows = jobs.document_quality(spark, folder).collect()
    assert Counter(r.doc_id for r in rows) == Counter(i for i, *_ in DOCUMENTS)
    assert all(0 <= r.score <= 1 for r in rows) and not any(r.keep for r in rows if r.doc_id in (2, 3, 4))


def test_whitened_embeddings(spark, folder):
    sound = {i: np.floor(256 * np.array(v, float)) for i, v, *_ in vectors() if v and None not in v and np.isfinite(v).all()}
    fit = np.unique(np.array(list(sound.values())), axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    rows = jobs.whitened_embeddings(spark, folder).collect()
    assert Counter((r.vec_id, r.component) for r in rows) == Counter((i, c) for i in sound for c in range(1, 5))
    for r in rows:
        centred = sound[r.vec_id] - fit.mean(axis=0)
        assert abs(r.whitened) == pytest.approx(abs(centred @ axes[:, -r.component]) / math.sqrt(values[-r.component]), abs=1e-6)
        assert r.n == len(fit) and r.deviation == round(float(((len(fit) * centred) ** 2).sum()))
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-4) and r.identity_error <= 1e-4


@pytest.mark.parametrize(
    "job",
    [
        jobs.document_languages, jobs.contaminated_documents, jobs.packed_sequences, jobs.near_duplicate_documents,
        jobs.archived_pages, jobs.nearest_vectors, jobs.personal_data_spans, jobs.document_quality,
        jobs.documents_without_repeated_lines, jobs.document_probabilities, jobs.licensed_documents, jobs.whitened_embeddings,
    ],
    ids=lambda job: job.__name__,
)
def test_empty_tables_give_empty_results(spark, empty_folder, job):
    assert job(spark, empty_folder).collect() == []
