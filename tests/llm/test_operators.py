"""Corpus operators against brute force, exact round trips and held-out accuracy, on small made-up rows with odd ones."""

from __future__ import annotations

import gzip
import itertools
import math
import os
import random
import uuid
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from formcast.llm import (
    ann,
    decontamination,
    language_id,
    language_model,
    line_dedup,
    packing,
    personal_data,
    quality,
    simhash,
    warc,
)
from formcast.llm.components import connected_components
from formcast.llm.tokens import BytePairEncoder

SCHEMA = "doc_id long, text string, found string, n_words string"  # the last two clash with result names
WORDS = "alpha beta gamma delta omega river stone cloud light paper music train apple bread green".split()


def sentence(seed: int, n: int = 40) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], SCHEMA)


def test_components_match_sequential_union_find(spark):
    rng = random.Random(0)
    edges = [(rng.randrange(80), rng.randrange(80)) for _ in range(45)] + [(5, 5), (None, 3)]
    parent = list(range(80))

    def root(x):
        return x if parent[x] == x else root(parent[x])

    for a, b in edges:
        if a is not None:
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {x: root(x) for a, b in edges if a is not None for x in (a, b)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_languages_of_held_out_texts(spark):
    alphabets = {"aa": "abcde ", "bb": "vwxyz ", "cc": "éèàùç "}
    rows = [
        (i, "".join(random.Random(i).choices(alphabets[lang], k=60)), lang)
        for i, lang in enumerate(itertools.islice(itertools.cycle(alphabets), 90))
    ]
    docs = spark.createDataFrame(rows + [(100, None, "aa"), (101, "12 34 !", None), (102, "", None)], "id long, text string, lang string")
    model = language_id.fit(docs.filter("id < 45"))
    found = {r.id: r for r in docs.select("id", "lang", language_id.predicted_language(docs, model).alias("p")).collect()}
    assert all(found[i].p.lang == found[i].lang for i in range(45, 90))
    assert all(found[i].p.lang == "und" and found[i].p.score == 0 for i in (100, 101, 102))
    nothing = language_id.fit(docs.filter("false"))
    assert nothing.predict(["text"])[0] == ["und"]


@pytest.mark.parametrize("most_bytes", [1 << 20, 60])
def test_benchmark_passages_match_a_plain_search(spark, most_bytes):
    items = [(1, sentence(1, 14)), (2, sentence(2, 4)), (2, sentence(2, 4)), (3, None), (4, "?!"), (5, sentence(1, 12))]
    texts = [
        f"Intro, {sentence(1, 14).upper()}! end", sentence(2, 4).replace(" ", "\n--"), sentence(1, 9), None, "", sentence(3, 500),
        sentence(2, 4) + " " + sentence(2, 4),
    ]
    hits = decontamination.benchmark_hits(spark.createDataFrame(items, "item_id long, text string"), max_automaton_bytes=most_bytes)
    rows = table(spark, texts).select("doc_id", hits.alias("hits")).collect()
    for row in rows:
        words = decontamination.folded_words(texts[row.doc_id] or "")
        hit, found = set(), set()
        for item, text in items:
            own = decontamination.folded_words(text or "")
            for i in range(max(1, len(own) - 9) if own else 0):
                window = own[i : i + 10]
                for k in range(len(words) - len(window) + 1):
                    if words[k : k + len(window)] == window:
                        hit |= set(range(k, k + len(window)))
                        found.add(str(item))
        assert row.hits.n_words == len(words)
        assert {w for h in row.hits["hits"] for w in range(h.first, h.last + 1)} == hit
        assert row.hits["items"] == sorted(found)
    first = rows[0].hits["hits"][0]
    assert texts[0][first.start : first.stop] == sentence(1, 14).upper()


def test_encoder_agrees_with_the_reference_library():
    encoder, rng = BytePairEncoder(os.environ["TOKENIZER_DIR"]), random.Random(1)
    pieces = [" ", " ", "  ", "\n", "a", "é", "中", "'s", "12", ".", "<|endoftext|>", "\x85", "word", "Я"]
    for _ in range(3000):
        text = "".join(rng.choices(pieces, k=rng.randrange(9)))
        ids = np.frombuffer(encoder.encode(text), "<u4").tolist()
        assert ids == encoder.reference.encode(text, add_special_tokens=False).ids, text


def test_packed_sequences_hold_every_token_once(spark):
    texts = [None, "", sentence(1, 3), *(sentence(i, 5 * i) for i in range(1, 40)), sentence(9, 900)]
    pieces = packing.cut_pieces(table(spark, texts), os.environ["TOKENIZER_DIR"], capacity=64, keep_ids=True)
    rows = packing.pack(pieces, capacity=64).collect()
    encode, by_doc, by_sequence = BytePairEncoder(os.environ["TOKENIZER_DIR"]).encode, {}, {}
    for r in sorted(rows):
        by_doc.setdefault(r.doc_id, []).extend(r.ids)
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in enumerate(texts):
        assert by_doc[i] == np.frombuffer(encode(text or ""), "<u4").tolist() + [2]
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(by_sequence) <= 1.05 * math.ceil(sum(r.length for r in rows) / 64) + 1


def test_pieces_keep_their_order_when_the_corpus_grows(spark):
    def first_documents(n_documents):
        pieces = spark.range(n_documents).selectExpr("id doc_id", "0 piece", "64L length")
        rows = packing.pack(pieces, capacity=64).filter("doc_id < 100").collect()
        return [r.doc_id for r in sorted(rows, key=lambda r: r.sequence_id)]

    assert first_documents(100) == first_documents(60_000)


@pytest.mark.parametrize("copies", [1, 900])
def test_many_pieces_are_packed_by_the_rule_for_few(copies):
    rng = random.Random(4)
    counts = {length: rng.randrange(1, 5) * copies for length in (1, 2, 5, 9, *range(11, 64, 2), 64)}
    rooms, opened = Counter(), 0  # placed piece by piece: sequences by the room they have left
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            room = min((r for r, n in rooms.items() if n and r >= length), default=64)
            if rooms[room]:
                rooms[room] -= 1
            else:
                opened += 1
            if room > length:
                rooms[room - length] += 1

    plan, filled = packing.plan_sequences(counts, 64).tolist(), defaultdict(list)
    for (length, rank, first, offset), following in zip(plan, [*plan[1:], [None] * 4]):
        stop = following[1] if following[0] == length else counts[length]
        for i in range(stop - rank):
            filled[first + i].append((offset, length))
    assert len(filled) == opened
    assert Counter(64 - sum(length for _, length in places) for places in filled.values() if sum(p[1] for p in places) < 64) == +rooms
    for places in filled.values():
        starts = np.cumsum([0, *(length for _, length in sorted(places))])
        assert [offset for offset, _ in sorted(places)] == starts[:-1].tolist()


def test_nearest_vectors_are_exact_without_stretch(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(900, 8)) * rng.uniform(0.5, 2, (900, 1))
    vectors[100:400] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1020, [0.0] * 8), (1040, [1.0, None]), (1060, [math.inf] * 8), (1080, [])]
    found = ann.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id % 20 = 0", k=5).toPandas()
    assert set(found.query_id) == set(range(0, 900, 20))
    for query, part in found.groupby("query_id"):
        scores = (vectors * vectors[query]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(900), -scores)) if i != query][:5]
        assert part.sort_values("rank").vec_id.tolist() == best


def test_archives_round_trip_and_survive_damage(spark):
    pages = [(5, "http://a/ b", "same"), (3, None, "same"), (7, "u", None), (9, "u", ""), (11, "u", "é" * 5000)]
    found = {r.record_id: r for r in warc.archived(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert all(r.problem is None for r in found.values()) and len(found) == 5
    assert found["<urn:page:5>"].refers_to == "<urn:page:3>" and found["<urn:page:5>"].payload_bytes == 4
    assert found["<urn:page:9>"].record_type == "revisit" and found["<urn:page:7>"].record_type == "response"
    assert bytes(found["<urn:page:11>"].payload).decode() == "é" * 5000

    # Deliberately corrupted archive made up for the test.
    members = [warc.page_record(i, "u", random.Random(i).randbytes(300), i, "2020-01-01T00:00:00Z") for i in range(5)]
    damaged = bytearray(b"".join(members))
    damaged[len(members[0]) + 150] ^= 0xFF
    damaged = bytes(damaged) + b"junk"
    records = list(warc.salvage(damaged))
    assert [r.fields["warc-record-id"] for r in records if not r.problem] == [f"<urn:page:{i}>" for i in (0, 2, 3, 4)]
    gaps = [(r.start, r.stop) for r in records if r.problem]
    assert gaps == [(len(members[0]), len(members[0] + members[1])), (len(damaged) - 4, len(damaged))]
    assert list(warc.salvage(b"")) == []


def test_personal_data_adds_what_greedy_patterns_swallow(spark):
    # Made-up contact data.
    lines = [f"call +1 (826) 555-4{i:03d} now or a.{i}@mail.example.com from 10.0.{i % 250}.7, 4111111111111111" for i in range(200)]
    text = "card 4111 1111 1111 1111 5500005555555559 +1 (826) 555-4081 190.137.22.4 in 2021"
    docs = table(spark, [*lines, text, None, ""])
    field = personal_data.fit(docs)
    rows = {r.doc_id: r.p for r in docs.select("doc_id", personal_data.found_spans(docs, field).alias("p")).collect()}
    assert [s.kind for s in rows[0].base] == ["email", "ip", "card", "phone"]
    spans = {(s.kind, text[s.start : s.stop]) for s in rows[200].spans}
    assert {("card", "5500005555555559"), ("phone", "+1 (826) 555-4081"), ("ip", "190.137.22.4")} <= spans
    assert {tuple(s) for s in rows[200].base} <= {tuple(s) for s in rows[200].spans}
    assert rows[201].spans == [] and rows[202].spans == []


def test_near_duplicates_match_brute_force(spark):
    texts = [sentence(i, 300) for i in range(30)]
    texts += [t + " " + w for t in texts[:20] for w in ("extra", "other")] + [texts[0]] * 5 + [None, "", "one", "ONE"]
    rows = simhash.near_duplicates(table(spark, texts)).collect()
    prints = [simhash.text_fingerprint(t) for t in texts]
    component = list(range(len(texts)))
    for _ in texts:
        for i, j in itertools.combinations(range(len(texts)), 2):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                component[i] = component[j] = min(component[i], component[j])
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(component))
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in rows} == dict(enumerate(prints))


def test_one_of_each_group_of_similar_lines_stays(spark):
    base = [sentence(i, 30) for i in range(12)]
    texts = [f"{base[0]}\n\n{base[1]}", f"{base[0].upper()} \nfresh words here\n{base[1]} green", None, "", "\n".join([base[2]] * 3), f"{base[1]}"]
    rows = {r.doc_id: r for r in line_dedup.without_repeated_lines(table(spark, texts), carry=("found",)).collect()}
    assert rows[0].text == texts[0] and rows[1].text == "fresh words here"
    assert rows[2].text is None and rows[3].text == "" and rows[4].text == base[2] and rows[5].text == ""
    assert rows[4].n_dropped == 2 and rows[1].n_lines == 3 and rows[0].found == "x"


@pytest.mark.parametrize("order", [2, 3, 4])
def test_backoff_scores_match_a_plain_model_that_sums_to_one(spark, order):
    texts = ["a b a b c", "A b d", "b a", "c c c a", "a a b", "c a b a b d", None]
    probes = ["a d", "d d a", "a unseen b", "unseen", "", "b a b a a b c c"]
    docs = table(spark, texts + probes)
    scored = language_model.score_texts(docs, F.col("doc_id") < len(texts), order)
    rows = {r.doc_id: r for r in scored.collect()}

    def tokens(text):
        return [*(text or "").lower().split(), "<end>"]

    def steps(text, n):
        """Each token after the ``n`` words before it."""
        padded = ["<start>"] * n + tokens(text)
        return [(tuple(padded[i : i + n]), word) for i, word in enumerate(tokens(text))]

    counts = Counter(word for text in texts for word in tokens(text))
    total = sum(counts.values())
    unigram = {w: (counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1)) for w in [*counts, "unseen"]}
    after = {(): unigram}
    for n in range(1, order):
        seen = Counter(step for text in texts for step in steps(text, n))
        factor = dict(enumerate(language_model.discounts(Counter(seen.values())), 1))
        for context in {c for c, _ in seen}:
            number = {w: count for (c, w), count in seen.items() if c == context}
            kept = {w: count * factor.get(count, 1) for w, count in number.items()}
            size = sum(number.values()) + (sum(kept.values()) >= sum(number.values()))
            lower = after[context[1:]]
            weight = (1 - sum(kept.values()) / size) / (1 - sum(lower[w] for w in number))
            after[context] = {w: kept[w] / size if w in kept else weight * lower[w] for w in unigram}
            assert sum(after[context].values()) == pytest.approx(1)

    def probability(context, word):
        return after[context][word] if context in after else probability(context[1:], word)

    for i, text in enumerate(texts + probes):
        assert rows[i].score == pytest.approx(sum(math.log10(probability(c, w)) for c, w in steps(text, order - 1)))
        assert rows[i].base_score == pytest.approx(sum(math.log10(unigram[w]) for w in tokens(text)))
        assert rows[i].train_tokens == total and rows[i].n_known == sum(w in counts for w in tokens(text))


def test_slices_keep_backoff_scores_and_leave_no_sequences_on_disk(spark, tmp_path, monkeypatch):
    texts = [" ".join(map(str, random.Random(i).choices(range(3000), k=1500))) for i in range(30)]
    docs = table(spark, texts).coalesce(2).cache()

    def scores():
        return {r.doc_id: r.score for r in language_model.score_texts(docs, F.col("doc_id") % 3 > 0).collect()}

    monkeypatch.setattr("formcast.llm.tables.output_dir", lambda spark, name: str(tmp_path / f"{name}-{uuid.uuid4().hex}"))
    whole = scores()
    assert sum(f.stat().st_size for f in tmp_path.rglob("*.parquet")) < sum(map(len, texts))
    for name, value in {"SLICE_TOKENS": 20_000, "PART_TOKENS": 5_000, "CHUNK": 4_000}.items():
        monkeypatch.setattr(language_model, name, value)
    assert scores() == pytest.approx(whole)


def test_quality_prefers_prose(spark):
    prose = [". ".join(sentence(100 * i + j, 9).capitalize() for j in range(6)) + "." for i in range(60)]
    junk = [" ".join(f"{w.upper()}!!%%##" for w in sentence(i, 40).split()) for i in range(30)]
    docs = table(spark, prose + junk + [None, " "])
    scorer, _ = quality.fit(docs)
    score = {r.doc_id: r.q.score for r in docs.select("doc_id", quality.quality_score(docs, scorer).alias("q")).collect()}
    assert min(score[i] for i in range(60)) > 0.5 > max(score[i] for i in range(60, 90))
    assert score[90] == score[91] == 0


def test_toxic_words_are_learned_in_any_language(spark):
    # Made-up words stand for insults of a language without a word list.
    texts = [sentence(i, 30) + (f" {('zorvu', 'Brékla!')[i % 2]}" if i % 5 < 2 else "") for i in range(120)]
    docs = table(spark, [*texts, None, "", "you idiot"])
    labels = spark.createDataFrame([(i, int(i % 5 < 2)) for i in range(80)] + [(120, 1), (81, None)], "doc_id long, toxic int")
    scorer, _ = quality.fit(docs)

    def toxic(labels):
        found = quality.quality_score(docs, scorer, toxicity=quality.fit_toxicity(docs, labels))
        return {r.doc_id for r in docs.select("doc_id", found.alias("q")).collect() if r.q.abusive}

    assert toxic(labels) == {i for i in range(120) if i % 5 < 2} | {122}
    assert toxic(labels.filter("false")) == {122}


DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def test_documents_stay_when_no_language_is_known(spark):
    texts = ["plain words", "été", "12 34 !", "", None]
    docs = spark.createDataFrame([(i, t, None, "s", len(t or "")) for i, t in enumerate(texts)], DOCUMENTS)
    assert {r.doc_id for r in corpus_pipeline.identify_languages(spark, docs, "").collect()} == {0, 1}


def test_missing_languages_are_filled_and_unreadable_texts_go(spark):
    texts = [("the and of with", "en")] * 20 + [("été à où ça", "fr")] * 20 + [("with the of", None), ("où été", None), ("12 34", "en"), (None, "fr")]
    docs = spark.createDataFrame([(i, t, lang, "s", len(t or "")) for i, (t, lang) in enumerate(texts)], DOCUMENTS)
    kept = corpus_pipeline.identify_languages(spark, docs, "")
    assert kept._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    found = {r.doc_id: r.lang for r in kept.collect()}
    assert len(found) == 42 and (found[40], found[41]) == ("en", "fr")


def test_all_stages_run_one_after_another(spark, tmp_path):
    passage = sentence(50, 30)
    texts = [sentence(i, 90) + f"\nline {i}" for i in range(12)]
    texts += [texts[0], f"{texts[1]} green", f"{sentence(70, 40)} {passage}", None, "", "12 34", sentence(80, 4000)]
    docs = [(i, t, "en" if i % 3 else None, "s", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(docs, DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("b1", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in rows} >= {*range(2, 12), 18} and not {r.doc_id for r in rows} & {14, 15, 16, 17}
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 1024 < sum(r.length for r in rows if r.doc_id == 18)


def test_repeated_rows_and_ids_are_decided_row_by_row(spark):
    a, b, c = (sentence(i, 60) for i in (1, 2, 3))
    texts = [(7, a), (7, a), (3, b), (9, b), (9, c), (9, None), (9, "short")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts], DOCUMENTS)
    left = [(r.doc_id, r.text) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()]
    assert Counter(left) == Counter([(7, a), (3, b), (9, c), (9, None), (9, "short")])
    lines = [(r.doc_id, r.text) for r in corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()]
    assert Counter(lines) == Counter([(7, a), (7, ""), (3, b), (9, ""), (9, c), (9, None), (9, "short")])


def test_archived_page_with_a_very_long_address():
    url = "http://a/" + "x" * 100_000
    record = warc.page_record(1, url, b"text", 1, "2020-01-01T00:00:00Z")
    for content in (record, gzip.decompress(record)):
        (found,) = warc.salvage(content)
        assert not found.problem and found.fields["warc-target-uri"] == url and found.block.endswith(b"text")


def test_records_compressed_together_are_salvaged_one_by_one():
    # Deliberately corrupted archive made up for the test.
    plain = [gzip.decompress(warc.page_record(i, "u", b"text %d" % i, i, "2020-01-01T00:00:00Z")) for i in range(4)]
    plain[1] = plain[1].replace(b"text 1", b"torn 1")
    member = gzip.compress(b"".join(plain))
    found = list(warc.salvage(member))
    assert [r.fields.get("warc-record-id") for r in found] == ["<urn:page:0>", None, "<urn:page:2>", "<urn:page:3>"]
    assert [bool(r.problem) for r in found] == [False, True, False, False]
    assert {(r.start, r.stop) for r in found} == {(0, len(member))}
