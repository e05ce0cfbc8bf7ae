"""The patterns for personal data against plain regular expressions, also on texts made to slow them down."""

from __future__ import annotations

import random
import re
import time

import pytest

from formcast.llm import personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plainly_valid(kind: str, found: str) -> bool:
    digits = [int(c) for c in found if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        doubled = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
        return 13 <= len(digits) <= 19 and doubled % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


@pytest.mark.parametrize("alphabet", ["a@.%1", "0125. -", "+1 ().", "a1@.+ -é\n", ["4111 1111 1111 1111", "1.2.3.4", "a@b.c", ".", "+12 ", "@", "9", " "]])
def test_spans_equal_those_of_plain_patterns(alphabet):
    rng = random.Random(7)
    for _ in range(4000):
        text = "".join(rng.choices(alphabet, k=rng.randrange(25)))
        expected = [(k, *m.span()) for k, p in PLAIN.items() for m in re.finditer(p, text) if plainly_valid(k, m[0])]
        assert personal_data.pattern_spans(text)[0] == expected, text


def test_long_runs_take_seconds_and_change_nothing(spark):
    # Made-up text without meaning, in runs that invite a pattern to start again at every character.
    n = 1_000_000
    texts = ["0" * 5000 + ".1.1.1", "a" * n + "@", "a" * n + "@b", "7" * n, "a@" * (n // 2), "1." * 5000, "+1" + " " * n, "@" * n, "me@example.com " * 20_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    start = time.monotonic()
    field = personal_data.fit(docs)
    found = {r.doc_id: r.p for r in docs.select("doc_id", personal_data.found_spans(docs, field).alias("p")).collect()}
    assert time.monotonic() - start < 120
    assert [tuple(s) for s in found[0].base] == [("ip", 0, 5006)]
    assert [len(found[i].base) for i in range(1, 9)] == [0, 0, 0, 0, 1250, 0, 0, 20_000]
