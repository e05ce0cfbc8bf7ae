"""Personal data in text: checked patterns, widened by a semi-Markov conditional random field.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers, and drop
matches that fail their check (address parts up to 255, the Luhn sum, the number of
digits). A pattern takes the longest run it can, so neighbouring items can swallow
each other. The random field reads such stretches anew: it scores whole candidate segments by
their shape and surroundings, and dynamic programming over segments of bounded
length picks boundaries and kinds together. It learns from the patterns' checked matches
and adds the spans that they missed; the patterns' own spans always stay.

The patterns read a text once, whatever runs of letters or digits it holds: a run that
cannot match from its start is skipped as a whole.

Defined results: a NULL or empty text has no spans; with nothing to learn from, only the
patterns' spans are found; repeated rows get the same spans each.
"""

from __future__ import annotations

import itertools
import math
import re
import string
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
HOST = re.compile(r"@[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)++")
PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
MARK = re.compile(r"[0-9@]")
# Neighbouring words that hold a digit or an at sign, joined by single spaces.
STRETCH = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+(?: [^\s0-9@]*+[0-9@]\S*+)*+")
TOKEN = re.compile(r"[0-9]+|[^\W\d_]+|[\W_]")
MAX_TOKENS = 20  # in one entity
TRAINING_STRETCHES = 2000
LONGEST_EXAMPLE = 200  # characters of a stretch that is learned from
Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether a digit string passes the payment-card check sum."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes(kind: str, match: str) -> bool:
    """The check of a kind on a match of its pattern."""
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        parts = [part.lstrip("0") for part in match.split(".")]
        return all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn(digits)
    return 9 <= len(digits) <= 15


def addresses(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of every e-mail address: from each host back over the characters before its at sign."""
    done = 0
    for m in HOST.finditer(text):
        low = max(done, text.rfind("@", done, m.start()) + 1)
        start = low + len(text[low : m.start()].rstrip(LOCAL_PART))
        if start < m.start():
            done = m.end()
            yield start, done


def pattern_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Checked spans, and those whose check failed, each by kind and then start."""
    good, failed = [], []
    if MARK.search(text):
        for kind in KINDS:
            if kind == "email":
                good += [(kind, *span) for span in addresses(text)]
            elif kind != "phone" or "+" in text:
                for m in PATTERNS[kind].finditer(text):
                    (good if passes(kind, m[0]) else failed).append((kind, *m.span()))
    return good, failed


def stretches(text: str, spans: list[Span]) -> Iterator[tuple[re.Match, list[Span]]]:
    """Every stretch of a text with those of ``spans`` that touch it."""
    spans, first = sorted(spans, key=lambda s: s[1:]), 0
    for m in STRETCH.finditer(text):
        while first < len(spans) and spans[first][2] <= m.start():
            first += 1
        near = itertools.takewhile(lambda s: s[1] < m.end(), itertools.islice(spans, first, None))
        yield m, [s for s in near if m.start() < s[2]]


class Segments:
    """A stretch cut into tokens."""

    def __init__(self, stretch: str):
        self.tokens = [m.span() for m in TOKEN.finditer(stretch)]
        self.words = [stretch[a:b] for a, b in self.tokens]

    def candidates(self) -> Iterator[tuple[int, int, list[str]]]:
        """First token, end and whole-span features of every candidate segment, in order of the first token."""
        words = self.words
        shapes = [f"9{min(len(w), 20)}" if w[0].isdecimal() else "a" if w[0].isalpha() else w for w in words]
        for i, word in enumerate(words):
            if not (word[0].isalnum() or word in "+("):
                continue
            for j in range(i + 1, min(len(words), i + MAX_TOKENS) + 1):
                part = words[i:j]
                if part[-1] == "@" and part.count("@") > 1:
                    break  # no entity holds two at signs
                if not part[-1][0].isalnum() or not any(w[0].isdecimal() or w == "@" for w in part):
                    continue
                digits = sum(len(w) for w in part if w[0].isdecimal())
                # Letters and digits of a name or host vary freely, so an address has one shape whatever they are.
                shape = re.sub(r"(?:a|9\d+|[.-])+", "x", "".join(shapes[i:j])) if "@" in part else "".join(shapes[i:j])
                if shape.count("9") == 4 and shape.count(".") == 3:
                    shape = "octets" if all(int(w[-9:]) <= 255 for w in part if w[0].isdecimal()) else "numbers"
                before, after = words[i - 1] if i else " ", words[j] if j < len(words) else " "
                if before[0].isalnum() or after[0].isalnum():
                    continue  # no entity starts or ends inside a run of letters and digits
                made_of = "at" if "@" in part else "letters" if "a" in shapes[i:j] else "digits " + str(min(digits, 24))
                yield i, j, ["any", "shape " + shape, made_of, "sides " + before + after]


class SegmentField:
    """Weights of (kind, feature) and the sums over all ways to cut a stretch into entities and other tokens."""

    def __init__(self):
        self.weights: dict[tuple[str, str], float] = defaultdict(float)

    def scored(self, segments: Segments) -> Iterator[tuple[int, int, str, list[str], float]]:
        weights = self.weights
        for i, j, features in segments.candidates():
            for kind in KINDS:
                yield i, j, kind, features, sum(weights.get((kind, f), 0.0) for f in features)

    def learn(self, examples: list[tuple[Segments, set[tuple[int, int, str]]]], epochs: int = 6, rate: float = 0.5) -> None:
        """Gradient ascent on the log-likelihood of the gold cuts."""
        for epoch in range(epochs):
            for segments, gold in examples:
                n = len(segments.tokens)
                candidates = list(self.scored(segments))
                ahead, behind = [0.0] * (n + 1), [0.0] * (n + 1)
                ending, starting = defaultdict(list), defaultdict(list)
                for i, j, _, _, score in candidates:
                    ending[j].append((i, score))
                    starting[i].append((j, score))
                for j in range(1, n + 1):
                    ahead[j] = log_sum([ahead[j - 1]] + [ahead[i] + s for i, s in ending[j]])
                for i in range(n - 1, -1, -1):
                    behind[i] = log_sum([behind[i + 1]] + [behind[j] + s for j, s in starting[i]])
                for i, j, kind, features, score in candidates:
                    step = ((i, j, kind) in gold) - math.exp(min(0.0, ahead[i] + score + behind[j] - ahead[n]))
                    if abs(step) > 1e-3:
                        for f in features:
                            self.weights[kind, f] += rate / (1 + epoch) * step

    def best(self, stretch: str) -> list[Span]:
        """The entities of the most probable cut."""
        segments = Segments(stretch)
        n = len(segments.tokens)
        top, back, reached = [0.0] + [-math.inf] * n, [None] * (n + 1), 0
        for i, j, kind, _, score in self.scored(segments):
            while reached < i:  # tokens outside entities score nothing
                reached += 1
                if top[reached - 1] >= top[reached]:
                    top[reached], back[reached] = top[reached - 1], None
            if score > 0 and top[i] + score > top[j]:
                top[j], back[j] = top[i] + score, (i, kind)
        while reached < n:
            reached += 1
            if top[reached - 1] >= top[reached]:
                top[reached], back[reached] = top[reached - 1], None
        spans, j = [], len(segments.tokens)
        while j:
            if back[j]:
                i, kind = back[j]
                spans.append((kind, segments.tokens[i][0], segments.tokens[j - 1][1]))
                j = i
            else:
                j -= 1
        return spans[::-1]


def log_sum(values: list[float]) -> float:
    top = max(values)
    return top + math.log(sum(math.exp(v - top) for v in values))


def overlaps(start: int, stop: int, spans: list[Span]) -> bool:
    return any(a < stop and start < b for _, a, b in spans)


def all_spans(text: str | None, field: SegmentField) -> tuple[list[Span], list[Span]]:
    """The patterns' spans, and all spans with those that the random field adds."""
    good, _ = pattern_spans(text) if text else ([], [])
    if not text or not field.weights or not MARK.search(text):
        return good, good
    added = []
    for m, near in stretches(text, good):
        inside = [(a - m.start(), b - m.start()) for _, a, b in near]
        edges = [(0, 0), *inside, (len(m[0]), len(m[0]))]
        if not any(MARK.search(m[0], b, max(a, b)) for (_, b), (a, _) in itertools.pairwise(edges)):
            continue
        for kind, a, b in field.best(m[0]):
            if not overlaps(a + m.start(), b + m.start(), near):
                added.append((kind, a + m.start(), b + m.start()))
    return good, sorted(good + added, key=lambda s: (KINDS.index(s[0]), *s[1:]))


def training_stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Stretches of up to ``LONGEST_EXAMPLE`` characters with the spans inside.

    Those with a long number that failed its check are left out: it may be anything.
    """
    for batch in batches:
        rows = []
        for text in batch["text"]:
            good, failed = pattern_spans(text)
            wrong = set(failed)
            for m, near in stretches(text, good + failed) if MARK.search(text) else ():
                if m.end() - m.start() > LONGEST_EXAMPLE:
                    continue
                sure = [s for s in near if s not in wrong]
                digits = (sum(map(str.isdecimal, text[a:b])) for _, a, b in (s for s in near if s in wrong and not overlaps(*s[1:], sure)))
                if all(number < 13 for number in digits):
                    inside = [f"{k}:{a - m.start()}:{b - m.start()}" for k, a, b in sure if m.start() <= a and b <= m.end()]
                    rows.append((m[0], ",".join(inside)))
        yield pd.DataFrame(rows, columns=["stretch", "spans"])


def fit(docs: DataFrame, text: str = "text", most: int = TRAINING_STRETCHES) -> SegmentField:
    """Learn from ``most`` distinct stretches at most, drawn evenly from all texts."""
    rows = docs.select(F.col(text).alias("text")).dropna().mapInPandas(training_stretches, "stretch string, spans string")
    drawn = rows.distinct().orderBy(F.xxhash64("stretch"), "stretch").limit(most).collect()
    examples = []
    for row in drawn:
        segments = Segments(row["stretch"])
        firsts, lasts = {a: i for i, (a, _) in enumerate(segments.tokens)}, {b: i + 1 for i, (_, b) in enumerate(segments.tokens)}
        spans = [s.split(":") for s in row["spans"].split(",") if s]
        gold = {(firsts.get(int(a)), lasts.get(int(b)), kind) for kind, a, b in spans}
        examples.append((segments, gold))
    field = SegmentField()
    field.learn(examples)
    return field


def found_spans(df: DataFrame, field: SegmentField, text: str = "text") -> Column:
    """A struct column ``(base, spans)`` of arrays of ``(kind, start, stop)`` in code points."""
    shared = df.sparkSession.sparkContext.broadcast(dict(field.weights))
    span = "array<struct<kind:string,start:long,stop:long>>"

    @F.pandas_udf(f"base {span}, spans {span}")
    def find(texts: pd.Series) -> pd.DataFrame:
        model = SegmentField()
        model.weights.update(shared.value)
        rows = [all_spans(t, model) for t in texts]
        return pd.DataFrame({c: [[dict(zip(("kind", "start", "stop"), s)) for s in r[k]] for r in rows] for k, c in enumerate(("base", "spans"))})

    return find(F.col(text))
