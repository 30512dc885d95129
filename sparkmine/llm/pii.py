"""Personal data in whole texts: fixed patterns, and a semi-Markov random field for disguised forms.

Patterns find plainly written e-mail addresses, IP addresses, card and phone
numbers. Around what is left (digits, at-signs, a spelled-out "at"), a
semi-Markov conditional random field scores candidate spans as wholes: how many
digits, which separators, what a span touches. Dynamic programming over spans of
bounded length picks boundaries and kinds together. The field is trained here,
on lines made up from a few ways to write and disguise such data.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm.words import byte_slices

KINDS = ("email", "ip", "card", "phone")
BATCH_BYTES = 4 << 20
MOST_TOKENS = 28
#: Characters searched on each side of a trigger, and at most at once.
REACH = 120
PIECE = 4000
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Runs of digits are taken whole, so a long run is passed once.
IP = re.compile(r"[0-9]++(?:\.[0-9]++\.[0-9]++\.([0-9]++))?")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")
#: Where a disguised form may lie: a spelled-out at-sign, or digits, signs and digits.
TRIGGER = re.compile(r"[\[(] ?at ?[\])]|@|[0-9][0-9 ().-]{5,}[0-9]", re.IGNORECASE)
#: A spelled-out sign is one token with the space around it, so it takes no more of a span's length than the sign.
TOKEN = re.compile(r"\s*[\[(]\s?(?:at|dot)\s?[\])]\s*|[0-9]+|[A-Za-z]+|\s+|[^\sA-Za-z0-9]", re.IGNORECASE)
SPELLED = re.compile(r"\s*[\[(]\s?(at|dot)\s?[\])]\s*", re.IGNORECASE)
QUAD = re.compile(r"[0-9]+(?:\s*\.\s*[0-9]+){3}")


def passes_luhn(digits: str) -> bool:
    twice = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in twice)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind) of plainly written data, leftmost matches without overlap within a kind."""
    out, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            done = domain.end()
            out.append((start, done, 0))
        at = text.find("@", max(at + 1, done))
    if DIGIT.search(text):
        for m in IP.finditer(text) if "." in text else ():
            if m[1] and all(int(p[-400:]) <= 255 and len(p.lstrip("0")) < 4 for p in m[0].split(".")):
                out.append((*m.span(), 1))
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                out.append((*m.span(), 2))
        for m in PHONE.finditer(text) if "+" in text else ():
            if 9 <= len(DIGIT.findall(m[0])) <= 15:
                out.append((*m.span(), 3))
    return sorted(out, key=lambda s: (s[0], s[2]))


@lru_cache(50_000)
def span_features(text: str, before: str, after: str) -> list[str]:
    """What a candidate span looks like as a whole."""
    digits = "".join(DIGIT.findall(text))
    groups = re.findall("[0-9]+", text)
    letters = bool(re.search("[A-Za-z]", text))
    marked = re.search(r"[A-Za-z0-9_%+-]\s?(?:@|[\[(]\s?at\s?[\])])\s?[A-Za-z0-9-]", text, re.IGNORECASE)
    ended = re.search(r"(?:\.|\s?[\[(]\s?dot\s?[\])]\s?)[A-Za-z]{2,}$", text, re.IGNORECASE)
    signs = set(re.findall("(?<=[0-9])[^A-Za-z0-9]+(?=[0-9])", text))
    return [
        f"digits:{len(digits) if len(digits) < 20 else 20}:{letters}",
        f"groups:{'-'.join(str(len(g)) for g in groups[:5])}:{letters}",
        f"address:{bool(marked)}:{bool(ended)}",
        f"luhn:{len(digits) >= 12 and passes_luhn(digits)}:{letters}",
        f"quad:{len(groups) == 4 and all(len(g) < 4 and int(g) < 256 for g in groups)}:{'|'.join(sorted(signs))[:8]}:{letters}",
        f"start:{'0' if text[0].isdigit() else 'a' if text[0].isalpha() else text[0]}",
        f"touches:{before.isalnum() or before in '@._-+' and before != ''}:{after.isalnum() or after in '@_-' and after != ''}",
        f"spaces:{min(4, text.count(' '))}:{letters}",
        f"phrase:{bool(re.search(r'[A-Za-z0-9][.,;:!?]?\s+[A-Za-z]', text))}",
    ]


def candidates(tokens: list[str]) -> list[tuple[int, int]]:
    """Token ranges that could be personal data: bounded, not edged by space, with an at-sign, enough digits or four dotted numbers."""
    out = []
    spelled = [m[1].lower() if (m := SPELLED.fullmatch(t)) else "" for t in tokens]
    for i, first in enumerate(tokens):
        if first.isspace() or first in ".,;:)]-!?" or spelled[i]:
            continue
        digits, groups, marked = 0, 0, False
        for j in range(i, min(len(tokens), i + MOST_TOKENS)):
            if tokens[j][0].isdigit():
                digits, groups = digits + len(tokens[j]), groups + 1
            if digits >= 25:
                break
            marked = marked or tokens[j] == "@" or spelled[j] == "at" or tokens[j].lower() == "at"
            if tokens[j][0].isalnum() and (
                digits >= 7 or marked and j > i + 1 or groups == 4 and QUAD.fullmatch("".join(tokens[i : j + 1]))
            ):
                out.append((i, j + 1))
    return out


def surroundings(tokens: list[str], i: int, j: int) -> tuple[str, str]:
    """The characters that a span touches; a sign that leads on to more of the same name or number counts as "_"."""
    before, after = tokens[i - 1][-1] if i else "", tokens[j][0] if j < len(tokens) else ""
    if i and SPELLED.fullmatch(tokens[i - 1]):
        before = "_"
    if j < len(tokens) and (SPELLED.fullmatch(tokens[j]) or after == "." and j + 1 < len(tokens) and tokens[j + 1][0].isalnum()):
        after = "_"
    return before, after


class SpanField:
    """Semi-Markov conditional random field: a weight per kind and span feature."""

    def __init__(self) -> None:
        self.weights: dict[tuple[int, str], float] = {}
        self.known: dict[tuple[str, str, str], tuple[float, int]] = {}  # best score and kind of spans met before

    def _scored(self, tokens: list[str]) -> list[tuple[int, int, int, float, list[str]]]:
        text = lambda i, j: "".join(tokens[i:j])
        out = []
        for i, j in candidates(tokens):
            found = span_features(text(i, j), *surroundings(tokens, i, j))
            for kind in range(len(KINDS)):
                out.append((i, j, kind, sum(self.weights.get((kind, f), 0.0) for f in found) - 2.0, found))
        return out

    def learn(self, lines: list[tuple[list[str], set[tuple[int, int, int]]]], rounds: int = 12, rate: float = 0.3) -> None:
        """Raise the likelihood of the true segmentations; expected counts come from forward and backward sums."""
        for step in range(rounds):
            for tokens, truth in lines:
                n, scored = len(tokens), self._scored(tokens)
                ending: list[list] = [[] for _ in range(n + 1)]
                for s in scored:
                    ending[s[1]].append(s)
                ahead = [0.0] * (n + 1)
                for j in range(1, n + 1):
                    ahead[j] = float(np.logaddexp.reduce([ahead[j - 1], *(ahead[s[0]] + s[3] for s in ending[j])]))
                behind = [0.0] * (n + 1)
                starting: list[list] = [[] for _ in range(n + 1)]
                for s in scored:
                    starting[s[0]].append(s)
                for i in range(n - 1, -1, -1):
                    behind[i] = float(np.logaddexp.reduce([behind[i + 1], *(behind[s[1]] + s[3] for s in starting[i])]))
                for i, j, kind, score, found in scored:
                    error = ((i, j, kind) in truth) - math.exp(ahead[i] + score + behind[j] - ahead[n])
                    if abs(error) > 1e-3:
                        for f in found:
                            self.weights[kind, f] = self.weights.get((kind, f), 0.0) + rate / (1 + step / 4) * error

    def best(self, tokens: list[str]) -> list[tuple[int, int, int]]:
        """The most likely segmentation's spans, as token ranges with kinds."""
        n = len(tokens)
        ending: list[list] = [[] for _ in range(n + 1)]
        if len(self.known) > 50_000:
            self.known = {}
        for i, j in candidates(tokens):
            span = "".join(tokens[i:j]), *surroundings(tokens, i, j)
            if span not in self.known:
                found = span_features(*span)
                each = [sum(self.weights.get((k, f), 0.0) for f in found) - 2.0 for k in range(len(KINDS))]
                self.known[span] = max(each), each.index(max(each))
            score, kind = self.known[span]
            if score > 0:
                ending[j].append((i, j, kind, score))
        score, last = [0.0] * (n + 1), [None] * (n + 1)
        for j in range(1, n + 1):
            score[j] = score[j - 1]
            for s in ending[j]:
                if score[s[0]] + s[3] > score[j]:
                    score[j], last[j] = score[s[0]] + s[3], s
        out, j = [], n
        while j:
            if last[j]:
                out.append(last[j][:3])
                j = last[j][0]
            else:
                j -= 1
        return out[::-1]

    def added_spans(self, text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        """Spans around the triggers of each stretch of ``text`` that ``known`` spans leave free."""
        out, free = [], 0
        for start, end in [*(k[:2] for k in known), (len(text), len(text))]:
            for low, high in trigger_regions(text, free, start):
                while low < high:
                    stop = min(high, low + PIECE)
                    tokens = TOKEN.findall(text[low:stop])
                    where = np.cumsum([0, *map(len, tokens)])
                    # A span that starts near the cut may go on behind it, so the next piece looks there again.
                    sure = stop if stop == high else stop - 2 * REACH
                    after = sure
                    for i, j, kind in self.best(tokens):
                        if low + where[i] < sure:
                            out.append((low + int(where[i]), low + int(where[j]), kind))
                            after = max(sure, out[-1][1])
                    low = after
                    while low < high and text[low - 1].isalnum() and text[low].isalnum():
                        low += 1
            free = max(free, end)
        return out


def trigger_regions(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """The surroundings of all triggers between two places, joined where they meet."""
    low = high = None
    for m in TRIGGER.finditer(text, start, end) if start < end else ():
        a, b = max(start, m.start() - REACH), min(end, m.end() + REACH)
        while start < a < m.start() and text[a - 1].isalnum() and text[a].isalnum():
            a += 1
        if high is not None and a > high:
            yield low, high
            low = None
        low, high = a if low is None else low, b
    if high is not None:
        yield low, high


def made_up_lines(n: int = 400, seed: int = 8) -> list[tuple[list[str], set[tuple[int, int, int]]]]:
    """Invented lines with disguised personal data and with harmless numbers, as tokens with true spans."""
    rng = np.random.default_rng(seed)
    number = lambda k: "".join(map(str, rng.integers(0, 10, k)))
    name = lambda: "".join(chr(97 + c) for c in rng.integers(0, 26, rng.integers(3, 9)))
    pick = lambda some: some[int(rng.integers(len(some)))]

    def card() -> str:
        body = "4" + number(14)
        return next(body + d for d in "0123456789" if passes_luhn(body + d))

    def piece() -> tuple[str, int | None]:
        kind, c = int(rng.integers(0, 9)), card()
        at, dot = pick([" (at) ", " [at] ", "(at)", "[at]", " @ "]), pick([".", " (dot) ", " [dot] ", "."])
        return {
            0: (pick(["", "", name() + pick("._-")]) + name() + at + pick(["", "", name() + dot]) + name() + dot + pick(["com", "org", "net", "de"]), 0),
            1: (" . ".join(str(rng.integers(0, pick([10, 256]))) for _ in range(4)), 1),
            2: (pick([".", "  ", " - "]).join(c[i : i + 4] for i in range(0, 16, 4)), 2),
            3: (pick([f"({number(3)}) {number(3)}-{number(4)}", f"{number(3)}-{number(3)}-{number(4)}", f"{number(3)}.{number(3)}.{number(4)}"]), 3),
            4: (f"{number(4)}-{number(2)}-{number(2)}", None),
            5: (number(int(rng.integers(6, 14))), None),
            6: (pick([f"{number(2)}.{number(3)}.{number(3)}", f"{number(3)} {number(3)} {number(3)}"]), None),
            7: (f"{name()} (at) {number(2)} {name()}", None),
            8: (". ".join(str(rng.integers(0, 100)) for _ in range(4)), None),
        }[kind]

    lines = []
    for _ in range(n):
        tokens: list[str] = []
        truth = set()
        for part, kind in [(name() + pick([" ", " ", ". ", ": "]), None), piece(), (pick([" ", ", ", ". "]) + name(), None)]:
            start = len(tokens)
            tokens += TOKEN.findall(part)
            if kind is not None:
                truth.add((start, len(tokens), kind))
        lines.append((tokens, truth))
    return lines


@cache
def trained_field() -> SpanField:
    field = SpanField()
    field.learn(made_up_lines())
    return field


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, b, k in sorted(spans, key=lambda s: (s[0], s[2])))


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``pattern_spans`` and ``spans``, each a list of kind:start:end in code points.

    ``spans`` adds what the random field finds outside the pattern spans. A null
    text counts as empty. Columns of these two names are replaced.
    """
    docs = docs.drop("pattern_spans", "spans")
    shared = docs.sparkSession.sparkContext.broadcast(trained_field())
    fields = docs.select("*", F.lit("").alias("pattern_spans"), F.lit("").alias("spans")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, text, BATCH_BYTES):
                plain, every = [], []
                for t in part.column(text).to_pylist():
                    known = pattern_spans(t or "")
                    plain.append(_joined(known))
                    every.append(_joined(known + shared.value.added_spans(t or "", known)))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(plain, pa.string()), pa.array(every, pa.string())],
                    names=[*part.schema.names, "pattern_spans", "spans"],
                )

    return docs.mapInArrow(run, fields)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: pattern counts, their digest, and all spans."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    count = lambda kind: F.regexp_count("pattern_spans", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}")
    return find_personal_data(docs).select(
        "doc_id", *map(count, KINDS), F.sha2(F.col("pattern_spans").cast("binary"), 256).alias("base_sha256"), "spans"
    )
