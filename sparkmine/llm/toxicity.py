"""Toxicity of a text by a support vector machine with a subsequence string kernel.

Two words are alike when they share letter triples in order, even with other
letters between them: each triple counts less the further it is spread. So an
insult with inserted characters, or with signs between its letters, still lies
close to the plain one. The kernel is approximated from a few landmark words
(Nyström); since the machine is linear in the landmarks, its decision for a word is
a sum of one weight per letter triple.

The machine is trained on all words of the labelled texts, each with the labels of
the texts that use it. The score of a text comes from its worst word and from the
share of suspicious ones, weighed on texts that the machine had not been fitted to.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm.language import in_fold
from sparkmine.llm.words import byte_slices

EDGE = 27  # stands before and after a word
MARKED = 15
LETTERS = EDGE + 1 + MARKED
SPAN = 6
DECAY = 0.6
SHORT = 2.0
LONGEST = 24
LANDMARKS = 256
SAMPLE_TOXIC = 500
SAMPLE_CLEAN = 2000
RATIO = 10.0  # how much more frequent in toxic texts a word has to be
COST = 100.0
VARIANTS = 4
FALSE_ALARM = 4.0  # what a clean text taken for a toxic one costs, against a toxic one missed
KNOWN_WORDS = 400_000
BATCH_BYTES = 4 << 20
#: Digits and signs that stand for letters.
LOOKALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
SPELLED = re.compile(r"(?<!\S)(?:\S ){3,}\S(?!\S)")
_STEPS = [(j, k) for j in range(1, SPAN) for k in range(j + 1, SPAN)]
_codes: dict[str, int] = {}


def letter_codes(word: str) -> bytes:
    """Letters of a lower-cased word as numbers: look-alikes read as letters, other signs left out.

    Letters beyond a to z share ``MARKED`` numbers, so an accent makes a difference.
    """
    if word.isascii() and word.isalpha():
        return bytes([ord(c) - 96 for c in word])
    out = []
    for c in word:
        if c not in _codes:
            plain = LOOKALIKES.get(c, c)
            _codes[c] = ord(plain) - 96 if "a" <= plain <= "z" else EDGE + 1 + ord(c) % MARKED if c.isalpha() else 0
        if _codes[c]:
            out.append(_codes[c])
    return bytes(out)


def triples(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Codes and weights of the letter triples of each word; weights have length one for a long word.

    ``SHORT`` keeps words of one or two triples from looking like all words around them.
    """
    edge = bytes([EDGE])
    words = [edge + w + edge for w in words]
    width = max(map(len, words))
    size = np.array([len(w) for w in words])
    x = np.zeros((len(words), width + SPAN), np.int32)
    x[:, :width][np.arange(width) < size[:, None]] = np.frombuffer(b"".join(words), np.uint8)
    code = np.empty((len(words), len(_STEPS), width), np.int32)
    weight = np.empty(code.shape, np.float32)
    for s, (j, k) in enumerate(_STEPS):
        last = x[:, k : k + width]
        code[:, s] = (x[:, :width] * LETTERS + x[:, j : j + width]) * LETTERS + last
        weight[:, s] = np.where(last > 0, DECAY ** (k - 2), 0)
    code, weight = code.reshape(len(words), -1), weight.reshape(len(words), -1)
    # Equal triples of a word add up: its squared length is the sum over runs of equal codes.
    order = np.argsort(code, axis=1)
    code, weight = np.take_along_axis(code, order, 1), np.take_along_axis(weight, order, 1)
    start = np.ones(code.shape, bool)
    start[:, 1:] = code[:, 1:] != code[:, :-1]
    first = np.flatnonzero(start)
    runs = np.add.reduceat(weight.ravel(), first)
    length = np.sqrt(SHORT + np.bincount(first // code.shape[1], runs.astype(float) ** 2, len(words)))
    return code, weight / length[:, None].astype(np.float32)


def _pieces(word: bytes) -> list[bytes]:
    """A word, or the overlapping pieces of a very long one."""
    if len(word) <= LONGEST:
        return [word]
    return [word[i : i + LONGEST] for i in range(0, len(word) - LONGEST // 2, LONGEST // 2)]


def text_words(text: str) -> list[str]:
    """Words of a lower-cased text; letters spelled out one by one also count as a word."""
    return text.split() + [s.replace(" ", "") for s in SPELLED.findall(text)]


def _evidence(decisions: np.ndarray) -> np.ndarray:
    """What the decisions for the words of one text say together: the highest, and the shares of clear and likely ones."""
    if not len(decisions):
        return np.array([-1.0, 0.0, 0.0])
    shares = [100 * np.clip(decisions + more, 0, 1).sum() / (len(decisions) + 20) for more in (0.0, 0.5)]
    return np.array([max(-1.0, decisions.max()), *shares])


class ToxicWords:
    """The trained machine: one weight per letter triple and a bias; and the weights of a text's evidence."""

    def __init__(self, table: np.ndarray, bias: float):
        self.table, self.bias = table, bias
        self.text_weights = np.array([0.0, 0.0, 0.0, -10.0])
        self.known: dict[str, float] = {}

    def decisions(self, words: list[bytes]) -> np.ndarray:
        out = np.full(len(words), -1.0)
        order = sorted((i for i in range(len(words)) if len(words[i]) > 2), key=lambda i: len(words[i]))
        for at in range(0, len(order), 2048):
            some = order[at : at + 2048]
            code, weight = triples([words[i] for i in some])
            out[some] = np.einsum("ij,ij->i", self.table[code], weight) + self.bias
        return out

    def evidence(self, texts: list[str | None]) -> np.ndarray:
        """One row per text; every use of a word counts."""
        cut = [text_words((t or "").lower()) for t in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        fresh = list(set().union(*cut).difference(self.known))
        pieces = [_pieces(letter_codes(w)) for w in fresh]
        found = iter(self.decisions([p for some in pieces for p in some]).tolist())
        self.known.update((w, max([next(found) for _ in some])) for w, some in zip(fresh, pieces))
        return np.array([_evidence(np.fromiter(map(self.known.__getitem__, some), float, len(some))) for some in cut]).reshape(-1, 3)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        total = self.evidence(texts) @ self.text_weights[:-1] + self.text_weights[-1]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def with_inserted(word: bytes, rng: np.random.Generator) -> bytes:
    at = int(rng.integers(1, len(word)))
    return word[:at] + bytes([int(rng.integers(1, 27))]) + word[at:]


def profile(words: list[bytes]) -> np.ndarray:
    """Weights of all letter triples (rows) in each word (columns)."""
    code, weight = triples(words)
    out = np.zeros((LETTERS**3, len(words)), np.float32)
    np.add.at(out, (code, np.arange(len(words))[:, None]), weight)
    return out


def kernel(words: list[bytes], landmarks: np.ndarray) -> np.ndarray:
    """Kernel of each word with each landmark, given as its profile."""
    used = landmarks.any(1)
    place, rows = np.cumsum(used) - 1, landmarks[used]
    out = np.zeros((len(words), landmarks.shape[1]), np.float32)
    order = sorted(range(len(words)), key=lambda i: len(words[i]))
    for at in range(0, len(order), 512):
        for i, code, weight in zip(order[at : at + 512], *triples([words[i] for i in order[at : at + 512]])):
            known = used[code] & (weight > 0)
            out[i] = weight[known] @ rows[place[code[known]]]
    return out


def word_machine(texts: list[str], toxic: list[int]) -> ToxicWords:
    """Fit the machine to the words of labelled texts, each word with the labels of the texts that use it."""
    rng = np.random.default_rng(9)
    uses: tuple[Counter, Counter] = Counter(), Counter()
    for said in dict.fromkeys(zip(texts, toxic)):  # copies of one text count once
        uses[said[1]].update({letter_codes(w)[:LONGEST] for w in text_words(said[0].lower())})
    texts_of = [max(1, toxic.count(y)) for y in (0, 1)]
    words = sorted(w for w in uses[0] | uses[1] if len(w) > 2)
    if not words or not uses[1]:
        return ToxicWords(np.zeros(LETTERS**3, np.float32), -1.0)
    rate = np.array([[uses[y][w] / texts_of[y] for w in words] for y in (0, 1)])
    # Landmarks: the words that tell the two kinds apart best, and others as a background.
    leaning = (rate[1] - RATIO * rate[0]) / np.sqrt(rate.sum(0))
    order = np.argsort(-leaning, kind="stable")
    chosen = [*order[: LANDMARKS // 2], *rng.permutation(order[LANDMARKS // 2 :])[: LANDMARKS - LANDMARKS // 2]]
    marks = profile([words[i] for i in chosen])
    own = marks[marks.any(1)].astype(float)
    value, vector = np.linalg.eigh(own.T @ own)
    keep = value > 1e-4
    root = (vector[:, keep] / np.sqrt(value[keep])).astype(np.float32)

    varied = np.repeat([i for i in order[: LANDMARKS // 2] if leaning[i] > 0], VARIANTS).astype(int)
    x = kernel(words + [with_inserted(words[i], rng) for i in varied], marks) @ root
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    # Squared hinge loss by Newton steps; a word used in texts of both kinds is an example of both.
    for_toxic = COST * np.concatenate([rate[1], rate[1][varied] / VARIANTS])
    for_clean = COST * RATIO * np.concatenate([rate[0], np.zeros(len(varied))])
    w = np.zeros(x.shape[1])
    ridge = np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    for step in range(30):
        decision = x @ w
        pull, push = for_toxic * (decision < 1), for_clean * (decision > -1)
        left, right = ridge.copy(), np.zeros(len(w))
        for at in range(0, len(x), 8192):  # in double precision, a few rows at a time
            here = slice(at, at + 8192)
            some = x[here].astype(float)
            left += (some * (pull + push)[here, None]).T @ some
            right += some.T @ (pull - push)[here]
        new = np.linalg.solve(left, right)
        if np.allclose(new, w, atol=1e-6):
            break
        w = (w + new) / 2 if step > 15 else new
    return ToxicWords((marks @ (root @ w[:-1])).astype(np.float32), float(w[-1]))


def text_weights(evidence: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression of the label on the evidence of each text; both labels together weigh 1 to ``FALSE_ALARM``."""
    x = np.hstack([evidence, np.ones((len(evidence), 1))])
    cost = np.where(toxic == 1, 0.5 / max(1, (toxic == 1).sum()), 0.5 * FALSE_ALARM / max(1, (toxic == 0).sum())) * len(x)
    w, ridge = np.zeros(4), np.diag([0.1, 0.1, 0.1, 1e-3])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve(ridge + (x * (cost * p * (1 - p) + 1e-9)[:, None]).T @ x, x.T @ (cost * (toxic - p)) - ridge @ w)
        w += step / max(1.0, np.abs(step).max() / 5)
    # Where the two kinds lie wholly apart, the middle moves towards the clean texts.
    clean_top, toxic_low = (x[toxic == 0] @ w).max(), (x[toxic == 1] @ w).min()
    if toxic_low > clean_top:
        w[-1] -= min(0.0, clean_top + 0.25 * (toxic_low - clean_top))
    return w


def train_toxicity(texts: list[str], toxic: list[int]) -> ToxicWords:
    """Fit the machine to labelled texts, and the weights of its evidence to texts that it was not fitted to."""
    model = word_machine(texts, toxic)
    if not any(toxic) or all(toxic):
        return model
    y, evidence = np.array(toxic), np.zeros((len(texts), 3))
    part = np.array([zlib.crc32(t.encode("utf-8", "replace")) % 2 for t in texts])  # copies stay together
    for own in (0, 1):
        rest, mine = np.flatnonzero(part != own), np.flatnonzero(part == own)
        half = word_machine([texts[i] for i in rest], [toxic[i] for i in rest])
        evidence[mine] = half.evidence([texts[i] for i in mine])
    model.text_weights = text_weights(evidence, y)
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, toxic: int = SAMPLE_TOXIC, clean: int = SAMPLE_CLEAN) -> ToxicWords:
    """Train on at most ``toxic`` and ``clean`` documents of each label, both with (doc_id, ...) rows."""
    wanted = labels.where("toxic IN (0, 1)").select("doc_id", "toxic")
    place = F.xxhash64(F.lit(1), "doc_id")
    some = None
    for y, n in ((1, toxic), (0, clean)):
        part = wanted.where(F.col("toxic") == y).orderBy(place, "doc_id").limit(n)
        some = part if some is None else some.union(part)
    rows = docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(some), "doc_id").collect()
    rows = sorted(rows, key=lambda r: (r["doc_id"], r["toxic"], r["text"]))
    return train_toxicity([r["text"] for r in rows], [r["toxic"] for r in rows])


def score_toxicity(docs: DataFrame, model: ToxicWords, text: str = "text", out: str = "toxicity") -> DataFrame:
    """``docs`` with a score from 0 to 1 for each whole text; null and empty texts score lowest."""
    docs = docs.drop(out)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    fields = docs.select("*", F.lit(0.0).alias(out)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, text, BATCH_BYTES):
                score = shared.value.scores(part.column(text).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(score, pa.float64())], names=[*part.schema.names, out]
                )

    return docs.mapInArrow(run, fields)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labelled ones is held out from training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~in_fold("doc_id", 5, 0))
    return score_toxicity(docs, labelled_sample(docs, labels)).select(
        "doc_id",
        in_fold("doc_id", 5, 0).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )
