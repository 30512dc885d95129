"""Language of a text by a bidirectional gated recurrent network over its bytes.

The network reads windows of bytes in both directions and gives every position a
probability per language; a document's probabilities are the mean over all its
positions. It is trained with NumPy by backpropagation through time on a bounded
sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmine.llm.words import byte_slices

WINDOW = 64
HIDDEN = 8
ROWS = 2048
BATCH_BYTES = 2 << 20
SAMPLE_DOCUMENTS = 1000
SAMPLE_PARTS = 32
EPOCHS = 2
LEAST_STEPS = 280
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")


def text_windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of bytes as columns, the bytes used in each, and the text each belongs to."""
    data = [np.frombuffer(t.lower().encode("utf-8", "replace"), np.uint8) for t in texts]
    count = np.array([-(-len(d) // WINDOW) for d in data], np.int64)
    flat = np.zeros(int(count.sum()) * WINDOW, np.uint8)
    used = np.full(int(count.sum()), WINDOW)
    at = 0
    for d, n in zip(data, count):
        flat[at * WINDOW : at * WINDOW + len(d)] = d
        at += n
        if n:
            used[at - 1] = len(d) - (n - 1) * WINDOW
    return np.ascontiguousarray(flat.reshape(-1, WINDOW).T), used, np.repeat(np.arange(len(texts)), count)


class ByteGru:
    """Gated recurrent units with clipped linear gates and the activation x / (1 + |x|).

    Both stand in for the usual S-shaped curves at a fraction of their cost per byte.
    Weights of the update gate, the reset gate and the new state come in this order.
    """

    def __init__(self, classes: list[str], seed: int = 3):
        rng = np.random.default_rng(seed)
        h, c = HIDDEN, len(classes)
        make = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        self.classes = classes
        self.p = {}
        for d in "fb":
            self.p["in" + d], self.p["re" + d], self.p["out" + d] = make(3, 256, h), make(3, h, h), make(h, c)
        self.p["bias"] = np.zeros(c, np.float32)

    def _run(self, d: str, x: np.ndarray, tape: list | None) -> np.ndarray:
        """Class scores that direction ``d`` gives to every position of the windows ``x``."""
        enter, again, out = (self.p[k + d] for k in ("in", "re", "out"))
        state = np.zeros((x.shape[1], HIDDEN), np.float32)
        scores = np.empty((*x.shape, out.shape[1]), np.float32)
        for t in range(len(x)) if d == "f" else range(len(x) - 1, -1, -1):
            at = x[t].astype(np.intp)
            gates = []
            for i in (0, 1):
                gate = state @ again[i]
                gate += enter[i].take(at, 0)
                gate += np.float32(0.5)
                np.maximum(gate, 0, out=gate)
                gates.append(np.minimum(gate, 1, out=gate))
            keep, reset = gates
            held = state @ again[2]
            new = held * reset
            new += enter[2].take(at, 0)
            size = np.abs(new)
            size += 1
            new /= size
            if tape is not None:
                tape.append((t, state, keep, reset, new, held))
            state = state - new
            state *= keep
            state += new
            np.matmul(state, out, out=scores[t])
        return scores

    def position_probabilities(self, x: np.ndarray, tapes: dict | None = None) -> np.ndarray:
        scores = self._run("f", x, tapes["f"] if tapes else None)
        scores += self._run("b", x, tapes["b"] if tapes else None)
        scores += self.p["bias"]
        np.exp(scores, out=scores)  # states stay within 1, so scores stay small
        scores /= scores @ np.ones((scores.shape[2], 1), np.float32)
        return scores

    def gradients(self, x: np.ndarray, used: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss over all used positions."""
        tapes = {"f": [], "b": []}
        error = self.position_probabilities(x, tapes)
        error[:, np.arange(x.shape[1]), label] -= 1
        error *= (np.arange(len(x))[:, None] < used)[:, :, None] / np.float32(used.sum())
        grad = {"bias": error.sum((0, 1))}
        order = np.argsort(x, axis=None, kind="stable")
        seen, first = np.unique(x.ravel()[order], return_index=True)
        for d in "fb":
            again, out = self.p["re" + d], self.p["out" + d]
            to_out, to_again = np.zeros_like(out), np.zeros_like(again)
            entered = np.empty((3, *x.shape, HIDDEN), np.float32)
            back = np.zeros((x.shape[1], HIDDEN), np.float32)
            for t, state, keep, reset, new, held in reversed(tapes[d]):
                to_out += (new + keep * (state - new)).T @ error[t]
                back = back + error[t] @ out.T
                new_in = back * (1 - keep) * (1 - np.abs(new)) ** 2
                keep_in = back * (state - new) * ((keep > 0) & (keep < 1))
                reset_in = new_in * held * ((reset > 0) & (reset < 1))
                entered[:, t] = keep_in, reset_in, new_in
                back = back * keep
                for i, through in enumerate((keep_in, reset_in, new_in * reset)):
                    to_again[i] += state.T @ through
                    back += through @ again[i].T
            grad["out" + d], grad["re" + d] = to_out, to_again
            grad["in" + d] = np.zeros_like(self.p["in" + d])
            for i in range(3):
                grad["in" + d][i, seen] = np.add.reduceat(entered[i].reshape(-1, HIDDEN)[order], first)
        return grad

    def train(self, x: np.ndarray, used: np.ndarray, label: np.ndarray, epochs: int = EPOCHS) -> None:
        rng, step = np.random.default_rng(4), 0
        epochs = max(epochs, -(-LEAST_STEPS * 256 // max(256, len(label))))
        mean = {k: np.zeros_like(v) for k, v in self.p.items()}
        spread = {k: np.zeros_like(v) for k, v in self.p.items()}
        for epoch in range(epochs):
            for some in np.array_split(rng.permutation(len(label)), max(1, len(label) // 256)):
                step += 1
                rate = 0.01 * (1 - 0.9 * epoch / epochs)
                for k, g in self.gradients(x[:, some], used[some], label[some]).items():
                    mean[k] += 0.1 * (g - mean[k])
                    spread[k] += 0.01 * (g * g - spread[k])
                    scale = np.sqrt(spread[k] / (1 - 0.99**step)) + 1e-8
                    self.p[k] -= np.float32(rate / (1 - 0.9**step)) * mean[k] / scale

    def document_probabilities(self, texts: list[str]) -> np.ndarray:
        """Mean of the position probabilities of each whole text."""
        x, used, owner = text_windows(texts)
        total = np.zeros((len(texts), len(self.classes)))
        for at in range(0, x.shape[1], ROWS):
            probability = self.position_probabilities(x[:, at : at + ROWS])
            probability *= (np.arange(WINDOW)[:, None] < used[at : at + ROWS])[:, :, None]
            np.add.at(total, owner[at : at + ROWS], probability.sum(0))
        return total / np.maximum(np.bincount(owner, used, len(texts)), 1)[:, None]


def train_language_model(labelled: DataFrame, text: str, lang: str, sample: int = SAMPLE_DOCUMENTS) -> ByteGru | None:
    """A network trained on at most ``sample`` different whole texts; None without labelled text.

    Languages take turns until the sample is full, so a rare one enters with all
    its texts and a frequent one fills what is left.
    """
    labelled = labelled.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}")).select(
        F.col(lang).alias("lang"), F.xxhash64(text).alias("place"), F.col(text).alias("said")
    )
    different = labelled.select("lang", "place").distinct()
    # Each language is first cut down in parts, so no task gets all texts of one language.
    part = Window.partitionBy("lang", F.pmod("place", F.lit(SAMPLE_PARTS))).orderBy("place")
    few = different.withColumn("turn", F.row_number().over(part)).where(F.col("turn") <= -(-sample // SAMPLE_PARTS))
    turns = few.withColumn("turn", F.row_number().over(Window.partitionBy("lang").orderBy("turn", "place")))
    chosen = F.broadcast(turns.orderBy("turn", "place", "lang").limit(sample).select("lang", "place"))
    rows = labelled.join(chosen, ["lang", "place"]).groupBy("lang", "place").agg(F.min("said").alias("said")).collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (r["place"], r["lang"]))
    classes = sorted({r["lang"] for r in rows})
    x, used, owner = text_windows([r["said"] for r in rows])
    model = ByteGru(classes)
    model.train(x, used, np.array([classes.index(r["lang"]) for r in rows])[owner])
    return model


def identify_language(docs: DataFrame, model: ByteGru | None, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score``, the mean probability of that language.

    A text that is null or has no letter is ``und`` with score 0, and so is every
    text without a model. Columns of these two names are replaced.
    """
    docs = docs.drop("lang_pred", "lang_score")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    fields = docs.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("lang_score")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, text, BATCH_BYTES):
                texts = [t or "" for t in part.column(text).to_pylist()]
                lang, score = [UNKNOWN] * len(texts), [0.0] * len(texts)
                known = [i for i, t in enumerate(texts) if LETTER.search(t)] if shared.value else []
                if known:
                    found = shared.value.document_probabilities([texts[i] for i in known])
                    for i, p in zip(known, found):
                        lang[i], score[i] = shared.value.classes[int(p.argmax())], min(1.0, float(p.max()))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(lang, pa.string()), pa.array(score, pa.float64())],
                    names=[*part.schema.names, "lang_pred", "lang_score"],
                )

    return docs.mapInArrow(run, fields)


def in_fold(key: str | Column, folds: int, fold: int) -> Column:
    """Whether crc32 of the key as text falls into ``fold``; a null key counts as empty text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % folds == fold


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = train_language_model(docs.where(~in_fold("doc_id", 4, 2)), "text", "lang")
    return identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id", in_fold("doc_id", 4, 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )
