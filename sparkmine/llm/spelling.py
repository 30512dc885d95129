"""Group the spelling variants of a corpus's words with a variable-length gram index.

Two words are near if they differ by one inserted, deleted or replaced character.
A word is decomposed into pairs of grams, one from its start and one from its end,
with a gap between them. An edit inside the gap affects neither gram, and the gaps
of a word's pairs cover it without overlap. So the single edit between two near
words affects all of their pairs but one: they share exactly one, and no pair of
words is found twice.

How long the grams are depends on how frequent they are. A dictionary holds the
frequent gram pairs; a word replaces each of them by two pairs with longer grams
and half the gap. The dictionary is pruned to a fixed size, by raising the
frequency it asks for. What is still a long list is refined further where it is
compared. The words on a list, the merged lists of its two grams, are verified
letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.llm.exact_dedup import LOWER, UPPER
from sparkmine.llm.words import mix
from sparkmine.session import materialize

LETTERS = r"[A-Za-zÀ-ÿ]"
SHORTEST = 7
LEAST_USES = 2
TIMES_MORE = 10
LONGEST_LIST = 24
DICTIONARY_GRAMS = 200_000
ROWS_PER_TASK = 200_000
PAIRS_AT_ONCE = 1 << 18

_STEP = np.uint64(0x9E3779B97F4A7C15 | 1)


def text_words(docs: DataFrame, text: str = "text", shortest: int = SHORTEST) -> DataFrame:
    """The other columns of ``docs`` and ``word``, one row per run of at least ``shortest`` letters.

    A to Z are lower-cased. Null texts have no words.
    """
    runs = F.explode(F.regexp_extract_all(text, F.lit(f"{LETTERS}{{{shortest},}}"), F.lit(0))).alias("word")
    lowered = F.when(F.col("word").rlike("[A-Z]"), F.translate("word", UPPER, LOWER)).otherwise(F.col("word"))
    return docs.select(*[c for c in docs.columns if c not in (text, "word")], runs).withColumn("word", lowered)


def _codes(words: np.ndarray, length: int) -> np.ndarray:
    """Equally long words as rows of code points."""
    return np.array(words, f"U{length}").view(np.uint32).reshape(len(words), length)


def anchored_grams(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the first and of the last 0, 1, 2, ... characters of each word."""
    ends = []
    for side in (codes, codes[:, ::-1]):
        out = np.zeros((codes.shape[0], codes.shape[1] + 1), np.uint64)
        for i in range(codes.shape[1]):
            out[:, i + 1] = mix(out[:, i] * _STEP + side[:, i] + np.uint64(1))
        ends.append(out)
    return ends[0], ends[1]


def gram_pairs(heads: np.ndarray, tails: np.ndarray, row: np.ndarray, low: np.ndarray, high: np.ndarray, size: int, frequent) -> Iterator:
    """(row, low, high, key) at each depth: gaps ``low`` to ``high`` of words counted as ``size`` long.

    Starts from the given gaps; ``frequent(key)`` tells which pairs give way to longer grams.
    """
    while len(row):
        middle = low + (high - low + 1) // 2
        row, low, high = np.tile(row, 2), np.concatenate([low, middle]), np.concatenate([middle, high])
        place = (low + (size << 32)).astype(np.uint64)
        key = mix(heads[row, low] * _STEP + mix(tails[row, size - high] + place))
        split = (high - low > 1) & frequent(key)
        yield row[~split], low[~split], high[~split], key[~split]
        row, low, high = row[split], low[split], high[split]


def _in(known: np.ndarray):
    """Membership in a sorted array."""
    return lambda key: known[np.minimum(np.searchsorted(known, key), len(known) - 1)] == key if len(known) else np.zeros(len(key), bool)


def _listed(words: DataFrame, known: np.ndarray, shortest: int, depth: int | None = None) -> DataFrame:
    """Every word on the lists of its gram pairs; or only the keys that may be split, from one ``depth``."""
    shared = words.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = _in(shared.value)
        for batch in batches:
            said = np.array(batch.column("word").to_pylist(), object)
            lengths = np.array([len(w) for w in said], np.int64)
            for length in np.unique(lengths):
                mine = np.flatnonzero(lengths == length)
                for at in range(0, len(mine), max(1, (1 << 21) // int(length))):
                    some = mine[at : at + max(1, (1 << 21) // int(length))]
                    heads, tails = anchored_grams(_codes(said[some], int(length)))
                    for size in (length, length - 1):  # as itself, and as a word with one character too many
                        if size < shortest:
                            continue
                        start = np.arange(len(some)), np.zeros(len(some), np.int64), np.full(len(some), size)
                        for d, (row, low, high, key) in enumerate(gram_pairs(heads, tails, *start, int(size), frequent)):
                            if depth is not None:
                                if d == depth:
                                    yield pa.RecordBatch.from_arrays([pa.array(key[high - low > 1].view(np.int64))], names=["key"])
                                continue
                            columns = [pa.array(key.view(np.int64)), pa.array(np.full(len(row), size), pa.int32()), pa.array(low, pa.int32()), pa.array(high, pa.int32())]
                            rows = batch.take(pa.array(some[row]))
                            yield pa.RecordBatch.from_arrays([*columns, rows.column("word"), rows.column("n")], names=["key", "size", "low", "high", "word", "n"])

    return words.mapInArrow(run, "key long" if depth is not None else "key long, size int, low int, high int, word string, n long")


def gram_dictionary(words: DataFrame, shortest: int, longest_list: int, most: int) -> np.ndarray:
    """Sorted keys of the frequent gram pairs, at most ``most`` from each depth of splitting."""
    known, depth = np.empty(0, np.uint64), 0
    while True:
        counts = materialize(_listed(words, known, shortest, depth).groupBy("key").count().where(F.col("count") > longest_list))
        limit = (counts.agg(F.sum("count")).first()[0] or 0) // most  # fewer than ``most`` keys can lie above it
        found = counts.where(F.col("count") > limit).select("key").toArrow()["key"].to_numpy().view(np.uint64)
        if not len(found):
            return known
        known, depth = np.sort(np.concatenate([known, found])), depth + 1


def _near(x: np.ndarray, y: np.ndarray, long_x: np.ndarray, long_y: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Which pairs of words with the same gap are one edit apart, and found through this gap.

    Rows hold code points; a shorter word ends in a 0. An insertion counts for the
    gap where the two words first differ.
    """
    size = x.shape[1] - 1
    differ = x != y
    first = differ.argmax(1)
    out = ~long_x & ~long_y & (differ.sum(1) == 1)
    mixed = np.flatnonzero(long_x != long_y)
    short = np.where(long_x[mixed, None], y[mixed], x[mixed])
    long = np.where(long_x[mixed, None], x[mixed], y[mixed])
    shifted = short[:, :-1] != long[:, 1:]
    last = np.where(shifted.any(1), size - 1 - shifted[:, ::-1].argmax(1), -1)
    at = first[mixed]
    here = (at >= low[mixed]) & ((at < high[mixed]) | (high[mixed] == size))
    out[mixed] = (last < at) & here
    return out


def near_on_lists(size: int, key: np.ndarray, low: np.ndarray, high: np.ndarray, words: np.ndarray, n: np.ndarray, longest_list: int):
    """(row, near words, best near word's row) of words counted as ``size`` long, over their lists."""
    lengths = np.array([len(w) for w in words])
    codes = np.zeros((len(words), size + 1), np.uint32)
    for length in (size, size + 1):
        mine = lengths == length
        if mine.any():
            codes[mine, :length] = _codes(words[mine], length)
    order = np.lexsort([*codes.T[::-1], -n])
    rank = np.empty(len(words), np.int64)
    rank[order] = np.arange(len(words))

    row = np.arange(len(words))
    _, inverse, uses = np.unique(key, return_inverse=True, return_counts=True)
    split = (uses[inverse] > longest_list) & (high - low > 1)
    done = [(row[~split], low[~split], high[~split], key[~split])]
    if split.any():  # lists that are long only at a very large scale
        heads, tails = np.zeros((2, len(words), size + 1), np.uint64)
        for length in (size, size + 1):
            mine = np.flatnonzero((lengths == length) & split)
            if len(mine):
                h, t = anchored_grams(codes[mine, :length])
                heads[mine], tails[mine] = h[:, : size + 1], t[:, : size + 1]

        def frequent(keys: np.ndarray) -> np.ndarray:
            _, at, count = np.unique(keys, return_inverse=True, return_counts=True)
            return count[at] > longest_list

        done += gram_pairs(heads, tails, row[split], low[split], high[split], size, frequent)
    row, low, high, key = (np.concatenate(x) for x in zip(*done))
    order = np.argsort(key, kind="stable")
    row, low, high, key = row[order], low[order], high[order], key[order]

    count, best = np.zeros(len(words), np.int64), np.full(len(words), len(words))
    rank_to_row = np.argsort(rank)
    left = np.arange(len(key))
    for step in range(1, len(key)):  # each word with the next on its list, then the one after, ...
        left = left[left + step < len(key)]
        left = left[key[left] == key[left + step]]
        if not len(left):
            break
        for at in range(0, len(left), PAIRS_AT_ONCE):
            i = left[at : at + PAIRS_AT_ONCE]
            a, b = row[i], row[i + step]
            near = _near(codes[a], codes[b], lengths[a] > size, lengths[b] > size, low[i], high[i])
            a, b = a[near], b[near]
            count += np.bincount(a, minlength=len(words)) + np.bincount(b, minlength=len(words))
            np.minimum.at(best, a, rank[b])
            np.minimum.at(best, b, rank[a])
    found = np.flatnonzero(count)
    return found, count[found], rank_to_row[best[found]]


def near_words(words: DataFrame, shortest: int = SHORTEST, longest_list: int = LONGEST_LIST, dictionary: int = DICTIONARY_GRAMS) -> DataFrame:
    """(word, n_near, form, form_n): number of near words, and the one with the largest ``n``.

    ``words`` holds each (word, n) once; equal ``n`` go by smaller word in code-point
    order. Words shorter than ``shortest`` take no part, nor do words without a near one.
    """
    words = words.select("word", F.col("n").cast("long").alias("n")).where(F.char_length("word") >= shortest)
    known = gram_dictionary(words, shortest, longest_list, dictionary)
    tasks = max(words.sparkSession.sparkContext.defaultParallelism, words.count() * 6 // ROWS_PER_TASK)
    listed = _listed(words, known, shortest).repartition(tasks, "key")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held).sort_by("size")
        sizes = table["size"].to_numpy()
        cuts = np.flatnonzero(np.diff(sizes, prepend=-1, append=-1))
        for start, end in zip(cuts, cuts[1:]):
            part = table.slice(start, end - start)
            key, low, high, n = (part[c].to_numpy() for c in ("key", "low", "high", "n"))
            said = np.array(part["word"].to_pylist(), object)
            row, count, best = near_on_lists(int(sizes[start]), key.view(np.uint64), low.astype(np.int64), high.astype(np.int64), said, n, longest_list)
            yield pa.RecordBatch.from_arrays(
                [pa.array(said[row], pa.string()), pa.array(count), pa.array(said[best], pa.string()), pa.array(n[best])],
                names=["word", "n_near", "form", "form_n"],
            )

    found = listed.mapInArrow(run, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where following ``form`` from each word ends; every round doubles the steps taken."""
    ends = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        further = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ends = materialize(ends.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if ends.where("moved").isEmpty():
            return ends.select("word", "root")
        ends = ends.select("word", "root")


def group_spellings(occurrences: DataFrame, word: str = "word", shortest: int = SHORTEST, least_uses: int = LEAST_USES, times: int = TIMES_MORE) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word used at least ``least_uses`` times.

    ``occurrences`` holds one row per use of a word; nulls and words shorter than
    ``shortest`` characters don't count. The form of a word is its most used near
    word (of equal ones the first in code-point order), if used at least ``times``
    as often; ``root`` is the last word reached by following forms.
    """
    if shortest < 2:
        raise ValueError("shortest must be at least 2")
    counted = occurrences.where(F.char_length(word) >= shortest).groupBy(F.col(word).alias("word")).agg(F.count(F.lit(1)).alias("n"))
    counted = materialize(counted.where(F.col("n") >= least_uses))
    enough = F.col("form_n") >= times * F.col("n")
    joined = counted.join(near_words(counted, shortest), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(enough, F.col("form")).alias("form"), F.when(enough, F.col("form_n")).alias("form_n"),
    )
    joined = materialize(joined)
    roots = _roots(joined.where("form IS NOT NULL"))
    return joined.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
