"""Remove lines that repeat an earlier line of the corpus, exactly or nearly.

An exact set-similarity join. The tokens of a line are its runs of five words (a
shorter line is one run), in one global order that puts rare ones first. Similar lines share a token in their
prefixes, the first part of each line's tokens in this order; pairs that share one
are filtered by length and by the places of the token, and the rest is verified by
the Jaccard similarity of all tokens. A line goes if any earlier line is similar
enough.

Tokens are made from Arrow batches; Spark joins and counts them. A changed word
makes new, rare tokens, which fill the prefix of a line that is no longer similar
to its origin, so many variants of one line don't meet each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm.jaccard_join import few_broadcast, shingle_counter, shingle_frequencies
from sparkmine.llm.words import byte_slices, mix, run_hashes, shingle_set, words_by_line
from sparkmine.session import materialize, stored

WIDTH = 5
PERCENT = 80
BATCH_BYTES = 8 << 20


def line_prefixes(text: str | None, frequency: np.ndarray, width: int, percent: int) -> tuple[np.ndarray, ...]:
    """(line, id, n, length, prefixes) of the lines that have a word.

    ``id`` stands for the sequence of words, ``n`` is the number of distinct tokens,
    and ``prefixes`` holds ``length`` tokens of each line, one line after the other.
    A line of fewer than ``width`` words is one token that only equal lines share;
    these have the same ``id``, so its prefix is left empty.
    """
    words, line = words_by_line(text)
    if not len(words):
        none = np.empty(0, np.int64)
        return none, none, none, none, none
    start = np.flatnonzero(np.diff(line, prepend=-1))
    place = np.arange(len(words)) - np.repeat(start, np.diff(start, append=len(words)))
    ids = mix(np.add.reduceat(mix(words + mix(place.astype(np.uint64) + np.uint64(1))), start))
    number = line[start]

    of = line[: max(0, len(words) - width + 1)]
    runs = run_hashes(words, width)[: len(of)]
    inside = of == line[width - 1 :]
    runs, of = runs[inside], of[inside]
    order = np.lexsort((runs, frequency[shingle_counter(runs)], of))
    runs, of = runs[order], of[order]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (of[1:] != of[:-1])
    runs, of = runs[new], of[new]
    first = np.flatnonzero(np.diff(of, prepend=-1))
    tokens = np.diff(first, append=len(of))
    rank = np.arange(len(runs)) - np.repeat(first, tokens)
    taken = tokens + (-percent * tokens) // 100 + 1
    prefixes = runs[rank < np.repeat(taken, tokens)]
    n, length = np.ones(len(number), np.int64), np.zeros(len(number), np.int64)
    long = np.searchsorted(number, of[first])
    n[long], length[long] = tokens, taken
    return number, ids.view(np.int64), n, length, prefixes.view(np.int64)


def _lines(docs: DataFrame, key: str, text: str, percent: int) -> DataFrame:
    """(key, content, line, id, n, prefix) of every line that has a word."""
    frequency = docs.sparkSession.sparkContext.broadcast(shingle_frequencies(docs, text, WIDTH))
    rows = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("content"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "text", BATCH_BYTES):
                found = [line_prefixes(t.as_py(), frequency.value, WIDTH, percent) for t in part.column("text")]
                row = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
                line, ids, n, length, prefixes = (np.concatenate(column) for column in zip(*found))
                ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("key").take(pa.array(row)), part.column("content").take(pa.array(row)), pa.array(line, pa.int32()),
                     pa.array(ids), pa.array(n, pa.int32()), pa.ListArray.from_arrays(pa.array(ends), pa.array(prefixes))],
                    names=["key", "content", "line", "id", "n", "prefix"],
                )

    kind = dict(rows.dtypes)["key"]
    return rows.mapInArrow(run, f"key {kind}, content long, line int, id long, n int, prefix array<long>")


def _may_match(percent: int):
    """Length filter and positional filter for lines x and y that share a token at places ``pos``."""
    n, m = F.col("x.n"), F.col("y.n")
    rest = F.least(n - F.col("x.pos"), m - F.col("y.pos"))
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & ((100 + percent) * rest >= percent * (n + m))


def _matches(pairs: DataFrame, known: DataFrame, docs: DataFrame, key: str, text: str, percent: int) -> DataFrame:
    """The ids of the late lines of those (early, late) pairs whose token sets are similar enough."""
    pairs = stored(pairs, "line-pairs")
    needed = pairs.select(F.col("early").alias("id")).union(pairs.select(F.col("late").alias("id"))).distinct()
    needed = few_broadcast(materialize(known.join(needed, "id", "left_semi").select("id", "first")))
    lines = docs.select(
        F.col(key).alias("key"), F.xxhash64(text).alias("content"), F.posexplode(F.split(text, "\n")).alias("line", "said")
    )
    here = (F.col("content") == F.col("first.content")) & (F.col("line") == F.col("first.line")) & F.col("key").eqNullSafe(F.col("first.key"))
    said = stored(lines.join(needed, here).select("id", "said").dropDuplicates(["id"]), "compared-lines")
    both = pairs.join(said.select(F.col("id").alias("late"), F.col("said").alias("of_late")), "late").join(
        said.select(F.col("id").alias("early"), F.col("said").alias("of_early")), "early"
    )

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, x = None, None
        for batch in batches:
            keep = []
            for early, a, b in zip(batch.column("early").to_pylist(), batch.column("of_early"), batch.column("of_late")):
                if early != last:  # pairs of one early line follow each other
                    last, x = early, shingle_set(a.as_py(), WIDTH)
                y = shingle_set(b.as_py(), WIDTH)
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["late"]).filter(pa.array(keep, pa.bool_()))

    return materialize(both.select("early", "late", "of_early", "of_late").mapInArrow(test, "late long").distinct())


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """(key, content, lines): the numbers of the lines that repeat an earlier one, per document.

    Lines are ordered by key and place. ``content`` is the xxhash64 of the whole text.
    """
    lines = stored(_lines(docs, key, text, percent), "lines")
    # One row per different line: where it comes first, and how often it is used.
    known = lines.groupBy("id").agg(F.min(F.struct("key", "content", "line", "n", "prefix")).alias("of"), F.count("*").alias("uses"))
    known = stored(known.select("id", F.struct("of.key", "of.content", "of.line").alias("first"), "of.n", "of.prefix", "uses"), "different-lines")
    met = known.select(F.explode("prefix").alias("token")).groupBy("token").count().where("count > 1").select("token")
    places = known.select("id", "first", "n", "uses", F.posexplode("prefix").alias("pos", "token"))
    shared = stored(places.join(few_broadcast(materialize(met)), "token"), "shared-tokens")

    # The earliest and the most used line of each token settle most others; only what is left meets all earlier lines.
    place = ["first", "id", "n", "pos"]
    centres = shared.groupBy("token").agg(F.min(F.struct(*place)).alias("a"), F.max(F.struct("uses", *place)).alias("b"))
    centre = centres.select("token", F.explode(F.array(*[F.struct(*[F.col(f"{c}.{p}") for p in place]) for c in "ab"])).alias("c"))
    centre = centre.select("token", "c.*")
    pair = [F.col("x.id").alias("early"), F.col("y.id").alias("late")]
    fits = (F.col("x.first") < F.col("y.first")) & _may_match(percent)
    star = materialize(centre.alias("x").join(shared.alias("y"), "token").where(fits).select(*pair).distinct())
    settled = _matches(star, known, docs, key, text, percent)
    left = shared.join(settled.withColumnRenamed("late", "id"), "id", "left_anti")
    rest = shared.alias("x").join(left.alias("y"), "token").where(fits).select(*pair).distinct()
    more = _matches(rest.join(star, ["early", "late"], "left_anti"), known, docs, key, text, percent)

    near = settled.union(more).select(F.col("late").alias("id"), F.lit(True).alias("near"))
    going = known.select("id", "first", "uses").join(near, "id", "left").where("near OR uses > 1")
    again = F.col("near").isNotNull() | (F.struct("key", "content", "line") != F.col("first"))
    return (
        lines.select("key", "content", "line", "id")
        .join(going, "id")
        .where(again)
        .groupBy("key", "content")
        .agg(F.collect_set("line").alias("lines"))
    )


def remove_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """``docs`` with repeated lines cut from ``text``, and ``removed_lines``, their number.

    A line of fewer than five words goes if an earlier line has the same words.
    Lines without a word always stay, and so does the first of similar lines; rows
    that are equal in key and text keep the same lines. Null and empty texts stay as
    they are. A column already named ``removed_lines`` is replaced.
    """
    docs = docs.drop("removed_lines")
    gone = repeated_lines(docs, key, text, percent).select(F.col("key").alias("_key"), F.col("content").alias("_content"), F.col("lines").alias("_lines"))
    said = F.split(text, "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(said) - 1), F.col("_lines"))
    cut = F.array_join(F.transform(kept, lambda i: F.get("_said", i)), "\n")
    joined = docs.join(gone, F.col(key).eqNullSafe(F.col("_key")) & (F.xxhash64(text) == F.col("_content")), "left")
    whole = joined.withColumn("_said", F.when(F.col("_lines").isNotNull(), said))
    return whole.select(
        *[F.when(F.col("_lines").isNull(), F.col(text)).otherwise(cut).alias(text) if c == text else F.col(f"`{c}`") for c in docs.columns],
        F.when(F.col("_lines").isNull(), 0).otherwise(F.size("_lines")).alias("removed_lines"),
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the lines that repeat earlier ones removed."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(docs)
